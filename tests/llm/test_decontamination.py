import numpy as np
import pyarrow as pa
import pytest

from tallyseq.llm.arrays import lengths_to_offsets
from tallyseq.llm.bm25 import InvertedIndex
from tallyseq.llm.decontamination import (
    LeakRules,
    as_completions,
    contamination_report,
    find_leaks,
)
from tests.llm.made_up import (
    documents,
    replace_every_nth_word,
    make_edge_case_documents,
    generate_text,
)
from tests.support import frame, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, question string, answer string"
# Synthetic benchmark item.
QUESTION = "Which river flows through the old town of Marlow before it joins the sea near Port Ellery?"
ANSWER = "The slow brown Wend does"


@pytest.mark.parametrize("threshold", [0.05, 0.4, 0.9])
def test_wand_search_matches_exhaustive_scoring(threshold):
    rng = np.random.default_rng(0)
    impacts = (
        rng.random((45, 60)) * (rng.random((45, 60)) < 2 / np.arange(2, 62) ** 0.7) / 5
    )
    items, terms = np.nonzero(impacts)
    index = InvertedIndex(
        items, pa.array(terms.astype(str)), impacts[items, terms], threshold
    )
    query_mask = (rng.random((80, 60)) < rng.random((80, 1))) & impacts.any(axis=0)
    hits = index.search(
        index.term_ids(pa.array(np.nonzero(query_mask)[1].astype(str))),
        lengths_to_offsets(query_mask.sum(axis=1)),
    )
    scores = query_mask @ impacts.T
    expected = {
        (passage, item): scores[passage, item]
        for passage, item in np.argwhere(scores >= threshold).tolist()
    }
    assert expected and {
        (passage, item): score for passage, item, score in hits
    } == pytest.approx(expected)


def test_question_and_answer_overlap_are_scored_separately(spark):
    rows = [
        (1, f"{generate_text(1, 300)} {QUESTION} {ANSWER}. {generate_text(2, 50)}"),
        (2, QUESTION.upper().replace(" ", " |\n")),
        (3, " ".join(sorted(f"{QUESTION} {ANSWER}".split()))),
        (4, f"{ANSWER} {QUESTION[:30]}"),
        (5, replace_every_nth_word(QUESTION, 9) + " " + ANSWER),
    ]
    leaks_df = find_leaks(
        documents(spark, rows),
        frame(
            spark, [(7, QUESTION, ANSWER), (8, generate_text(3, 20), "x")], ITEMS_SCHEMA
        ),
    )
    assert collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [(1, 7, 1, 1), (2, 7, 1, 0), (5, 7, 16 / 17, 1)]
    assert dict(collect_sorted_rows(leaks_df, "doc_id", "score"))[2] == pytest.approx(1)


def test_finds_items_of_any_length_at_any_offset_across_multiple_indexes(either_spark):
    lengths = [8, 30, 64, 65, 300]
    items = [
        (length, " ".join(f"w{length}x{i}" for i in range(length)), None)
        for length in lengths
    ]
    rows = [
        (
            1000 * item_id + offset,
            f"{generate_text(offset, offset)} {text} {generate_text(1, offset % 7)}",
        )
        for item_id, text, _ in items
        for offset in range(0, 300, 13)
    ]
    report_df = contamination_report(
        documents(either_spark, rows),
        frame(either_spark, items, ITEMS_SCHEMA),
        LeakRules(index_words=60),
    )
    assert collect_sorted_rows(report_df, "doc_id", "item_ids", "question_overlap") == [
        (doc_id, [doc_id // 1000], 1) for doc_id, _ in rows
    ]


def test_handles_edge_case_documents_and_items(spark):
    items = [
        (1, QUESTION, None),
        (1, QUESTION, None),
        (2, None, QUESTION),
        (3, None, None),
        (4, "?!", ""),
        (None, ANSWER, None),
    ]
    rows = [
        *make_edge_case_documents(),
        (79, QUESTION),
        (None, QUESTION),
        (90, ANSWER),
        (90, ANSWER),
    ]
    report_df = contamination_report(
        documents(spark, rows), frame(spark, items, ITEMS_SCHEMA)
    )
    assert report_df.count() == len(rows)
    assert collect_sorted_rows(
        report_df.filter("contaminated"), "doc_id", "item_ids"
    ) == [
        (None, [1, 2]),
        (79, [1, 2]),
        (90, []),
        (90, []),
    ]


def test_empty_tables(spark):
    assert (
        contamination_report(
            documents(spark, []), frame(spark, [(1, QUESTION, ANSWER)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert collect_sorted_rows(
        contamination_report(
            documents(spark, [(1, QUESTION)]), frame(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, False, [], 0, 0)]


def test_as_completions_splits_text_into_question_and_answer(spark):
    benchmark_df = frame(
        spark, [(1, "a b\nc  d e f g h"), (2, None)], "item_id long, text string"
    )
    assert collect_sorted_rows(as_completions(benchmark_df)) == [
        (1, "a b c d e f", "g h"),
        (2, "", ""),
    ]
