"""Tests for the built-in queries and the corpus pipeline on the provided datasets."""

import hashlib
import html
import os
import re
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyseq.llm import queries
from tallyseq.llm.__main__ import main
from tallyseq.sources.scratch import materialize
from tests.llm.made_up import documents, replace_every_nth_word, given, generate_text
from tests.llm.test_toxicity import TOXIC_WORD, make_labelled_rows
from tests.support import assert_same_rows, data_dir, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return dict(given("documents", "doc_id", "text", scale="sf0.01"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.repeated_windows, queries.REPEATED_WINDOWS_SQL),
    ],
    ids=["copies", "windows"],
)
def test_query_matches_reference_sql(spark, query, sql):
    input_dir = data_dir("sf0.01")
    assert_same_rows(
        query(spark, input_dir),
        run_sql(sql, documents=pq.read_table(f"{input_dir}/documents.parquet")),
    )


def test_benchmark_leaks_reports_items_quoted_in_each_document(spark, texts):
    items = given("benchmark", "item_id", "text", scale="sf0.01")
    expected = {
        doc_id: [item_id for item_id, item_text in items if item_text in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                queries.benchmark_leaks(spark, data_dir("sf0.01")), "doc_id", "item_ids"
            )
        )
        == expected
    )


def test_main_texts_match_article_content(spark):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in given("pages", "page_id", "html", scale="sf0.01")
    }
    assert (
        dict(
            collect_sorted_rows(
                queries.main_texts(spark, data_dir("sf0.01")), "page_id", "text"
            )
        )
        == expected
    )


def test_detected_licenses_match_document_notices(spark, texts):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = {
        doc_id: [license_id for license_id, notice in notices.items() if notice in text]
        for doc_id, text in texts.items()
    }
    assert (
        dict(
            collect_sorted_rows(
                queries.license_matches(spark, data_dir("sf0.01")), "doc_id", "licenses"
            )
        )
        == expected
    )


def test_repeated_bytes_removes_all_bytes_from_later_duplicates(spark, texts):
    result = {
        row.doc_id: row
        for row in queries.repeated_bytes(spark, data_dir("sf0.01")).collect()
    }
    first_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    duplicates = [
        result[doc_id]
        for doc_id, text in texts.items()
        if first_id_by_text[text] < doc_id and len(text) >= 50
    ]
    assert duplicates and all(
        row[2:] == (row.n_bytes, 1, hashlib.sha256().hexdigest()) for row in duplicates
    )
    assert result[0].kept_sha256 == hashlib.sha256(texts[0].encode()).hexdigest()


def test_language_model_training_excludes_held_out_documents(spark, texts):
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    n_train_tokens = sum(
        len(text.encode().split()) + 1
        for doc_id, text in texts.items()
        if doc_id not in held_out_ids
    )
    result = queries.language_model_scores(spark, data_dir("sf0.01")).collect()
    assert {row.doc_id for row in result if row.held_out} == held_out_ids
    assert {row.train_tokens for row in result} == {n_train_tokens}
    assert {row.held_out for row in result if row.n_known < row.n_tokens} == {True}


def test_toxicity_precision_and_recall_on_held_out_labels(spark):
    labels = dict(given("labels", "doc_id", "toxic", scale="sf0.1"))
    result = (
        queries.toxicity_scores(spark, data_dir("sf0.1")).filter("held_out").collect()
    )
    toxic_ids = {row.doc_id for row in result if labels.get(row.doc_id)}
    for flag_column in ("predicted", "rejected"):
        flagged_ids = {
            row.doc_id for row in result if row[flag_column] and row.doc_id in labels
        }
        assert len(flagged_ids & toxic_ids) >= 0.97 * len(flagged_ids)
        # Allow lower recall: 5% of texts labelled toxic have no distinguishing word, prefix or bigram.
        assert len(flagged_ids & toxic_ids) >= 0.97 * 0.95 * len(toxic_ids)


def test_simhash_fingerprints_are_16_hex_digits_and_equal_for_duplicates(spark, texts):
    result = collect_sorted_rows(queries.simhash_groups(spark, data_dir("sf0.01")))
    assert all(
        re.fullmatch("[0-9a-f]{16}", fingerprint) and canonical_id <= doc_id
        for doc_id, fingerprint, canonical_id in result
    )
    assert len(
        {
            (texts[doc_id], fingerprint, canonical_id)
            for doc_id, fingerprint, canonical_id in result
        }
    ) == len(set(texts.values()))


def test_token_digests_match_huggingface_tokenizer(spark, texts):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    expected = []
    for doc_id, text in sorted(texts.items()):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = (
            " ".join(map(str, token_ids)),
            tokenizer.decode(token_ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert (
        collect_sorted_rows(queries.token_digests(spark, data_dir("sf0.01")))
        == expected
    )


def test_cli_runs_query(spark, folder):
    main(["license_matches", data_dir("sf0.001"), folder])
    assert len(pq.read_table(folder)) == len(given("documents", "doc_id"))


@pytest.fixture
def side_tables(tmp_path) -> str:
    doc_ids, labels = zip(*make_labelled_rows()[1])
    pq.write_table(
        pa.table({"doc_id": doc_ids, "toxic": labels}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [generate_text(900, 30)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_expected_documents(spark, side_tables):
    long_text, (rows, labels) = generate_text(901, 20_000), make_labelled_rows()
    rows += [
        (1, f"{generate_text(902, 30)} {TOXIC_WORD}"),
        (2, generate_text(903, 30)),
        (3, generate_text(903, 30)),
        (3, generate_text(903, 30)),
    ]
    rows += [
        (4, long_text),
        (5, replace_every_nth_word(long_text, 15_000)),
        (6, f"{generate_text(904, 90)} {generate_text(900, 30)}"),
        (7, None),
        (8, ""),
        (9, " "),
    ]
    rows += [(None, generate_text(905, 30)), (6, generate_text(906, 30))]
    dropped_ids_by_stage = [
        [1, *(doc_id for doc_id, toxic in labels if toxic)],
        [2, 3, 7],
        [5, 9],
        [6],
        [],
    ]

    docs_df, expected_ids = documents(spark, rows), [doc_id for doc_id, _ in rows]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        input_dtypes, docs_df = docs_df.dtypes, materialize(
            stage(spark, docs_df, side_tables)
        )
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert sorted((row.doc_id for row in docs_df.collect()), key=str) == sorted(
            expected_ids, key=str
        ), name
        assert docs_df.dtypes == input_dtypes or not dropped_ids


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, side_tables, stage):
    assert stage(spark, documents(spark, []), side_tables).count() == 0


def test_pipeline_retains_most_documents_without_duplicates(spark):
    result = corpus_pipeline.run(spark, data_dir("sf0.001")).collect()
    assert 120 < len(result) == len({row.ids_sha256 for row in result}) < 189
