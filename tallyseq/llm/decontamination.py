"""Detect training documents that contain benchmark test items.

The items are indexed with BM25, and every passage of the corpus is a query. Passages overlap so that any item-length
span fits within one passage. Each retrieved item is then verified by the exact n-gram overlap of its question and
answer with the passage. Matching ignores case, punctuation and whitespace.
"""

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyseq.llm.arrays import run_start_mask, concat_ranges
from tallyseq.llm.bm25 import InvertedIndex
from tallyseq.llm.corpus import (
    column_array,
    document_texts,
    drop_documents,
    map_chunks,
    row_hash,
    sanitize_text,
)
from tallyseq.llm.words import as_lists, split_terms, term_lists
from tallyseq.scaling.lookup import attach
from tallyseq.sources.scratch import checkpoint, checkpoint_with_metrics

_LEAK_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "row_hash", "item_id"], pa.int64())
    | dict.fromkeys(["score", "question_overlap", "answer_overlap"], pa.float64())
)
_MIN_STRIDE = 64


@dataclass(frozen=True)
class LeakRules:
    """Thresholds and index settings for leak detection.

    An item is retrieved if a passage scores at least ``min_score`` times the BM25 score of the item's own question.
    It counts as leaked if shared n-grams of ``run_words`` words then cover ``min_overlap`` of its question, or of
    the whole item. Each index holds about ``index_words`` words in total; larger benchmarks are split across several.
    """

    min_score: float = 0.5
    min_overlap: float = 0.7
    run_words: int = 3
    k1: float = 1.2
    b: float = 0.75
    index_words: int = 1_000_000


def as_completions(benchmark: DataFrame, answer_fraction: float = 0.25) -> DataFrame:
    """Convert (item_id, text) rows to completion tasks, with the last words as answer and the rest as question."""
    words = F.regexp_extract_all(sanitize_text(), F.lit(r"\S+"), 0)
    question_length = F.ceil(F.size(words) * (1 - answer_fraction)).cast("int")
    question = F.slice(words, 1, question_length)
    answer = F.slice(words, question_length + 1, F.size(words))
    return benchmark.select(
        "item_id",
        F.array_join(question, " ").alias("question"),
        F.array_join(answer, " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Find the items (item_id, question, answer) leaked in each document row, scoring each pair by its best passage.

    A null question or answer is treated as empty. An item with no question is matched by its answer. Items with no
    words and null or empty texts never match. Duplicate items are reported once.

    Returns doc_id, row_hash, item_id, score (relative to the question's own score), question_overlap and
    answer_overlap (null if there is no answer).
    """
    spark = docs.sparkSession
    texts = document_texts(docs, row_hash())
    schema = from_arrow_schema(_LEAK_SCHEMA)
    leak_dfs = [
        map_chunks(
            texts,
            _LeakSearcher(spark.sparkContext.broadcast(part), stride, rules),
            schema,
            share=0.5,
        )
        for stride, part in _partition_items(_weighted_items(items, rules), rules)
    ]
    return (
        functools.reduce(DataFrame.union, leak_dfs)
        if leak_dfs
        else spark.createDataFrame([], schema)
    )


def contamination_report(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Summarise the leaks in each document row.

    Returns doc_id, contaminated, item_ids (sorted), and the maximum question_overlap and answer_overlap (0 if none).
    """
    leaks = find_leaks(docs, items, rules).groupBy(
        F.col("doc_id").alias("leak_id"), F.col("row_hash").alias("leak_hash")
    )
    overlap_columns = ["question_overlap", "answer_overlap"]
    leaks = leaks.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        *(F.max(name).alias(name) for name in overlap_columns),
    )
    join_condition = F.expr("doc_id <=> leak_id AND row_hash = leak_hash")
    return (
        document_texts(docs, row_hash())
        .join(leaks, join_condition, "left")
        .select(
            "doc_id",
            F.col("leak_hash").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
            *(F.coalesce(name, F.lit(0.0)).alias(name) for name in overlap_columns),
        )
    )


def decontaminate(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_leaks``, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, items, rules))


def count_covered_words(
    target: Sequence[int], passage: Sequence[int], ngram_size: int
) -> int:
    """Count the words of ``target`` covered by n-grams also in ``passage``. n is capped at the target's length."""
    n = min(ngram_size, len(target))
    passage_ngrams = set(zip(*(passage[shift:] for shift in range(n))))
    starts = (
        start
        for start in range(len(target) - n + 1)
        if tuple(target[start : start + n]) in passage_ngrams
    )
    return len({start + shift for start in starts for shift in range(n)})


def _weighted_items(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each distinct item with its BM25 term weights and own_score, the question total that normalises them."""
    tokenize = F.arrow_udf(term_lists, "array<string>")
    items = items.select(
        F.col("item_id").cast("long"),
        *(tokenize(sanitize_text(name)).alias(name) for name in ("question", "answer")),
    )
    items = items.selectExpr(
        "item_id",
        "if(size(question) > 0, question, answer) AS question",
        "if(size(question) > 0, answer, question) AS answer",
        "size(question) + size(answer) AS n_words",
        "xxhash64(item_id, size(question), question, answer) AS item_key",
    )
    items, metrics = checkpoint_with_metrics(
        items.distinct().where("n_words > 0"), n=F.count("*"), mean=F.avg("n_words")
    )

    words = items.select(
        "item_key",
        "n_words",
        F.size("question").alias("n_asked"),
        F.posexplode(F.concat("question", "answer")),
    )
    postings = words.groupBy("item_key", "n_words", F.col("col").alias("term")).agg(
        F.count("*").alias("tf"),
        F.bool_or(F.col("pos") < F.col("n_asked")).alias("asked"),
    )
    postings = attach(
        postings, postings.groupBy("term").agg(F.count("*").alias("df")), ["term"]
    )
    idf = F.log1p((metrics["n"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length_norm = rules.k1 * (
        1 - rules.b + rules.b * F.col("n_words") / (metrics["mean"] or 1)
    )
    postings = postings.withColumn(
        "weight", idf * F.col("tf") * (rules.k1 + 1) / (F.col("tf") + length_norm)
    )
    weights = postings.groupBy("item_key").agg(
        F.collect_list(F.struct("term", "weight")).alias("postings"),
        F.expr("sum(if(asked, weight, 0)) AS own_score"),
    )
    return items.join(weights, "item_key")


def _partition_items(
    items: DataFrame, rules: LeakRules
) -> Iterator[tuple[int, pa.Table]]:
    """Yield (passage stride, items) for partitions of similar-length items, each sized to fit one index."""
    stride = _MIN_STRIDE * F.pow(
        4, F.greatest(F.ceil(F.log2(F.col("n_words") / _MIN_STRIDE) / 2), F.lit(0))
    )
    items = checkpoint(items.withColumn("stride", stride.cast("long")))
    for stride, n_words in items.groupBy("stride").agg(F.sum("n_words")).collect():
        n_parts = -(-n_words // rules.index_words)
        for part_id in range(n_parts):
            part = items.where(
                (F.col("stride") == stride)
                & (F.pmod("item_key", F.lit(n_parts)) == part_id)
            ).toArrow()
            if len(part):
                yield stride, part.sort_by(
                    [("n_words", "ascending"), ("item_key", "ascending")]
                )


class _LeakSearcher:
    """Searches corpus chunks for one broadcast partition of items, building its index once per task."""

    def __init__(self, broadcast_items, stride: int, rules: LeakRules):
        self._shared_items = broadcast_items
        self._stride = stride
        self._rules = rules
        self._index, self._parts = None, []

    def __call__(self, chunk: pa.Table) -> pa.Table:
        items = self._shared_items.value
        if self._index is None:
            self._index = _build_index(items, self._rules.min_score)
            parts = (column_array(items, name) for name in ("question", "answer"))
            self._parts = [
                as_lists(self._index.term_ids(part.flatten()), part.offsets)
                for part in parts
            ]
        words = split_terms(column_array(chunk, "text"))
        term_ids = self._index.term_ids(words.vocabulary)[words.codes]
        rows, starts, ends = _split_passages(words.offsets, self._stride)

        best_matches: dict[tuple[int, int], tuple] = {}
        for passage, item, score in self._index.search(
            *_distinct_terms(term_ids, starts, ends)
        ):
            if overlaps := self._verify(
                item, term_ids[starts[passage] : ends[passage]].tolist()
            ):
                key = (int(rows[passage]), item)
                best_matches[key] = max(best_matches.get(key, ()), (*overlaps, score))
        leaks = (
            (
                chunk["doc_id"][row],
                chunk["row_hash"][row],
                items["item_id"][item],
                score,
                question_overlap,
                answer_overlap,
            )
            for (row, item), (
                _,
                question_overlap,
                answer_overlap,
                score,
            ) in best_matches.items()
        )
        return pa.Table.from_pylist(
            [dict(zip(_LEAK_SCHEMA.names, leak)) for leak in leaks], _LEAK_SCHEMA
        )

    def _verify(self, item: int, passage: list[int]) -> tuple | None:
        """Return the item, question and answer overlaps, or None if the match does not count as a leak."""
        question, answer = (part[item].as_py() for part in self._parts)
        question_hits, answer_hits = (
            count_covered_words(part, passage, self._rules.run_words)
            for part in (question, answer)
        )
        item_overlap = (question_hits + answer_hits) / (len(question) + len(answer))
        if max(item_overlap, question_hits / len(question)) < self._rules.min_overlap:
            return None
        return (
            item_overlap,
            question_hits / len(question),
            answer_hits / len(answer) if answer else None,
        )


def _build_index(items: pa.Table, threshold: float) -> InvertedIndex:
    postings = column_array(items, "postings")
    item_rows, (terms, weights) = (
        postings.value_parent_indices().to_numpy(),
        postings.flatten().flatten(),
    )
    return InvertedIndex(
        item_rows,
        terms,
        weights.to_numpy() / items["own_score"].to_numpy()[item_rows],
        threshold,
    )


def _split_passages(
    offsets: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cover each text with sliding windows of two strides, returning each passage's row index, start and end."""
    n_words = np.diff(offsets)
    n_passages = np.where(n_words > 0, np.maximum((n_words - 1) // stride, 1), 0)
    rows = np.repeat(np.arange(len(n_passages)), n_passages)
    starts = offsets[rows] + stride * concat_ranges(
        np.zeros_like(n_passages), n_passages
    )
    return rows, starts, np.minimum(starts + 2 * stride, offsets[rows + 1])


def _distinct_terms(
    term_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct indexed term ids of each passage, as a flat array and its passage offsets."""
    positions = np.flatnonzero(term_ids >= 0)
    offsets = np.searchsorted(positions, starts)
    counts = np.searchsorted(positions, ends) - offsets
    pairs = np.sort(
        np.repeat(np.arange(len(starts)) << 32, counts)
        | term_ids[positions][concat_ranges(offsets, counts)]
    )
    pairs = pairs[run_start_mask(pairs)]
    return pairs & (2**32 - 1), np.searchsorted(pairs, np.arange(len(starts) + 1) << 32)
