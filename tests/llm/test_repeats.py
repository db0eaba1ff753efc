"""Tests for word-window and byte-substring deduplication against brute-force reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tallyseq.llm import bwt
from tallyseq.llm.substring_dedup import count_min_estimates, remove_repeated_windows
from tallyseq.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.made_up import (
    documents,
    given,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def to_contiguous_spans(positions: set[int]) -> list[tuple[int, int]]:
    return list(
        zip(
            sorted(pos for pos in positions if pos - 1 not in positions),
            sorted(pos + 1 for pos in positions if pos + 1 not in positions),
        )
    )


def reference_window_removal(rows, window):
    tokenized_docs = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    counts = Counter(
        words[i : i + window]
        for _, words in tokenized_docs
        for i in range(len(words) - window + 1)
    )
    for doc_id, words in tokenized_docs:
        starts = (
            i
            for i in range(len(words) - window + 1)
            if counts[words[i : i + window]] > 1
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + window)
        }
        deduplicated = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), to_contiguous_spans(
            removed_positions
        ), deduplicated.decode()


def reference_byte_removal(rows, length):
    encoded_docs = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_substring = {}
    for _, rank, data in sorted(encoded_docs, key=lambda doc: doc[1]):
        for i in range(len(data) - length + 1):
            min_rank_by_substring.setdefault(data[i : i + length], rank)
    for doc_id, rank, data in encoded_docs:
        starts = (
            i
            for i in range(len(data) - length + 1)
            if min_rank_by_substring[data[i : i + length]] < rank
        )
        removed_positions = {
            pos for start in starts for pos in range(start, start + length)
        }
        yield doc_id, len(data), len(removed_positions), to_contiguous_spans(
            removed_positions
        ), bytes(byte for pos, byte in enumerate(data) if pos not in removed_positions)


def test_window_dedup_matches_brute_force_on_edge_cases(either_spark):
    result = remove_repeated_windows(
        documents(either_spark, make_edge_case_documents())
    )
    assert collect_sorted_rows(result) == sort_rows(
        reference_window_removal(make_edge_case_documents(), 35)
    )


@pytest.mark.parametrize(("window", "cells"), [(35, 4), (35, 0.001), (1, 4), (6, 1)])
def test_window_dedup_matches_brute_force_regardless_of_sketch_size(
    spark, window, cells
):
    rows = given("documents", "doc_id", "text")
    result = remove_repeated_windows(
        documents(spark, rows), window, cells_per_window=cells
    )
    assert collect_sorted_rows(result) == sort_rows(
        reference_window_removal(rows, window)
    )


def test_window_dedup_requires_full_window_within_one_document(spark):
    words = generate_text(9, 35).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:34])),
        (3, words[34]),
        (4, "\n".join(words)),
    ]
    assert collect_sorted_rows(
        remove_repeated_windows(documents(spark, rows)), "doc_id", "n_removed"
    ) == [(1, 35), (2, 0), (3, 0), (4, 35)]


def test_count_min_never_underestimates_and_is_exact_for_most_singletons():
    keys = np.random.default_rng(0).integers(0, 200_000, 50_000).astype(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    estimates = count_min_estimates(
        keys, np.ones(len(keys)), depth=3, width=4 * len(keys)
    )
    assert (estimates >= counts[inverse]).all()
    assert (estimates[counts[inverse] == 1] == 1).mean() > 0.98


def test_byte_dedup_matches_brute_force_on_edge_cases(either_spark):
    result = remove_repeated_bytes(documents(either_spark, make_edge_case_documents()))
    assert collect_sorted_rows(result) == sort_rows(
        reference_byte_removal(make_edge_case_documents(), 50)
    )


@pytest.mark.parametrize("length", [8, 25, 50, 300])
def test_byte_dedup_matches_brute_force_on_provided_dataset(spark, length):
    rows = given("documents", "doc_id", "text")[::-1]
    assert collect_sorted_rows(
        remove_repeated_bytes(documents(spark, rows), length)
    ) == sort_rows(reference_byte_removal(rows, length))


def test_byte_dedup_requires_50_matching_bytes_within_one_document(spark):
    text = "".join(chr(ord("A") + i) for i in range(50))
    rows = [(1, text), (2, text[:49]), (3, text[49:]), (4, f"é{text}é")]
    assert collect_sorted_rows(
        remove_repeated_bytes(documents(spark, rows)), "doc_id", "spans"
    ) == [
        (1, []),
        (2, []),
        (3, []),
        (4, [(2, 52)]),
    ]


@pytest.mark.parametrize("operator", [remove_repeated_windows, remove_repeated_bytes])
def test_handles_empty_table_and_null_or_empty_text(spark, operator):
    assert operator(documents(spark, [])).count() == 0
    assert collect_sorted_rows(
        operator(documents(spark, [(1, None), (2, "")])), "doc_id", "n_removed"
    ) == [(1, 0), (2, 0)]


@settings(deadline=None, database=None)
@for_all(
    st.lists(
        st.lists(st.text("ab", max_size=25), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 30),
)
def test_bwt_merge_sorts_all_suffixes_and_returns_lcp_array(shards, depth):
    shard_texts = ["".join(f"{string}\0" for string in shard) for shard in shards]
    transforms = [
        bwt.transform(np.frombuffer(text.encode(), np.uint8)) for text in shard_texts
    ]
    suffixes = [
        text[pos:].split("\0")[0]
        for text, transform in zip(shard_texts, transforms)
        for pos in transform.positions
    ]
    interleave, lcp = bwt.merge([transform.symbols for transform in transforms], depth)
    merged = [suffixes[row][:depth] for row in interleave]
    assert sorted(interleave) == list(range(len(suffixes))) and merged == sorted(merged)
    expected_lcp = [
        max(n for n in range(min(len(prev), len(curr)) + 1) if prev[:n] == curr[:n])
        for prev, curr in zip(merged, merged[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]
