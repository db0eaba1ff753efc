"""Test exact deduplication and SimHash near-duplicate detection against brute-force implementations."""

import hashlib
import itertools
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyseq.llm import exact_dedup, simhash
from tallyseq.llm.exact_dedup import Snapshot
from tallyseq.llm.fuse_filter import build_filter
from tests.llm.made_up import (
    documents,
    replace_every_nth_word,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_sorted_rows


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (
                doc_id,
                keep_id,
                len(ids),
                doc_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for doc_id in ids
        )


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_simhash_groups(fingerprints, radius):
    """Map each fingerprint to its connected component (a frozenset), linking pairs within Hamming distance ``radius``."""
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in itertools.combinations(groups, 2):
        if (left ^ right).bit_count() <= radius and groups[left] is not groups[right]:
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return groups


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(0, 2**64, size + 100_000, np.uint64),
        [size],
    )
    fuse_filter = build_filter(np.concatenate([keys, keys]))
    assert fuse_filter.contains(keys).all()
    assert fuse_filter.contains(absent_keys).mean() < 0.005
    assert size < 200_000 or len(fuse_filter.fingerprints) < 1.2 * size


def test_exact_duplicates_match_brute_force_on_edge_cases(either_spark):
    result_df = exact_dedup.find_copies(
        documents(either_spark, make_edge_case_documents()), n_batches=3
    )
    assert collect_sorted_rows(result_df.drop("row_hash")) == sort_rows(
        reference_exact_duplicates(make_edge_case_documents())
    )


def test_hash_collisions_are_resolved_by_comparing_bytes(spark):
    result_df = exact_dedup.find_copies(
        documents(spark, make_edge_case_documents()),
        digest=lambda text: F.sha2(text, 256).substr(1, 1),
    )
    assert collect_sorted_rows(result_df.drop("row_hash", "digest")) == sort_rows(
        row[:4] for row in reference_exact_duplicates(make_edge_case_documents())
    )


def test_deduplicates_within_batch_and_against_snapshots(spark, tmp_path):
    existing_dfs = [
        documents(spark, [(90, "a"), (2, "b")]),
        documents(spark, [(3, None)]),
    ]
    for i, df in enumerate(existing_dfs):
        Snapshot.seal(df, str(tmp_path / str(i)))
    snapshots = [
        Snapshot.open(df, str(tmp_path / str(i))) for i, df in enumerate(existing_dfs)
    ]
    batch_df = documents(
        spark,
        [
            (10, "a"),
            (11, "b"),
            (12, ""),
            (13, "c"),
            (14, "c"),
            (14, "c"),
            (15, "a "),
            (16, "A"),
        ],
    )
    assert collect_sorted_rows(
        exact_dedup.find_new_documents(batch_df, snapshots), "doc_id", "text"
    ) == [(14, "c"), (15, "a "), (16, "A")]


def test_snapshot_filters_prune_most_new_digests_before_join(spark, folder):
    docs_df = spark.range(6000).selectExpr(
        "id AS doc_id", "string(id) AS text", "sha2(string(id), 256) AS digest"
    )
    snapshot = Snapshot.seal(docs_df.filter("doc_id < 1000"), folder)
    assert 1000 <= snapshot.screen(docs_df).count() < 1050
    assert snapshot.known(docs_df).count() == 1000


@pytest.mark.parametrize("bucket_rows", [4096, 1])
def test_near_duplicates_match_brute_force_on_edge_cases(
    spark, cramped_spark, bucket_rows
):
    variants = [
        (100 + i, replace_every_nth_word(generate_text(11, 300), 60 + i, f"v{i}"))
        for i in range(70)
    ]
    rows = [
        (doc_id, reference_simhash(text))
        for doc_id, text in make_edge_case_documents() + variants
    ]
    groups = reference_simhash_groups([fp for _, fp in rows], 3)
    min_id_by_group = {
        group: min(
            (doc_id for doc_id, fp in rows if fp in group and doc_id is not None),
            default=None,
        )
        for group in groups.values()
    }
    assert max(map(len, min_id_by_group)) > 16

    docs_df = documents(
        cramped_spark if bucket_rows == 1 else spark,
        make_edge_case_documents() + variants,
    )
    result = collect_sorted_rows(
        simhash.near_duplicates(docs_df, bucket_rows=bucket_rows, tile_rows=4),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert sort_rows(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in result
    ) == sort_rows((doc_id, fp, min_id_by_group[groups[fp]]) for doc_id, fp in rows)


@pytest.mark.parametrize("radius", [0, 3, 5])
def test_tiling_preserves_connected_components(radius):
    bits = (
        np.random.default_rng(radius).random((400, 64))
        < np.linspace(0, 0.15, 400)[:, None]
    )
    fingerprints = np.unique(np.packbits(bits, axis=1).view(np.uint64))
    roots = simhash.find_tile_components(
        fingerprints, np.zeros(len(fingerprints), int), radius, 8
    )
    groups = reference_simhash_groups(fingerprints.tolist(), radius)
    assert all(
        set(fingerprints[roots == root].tolist()) == groups[fp]
        for fp, root in zip(fingerprints.tolist(), roots)
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**6, 4), (10**10, 10), (10**12, 20)]
)
def test_any_three_bit_flips_leave_at_least_one_mask_unaffected(
    n_fingerprints, n_masks
):
    masks = simhash.pigeonhole_masks(n_fingerprints, 3, 4096)
    bit_flips = (
        sum(1 << bit for bit in bits) for bits in itertools.combinations(range(64), 3)
    )
    assert len(masks) == n_masks and all(
        any(not flipped & mask for mask in masks) for flipped in bit_flips
    )


@pytest.mark.parametrize("operator", [exact_dedup.find_copies, simhash.near_duplicates])
def test_empty_input_returns_no_duplicates(spark, operator):
    assert operator(documents(spark, [])).count() == 0
