"""Near-duplicate detection using 64-bit SimHash and an exact Hamming radius search.

Distinct fingerprints are compared in tiles using XOR and popcount. Tiles are sorted by popcount, and the difference in
popcount is a lower bound on Hamming distance, so most tile pairs are pruned without comparison. To avoid quadratic work
in the corpus size, fingerprints are first bucketed using the pigeonhole principle (Manku, Jain and Das Sarma, 2007):
when split into radius + k blocks, two fingerprints within the radius match on at least k blocks.
"""

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.llm.arrays import lengths_to_offsets, concat_ranges
from tallyseq.llm.corpus import (
    column_array,
    document_texts,
    filter_and_deduplicate,
    map_chunks,
    row_hash,
)
from tallyseq.llm.words import as_lists, hash_strings, drop_empty_strings
from tallyseq.scaling.components import union_components, with_connected_component
from tallyseq.scaling.lookup import attach
from tallyseq.sources.scratch import checkpoint_with_count, materialize

# Row b holds the bits of byte value b, least significant first.
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_TEXTS_PER_BATCH = 1024


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 3,
    bucket_rows: int = 4096,
    tile_rows: int = 256,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``radius``.

    Texts are ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64 hashes
    of more than half of the text's shingles. A text shorter than a shingle counts as one shingle; a null or blank text
    has fingerprint zero and is matched like any other. Rows are matched only by text, never by a shared id.
    ``bucket_rows`` and ``tile_rows`` tune performance and do not affect the result.

    Returns per row: doc_id, fingerprint (signed), component_id (the smallest doc_id in the group; null if all ids
    are null), row_hash, and kept (true for the row with that id and any exact duplicates of that row).
    """

    def fingerprint_chunk(chunk: pa.Table) -> pa.Table:
        simhashes = fingerprints(column_array(chunk, "text"), shingle_words).view(
            np.int64
        )
        return chunk.select(["doc_id", "row_hash"]).append_column(
            "fingerprint", pa.array(simhashes)
        )

    texts = document_texts(docs, row_hash())
    rows = materialize(
        map_chunks(
            texts,
            fingerprint_chunk,
            "doc_id long, row_hash long, fingerprint long",
            share=0.25,
        )
    )
    distinct_df, n_distinct = checkpoint_with_count(
        rows.select("fingerprint").distinct()
    )
    edges = _find_edges(distinct_df, n_distinct, radius, bucket_rows, tile_rows)

    grouped = materialize(with_connected_component(rows, "fingerprint", edges, "group"))
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash")
    representatives = grouped.groupBy("group").agg(
        F.min(sort_key).alias("leader"), F.count("*").alias("size")
    )
    representatives = representatives.filter("size > 1").selectExpr(
        "group", "leader.doc_id AS leader_id", "leader.row_hash AS leader_hash"
    )
    return attach(grouped, representatives, ["group"], "left").select(
        "doc_id",
        "fingerprint",
        F.coalesce("leader_id", "doc_id").alias("component_id"),
        "row_hash",
        (F.coalesce("leader_hash", "row_hash") == F.col("row_hash")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the row with the smallest doc_id in each ``near_duplicates`` group, preserving all columns."""
    return filter_and_deduplicate(docs, near_duplicates(docs, shingle_words, radius))


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = drop_empty_strings(
        pc.ascii_split_whitespace(pc.ascii_lower(texts))
    )
    widths = np.minimum(np.diff(offsets), shingle_words)
    n_shingles = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    widths = np.repeat(widths, n_shingles)
    shingle_tokens = words.take(
        concat_ranges(concat_ranges(offsets[:-1], n_shingles), widths)
    )
    hashes = hash_strings(
        pc.binary_join(as_lists(shingle_tokens, lengths_to_offsets(widths)), " "),
        seed=42,
    )

    # Per-byte histograms take 8 passes, whereas counting each bit would take 64.
    majority_bits = np.empty((len(texts), 8, 8), bool)
    shingle_offsets = lengths_to_offsets(n_shingles)
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        sizes = n_shingles[start : start + _TEXTS_PER_BATCH]
        hash_bytes = (
            hashes[shingle_offsets[start] : shingle_offsets[start + len(sizes)]]
            .astype("<u8")
            .view(np.uint8)
        )
        bin_offsets = np.repeat(np.arange(len(sizes)) * 256, sizes)
        for byte in range(8):
            counts = np.bincount(
                bin_offsets + hash_bytes[byte::8], minlength=256 * len(sizes)
            ).reshape(-1, 256)
            majority_bits[start : start + len(sizes), byte] = (
                2 * (counts @ _BITS_OF_BYTE) > sizes[:, None]
            )
    return np.packbits(majority_bits.ravel(), bitorder="little").view("<u8")


def pigeonhole_masks(n_fingerprints: int, radius: int, bucket_rows: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Uses as few masks as possible while targeting at most ``bucket_rows`` fingerprints per masked value.
    """
    for n_matching in range(1, 5):
        blocks = [
            sum(1 << int(bit) for bit in bits)
            for bits in np.array_split(np.arange(64), radius + n_matching)
        ]
        masks = [
            sum(combination)
            for combination in itertools.combinations(blocks, n_matching)
        ]
        if n_fingerprints <= bucket_rows * 2 ** min(mask.bit_count() for mask in masks):
            break
    return masks


def _find_edges(
    distinct_df: DataFrame,
    n_distinct: int,
    radius: int,
    bucket_rows: int,
    tile_rows: int,
) -> DataFrame:
    """Find enough edges to connect all fingerprints within ``radius``. Each task emits at most one per fingerprint."""
    masks = (
        np.array(pigeonhole_masks(n_distinct, radius, bucket_rows), np.uint64)
        .view(np.int64)
        .tolist()
    )
    n_buckets = max(math.ceil(n_distinct / bucket_rows), 1)
    simhash = F.col("fingerprint")
    buckets = (
        F.pmod(F.xxhash64(simhash.bitwiseAND(mask)), F.lit(n_buckets)) + i * n_buckets
        for i, mask in enumerate(masks)
    )
    bucketed = distinct_df.select(simhash, F.explode(F.array(*buckets)).alias("bucket"))

    # Clusters of near-duplicates can skew a bucket. Split it into sub-buckets (slabs) and compare each pair separately.
    slab_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / (16 * bucket_rows)).alias("n_slabs")
    )
    bucketed = attach(
        bucketed, slab_counts.filter("n_slabs > 1"), ["bucket"], "left"
    ).fillna({"n_slabs": 1})
    other_slab = F.explode(F.sequence(F.lit(0), F.col("n_slabs") - 1)).alias("partner")
    paired = bucketed.select(
        "bucket",
        simhash,
        F.pmod(F.xxhash64(simhash), "n_slabs").alias("slab"),
        other_slab,
    )
    paired = paired.withColumns(
        {"low": F.least("slab", "partner"), "high": F.greatest("slab", "partner")}
    )

    def compare_slabs(group: pa.Table) -> pa.Table:
        simhashes = group["fingerprint"].to_numpy()
        roots = find_tile_components(
            simhashes.view(np.uint64), group["slab"].to_numpy(), radius, tile_rows
        )
        is_non_root = roots != np.arange(len(roots))
        return pa.table(
            {"one": simhashes[is_non_root], "other": simhashes[roots[is_non_root]]}
        )

    return paired.groupBy("bucket", "low", "high").applyInArrow(
        compare_slabs, "one long, other long"
    )


def find_tile_components(
    simhashes: np.ndarray, slabs: np.ndarray, radius: int, tile_rows: int
) -> np.ndarray:
    """Return the index of each fingerprint's component root, using the edges within one slab or between two slabs."""
    order = np.lexsort((simhashes, np.bitwise_count(simhashes), slabs))
    simhashes, roots = simhashes[order], np.arange(len(simhashes))
    popcounts = np.bitwise_count(simhashes).tolist()
    first_slab_size = int((slabs == slabs.min()).sum())
    tiles, other_tiles = (
        [
            (start, min(start + tile_rows, slab_end))
            for start in range(slab_start, slab_end, tile_rows)
        ]
        for slab_start, slab_end in (
            (0, first_slab_size),
            (first_slab_size, len(simhashes)),
        )
    )
    pairs = (
        itertools.product(tiles, other_tiles)
        if other_tiles
        else itertools.combinations_with_replacement(tiles, 2)
    )
    for (start, end), (other_start, other_end) in pairs:
        lower_bound = max(
            popcounts[other_start] - popcounts[end - 1],
            popcounts[start] - popcounts[other_end - 1],
        )
        if lower_bound <= radius:
            distances = np.bitwise_count(
                simhashes[start:end, None] ^ simhashes[other_start:other_end]
            )
            src, dst = np.divmod(
                np.flatnonzero(distances <= radius), other_end - other_start
            )
            union_components(roots, src + start, dst + other_start)
    return order[roots][np.argsort(order)]
