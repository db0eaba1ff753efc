"""Remove byte substrings that occur in an earlier document, using merged Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a full shuffle per refinement pass. Instead, the text is split into
pieces and partitioned into merge groups so that equal substrings always end up in the same group:

1. Every substring of the minimum length has an anchor (a minimizer): the minimum hash of the shorter strings within
   it. Equal substrings have equal anchors, so an anchor that occurs in only one document cannot be part of a match.
2. A shared anchor is assigned to the group of its first occurrence. The anchors of a copied passage therefore go to
   the same group, and the passage is shuffled as a single piece.
3. Each group shards its pieces, builds a BWT per shard and merges them. In every interval of suffixes with a long
   enough common prefix, occurrences with the smallest doc_id are kept and the others are removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseq.llm import bwt
from tallyseq.llm.arrays import (
    run_start_mask,
    combine,
    merge_spans,
    mix64,
    lengths_to_offsets,
    segment_indices,
    concat_ranges,
    run_offsets,
)
from tallyseq.llm.blocks import (
    ADDRESS,
    Blocks,
    pack_addresses,
    unpack_block,
    unpack_position,
)
from tallyseq.llm.corpus import chunk_bytes, column_array, document_texts
from tallyseq.llm.exchange import PACKET_SCHEMA, Exchange, Field, group_by_partition_id
from tallyseq.llm.words import as_binary, span_lists, text_bytes
from tallyseq.scaling.lookup import Lookup
from tallyseq.sources.scratch import freeing_shuffles, materialize

_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
_PIECE_SCHEMA = "merge_group long, piece binary, doc_id long, holder long, start long"
_OUTCOME_SCHEMA = "holder binary, doc_id long, start long, end long, piece binary"

_WORD_BYTES = 8
_GROUPS_PER_BLOCK = 16
# Each run of 2 ** _ANCHOR_RUN_BITS consecutive anchors (about 40 kB of text) maps to the same group.
_ANCHOR_RUN_BITS = 12
# Sized so that the working arrays fit in the CPU cache.
_SCAN_BYTES, _SHARD_BYTES = 16 * 1024, 32 * 1024


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller doc_id.

    Texts are compared as UTF-8 bytes and matches never span document boundaries. Duplicates within a document, or
    among rows with the same id, are kept. Null ids sort last. Nothing is removed from null texts or texts shorter
    than ``min_bytes``.

    Returns one row per input row: doc_id, n_bytes, n_removed, spans (removed byte ranges, end exclusive) and kept
    (the remaining bytes, as binary because a span boundary may split a multi-byte character).
    """
    if min_bytes < _WORD_BYTES:
        raise ValueError(f"Matches must have at least {_WORD_BYTES} bytes")
    spark = docs.sparkSession
    blocks = Blocks(document_texts(docs))
    with freeing_shuffles(spark):
        spans = _find_duplicate_spans(
            materialize(_find_shared_pieces(spark, blocks, min_bytes)), min_bytes
        )
    return blocks.meet(
        group_by_partition_id(spans, "holder", blocks.count),
        _remove_spans,
        _RESULT_SCHEMA,
    )


def _find_shared_pieces(
    spark: SparkSession, blocks: Blocks, min_bytes: int
) -> DataFrame:
    """Return the text pieces whose anchors occur in multiple documents, with their merge group, block and offset."""
    to_buckets = Exchange(spark, blocks.count, ADDRESS, Field(4), Field(1))
    to_blocks = Exchange(spark, blocks.count, ADDRESS, Field(4))
    n_buckets = np.uint64(blocks.count)
    n_groups = np.uint64(blocks.count * _GROUPS_PER_BLOCK)

    def emit_anchors(block: int, rows: pa.Table) -> pa.Table:
        data, offsets = text_bytes(column_array(rows, "text"))
        anchors, starts, _ = _anchor_runs(data, offsets, min_bytes)
        first_indices = _first_occurrences(anchors)
        doc_indices = segment_indices(offsets, starts)
        is_shared = np.zeros(len(anchors), bool)
        is_shared[first_indices[doc_indices != doc_indices[first_indices]]] = True
        distinct = np.flatnonzero(first_indices == np.arange(len(first_indices)))
        keys = mix64(anchors[distinct])
        return to_buckets.pack(
            block,
            (keys >> 32) % n_buckets,
            pack_addresses(block, distinct),
            keys,
            is_shared[distinct],
        )

    def assign_groups(packets: pa.Table) -> pa.Table:
        addresses, keys, shared_in_block = to_buckets.unpack(packets)
        order = np.argsort(keys)
        runs = run_offsets(keys[order])
        run_lengths = np.diff(runs)
        first_addresses = np.empty_like(addresses)
        first_addresses[order] = np.repeat(
            np.minimum.reduceat(addresses[order], runs[:-1]), run_lengths
        )
        is_shared = shared_in_block > 0
        is_shared[order[np.repeat(run_lengths > 1, run_lengths)]] = True
        groups = mix64(first_addresses[is_shared] >> _ANCHOR_RUN_BITS) % n_groups
        return to_blocks.pack(
            packets["route"][0].as_py(),
            unpack_block(addresses[is_shared]),
            addresses[is_shared],
            groups,
        )

    def extract_pieces(block: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        data, offsets = text_bytes(column_array(rows, "text"))
        anchors, starts, ends = _anchor_runs(data, offsets, min_bytes)
        addresses, assigned_groups = to_blocks.unpack(responses)
        groups = np.full(len(anchors), -1)
        groups[unpack_position(addresses)] = assigned_groups
        groups = groups[_first_occurrences(anchors)]
        doc_indices = segment_indices(offsets, starts)
        runs = run_offsets(groups, doc_indices)
        has_group = groups[runs[:-1]] >= 0
        first = runs[:-1][has_group]
        last = runs[1:][has_group] - 1
        lengths = ends[last] - starts[first]
        return pa.table(
            {
                "merge_group": groups[first],
                "piece": as_binary(
                    data[concat_ranges(starts[first], lengths)],
                    lengths_to_offsets(lengths),
                ),
                "doc_id": rows["doc_id"]
                .fill_null(np.iinfo(np.int64).max)
                .take(doc_indices[first]),
                "holder": np.full(len(first), block),
                "start": starts[first],
            }
        )

    assignments = to_buckets.deliver(
        blocks.apply(emit_anchors, PACKET_SCHEMA)
    ).applyInArrow(assign_groups, PACKET_SCHEMA)
    return blocks.meet(to_blocks.deliver(assignments), extract_pieces, _PIECE_SCHEMA)


def _anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor and byte range of each run of consecutive substrings in a text that share an anchor."""
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    anchors = [np.empty(0, np.uint64)]
    starts = [np.empty(0, np.int64)]
    for pos in range(0, len(data) - min_bytes + 1, _SCAN_BYTES):
        min_hashes = _anchors(data[pos : pos + _SCAN_BYTES + min_bytes - 1], min_bytes)
        run_starts = np.flatnonzero(
            run_start_mask(min_hashes) | is_text_start[pos : pos + len(min_hashes)]
        )
        anchors.append(min_hashes[run_starts])
        starts.append(run_starts + pos)
    anchors = np.concatenate(anchors)
    starts = np.concatenate(starts)
    ends = offsets[segment_indices(offsets, starts) + 1]
    ends[:-1] = np.minimum(ends[:-1], starts[1:] - 1 + min_bytes)
    is_long_enough = ends - starts >= min_bytes
    return anchors[is_long_enough], starts[is_long_enough], ends[is_long_enough]


def _anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return the anchor of the substring at each byte offset, hashing n-grams of up to two thirds of its length."""
    hashes = np.ndarray(len(data) - _WORD_BYTES + 1, "<u8", data, strides=(1,)).copy()
    n_covered = _WORD_BYTES
    while 3 * n_covered <= min_bytes:
        hashes = combine(hashes[:-n_covered], hashes[n_covered:])
        n_covered = 2 * n_covered
    n_compared = 1
    while n_covered < min_bytes:
        step = min(n_compared, min_bytes - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
        n_compared = n_compared + step
    return hashes


def _first_occurrences(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    first_indices = np.empty(len(values), np.intp)
    runs = run_offsets(values[order])
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, runs[:-1]), np.diff(runs)
    )
    return first_indices


def _find_duplicate_spans(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Return the spans (holder, start, end) to remove, where holder identifies the source block or parent piece.

    Identical pieces are deduplicated before the BWT, keeping the smallest doc_id. A group that is still too large
    for one task is split into parts that are merged separately. That resolves most near-duplicate text; the
    substrings remaining in each part are then repartitioned individually by hash to find duplicates across parts.
    """
    digest = F.unhex(F.sha2("piece", 256)).substr(1, 16).alias("digest")
    distinct = pieces.groupBy("merge_group", "piece").agg(
        F.min("doc_id").alias("doc_id")
    )
    distinct = materialize(distinct.select("*", digest))

    group_bytes = F.sum(F.length("piece"))
    part_bytes = chunk_bytes(pieces.sparkSession) // 8
    group_sizes = distinct.groupBy("merge_group").agg(
        F.ceil(group_bytes / part_bytes).alias("n_parts"),
        (group_bytes > F.count("*") * min_bytes).alias("can_be_cut"),
    )
    skewed_groups = Lookup(
        group_sizes.filter("n_parts > 4 AND can_be_cut"),
        ["merge_group"],
        n_parts=F.sum("n_parts"),
    )
    parts = skewed_groups.attach(distinct, "left").withColumn(
        "part", F.pmod(F.xxhash64("digest"), "n_parts")
    )

    def merge_part(part: pa.Table) -> pa.Table:
        return _find_later_occurrences(part, min_bytes)

    spans = parts.groupBy("merge_group", "part").applyInArrow(
        merge_part, _OUTCOME_SCHEMA
    )
    if skewed_groups.n_rows:
        spans = materialize(spans)
        n_groups = skewed_groups.measured["n_parts"] * min_bytes
        substrings = _explode_substrings(
            spans.filter("piece IS NOT NULL"), min_bytes, n_groups
        )
        spans = spans.filter("piece IS NULL").select("holder", "start", "end")
        spans = spans.union(_find_duplicate_spans(substrings, min_bytes))

    by_digest = spans.groupBy(F.col("holder").alias("digest")).agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    piece_results = distinct.select("digest", F.col("doc_id").alias("first_id")).join(
        by_digest, "digest", "left"
    )
    # Materializing the results makes this a plain shuffle join, so Spark can split partitions skewed by a common piece.
    copies = pieces.select(
        digest,
        "doc_id",
        "holder",
        "start",
        F.length("piece").cast("long").alias("size"),
    )
    joined = copies.join(materialize(piece_results), "digest")
    full_span = F.array(
        F.struct(F.lit(0).cast("long").alias("start"), F.col("size").alias("end"))
    )
    span = F.explode(
        F.when(F.col("doc_id") > F.col("first_id"), full_span).otherwise(F.col("spans"))
    )
    exploded = joined.select("holder", "start", span.alias("span"))
    return exploded.selectExpr(
        "holder", "start + span.start AS start", "start + span.end AS end"
    )


def _explode_substrings(pieces: DataFrame, min_bytes: int, n_groups: int) -> DataFrame:
    shift = F.explode(F.sequence(F.lit(0), F.length("piece") - min_bytes)).alias(
        "shift"
    )
    substrings = pieces.select("*", shift).withColumn(
        "piece", F.substring("piece", F.col("shift") + 1, F.lit(min_bytes))
    )
    merge_group = F.pmod(F.xxhash64("piece"), F.lit(n_groups)).alias("merge_group")
    return substrings.select(
        merge_group, "piece", "doc_id", "holder", F.expr("start + shift AS start")
    )


def _find_later_occurrences(group: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans that also occur in a piece with a smaller doc_id.

    If the input is one part of a split group, also return the remaining text as new pieces.
    """
    # Pieces of similar length are often near-duplicates. Assigning them round-robin keeps each shard cheap to sort.
    lengths = np.diff(text_bytes(column_array(group, "piece"))[1])
    n_shards = min(2 + lengths.sum() // _SHARD_BYTES, len(group))
    shard_indices = [np.argsort(lengths)[shard::n_shards] for shard in range(n_shards)]
    group = group.take(np.concatenate(shard_indices))

    # UTF-8 never uses the byte 255, so adding one to every byte frees up 0 for the terminator.
    data, offsets = text_bytes(column_array(group, "piece"))
    collection, offsets = np.insert(data + 1, offsets[1:], 0), offsets + np.arange(
        len(offsets)
    )
    bounds = offsets[lengths_to_offsets([len(indices) for indices in shard_indices])]
    shards = [
        bwt.transform(collection[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    interleave, lcp = bwt.merge([shard.symbols for shard in shards], min_bytes)

    positions = np.concatenate(
        [shard.positions + start for shard, start in zip(shards, bounds)]
    )[interleave]
    doc_ids = np.repeat(group["doc_id"].to_numpy(), np.diff(offsets))[positions]
    is_interval_start = lcp < min_bytes
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_interval_start))[
        np.cumsum(is_interval_start) - 1
    ]
    duplicate_starts = np.sort(positions[doc_ids > min_doc_ids])

    def build_result(
        starts: np.ndarray, ends: np.ndarray, pieces: pa.Array
    ) -> pa.Table:
        parents = segment_indices(offsets, starts)
        spans = {
            "start": starts - offsets[parents],
            "end": ends - offsets[parents],
            "piece": pieces,
        }
        return pa.table(
            {
                "holder": group["digest"].take(parents),
                "doc_id": group["doc_id"].take(parents),
                **spans,
            }
        )

    starts, ends = merge_spans(
        duplicate_starts,
        duplicate_starts + min_bytes,
        segment_indices(offsets, duplicate_starts),
    )
    removed = build_result(starts, ends, pa.nulls(len(starts), pa.binary()))
    if group["part"].null_count:
        return removed
    remaining = np.setdiff1d(
        concat_ranges(offsets[:-1], np.diff(offsets) - min_bytes),
        duplicate_starts,
        assume_unique=True,
    )
    starts, ends = merge_spans(
        remaining, remaining + 1, segment_indices(offsets, remaining)
    )
    lengths = ends - starts + min_bytes - 1
    pieces = as_binary(
        collection[concat_ranges(starts, lengths)] - 1, lengths_to_offsets(lengths)
    )
    return pa.concat_tables([removed, build_result(starts, starts + lengths, pieces)])


def _remove_spans(_block: int, rows: pa.Table, spans: pa.Table) -> pa.Table:
    data, offsets = text_bytes(column_array(rows, "text"))
    spans = spans.sort_by("start")
    starts = spans["start"].to_numpy()
    starts, ends = merge_spans(
        starts, spans["end"].to_numpy(), segment_indices(offsets, starts)
    )
    keep_mask = np.ones(len(data), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_bytes": np.diff(offsets),
            "n_removed": np.diff(removed_before),
            "spans": span_lists(starts, ends, offsets),
            "kept": as_binary(data[keep_mask], offsets - removed_before),
        }
    )
