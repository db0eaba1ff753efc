"""Remove repeated word sequences, using a count-min sketch as a prefilter.

1. Each block builds a sketch of its windows. The sketch is sharded by hash so that it scales with the corpus, and
   each block's contribution is sparse: only the cells it touches, with counts capped at two.
2. Each shard merges the block sketches and sends back the windows with an estimated count of at least two.
   Count-min never underestimates, so there are no false negatives.
3. Only those candidate windows are grouped by their 128-bit fingerprints, which removes the false positives.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyseq.llm.arrays import (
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
from tallyseq.llm.corpus import column_array, document_texts
from tallyseq.llm.exchange import PACKET_SCHEMA, Exchange, Field
from tallyseq.llm.words import (
    Words,
    as_lists,
    hash_strings,
    span_lists,
    split_words,
    drop_empty_strings,
)

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, kept_text string"
_CELL_KEY_BITS = 32


def remove_repeated_windows(
    docs: DataFrame, window: int = 35, depth: int = 3, cells_per_window: float = 4
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Text is split on ASCII whitespace and compared without normalisation. All occurrences are removed, including the
    first and those within one document or in duplicate rows; ids are ignored and may be null. Nothing is removed from
    null texts or texts shorter than the window. The sketch has ``depth`` rows of ``cells_per_window`` counters per
    window; these settings affect performance but never the result.

    Returns one row per input row: doc_id, n_words, n_removed, spans (removed word ranges, end exclusive) and
    kept_text (the remaining words, joined by single spaces).
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    blocks = Blocks(document_texts(docs))
    to_shards = Exchange(
        spark,
        blocks.count,
        ADDRESS,
        Field(_CELL_KEY_BITS // 8, ascending=True),
        Field(1),
    )
    to_groups = Exchange(spark, blocks.count, ADDRESS, Field(8), Field(8), Field(1))
    to_blocks = Exchange(spark, blocks.count, ADDRESS)
    n_keys = np.uint64(blocks.count << _CELL_KEY_BITS)

    def build_sketch(block: int, rows: pa.Table) -> pa.Table:
        words = split_words(column_array(rows, "text"))
        keys = np.sort(
            _window_hashes(words, window, seed=1)[_window_starts(words, window)]
            % n_keys
        )
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.minimum(np.diff(runs), 2)
        return to_shards.pack(
            block,
            keys >> _CELL_KEY_BITS,
            pack_addresses(block, np.arange(len(keys))),
            keys,
            counts,
        )

    def merge_sketches(packets: pa.Table) -> pa.Table:
        addresses, keys, counts = to_shards.unpack(packets)
        width = max(int(cells_per_window * len(keys)), 1)
        return pack_responses(
            packets, addresses[count_min_estimates(keys, counts, depth, width) >= 2]
        )

    def fingerprint_candidates(
        block: int, rows: pa.Table, responses: pa.Table
    ) -> pa.Table:
        words = split_words(column_array(rows, "text"))
        starts = _window_starts(words, window)
        high = _window_hashes(words, window, seed=1)
        _, key_indices = np.unique(high[starts] % n_keys, return_inverse=True)
        is_candidate = np.zeros(len(starts), bool)
        is_candidate[unpack_position(*to_blocks.unpack(responses))] = True
        starts = starts[is_candidate[key_indices]]
        high = high[starts]
        low = _window_hashes(words, window, seed=2)[starts]
        # Flag duplicates within the block locally. Only the first copy is routed by hash for comparison across blocks;
        # the rest are routed by block id, so even a hot key sends at most one record per block to its hash bucket.
        is_local_duplicate, is_first = _flag_duplicates(high, low)
        buckets = np.where(
            is_first, low % np.uint64(to_groups.n_buckets), np.uint64(block)
        )
        return to_groups.pack(
            block, buckets, pack_addresses(block, starts), high, low, is_local_duplicate
        )

    def confirm_duplicates(packets: pa.Table) -> pa.Table:
        addresses, high, low, is_local_duplicate = to_groups.unpack(packets)
        return pack_responses(
            packets,
            addresses[_flag_duplicates(high, low)[0] | (is_local_duplicate > 0)],
        )

    def pack_responses(packets: pa.Table, addresses: np.ndarray) -> pa.Table:
        return to_blocks.pack(
            packets["route"][0].as_py(), unpack_block(addresses), addresses
        )

    def remove_duplicates(_block: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _remove_windows(
            rows, np.sort(unpack_position(*to_blocks.unpack(responses))), window
        )

    candidates = to_shards.deliver(
        blocks.apply(build_sketch, PACKET_SCHEMA)
    ).applyInArrow(merge_sketches, PACKET_SCHEMA)
    fingerprints = blocks.meet(
        to_blocks.deliver(candidates), fingerprint_candidates, PACKET_SCHEMA
    )
    duplicates = to_groups.deliver(fingerprints).applyInArrow(
        confirm_duplicates, PACKET_SCHEMA
    )
    return blocks.meet(to_blocks.deliver(duplicates), remove_duplicates, _RESULT_SCHEMA)


def count_min_estimates(
    keys: np.ndarray, counts: np.ndarray, depth: int, width: int
) -> np.ndarray:
    """Merge sparse (key, count) entries into a count-min sketch and return the estimated count for each key."""
    counts = counts.astype(np.uint32)
    estimates = np.full(len(keys), np.iinfo(np.uint32).max, np.uint32)
    for row in range(depth):
        cells = (
            mix64(keys + np.uint64(row << _CELL_KEY_BITS)) % np.uint64(width)
        ).astype(np.intp)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, cells, counts)
        np.minimum(estimates, counters[cells], out=estimates)
    return estimates


def _window_starts(words: Words, window: int) -> np.ndarray:
    return concat_ranges(
        words.offsets[:-1], np.maximum(np.diff(words.offsets) - window + 1, 0)
    )


def _window_hashes(words: Words, window: int, seed: int) -> np.ndarray:
    """Hash the window starting at each word by repeatedly doubling the hashed length."""
    hashes = hash_strings(words.vocabulary, seed)[words.codes]
    hashed_words = 1
    while hashed_words < window:
        step = min(hashed_words, window - hashed_words)
        hashes = combine(hashes[:-step], hashes[step:])
        hashed_words = hashed_words + step
    return hashes


def _flag_duplicates(
    high: np.ndarray, low: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: fingerprints that occur more than once, and the first occurrence of each fingerprint."""
    order = np.argsort(high)
    runs = run_offsets(high[order], low[order])
    if len(runs) > len(run_offsets(high[order])):
        order = np.lexsort((low, high))
        runs = run_offsets(high[order], low[order])
    is_duplicate = np.zeros(len(order), bool)
    is_first = np.zeros(len(order), bool)
    is_duplicate[order] = np.repeat(np.diff(runs) > 1, np.diff(runs))
    is_first[np.minimum.reduceat(order, runs[:-1])] = True
    return is_duplicate, is_first


def _remove_windows(rows: pa.Table, starts: np.ndarray, window: int) -> pa.Table:
    words, offsets = drop_empty_strings(
        pc.ascii_split_whitespace(column_array(rows, "text"))
    )
    starts, ends = merge_spans(
        starts, starts + window, segment_indices(offsets, starts)
    )
    keep_mask = np.ones(len(words), bool)
    keep_mask[concat_ranges(starts, ends - starts)] = False
    kept_offsets = lengths_to_offsets(keep_mask)[offsets]
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": np.diff(offsets),
            "n_removed": np.diff(offsets - kept_offsets),
            "spans": span_lists(starts, ends, offsets),
            "kept_text": pc.binary_join(
                as_lists(words.filter(keep_mask), kept_offsets), " "
            ),
        }
    )
