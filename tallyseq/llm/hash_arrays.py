"""Read-only lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

A table has one file per shard, sorted by hash. A directory indexes the leading bits of each hash, so only the next
bits are stored. Rows are highly repetitive and are dictionary-encoded: each entry holds a one-byte code into the
shard's distinct rows, with an overflow list for infrequent rows.
"""

import functools
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from tallyseq.llm.arrays import (
    argsort_buckets,
    run_start_mask,
    combine,
    mix64,
    lengths_to_offsets,
    run_offsets,
)
from tallyseq.llm.blocks import ADDRESS, Blocks, pack_addresses, unpack_block
from tallyseq.llm.corpus import map_chunks
from tallyseq.llm.exchange import PACKET_SCHEMA, Exchange, Field
from tallyseq.llm.words import as_lists
from tallyseq.sources.filesystem import FileSystem
from tallyseq.sources.scratch import freeing_shuffles, materialize

MAX_MAPPED_BYTES = "spark.tallyseq.llm.maxMappedBytes"
COUNT = Field(6)

_OVERFLOW = 255
# Lookup data is several times larger than its text, so shuffle it in rounds, cleaning up each before the next.
_LOOKUP_ROUNDS = 4


class _Shard(NamedTuple):
    directory: np.ndarray
    remainders: np.ndarray
    codes: np.ndarray
    overflow_entries: np.ndarray
    overflow_codes: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class HashArrays:
    """A lookup table in ``folder``. With 32 stored bits, the false positive rate is about 1 in 400 million."""

    folder: str
    n_shards: int
    n_columns: int
    stored_bits: int = 32
    _opened: dict = field(default_factory=dict, compare=False, repr=False)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) >> 32) * np.uint64(self.n_shards) >> 32

    def write(
        self, shard_id: int, hashes: np.ndarray, columns: Sequence[np.ndarray]
    ) -> None:
        """Write a shard from sorted, distinct hashes. The write is idempotent, so task retries are safe."""
        row_hashes = np.ones(len(hashes), np.uint64)
        for values in columns:
            row_hashes = combine(row_hashes, values)
        _, first_indices, inverse, counts = np.unique(
            row_hashes, return_index=True, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        codes = np.argsort(frequency_order).astype(np.uint32)[inverse]
        overflow = np.flatnonzero(codes >= _OVERFLOW).astype(np.uint32)
        rows = np.column_stack(
            [values[first_indices[frequency_order]] for values in columns]
        ).ravel()

        n_slots = 2 ** max(len(hashes).bit_length() - 4, 1)
        slots, remainders = self._split(hashes, n_slots)
        directory = lengths_to_offsets(np.bincount(slots, minlength=n_slots)).astype(
            np.uint32
        )
        narrow_codes = np.minimum(codes, _OVERFLOW).astype(np.uint8)
        narrow_rows = rows.astype(np.min_scalar_type(rows.max()))
        self._save(
            shard_id,
            _Shard(
                directory,
                remainders,
                narrow_codes,
                overflow,
                codes[overflow],
                narrow_rows,
            ),
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each hash, returning zeros for missing hashes."""
        result = np.zeros((len(hashes), self.n_columns), np.int64)
        shard_ids = self.shard_of(hashes)
        order = argsort_buckets(shard_ids)
        offsets = run_offsets(shard_ids[order])
        for start, end in zip(offsets, offsets[1:]):
            query_indices = order[start:end]
            if shard := self._open(int(shard_ids[query_indices[0]])):
                is_present, rows = self._search(shard, hashes[query_indices])
                result[query_indices[is_present]] = rows
        return result

    def distinct_rows(self, shard_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct rows and the entry count for each."""
        shard = self._open(shard_id)
        self.close()
        if not shard:
            return np.empty((0, self.n_columns), np.int64), np.empty(0, np.int64)
        counts = np.bincount(
            np.concatenate([shard.codes[shard.codes < _OVERFLOW], shard.overflow_codes])
        )
        return shard.rows.reshape(-1, self.n_columns).astype(np.int64), counts

    def close(self) -> None:
        """Release all cached shards."""
        self._opened.clear()

    def _split(self, hashes: np.ndarray, n_slots: int) -> tuple[np.ndarray, np.ndarray]:
        slot_bits = n_slots.bit_length() - 1
        remainders = hashes << slot_bits >> (64 - self.stored_bits)
        return (hashes >> (64 - slot_bits)).astype(np.intp), remainders.astype(
            f"uint{self.stored_bits}"
        )

    def _search(
        self, shard: _Shard, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized binary search within each hash's directory slot."""
        slots, targets = self._split(hashes, len(shard.directory) - 1)
        pos = shard.directory.take(slots).astype(np.intp)
        end = shard.directory.take(slots + 1).astype(np.intp)
        is_nonempty, last = pos < end, end - 1
        for bit in reversed(range(int((last - pos).max()).bit_length())):
            probe = np.minimum(pos + (1 << bit), last)
            pos += (probe - pos) * (shard.remainders.take(probe) <= targets)
        is_present = is_nonempty & (shard.remainders.take(pos, mode="clip") == targets)
        entries = pos[is_present]
        codes = shard.codes.take(entries).astype(np.intp)
        is_overflow = codes == _OVERFLOW
        codes[is_overflow] = shard.overflow_codes[
            np.searchsorted(
                shard.overflow_entries, entries[is_overflow].astype(np.uint32)
            )
        ]
        return is_present, shard.rows.reshape(-1, self.n_columns).take(codes, axis=0)

    def _save(self, shard_id: int, shard: _Shard) -> None:
        filesystem, folder = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(folder)
        batch = pa.record_batch(
            [as_lists(values, [0, len(values)]) for values in shard],
            names=list(shard._fields),
        )
        temp_path = f"{folder}/_{shard_id}-{uuid.uuid4().hex}.draft"
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        filesystem.move(temp_path, f"{folder}/{shard_id}.arrow")

    def _open(self, shard_id: int) -> _Shard | None:
        """Memory-map a local shard or read a remote one. Return None for an empty shard, which has no file."""
        if shard_id not in self._opened:
            filesystem, path = fs.FileSystem.from_uri(f"{self.folder}/{shard_id}.arrow")
            if filesystem.get_file_info(path).type == fs.FileType.NotFound:
                return None
            open_file = (
                pa.memory_map
                if isinstance(filesystem, fs.LocalFileSystem)
                else filesystem.open_input_file
            )
            with open_file(path) as source:
                batch = pa.ipc.open_file(source).get_batch(0)
            self._opened[shard_id] = _Shard(
                *(values.flatten().to_numpy() for values in batch.columns)
            )
        return self._opened[shard_id]


def with_lookups(
    texts: DataFrame,
    tables: Sequence[HashArrays],
    extract_keys: Callable[[pa.Table], tuple[Any, list[np.ndarray]]],
    build_result: Callable[[pa.Table, Any, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Process chunks of ``texts`` using rows looked up in ``tables``.

    ``extract_keys(chunk)`` returns intermediate state and the hashes to look up in each table.
    ``build_result(chunk, state, lookup_results)`` returns the output. If the tables are on a mounted file system and
    together fit in a machine's page cache (``MAX_MAPPED_BYTES``), every worker memory-maps them in full, avoiding a
    shuffle. Otherwise, hashes are shuffled to the tasks that load their shards.
    """
    spark = texts.sparkSession
    n_bytes = sum(
        FileSystem(spark, table.folder).size(table.folder) for table in tables
    )
    all_mounted = all(table.folder.startswith(("/", "file:")) for table in tables)
    if not all_mounted or n_bytes > int(
        spark.conf.get(MAX_MAPPED_BYTES, str(16 * 1024**3))
    ):
        return _with_routed_lookups(texts, tables, extract_keys, build_result, schema)

    def process_chunk(chunk: pa.Table) -> pa.Table:
        state, lookup_keys = extract_keys(chunk)
        return build_result(
            chunk,
            state,
            [table.find(hashes) for table, hashes in zip(tables, lookup_keys)],
        )

    return map_chunks(texts, process_chunk, schema, share=0.5)


def _with_routed_lookups(
    texts: DataFrame,
    tables: Sequence[HashArrays],
    extract_keys,
    build_result,
    schema: str,
) -> DataFrame:
    spark, blocks = texts.sparkSession, Blocks(texts)
    route_offsets = lengths_to_offsets([table.n_shards for table in tables])
    width = max(table.n_columns for table in tables)
    to_shards = Exchange(
        spark, int(route_offsets[-1]), ADDRESS, Field(8, ascending=True)
    )
    to_blocks = Exchange(spark, blocks.count, ADDRESS, *[COUNT] * width)

    def build_requests(block: int, rows: pa.Table) -> pa.Table:
        routes, lookup_keys = [], []
        for table, route_offset, hashes in zip(
            tables, route_offsets, map(np.sort, extract_keys(rows)[1])
        ):
            distinct = hashes[run_start_mask(hashes)]
            shard_ids = table.shard_of(distinct)
            # Sort by shard so that each packet's addresses are consecutive and compress to almost nothing.
            order = argsort_buckets(shard_ids)
            routes.append(shard_ids[order].astype(np.int64) + route_offset)
            lookup_keys.append(distinct[order])
        hashes = np.concatenate(lookup_keys)
        return to_shards.pack(
            block,
            np.concatenate(routes),
            pack_addresses(block, np.arange(len(hashes))),
            hashes,
        )

    def handle_requests(packets: pa.Table) -> pa.Table:
        route, (addresses, hashes) = packets["route"][0].as_py(), to_shards.unpack(
            packets
        )
        table = tables[np.searchsorted(route_offsets, route, side="right") - 1]
        results = np.pad(table.find(hashes), ((0, 0), (0, width - table.n_columns)))
        table.close()
        return to_blocks.pack(route, unpack_block(addresses), addresses, *results.T)

    def handle_responses(_block: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        state, lookup_keys = extract_keys(rows)
        addresses, *columns = to_blocks.unpack(responses)
        response_rows = np.column_stack(columns).view(np.int64)
        remaining = np.argsort(addresses, kind="stable")
        results = []
        for table, hashes in zip(tables, lookup_keys):
            distinct, inverse = np.unique(hashes, return_inverse=True)
            row_indices = np.empty(len(distinct), np.intp)
            row_indices[argsort_buckets(table.shard_of(distinct))], remaining = (
                np.split(remaining, [len(distinct)])
            )
            results.append(response_rows[row_indices[inverse], : table.n_columns])
        return build_result(rows, state, results)

    def run_lookup_round(round_blocks: Blocks) -> DataFrame:
        responses = to_shards.deliver(
            round_blocks.apply(build_requests, PACKET_SCHEMA)
        ).applyInArrow(handle_requests, PACKET_SCHEMA)
        with freeing_shuffles(spark):
            return materialize(
                round_blocks.meet(
                    to_blocks.deliver(responses), handle_responses, schema
                )
            )

    return functools.reduce(
        DataFrame.union, map(run_lookup_round, blocks.split(_LOOKUP_ROUNDS))
    )
