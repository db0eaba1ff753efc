"""Grouping of long-format tables by a nearly unique composite key, such as sample and gene.

A standard aggregation gains nothing from map-side combining on such keys. It spills on both sides of the shuffle and
transfers individual rows at many times their stored size. This module instead shuffles compressed columnar blocks
to logical partitions ("parts") that are sized from row counts to fit in memory.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyseq.scaling.tasks import estimate_task_count
from tallyseq.settings import get_max_group_rows

# Approximate number of hash slots used to count rows by key, regardless of key cardinality.
_N_SLOTS = 4_096
_MAX_ROWS_IN_MEMORY = 500_000
_ROWS_PER_BATCH = 10_000

ArrowTransform = Callable[[pa.Table], pa.Table]


class PackedGroups:
    """A DataFrame with row counts per hash slot, for grouping by ``key`` and ``subkey``. The input is scanned twice.

    Slots are concatenated and split into equal-sized parts. A slot that spans several parts, as a hot key's does, is
    split by a hash of the subkey. Keys that share one of a stored table's ``n_buckets`` go to adjacent parts.
    """

    def __init__(self, rows: DataFrame, key: str, subkey: str, n_buckets: int = 1):
        slots_per_bucket = math.ceil(_N_SLOTS / n_buckets)
        slot = F.pmod(F.xxhash64(key), F.lit(n_buckets)) * slots_per_bucket + F.pmod(
            F.hash(key), F.lit(slots_per_bucket)
        )
        self._rows = rows.withColumns(
            {"_slot": slot.cast("int"), "_spread": F.xxhash64(subkey)}
        )
        self._subkey = subkey
        self._sizes = np.zeros(n_buckets * slots_per_bucket, np.int64)
        for slot_id, size in self._rows.groupBy("_slot").count().collect():
            self._sizes[slot_id] = size
        self.n_rows = int(self._sizes.sum())

    @property
    def is_small(self) -> bool:
        """Whether all rows fit in a single task, in which case a standard aggregation is sufficient."""
        return self.n_rows <= get_max_group_rows(self._rows.sparkSession)

    def apply(
        self,
        func: ArrowTransform,
        schema: StructType | str,
        thin: ArrowTransform | None = None,
    ) -> DataFrame:
        """Apply ``func`` to Arrow tables of complete groups. ``thin`` optionally filters rows before the shuffle."""
        spark = self._rows.sparkSession
        subkey = self._subkey
        n_rows = max(self.n_rows, 1)
        n_tasks = estimate_task_count(spark, n_rows)
        parts_per_task = math.ceil(
            n_rows / n_tasks / min(_MAX_ROWS_IN_MEMORY, get_max_group_rows(spark))
        )
        part_size = math.ceil(n_rows / n_tasks / parts_per_task)
        slot_offsets = self._sizes.cumsum() - self._sizes
        slot_sizes = np.maximum(self._sizes, 1)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _tables(batches):
                table = thin(table) if thin else table
                slot_ids = table["_slot"].to_numpy()
                part_ids = (
                    slot_offsets[slot_ids]
                    + table["_spread"].to_numpy() % slot_sizes[slot_ids]
                ) // part_size
                table, order = table.drop_columns(["_slot", "_spread"]), np.argsort(
                    part_ids, kind="stable"
                )
                part_ids, part_offsets = np.unique(part_ids[order], return_index=True)
                blocks = [
                    _serialize_block(table.take(indices), subkey)
                    for indices in np.split(order, part_offsets)[1:]
                ]
                yield pa.record_batch(
                    {"part": part_ids, "block": pa.array(blocks, pa.binary())}
                )

        def unpack_and_apply(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed_rows = (row for batch in batches for row in batch.to_pylist())
            for _, part_rows in itertools.groupby(packed_rows, lambda row: row["part"]):
                blocks = (_deserialize_block(row["block"]) for row in part_rows)
                yield from func(pa.concat_tables(blocks).combine_chunks()).to_batches(
                    _ROWS_PER_BATCH
                )

        packed_df = self._rows.mapInArrow(pack_blocks, "part long, block binary")
        shuffled_df = packed_df.repartitionById(
            n_tasks, F.expr(f"int(part DIV {parts_per_task})")
        )
        return shuffled_df.sortWithinPartitions("part").mapInArrow(
            unpack_and_apply, schema
        )


def argsort_groups(
    rows: pa.Table, keys: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices sorted by ``keys`` and a mask of group starts. Null is treated as a regular key value."""

    def rank_key(key: str) -> np.ndarray:
        encoded = rows[key].combine_chunks().dictionary_encode(null_encoding="encode")
        min_dtype = np.min_scalar_type(len(encoded.dictionary))
        return (
            pc.rank(encoded.dictionary)
            .to_numpy()
            .astype(min_dtype)[encoded.indices.to_numpy()]
        )

    key_ranks = [rank_key(key) for key in reversed(keys)]
    order = np.lexsort(key_ranks)
    is_group_start = np.arange(len(rows)) == 0
    for ranks in key_ranks:
        is_group_start[1:] |= np.diff(ranks[order]) != 0
    return order, is_group_start


def greatest_rows(
    rows: pa.Table, keys: Sequence[str], precedence: Sequence[str]
) -> pa.Table:
    """Deduplicate by ``keys``, keeping the row with the greatest ``precedence`` values.

    The result is sorted by key. As in Spark, null sorts lowest and NaN highest.
    """
    order, is_group_start = argsort_groups(rows, keys)
    is_duplicate = ~(is_group_start & np.append(is_group_start[1:], True))
    duplicate_indices, sort_cols = order[is_duplicate], [
        -is_group_start.cumsum()[is_duplicate]
    ]
    for column in rows.select(list(precedence)).take(duplicate_indices).columns:
        sort_cols += (
            [pc.is_nan(column), column]
            if pa.types.is_floating(column.type)
            else [column]
        )
    sort_table = pa.table({str(i): sort_col for i, sort_col in enumerate(sort_cols)})
    sorted_indices = pc.sort_indices(
        sort_table, [(name, "descending") for name in sort_table.column_names]
    )
    order[is_duplicate] = duplicate_indices[sorted_indices.to_numpy()]
    return rows.take(order[is_group_start])


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine record batches into tables of roughly ``_MAX_ROWS_IN_MEMORY`` rows."""
    batches = filter(len, batches)
    for first_batch in batches:
        buffered, n_rows = [first_batch], len(first_batch)
        while (
            n_rows < _MAX_ROWS_IN_MEMORY and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_rows += len(batch)
        buffered = pa.Table.from_batches(buffered).combine_chunks()
        yield buffered


def _serialize_block(rows: pa.Table, subkey: str) -> bytes:
    """Serialize rows to compressed Parquet.

    The string subkey is delta-encoded because adjacent values tend to share a prefix. Other columns tend to
    repeat, so they are dictionary-encoded.
    """
    sink = pa.BufferOutputStream()
    pq.write_table(
        rows,
        sink,
        compression="zstd",
        use_dictionary=[name for name in rows.column_names if name != subkey],
        column_encoding={subkey: "DELTA_BYTE_ARRAY"},
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_block(block: bytes) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False)
