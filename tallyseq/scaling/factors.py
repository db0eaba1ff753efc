"""Tall-and-skinny matrices with one row per sample or gene, used for model parameters and scores.

An axis indexes its members and splits them into blocks. If the axis is small enough to broadcast its widest factor,
its factors are local NumPy arrays. Otherwise they are distributed DataFrames of blocks that are never collected in
full. ``map_rows`` and ``total`` support both representations, so each model needs only one implementation.
"""

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.scaling.array_sums import sum_packed_arrays, tree_reduce_parts
from tallyseq.scaling.lookup import Lookup
from tallyseq.scaling.ordering import checkpoint_with_index
from tallyseq.settings import get_max_broadcast_bytes
from tallyseq.sources.scratch import checkpoint, materialize

MAX_WIDTH = 256
BLOCKS_SCHEMA = "block long, packed binary"


class Axis:
    """A matrix axis that assigns each member a zero-based index, ``number``, in ``key`` order."""

    def __init__(self, members: DataFrame, key: str, block_size: int):
        self.key = key
        self.block_size = block_size
        self.spark = members.sparkSession
        self.members, self.size = checkpoint_with_index(
            checkpoint(members).orderBy(key), "number", first=0
        )
        self.n_blocks = math.ceil(self.size / block_size)
        self.is_local = self.size * MAX_WIDTH * 8 <= get_max_broadcast_bytes(self.spark)

    def numbers(self, index_col: str) -> Lookup:
        """Return a lookup from each member's key to its index, aliased as ``index_col``."""
        return Lookup(
            self.members.select(self.key, F.col("number").alias(index_col)), [self.key]
        )

    def factor(self, entries: Column, width: int) -> "Factor":
        """Build a factor by evaluating the numeric array expression ``entries`` for each member."""
        entries_df = self.members.select(
            "number", entries.cast("array<double>").alias("entries")
        )
        if self.is_local:
            return Factor(self, width, _stack_rows(entries_df.toArrow()))

        def pack_block(block: pa.Table) -> pa.Table:
            return pa.table(
                {"block": block["block"][:1], "packed": [_stack_rows(block).tobytes()]}
            )

        blocks = entries_df.withColumn(
            "block", F.expr(f"number DIV {self.block_size}")
        ).groupBy("block")
        return Factor(
            self,
            width,
            materialize_blocks(blocks.applyInArrow(pack_block, BLOCKS_SCHEMA)),
        )

    def random(self, width: int, seed: int) -> "Factor":
        """Return a factor of uniform values in [0, 1) that depend only on the seed and member keys."""
        uniform_sql = f"pmod(xxhash64({seed}, place, {self.key}), {2**40}) / {2**40}"
        return self.factor(
            F.expr(f"transform(sequence(1, {width}), place -> {uniform_sql})"), width
        )

    def indicators(self, indices: list[int]) -> "Factor":
        """Return a factor with a one-hot column for each of the given member indices."""
        return self.factor(
            F.transform(
                F.lit(np.array(indices)), lambda index: index == F.col("number")
            ),
            len(indices),
        )


@dataclass(frozen=True)
class Factor:
    axis: Axis
    width: int
    rows: np.ndarray | DataFrame

    def table(self, output_col: str) -> DataFrame:
        """Return the axis members with their factor rows in the array column ``output_col``."""
        width = self.width
        block_size = self.axis.block_size

        def to_record_batch(offset: int, matrix: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "number": offset + np.arange(len(matrix)),
                    output_col: matrix_to_list_array(matrix),
                }
            )

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block_id, (matrix,) in _iter_blocks(batches, [width]):
                yield to_record_batch(block_id * block_size, matrix)

        if self.axis.is_local:
            indexed_df = self.axis.spark.createDataFrame(
                pa.table(to_record_batch(0, self.rows))
            )
        else:
            indexed_df = self.rows.mapInArrow(
                unpack_blocks, f"number long, {output_col} array<double>"
            )
        return self.axis.members.join(indexed_df, "number")


def map_rows(func: Callable[..., np.ndarray], *factors: Factor) -> Factor:
    """Build a factor by applying ``func`` to aligned rows of ``factors``. It must process each row independently."""
    axis = factors[0].axis
    widths = [factor.width for factor in factors]
    if axis.is_local:
        matrix = np.asarray(func(*(factor.rows for factor in factors)), float)
        return Factor(axis, matrix.shape[1], matrix)

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, arrays in _iter_blocks(batches, widths):
            yield pa.record_batch(
                {
                    "block": [block_id],
                    "packed": [np.asarray(func(*arrays), float).tobytes()],
                }
            )

    width = func(*(np.ones((1, width)) for width in widths)).shape[1]
    return Factor(
        axis,
        width,
        materialize_blocks(
            _join_factor_blocks(factors).mapInArrow(map_blocks, BLOCKS_SCHEMA)
        ),
    )


def total(func: Callable[..., np.ndarray], *factors: Factor) -> np.ndarray:
    """Apply ``func``, which must return a small array, to each block of rows and sum the results."""
    axis = factors[0].axis
    widths = [factor.width for factor in factors]
    if axis.is_local:
        return np.asarray(func(*(factor.rows for factor in factors)), float)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, arrays in _iter_blocks(batches, widths):
            yield pa.record_batch(
                {
                    "part": [block_id],
                    "packed": [np.asarray(func(*arrays), float).tobytes()],
                }
            )

    shape = np.shape(func(*(np.ones((1, width)) for width in widths)))
    partial_sums_df = _join_factor_blocks(factors).mapInArrow(
        compute_partial_sums, "part long, packed binary"
    )
    reduced_sums = tree_reduce_parts(
        partial_sums_df, [], axis.n_blocks, math.prod(shape)
    ).toArrow()
    return sum_packed_arrays(reduced_sums["packed"].to_pylist()).reshape(shape)


def materialize_blocks(blocks_df: DataFrame) -> DataFrame:
    """Materialize blocks as a table, since checkpoints inherit size estimates that multiply with every join."""
    return materialize(blocks_df, large_rows=True)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def list_array_to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow list array to a matrix. The inverse of ``matrix_to_list_array``."""
    return (
        pa.chunked_array(list_array)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(list_array), -1)
    )


def unpack_matrix(packed: bytes, width: int) -> np.ndarray:
    return np.frombuffer(packed).reshape(-1, width)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], widths: list[int]
) -> Iterator[tuple[int, list[np.ndarray]]]:
    for batch in batches:
        for block_id, *packed_blocks in zip(*batch.columns):
            yield block_id.as_py(), [
                unpack_matrix(packed.as_py(), width)
                for packed, width in zip(packed_blocks, widths)
            ]


def _join_factor_blocks(factors: tuple[Factor, ...]) -> DataFrame:
    block_dfs = (
        factor.rows.toDF("block", f"packed_{i}") for i, factor in enumerate(factors)
    )
    return functools.reduce(lambda left, right: left.join(right, "block"), block_dfs)


def _stack_rows(table: pa.Table) -> np.ndarray:
    return list_array_to_matrix(table.sort_by("number")["entries"])
