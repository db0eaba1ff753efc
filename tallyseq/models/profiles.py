"""Distributed sparse sample-by-gene matrix used for model fitting.

The matrix is partitioned into tiles by sample block and gene block, so both dimensions can scale without any row or
task holding a full profile. Models access it only through multiplication by a factor.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.statistics import varies
from tallyseq.scaling.array_sums import sum_packed_arrays, tree_reduce_parts
from tallyseq.scaling.concurrency import run_concurrently
from tallyseq.scaling.factors import (
    BLOCKS_SCHEMA,
    Axis,
    Factor,
    materialize_blocks,
    unpack_matrix,
)
from tallyseq.scaling.lookup import attach
from tallyseq.settings import get_task_array_bytes
from tallyseq.sources.scratch import checkpoint, checkpoint_with_metrics

SAMPLES_PER_BLOCK = 256
GENES_PER_BLOCK = 4_096

_TILE_KEY = ["sample_block", "gene_block"]
# Partial products up to this size are collected directly, which is faster than another shuffle.
_MAX_PARTIAL_BYTES = 4 * 1024 * 1024


class Tile(NamedTuple):
    """A dense tile: cell values (0 where missing) and a mask (1 where measured)."""

    cells: np.ndarray
    measured: np.ndarray


Kernel = Callable[..., np.ndarray]


def centre_by_gene(values: DataFrame) -> DataFrame:
    """Add a ``cell`` column to ``genes.log_values``: the value minus its gene mean, or null for constant genes."""
    means = values.groupBy("gene_id").agg(
        F.when(varies("value"), F.avg("value")).alias("gene_mean")
    )
    return attach(values, means, ["gene_id"]).withColumn(
        "cell", F.col("value") - F.col("gene_mean")
    )


def _plain_product(tile: Tile, rows: np.ndarray) -> np.ndarray:
    return tile.cells @ rows


class ProfileMatrix:
    """Sparse matrix of non-null ``cell`` values by sample_id and gene_id. All-null samples get a zero profile.

    ``samples.members`` includes the ``per_sample`` aggregates and a profile_hash that is equal for identical profiles.
    """

    def __init__(
        self, cells: DataFrame, *per_sample: Column, genes_per_block: int | None = None
    ):
        genes_per_block = genes_per_block or GENES_PER_BLOCK
        self._spark = cells.sparkSession
        non_null_cells = cells.filter(F.col("cell").isNotNull())
        self.samples, self.genes = run_concurrently(
            self._spark,
            lambda: Axis(
                cells.groupBy("sample_id").agg(_profile_hash(), *per_sample),
                "sample_id",
                SAMPLES_PER_BLOCK,
            ),
            lambda: Axis(
                non_null_cells.select("gene_id").distinct(), "gene_id", genes_per_block
            ),
        )
        indexed_cells = self._placed(non_null_cells).select(
            *_TILE_KEY, "sample", "gene", "cell"
        )
        schema = "sample_block long, gene_block long, sample binary, gene binary, cell binary, squares double"
        tiles = indexed_cells.groupBy(*_TILE_KEY).applyInArrow(_pack_tile, schema)
        self.tiles, metrics = checkpoint_with_metrics(tiles, squares=F.sum("squares"))
        self.sum_of_squares = metrics["squares"] or 0.0
        self._n_tasks = max(
            self.tiles.rdd.getNumPartitions(),
            int(self._spark.conf.get("spark.sql.shuffle.partitions")),
        )

    def distinct_profiles(self, size: int, seed: int) -> list[int]:
        """Return the indices of up to ``size`` samples with distinct profiles, sampled using ``seed``."""
        deduplicated = self.samples.members.groupBy("profile_hash").agg(
            F.min("number").alias("number")
        )
        return [
            row["number"]
            for row in deduplicated.orderBy(F.xxhash64(F.lit(seed), "number")).take(
                size
            )
        ]

    def spreader(self) -> Callable[[dict], Tile]:
        """Return a function that executors use to convert a row of ``tiles`` to a dense ``Tile``."""
        axes = [
            (name, axis.size, axis.block_size)
            for name, axis in (("sample", self.samples), ("gene", self.genes))
        ]

        def densify(row: dict) -> Tile:
            shape = [
                min(block_size, size - row[f"{name}_block"] * block_size)
                for name, size, block_size in axes
            ]
            tile = Tile(np.zeros(shape), np.zeros(shape))
            indices = tuple(np.frombuffer(row[name], np.int16) for name, *_ in axes)
            tile.cells[indices], tile.measured[indices] = np.frombuffer(row["cell"]), 1
            return tile

        return densify

    def times(
        self, factor: Factor, kernel: Kernel = _plain_product, *extra_factors: Factor
    ) -> Factor:
        """Multiply the matrix by a gene factor, or its transpose by a sample factor.

        A custom ``kernel`` replaces the per-tile product and also receives the matching blocks of ``extra_factors``,
        which may be on either axis. Its results are summed in the same way.
        """
        transposed = factor.axis is self.samples
        factors = [factor, *extra_factors]
        axis = self.genes if transposed else self.samples
        densify = self.spreader()
        max_bytes = get_task_array_bytes(self._spark)
        block_col, (tiles, get_blocks) = self._block_column(axis), self._with_blocks(
            self.tiles, factors
        )

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for row in iter_rows(batches):
                tile = densify(row)
                product = kernel(
                    Tile(tile.cells.T, tile.measured.T) if transposed else tile,
                    *get_blocks(row),
                )
                sums[row[block_col]] = sums.get(row[block_col], 0) + product
                if len(sums) * product.nbytes > max_bytes:
                    yield from _flush_sums(sums)
            yield from _flush_sums(sums)

        width = kernel(
            Tile(*np.ones((2, 1, 1))), *(np.ones((1, f.width)) for f in factors)
        ).shape[1]
        partials = tiles.mapInArrow(multiply, f"part long, {BLOCKS_SCHEMA}")
        n_parts = min(self._n_tasks, factor.axis.n_blocks)
        partials = tree_reduce_parts(
            partials,
            ["block"],
            n_parts,
            width * (axis.size if axis.is_local else axis.block_size),
        )
        if (
            axis.is_local
            and n_parts > 1
            and n_parts * axis.size * width * 8 > _MAX_PARTIAL_BYTES
        ):
            partials = partials.groupBy("block").applyInArrow(
                _merge_partial_sums, BLOCKS_SCHEMA
            )
        return _added_up(partials, axis, width)

    def products_at(
        self, cells: DataFrame, scores: Factor, loadings: Factor
    ) -> DataFrame:
        """Return the dot ``product`` of scores and loadings for the ``cells`` (gene_id, sample_id) in the matrix."""
        grouped = self._placed(cells.select("gene_id", "sample_id")).groupBy(*_TILE_KEY)
        cells_by_tile = grouped.agg(
            F.collect_list(F.struct("gene_id", "sample_id", "sample", "gene")).alias(
                "cells"
            )
        )
        tiles, get_blocks = self._with_blocks(
            checkpoint(cells_by_tile), [scores, loadings]
        )

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, tile_cells in zip(
                    iter_rows([batch.drop_columns("cells")]), batch["cells"]
                ):
                    (score_block, loading_block), (*ids, samples, genes) = (
                        get_blocks(row),
                        tile_cells.values.flatten(),
                    )
                    products = (score_block @ loading_block.T)[
                        samples.to_numpy(), genes.to_numpy()
                    ]
                    yield pa.record_batch(
                        [*ids, products], ["gene_id", "sample_id", "product"]
                    )

        return tiles.mapInArrow(
            multiply, "gene_id string, sample_id string, product double"
        )

    def _placed(self, cells: DataFrame) -> DataFrame:
        """Add each cell's tile key and its sample and gene offsets within the tile."""
        for name, axis in (("sample", self.samples), ("gene", self.genes)):
            exprs = {
                f"{name}_block": f"{name} DIV {axis.block_size}",
                name: f"smallint({name} % {axis.block_size})",
            }
            cells = (
                axis.numbers(name)
                .attach(cells)
                .withColumns({key: F.expr(sql) for key, sql in exprs.items()})
            )
        return cells

    def _block_column(self, axis: Axis) -> str:
        return "sample_block" if axis is self.samples else "gene_block"

    def _with_blocks(
        self, tiles: DataFrame, factors: list[Factor]
    ) -> tuple[DataFrame, Callable[[dict], list]]:
        """Return the tiles joined to distributed factor blocks, and a getter for a row's blocks of all factors."""
        joined, sources = tiles, []
        for i, factor in enumerate(factors):
            block_col, axis = self._block_column(factor.axis), factor.axis
            sources.append(
                (
                    factor.rows if axis.is_local else None,
                    block_col,
                    axis.block_size,
                    factor.width,
                )
            )
            if not axis.is_local:
                # Replicate the blocks per tile first, so the large join has one join key per tile.
                replicated = tiles.select(*_TILE_KEY).join(
                    factor.rows.toDF(block_col, f"packed_{i}"), block_col
                )
                joined = joined.join(replicated, _TILE_KEY)

        def get_blocks(row: dict) -> list[np.ndarray]:
            return [
                (
                    unpack_matrix(row[f"packed_{i}"], width)
                    if local_rows is None
                    else local_rows[row[block_col] * size :][:size]
                )
                for i, (local_rows, block_col, size, width) in enumerate(sources)
            ]

        return joined, get_blocks


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dictionaries, converting one at a time because rows can be large."""
    for batch in batches:
        for i in range(len(batch)):
            yield from batch.slice(i, 1).to_pylist()


def _profile_hash() -> Column:
    """Hash a profile, treating zeros as missing. Values are rounded because means vary with summation order."""
    cell = F.rint(F.col("cell") * 1e9)
    return F.bit_xor(F.when(cell != 0, F.xxhash64("gene_id", cell))).alias(
        "profile_hash"
    )


def _pack_tile(cells: pa.Table) -> pa.Table:
    packed = {
        name: [cells[name].to_numpy().tobytes()] for name in ("sample", "gene", "cell")
    }
    tile_key = {name: cells[name][:1] for name in ("sample_block", "gene_block")}
    return pa.table(
        {**tile_key, **packed, "squares": [np.square(cells["cell"].to_numpy()).sum()]}
    )


def _flush_sums(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    while sums:
        block, rows = sums.popitem()
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                "block": [block],
                "packed": [rows.tobytes()],
            }
        )


def _merge_partial_sums(partials: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": partials["block"][:1],
            "packed": [sum_packed_arrays(partials["packed"].to_pylist()).tobytes()],
        }
    )


def _added_up(partials: DataFrame, axis: Axis, width: int) -> Factor:
    """Sum the few ``partials`` per block into a factor, zero-filling blocks that have no tiles."""
    size, block_size = axis.size, axis.block_size
    if axis.is_local:
        rows = np.zeros((size, width))
        collected = partials.toArrow()
        for block, packed in zip(collected["block"].to_pylist(), collected["packed"]):
            rows[block * block_size : (block + 1) * block_size] += unpack_matrix(
                packed.as_py(), width
            )
        return Factor(axis, width, rows)

    def sum_block(group: pa.Table) -> pa.Table:
        block = group["block"][0].as_py()
        zeros = np.zeros(min(block_size, size - block * block_size) * width)
        return pa.table(
            {
                "block": [block],
                "packed": [
                    (
                        zeros
                        + sum_packed_arrays(group["packed"].drop_null().to_pylist())
                    ).tobytes()
                ],
            }
        )

    all_blocks = partials.unionByName(
        axis.spark.range(axis.n_blocks).toDF("block"), allowMissingColumns=True
    )
    return Factor(
        axis,
        width,
        materialize_blocks(
            all_blocks.groupBy("block").applyInArrow(sum_block, BLOCKS_SCHEMA)
        ),
    )
