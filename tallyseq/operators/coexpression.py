"""Gene co-expression: pairwise correlation across samples.

A self-join on sample would produce a row for every gene pair in every sample. Instead, the sufficient statistics
for all correlations are computed as products of matrix tiles: each task holds the sums for two gene blocks and
accumulates them over many sample blocks. The search is exhaustive, but only strongly correlated pairs become rows.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.statistics import varies
from tallyseq.models.profiles import ProfileMatrix, Tile, iter_rows
from tallyseq.scaling.array_sums import sum_packed_arrays, tree_reduce_parts
from tallyseq.scaling.components import with_connected_component
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.settings import get_task_array_bytes
from tallyseq.sources.scratch import checkpoint

SAMPLES_PER_TASK = 65_536

_N_SUMS = 6
# Sums are shuffled and converted to correlations in stripes of this many genes.
_GENES_PER_STRIPE = 128
# Using fewer blocks would leave cores idle for little saving.
_MIN_BLOCKS = 4

# Variation below this fraction of a gene's sum of squares is round-off error, so the gene is treated as constant.
_ROUNDOFF_TOLERANCE = 1e-12
_PAIRS_SCHEMA = "number_a bigint, number_b bigint, n_samples bigint, correlation double"


def find_correlated_pairs(
    values: DataFrame, min_correlation: float = 0.8, min_samples: int = 20
) -> DataFrame:
    """Return gene pairs whose absolute Pearson correlation over shared samples is at least ``min_correlation``."""
    stats = values.groupBy("gene_id").agg(
        F.avg("value").alias("mean"),
        (varies("value") & (F.count("*") >= min_samples)).alias("eligible"),
    )
    genes = Lookup(stats.where("eligible"), ["gene_id"])
    block_size = genes_per_block(
        genes.n_rows, get_task_array_bytes(values.sparkSession)
    )
    centered_values = genes.attach(values).withColumn(
        "cell", F.col("value") - F.col("mean")
    )
    matrix = ProfileMatrix(centered_values, genes_per_block=block_size)
    densify = matrix.spreader()
    n_parts = max(math.ceil(matrix.samples.size / SAMPLES_PER_TASK), 1)

    def iter_stripe_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        sums = None
        for row in iter_rows(batches):
            sums = _add_pair_sums(
                sums, densify(row["left_tile"]), densify(row["right_tile"])
            )
        for start in range(0, sums.shape[1], _GENES_PER_STRIPE):
            yield row["left"] * block_size + start, row["right"] * block_size, sums[
                :, start : start + _GENES_PER_STRIPE
            ]

    def correlate_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stripe in iter_stripe_sums(batches):
            yield pa.record_batch(
                _filter_correlated_pairs(*stripe, min_correlation, min_samples)
            )

    def pack_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for first_a, first_b, sums in iter_stripe_sums(batches):
            row = {
                "first_a": first_a,
                "first_b": first_b,
                "height": sums.shape[1],
                "part": key[2].as_py(),
            }
            yield pa.RecordBatch.from_pylist([row | {"packed": sums.tobytes()}])

    def merge_and_correlate(
        key: tuple[int, ...], partial_sums: pd.DataFrame
    ) -> pd.DataFrame:
        sums = sum_packed_arrays(partial_sums["packed"]).reshape(_N_SUMS, key[2], -1)
        return pd.DataFrame(
            _filter_correlated_pairs(*key[:2], sums, min_correlation, min_samples)
        )

    grouped_tiles = _build_tile_pairs(matrix, n_parts).groupBy("left", "right", "part")
    if n_parts == 1:
        pairs = grouped_tiles.applyInArrow(correlate_tiles, _PAIRS_SCHEMA)
    else:
        stripe_keys = ["first_a", "first_b", "height"]
        partial_sums = grouped_tiles.applyInArrow(
            pack_partial_sums,
            "first_a bigint, first_b bigint, height bigint, part bigint, packed binary",
        )
        partial_sums = tree_reduce_parts(
            partial_sums,
            stripe_keys,
            n_parts,
            n_cells=_N_SUMS * _GENES_PER_STRIPE * block_size,
        )
        pairs = partial_sums.groupBy(*stripe_keys).applyInPandas(
            merge_and_correlate, _PAIRS_SCHEMA
        )

    pairs = checkpoint(pairs)
    for suffix in "ab":
        gene_ids = matrix.genes.members.selectExpr(
            f"number AS number_{suffix}", f"gene_id AS gene_{suffix}"
        )
        pairs = attach(pairs, gene_ids, [f"number_{suffix}"])
    return pairs.select("gene_a", "gene_b", "n_samples", "correlation")


def genes_per_block(n_genes: int, n_bytes: int) -> int:
    """Return the largest block size whose pairwise sums fit in ``n_bytes``, capped to preserve parallelism.

    Larger blocks are cheaper because each value is shuffled once per block.
    """
    return max(
        min(math.isqrt(n_bytes // (8 * _N_SUMS)), math.ceil(n_genes / _MIN_BLOCKS)), 1
    )


def _build_tile_pairs(matrix: ProfileMatrix, n_parts: int) -> DataFrame:
    """Self-join the tiles on sample block and assign each pair a ``part`` for partial aggregation."""
    left, right = (
        matrix.tiles.select(
            "sample_block",
            F.col("gene_block").alias(side),
            F.struct("*").alias(f"{side}_tile"),
        )
        for side in ("left", "right")
    )
    return (
        left.join(right, "sample_block")
        .where("`left` <= `right`")
        .withColumn("part", F.col("sample_block") % n_parts)
    )


def _add_pair_sums(sums: np.ndarray | None, left: Tile, right: Tile) -> np.ndarray:
    """Accumulate n and the sums of x, y, x^2, y^2 and xy over shared samples, per left gene x and right gene y."""
    (x, has_x), (y, has_y) = left, right
    sums = np.zeros((_N_SUMS, x.shape[1], y.shape[1])) if sums is None else sums
    for acc, (left_factor, right_factor) in zip(
        sums,
        [
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        ],
    ):
        acc += left_factor.T @ right_factor
    return sums


def _filter_correlated_pairs(
    first_a: int,
    first_b: int,
    sums: np.ndarray,
    min_correlation: float,
    min_samples: int,
) -> dict:
    n, x, y, xx, yy, xy = sums
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = xx - x * x / n
        sum_sq_dev_y = yy - y * y / n
        correlation = np.clip(
            (xy - x * y / n) / np.sqrt(sum_sq_dev_x * sum_sq_dev_y), -1, 1
        )
    both_vary = (sum_sq_dev_x > _ROUNDOFF_TOLERANCE * xx) & (
        sum_sq_dev_y > _ROUNDOFF_TOLERANCE * yy
    )
    is_correlated = (
        (n >= min_samples) & both_vary & (abs(correlation) >= min_correlation)
    )
    a, b = np.nonzero(np.triu(is_correlated, first_a - first_b + 1))
    return {
        "number_a": first_a + a,
        "number_b": first_b + b,
        "n_samples": n[a, b].astype(np.int64),
        "correlation": correlation[a, b],
    }


def find_gene_modules(expression: DataFrame, pairs: DataFrame) -> DataFrame:
    """Group the genes in ``expression`` into connected components of ``pairs``, and flag each module's hub gene."""
    edges = pairs.select("gene_a", "gene_b")
    endpoints = edges.select(F.explode(F.array("gene_a", "gene_b")).alias("gene_id"))
    degrees = endpoints.groupBy("gene_id").agg(F.count("*").alias("n_links"))
    genes = (
        expression.select("gene_id")
        .distinct()
        .join(degrees, "gene_id", "left")
        .fillna(0, ["n_links"])
    )
    members = checkpoint(with_connected_component(genes, "gene_id", edges, "module_id"))
    modules = members.groupBy("module_id").agg(
        F.count("*").alias("module_size"),
        F.min_by("gene_id", F.struct(-F.col("n_links"), "gene_id")).alias("hub"),
    )
    return attach(members, modules, ["module_id"]).select(
        "gene_id",
        "module_id",
        "module_size",
        "n_links",
        (F.col("gene_id") == F.col("hub")).alias("is_hub"),
    )
