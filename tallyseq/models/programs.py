"""Discovery of gene programs (sets of co-expressed genes) by non-negative matrix factorisation.

Only positive deviations from each gene's mean are factorised, so programs capture differences between samples
rather than their shared baseline. Unmeasured values are masked instead of zero-filled; otherwise the programs
would only reflect differences in platform coverage.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.errors import ConvergenceError
from tallyseq.models.profiles import ProfileMatrix, Tile, centre_by_gene
from tallyseq.scaling.factors import Factor, map_rows, total

_MAX_PASSES = 300
_SWEEPS = 30

# The fit converges when the explained sum of squares changes by less than this fraction of the total.
_TOLERANCE = 1e-4

# Each pass extrapolates the weights by this fraction of the previous update to speed up convergence.
_MOMENTUM = 0.7

# A small L2 penalty on both factors prevents very large weights for rarely measured genes.
_RIDGE = 1.0


def expression_programs(
    values: DataFrame, n_programs: int = 5, seed: int = 0
) -> DataFrame:
    """Fit programs by alternating non-negative least squares, ranked from 1 by explained sum of squares.

    For member_kind GENE, ``share`` is the gene's weight in the program; weights sum to 1 per program.
    For SAMPLE, it is the sample's usage of the program; usages sum to 1 per sample unless all are 0.
    """
    matrix = ProfileMatrix(centre_by_gene(values))
    if matrix.sum_of_squares == 0:
        schema = "member_kind string, member_id string, program int, share double"
        return values.sparkSession.createDataFrame([], schema)
    weights = _fit_weights(matrix, n_programs, seed)
    totals = total(lambda rows: rows.sum(axis=0), weights)
    genes = map_rows(lambda rows: _safe_divide(rows, totals), weights).table("shares")
    samples = map_rows(
        lambda rows: _safe_divide(rows * totals, (rows @ totals)[:, None]),
        _solve_usages(matrix, weights),
    )
    members = genes.selectExpr(
        "'GENE' AS member_kind", "gene_id AS member_id", "shares"
    ).union(samples.table("shares").selectExpr("'SAMPLE'", "sample_id", "shares"))
    exploded = members.select(
        "member_kind", "member_id", F.posexplode("shares").alias("program", "share")
    )
    return exploded.withColumn("program", F.col("program") + 1)


def _fit_weights(matrix: ProfileMatrix, n_programs: int, seed: int) -> Factor:
    """Fit gene weights by alternately solving for sample usages and gene weights until convergence."""
    weights = extrapolated = matrix.genes.random(n_programs, seed)
    explained = np.zeros(n_programs)
    for _ in range(_MAX_PASSES):
        equations = matrix.times(_solve_usages(matrix, extrapolated), _normal_equations)
        prev_weights = weights
        weights = map_rows(_solve_nnls, equations)
        extrapolated = map_rows(
            lambda new, old: np.maximum(new + _MOMENTUM * (new - old), 0),
            weights,
            prev_weights,
        )
        prev_explained = explained
        explained = total(
            lambda rows, sums: (rows * sums[:, -n_programs:]).sum(axis=0),
            weights,
            equations,
        )
        if (
            abs(explained.sum() - prev_explained.sum())
            < _TOLERANCE * matrix.sum_of_squares
        ):
            break
    else:
        raise ConvergenceError(
            f"The gene programs did not settle in {_MAX_PASSES} passes"
        )
    return map_rows(
        lambda rows: rows[:, np.argsort(-explained, kind="stable")], weights
    )


def _solve_usages(matrix: ProfileMatrix, weights: Factor) -> Factor:
    return map_rows(_solve_nnls, matrix.times(weights, _normal_equations))


def _normal_equations(tile: Tile, factors: np.ndarray) -> np.ndarray:
    """Return each row's flattened Gram matrix and right-hand side, computed over its measured cells."""
    outer_products = (factors[:, :, None] * factors[:, None, :]).reshape(
        len(factors), -1
    )
    return np.hstack(
        [tile.measured @ outer_products, np.maximum(tile.cells, 0) @ factors]
    )


def _solve_nnls(equations: np.ndarray) -> np.ndarray:
    """Solve a batch of small non-negative least-squares problems by coordinate descent."""
    size = math.isqrt(equations.shape[1])
    gram = equations[:, :-size].reshape(-1, size, size) + _RIDGE * np.eye(size)
    rhs = equations[:, -size:]
    solution = np.zeros_like(rhs)
    for _ in range(_SWEEPS):
        for i in range(rhs.shape[1]):
            step = (rhs[:, i] - (gram[:, i] * solution).sum(axis=1)) / gram[:, i, i]
            solution[:, i] = np.maximum(solution[:, i] + step, 0)
    return solution


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, np.finfo(float).tiny)
