"""Principal component analysis of the sample profiles.

Uses a block Krylov method with Rayleigh-Ritz extraction, so the sample-by-sample Gram matrix is never materialised.
Each pass applies it to a block of vectors and derives the next block from the leading Ritz vectors of the search
subspace. This converges in a few passes, whereas single-vector iteration would take dozens.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.errors import ConvergenceError
from tallyseq.models.profiles import ProfileMatrix, centre_by_gene
from tallyseq.scaling.factors import Factor, map_rows, total

_DIRECTIONS_PER_PASS = 48
_TOLERANCE = 1e-5
_MAX_PASSES = 200

# Components explaining less than this fraction of the variance are treated as floating-point error.
_ROUNDOFF_TOLERANCE = 1e-12


class Components(NamedTuple):
    """Leading components with non-zero variance: sums of squared scores, sample scores and convergence status."""

    variances: np.ndarray
    scores: Factor
    are_settled: bool


def principal_scores(
    values: DataFrame, n_components: int = 3, seed: int = 0
) -> DataFrame:
    """Return the sample scores and variance_share of each leading component with non-zero variance."""
    matrix = ProfileMatrix(centre_by_gene(values))
    if matrix.sum_of_squares == 0:
        schema = "sample_id string, component int, score double, variance_share double"
        return values.sparkSession.createDataFrame([], schema)
    components = leading_components(matrix, n_components, seed, _MAX_PASSES)
    if not components.are_settled:
        raise ConvergenceError(
            f"The principal components did not settle in {_MAX_PASSES} passes"
        )

    # Component signs are arbitrary. Orient each for non-negative skew so plots don't flip between runs.
    signs = np.where(
        total(lambda scores: (scores**3).sum(axis=0), components.scores) < 0, -1.0, 1.0
    )
    index = F.col("index")
    variance_ratios = F.lit(components.variances / matrix.sum_of_squares)
    return (
        components.scores.table("scores")
        .select("sample_id", F.posexplode("scores").alias("index", "score"))
        .select(
            "sample_id",
            (index + 1).alias("component"),
            (F.col("score") * F.lit(signs)[index]).alias("score"),
            variance_ratios[index].alias("variance_share"),
        )
    )


def leading_components(
    matrix: ProfileMatrix, n_components: int, seed: int, max_passes: int
) -> Components:
    """Compute the leading components, stopping at convergence or after ``max_passes``."""
    atol = _ROUNDOFF_TOLERANCE * matrix.sum_of_squares
    passes = _iter_refinements(matrix, max(n_components, _DIRECTIONS_PER_PASS), seed)
    for variances, residual_norms, images in itertools.islice(passes, max_passes):
        if converged := np.all(
            (residual_norms <= np.maximum(_TOLERANCE * variances, atol))[:n_components]
        ):
            break
    variances = variances[:n_components][variances[:n_components] > atol]
    return Components(
        variances,
        map_rows(lambda rows: rows[:, : len(variances)] / variances**0.5, images),
        converged,
    )


def _iter_refinements(
    matrix: ProfileMatrix, width: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray, Factor]]:
    """Yield each pass's leading Ritz values, residual norms, and Ritz vector images under the Gram matrix."""
    basis = _orthonormalize(matrix.samples.random(width, seed))
    images = matrix.times(matrix.times(basis))
    while True:
        variances, rotation = np.linalg.eigh(total(lambda x, y: x.T @ y, basis, images))
        variances, rotation = (
            variances[::-1][: 3 * width],
            rotation[:, ::-1][:, : 3 * width],
        )
        basis, images = (_rotate(factor, rotation) for factor in (basis, images))
        residuals = map_rows(
            lambda x, y, scales=variances: (y - x * scales)[:, :width], basis, images
        )
        yield variances[:width], total(
            lambda rows: (rows**2).sum(axis=0), residuals
        ) ** 0.5, images

        new_basis = _orthonormalize(
            _project_out(_orthonormalize(_project_out(residuals, basis)), basis)
        )
        basis, images = _hstack(basis, new_basis), _hstack(
            images, matrix.times(matrix.times(new_basis))
        )


def _rotate(factor: Factor, rotation: np.ndarray) -> Factor:
    return map_rows(lambda rows: rows @ rotation, factor)


def _hstack(left: Factor, right: Factor) -> Factor:
    return map_rows(lambda x, y: np.hstack([x, y]), left, right)


def _project_out(vectors: Factor, basis: Factor) -> Factor:
    """Orthogonalise ``vectors`` against ``basis``. Vectors within its span become zero."""
    products = total(
        lambda x, y: np.vstack([x.T @ y, (y**2).sum(axis=0)]), basis, vectors
    )
    coefficients = products[:-1]
    sq_norms = products[-1]
    is_independent = sq_norms - (coefficients**2).sum(axis=0) > 1e-10 * sq_norms
    return map_rows(
        lambda x, y: (y - x @ coefficients) * is_independent, basis, vectors
    )


def _orthonormalize(vectors: Factor) -> Factor:
    """Return an orthonormal basis for the span of ``vectors``, computed from their small Gram matrix."""
    gram = total(lambda rows: rows.T @ rows, vectors)
    scales = np.where(gram.diagonal() > 0, gram.diagonal(), 1) ** -0.5
    eigenvalues, rotation = np.linalg.eigh(gram * scales * scales[:, None])
    is_independent = eigenvalues > 1e-10
    return _rotate(
        vectors,
        scales[:, None]
        * rotation[:, is_independent]
        / eigenvalues[is_independent] ** 0.5,
    )
