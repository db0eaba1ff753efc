"""Imputation of genes not measured by a sample's platform, using low-rank matrix completion.

Each value is modelled as the gene mean plus the dot product of gene loadings and sample scores, fitted to the observed
cells by Soft-Impute (Hastie, Mazumder, Lee and Zadeh, 2015). A tenth of the values is held out for evaluation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.errors import ConvergenceError
from tallyseq.models.profiles import GENES_PER_BLOCK, ProfileMatrix, Tile
from tallyseq.scaling.factors import Factor, map_rows, total
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.scaling.ordering import with_row_number
from tallyseq.sources.scratch import checkpoint, materialize

ABSENT, HELD_OUT = "ABSENT", "HELD_OUT"
HOLDOUT_INTERVAL = 10

_MAX_PASSES = 200
# The fit converges when the squared change in the reconstruction is below this fraction of the sum of squares.
_TOLERANCE = 1e-4
# Singular value shrinkage, as a fraction of the largest singular value expected if the matrix were pure noise.
_SHRINKAGE = 0.375


def estimate_cells(values: DataFrame, rank: int = 128, seed: int = 0) -> DataFrame:
    """Return estimated_log2 for each ABSENT or HELD_OUT cell of the genes measured in at least half the samples.

    Samples and target genes are each numbered in id order, and a value is held out if its two row numbers sum to a
    multiple of ten. Held-out values are reported as measured_log2 but excluded from training.
    """
    samples = Lookup(
        with_row_number(
            values.select("sample_id").distinct(), [], ["sample_id"], "sample_no"
        ),
        ["sample_id"],
    )
    common_genes = (
        values.groupBy("gene_id")
        .count()
        .filter(2 * F.col("count") >= samples.n_rows)
        .drop("count")
    )
    targets = Lookup(
        with_row_number(common_genes, [], ["gene_id"], "gene_no"), ["gene_id"]
    )
    is_held_out = F.expr(f"(sample_no + gene_no) % {HOLDOUT_INTERVAL} <=> 0").alias(
        "is_held_out"
    )
    cells = materialize(
        targets.attach(samples.attach(values), "left").select(
            *values.columns, "gene_no", is_held_out
        )
    )

    # Each target gene occurs in at least half the samples, so the full grid is at most twice the input size.
    blocks = F.explode(
        F.sequence(F.lit(1), F.lit(max(targets.n_rows, 1)), F.lit(GENES_PER_BLOCK))
    ).alias("first")
    gene_no = F.explode(
        F.sequence(
            "first",
            F.least(F.col("first") + GENES_PER_BLOCK - 1, F.lit(targets.n_rows)),
        )
    )
    grid = samples.frame.select("sample_id", blocks).select(
        "sample_id", gene_no.alias("gene_no")
    )
    to_impute = grid.join(
        cells.drop("gene_id"), ["sample_id", "gene_no"], "left"
    ).filter("is_held_out IS NOT FALSE")
    to_impute = checkpoint(attach(to_impute, targets.frame, ["gene_no"]))

    train_df = cells.filter("NOT is_held_out")
    means = train_df.groupBy("gene_id").agg(F.avg("value").alias("gene_mean"))
    means = Lookup(means, ["gene_id"], overall=F.avg("gene_mean"))
    estimate = F.coalesce("gene_mean", F.lit(means.measured["overall"] or 0.0))
    matrix = ProfileMatrix(
        _downweight_noisy_samples(
            means.attach(train_df).withColumn(
                "cell", F.col("value") - F.col("gene_mean")
            )
        )
    )
    if matrix.sum_of_squares > 0:
        deviations = matrix.products_at(to_impute, *_fit(matrix, rank, seed))
        to_impute = to_impute.join(deviations, ["gene_id", "sample_id"], "left")
        estimate = estimate + F.zeroifnull("product")
    return means.attach(to_impute, "left").select(
        "gene_id",
        "sample_id",
        F.when(F.col("is_held_out"), HELD_OUT).otherwise(ABSENT).alias("cell_kind"),
        F.col("value").alias("measured_log2"),
        F.round(F.greatest(estimate, F.lit(0.0)), 6).alias("estimated_log2"),
    )


def fill_missing_values(values: DataFrame, estimates: DataFrame) -> DataFrame:
    """Union the measured values with estimates for the missing cells, flagged by is_estimated."""
    imputed = estimates.filter(F.col("cell_kind") == ABSENT).select(
        "gene_id", "sample_id", "estimated_log2", F.lit(True)
    )
    return values.selectExpr(
        "gene_id", "sample_id", "value AS log2_tpm_plus1", "false AS is_estimated"
    ).union(imputed)


def _downweight_noisy_samples(cells: DataFrame) -> DataFrame:
    """Scale high-variance samples down to the average variance so their noise does not dominate the fit."""
    variances = cells.groupBy("sample_id").agg(
        F.avg(F.col("cell") ** 2).alias("scatter")
    )
    variances = Lookup(variances, ["sample_id"], usual=F.avg("scatter"))
    scale = F.sqrt(
        F.least(
            F.try_divide(F.lit(variances.measured["usual"] or 0.0), "scatter"),
            F.lit(1.0),
        )
    )
    return variances.attach(cells).withColumn("cell", F.col("cell") * scale)


def _fit(matrix: ProfileMatrix, rank: int, seed: int) -> tuple[Factor, Factor]:
    """Fit sample scores and gene loadings by alternating least squares."""
    shape = np.array([matrix.samples.size, matrix.genes.size])
    ridge = _SHRINKAGE * np.sqrt(matrix.sum_of_squares / shape).sum()
    scores = map_rows(lambda rows: rows - 0.5, matrix.samples.random(rank, seed))
    loadings = matrix.genes.factor(F.array_repeat(F.lit(0), rank), rank)
    for _ in range(_MAX_PASSES):
        loadings, _ = _refit(matrix, loadings, scores, ridge)
        scores, change = _refit(matrix, scores, loadings, ridge)
        if change < _TOLERANCE * matrix.sum_of_squares:
            return scores, loadings
    raise ConvergenceError(
        f"The imputation model did not settle in {_MAX_PASSES} passes"
    )


def _refit(
    matrix: ProfileMatrix, factor: Factor, fixed: Factor, ridge: float
) -> tuple[Factor, float]:
    """Update ``factor`` by ridge regression, imputing missing cells from the current fit.

    Return the updated factor and the squared change in the reconstruction.
    """

    def project_residuals(
        tile: Tile, fixed_rows: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        return (tile.cells - tile.measured * (rows @ fixed_rows.T)) @ fixed_rows

    gram = total(lambda rows: rows.T @ rows, fixed)
    inverse = np.linalg.inv(gram + ridge * np.eye(len(gram)))
    updated = map_rows(
        lambda proj, rows: (proj + rows @ gram) @ inverse,
        matrix.times(fixed, project_residuals, factor),
        factor,
    )
    return updated, total(
        lambda new, old: np.sum((new - old) @ gram * (new - old)), updated, factor
    )
