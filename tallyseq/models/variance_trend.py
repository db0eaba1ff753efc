"""Mean-variance trend: gene variability as a function of expression level."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.sources.scratch import checkpoint_with_metrics

HIGHLY_VARIABLE_RATIO = 2.0


def fit_variance_trend(gene_stats: DataFrame) -> DataFrame:
    """Fit log2 of the coefficient of variation as a quadratic in log2 of the mean, and compare each gene to the fit.

    Uses genes with at least three samples and non-negligible variance. Returns no rows if there are fewer than
    three distinct means, since the fit is then underdetermined.
    """
    mean = F.col("mean_tpm")
    std = F.col("std_tpm")
    log2_mean = F.col("log2_mean")
    eligible_genes = gene_stats.filter(
        (F.col("n_samples") >= 3) & (mean > 0) & (std > mean * 1e-6)
    )
    genes, bounds = checkpoint_with_metrics(
        eligible_genes.select(
            "gene_id",
            F.log2(mean).alias("log2_mean"),
            F.log2(std / mean).alias("log2_cv"),
        ),
        low=F.min(log2_mean),
        high=F.max(log2_mean),
    )
    fitted = _fit_quadratic(genes, bounds["low"], bounds["high"])
    ratio = F.pow(2, F.col("log2_cv") - fitted)
    return genes.filter(fitted.isNotNull()).withColumns(
        {
            "expected_cv": F.pow(2, fitted),
            "cv_ratio": ratio,
            "is_highly_variable": ratio >= HIGHLY_VARIABLE_RATIO,
        }
    )


def _fit_quadratic(genes: DataFrame, low: float | None, high: float | None) -> Column:
    """Fit a least-squares quadratic from aggregated sums and return it as a Column, null if underdetermined."""
    log2_mean = F.col("log2_mean")
    null_fit = F.lit(None).cast("double")
    if low == high:
        return null_fit
    # Rescale log2_mean to [-1, 1] to keep the normal equations well conditioned.
    x = (2 * log2_mean - (low + high)) / (high - low)
    power_sums, target_sums, has_three_distinct_means = genes.agg(
        F.array(*(F.sum(x**degree) for degree in range(5))),
        F.array(*(F.sum(x**degree * F.col("log2_cv")) for degree in range(3))),
        F.bool_or((log2_mean > low) & (log2_mean < high)),
    ).first()
    if not has_three_distinct_means:
        return null_fit
    gram_matrix = np.array([power_sums[row : row + 3] for row in range(3)])
    intercept, linear_coef, quadratic_coef = np.linalg.lstsq(
        gram_matrix, np.array(target_sums), rcond=None
    )[0].tolist()
    return intercept + x * (linear_coef + x * quadratic_coef)
