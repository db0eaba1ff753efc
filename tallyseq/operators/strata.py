"""Expression analyses stratified by the catalogue's tissues, series and platforms.

``values`` has columns gene_id, sample_id and value, as returned by ``genes.log_values``. Each function scans it once
and aggregates it to a few statistics per gene and stratum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.numbers import share
from tallyseq.operators.catalogue import (
    get_factor_levels,
    get_min_per_sample,
    get_labelled_samples,
)
from tallyseq.operators.significance import has_min_values, summarize_by_label
from tallyseq.scaling.lookup import attach
from tallyseq.sources.scratch import materialize


def _summarize_by_level(values: DataFrame, levels: DataFrame) -> DataFrame:
    return (
        attach(values, levels, ["sample_id"])
        .groupBy("gene_id", "factor", "level")
        .agg(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
            F.min("value").alias("least"),
            F.max("value").alias("greatest"),
        )
    )


def variance_by_factor(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute the fraction of each gene's variance explained separately by condition, tissue, series and platform.

    Many small groups explain some variance by chance; adjusted_share corrects for this and is comparable across
    factors. A gene has no row for a factor if it is constant, has fewer than two levels or has no replicates.
    """
    n, mean = F.col("n"), F.col("mean")
    ss_between = F.greatest(
        F.sum(n * mean * mean) - F.sum(n * mean) ** 2 / F.sum(n), F.lit(0.0)
    )
    fits = (
        _summarize_by_level(values, get_factor_levels(metadata))
        .groupBy("gene_id", "factor")
        .agg(
            F.sum(n).alias("n_values"),
            F.count("*").alias("n_levels"),
            share(ss_between, ss_between + F.sum(n * F.col("variance"))).alias(
                "variance_share"
            ),
            (F.min("least") < F.max("greatest")).alias("varies"),
        )
    )
    n_values = F.col("n_values")
    n_levels = F.col("n_levels")
    unexplained = (1 - F.col("variance_share")) * (n_values - 1) / (n_values - n_levels)
    valid_fits = fits.filter(F.col("varies") & (n_levels > 1) & (n_values > n_levels))
    return valid_fits.drop("varies").withColumn("adjusted_share", 1 - unexplained)


def tissue_specificity(
    values: DataFrame, metadata: DataFrame, min_values: int = 3
) -> DataFrame:
    """Compute each gene's top_tissue and tissue specificity index tau (Yanai et al., 2005).

    Tau is 0 for uniform expression and 1 for expression in a single tissue. Only tissues with at least
    ``min_values`` values for the gene are included. A gene needs at least two such tissues, and expression in one.
    """
    tissue_stats = _summarize_by_level(
        values, get_factor_levels(metadata).filter(F.col("factor") == "TISSUE")
    )
    clipped_mean = F.greatest("mean", F.lit(0.0))
    tau = F.try_divide(
        F.count("*") - F.try_divide(F.sum(clipped_mean), F.max(clipped_mean)),
        F.count("*") - 1,
    )
    gene_stats = (
        tissue_stats.filter(F.col("n") >= min_values)
        .groupBy("gene_id")
        .agg(
            F.count("*").alias("n_tissues"),
            F.min_by("level", F.struct(-F.round(clipped_mean, 6), "level")).alias(
                "top_tissue"
            ),
            tau.alias("tau"),
        )
    )
    return gene_stats.filter(F.col("tau").isNotNull())


def run_meta_analysis(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Pool each gene's within-series tumour-normal fold changes using random effects (DerSimonian and Laird, 1986).

    Unlike the plain signature, this is not confounded by a batch effect in a series dominated by one condition.
    heterogeneity (I-squared) is the fraction of between-series variation not explained by sampling error. Individual
    series are too small to estimate that error, so the variance is pooled per gene. A gene needs at least two series.
    """
    design = get_labelled_samples(metadata).join(
        get_min_per_sample(metadata, "geo_accession", "series_id"), "sample_id"
    )
    series_stats = summarize_by_label(
        attach(values, design, ["sample_id"]), "series_id"
    ).filter(has_min_values(1))
    studies = materialize(
        series_stats.selectExpr(
            "gene_id",
            "log2_fold_change AS change",
            "1 / (1 / n_tumor + 1 / n_normal) AS size",
            "n_tumor + n_normal - 2 AS replicates",
            "(n_tumor - 1) * zeroifnull(variance_tumor) + (n_normal - 1) * zeroifnull(variance_normal) AS scatter",
        )
    )
    weight = 1 / (F.col("noise") / F.col("size") + F.col("between_series_variance"))
    return (
        attach(studies, _estimate_variance_components(studies), ["gene_id"])
        .groupBy("gene_id")
        .agg(
            F.count("*").alias("n_series"),
            (F.sum(weight * F.col("change")) / F.sum(weight)).alias("log2_fold_change"),
            F.sqrt(1 / F.sum(weight)).alias("std_error"),
            *(
                F.first(name).alias(name)
                for name in ("between_series_variance", "heterogeneity")
            ),
        )
    )


def _estimate_variance_components(studies: DataFrame) -> DataFrame:
    """Estimate each gene's pooled residual variance (``noise``), between-series variance and heterogeneity."""
    size, effect = F.col("size"), F.col("change")
    pooled_variance = F.try_divide(F.sum("scatter"), F.sum("replicates"))
    ss_between = F.sum(size * effect * effect) - F.sum(size * effect) ** 2 / F.sum(size)
    ss_excess = F.greatest(
        ss_between - (F.count("*") - 1) * pooled_variance, F.lit(0.0)
    )
    components = studies.groupBy("gene_id").agg(
        F.when(F.count("*") > 1, pooled_variance).alias("noise"),
        share(ss_excess, F.sum(size) - F.sum(size * size) / F.sum(size)).alias(
            "between_series_variance"
        ),
        share(ss_excess, ss_between).alias("heterogeneity"),
    )
    return components.filter(F.col("noise") > 0)
