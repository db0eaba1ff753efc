"""Statistics and normalization methods that are robust to outliers and batch effects.

``values`` is a materialized DataFrame of gene_id, sample_id and value with one row per gene and sample, as returned
by ``genes.log_values``. Every function here reads it more than once.
"""

import itertools

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.labels import UNKNOWN
from tallyseq.functions.numbers import snap_to_zero
from tallyseq.functions.statistics import pearson, sample_std
from tallyseq.operators.catalogue import get_min_per_sample
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.scaling.medians import compute_grouped_median, compute_global_median
from tallyseq.scaling.ordering import (
    get_max_group_size,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tallyseq.settings import get_max_group_rows
from tallyseq.sources.scratch import checkpoint, checkpoint_with_metrics

_CLIPPED_STATS_SCHEMA = "gene_id string, n_values bigint, n_kept bigint, n_rounds int, clipped_mean double, clipped_std double"
_VALUES_PER_BUCKET = 50_000


def flag_sample_outliers(values: DataFrame, n_mads: float = 5.0) -> DataFrame:
    """Correlate each sample with the per-gene median profile and flag samples with unusually low correlation.

    An outlier is more than ``n_mads`` median absolute deviations (MADs) below the median correlation.
    """
    gene_medians = compute_grouped_median(values, ["gene_id"], "value")
    samples = checkpoint(
        attach(values, gene_medians, ["gene_id"])
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_genes"),
            pearson("value", "median").alias("correlation"),
        )
    )
    correlation = F.col("correlation")
    median_correlation = compute_global_median(samples, correlation)
    if median_correlation is None:
        return samples.withColumn("is_outlier", F.lit(None).cast("boolean"))
    mad = compute_global_median(samples, F.abs(correlation - median_correlation))
    return samples.withColumn(
        "is_outlier", correlation < median_correlation - n_mads * mad
    )


def center_series(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Center each gene's values within each series on the gene's overall mean.

    A sample listed in several series is assigned to the minimum geo_accession. Samples without a series are grouped
    under UNKNOWN.
    """
    sample_series = get_min_per_sample(metadata, "geo_accession", "series_id")
    with_series = attach(values, sample_series, ["sample_id"], "left").fillna(
        UNKNOWN, ["series_id"]
    )
    series_means = with_series.groupBy("gene_id", "series_id").agg(
        F.avg("value").alias("series_mean")
    )
    gene_means = values.groupBy("gene_id").agg(F.avg("value").alias("gene_mean"))
    adjusted = snap_to_zero(F.col("value") - F.col("series_mean") + F.col("gene_mean"))
    return attach(
        attach(with_series, series_means, ["gene_id", "series_id"]),
        gene_means,
        ["gene_id"],
    ).select("gene_id", "sample_id", "series_id", adjusted.alias("adjusted_log2"))


def quantile_normalize(values: DataFrame) -> DataFrame:
    """Normalize every sample to the pooled distribution, preserving the rank order of genes within each sample.

    A value's quantile comes from its mid-rank within its sample, so samples may differ in size and ties are preserved.
    It is mapped to the pooled value at that quantile, interpolated between the mid-ranks of the distinct pooled values.
    Distinct values therefore stay distinct, except below the first pooled mid-rank and above the last.
    """
    value_counts = values.groupBy("sample_id", "value").agg(F.count("*").alias("tied"))
    value_counts = with_running_aggregates(
        value_counts, ["sample_id"], ["value"], below=running_sum("tied")
    )
    sizes = Lookup(
        values.groupBy("sample_id").agg(F.count("*").alias("size")),
        ["sample_id"],
        total=F.sum("size"),
    )
    ranks = sizes.attach(value_counts).selectExpr(
        "sample_id", "value", "(below + tied / 2) / size AS quantile"
    )

    # As-of join: sort segments and quantiles together so each quantile follows the segment that contains it.
    segments = _build_quantile_segments(values, sizes.measured["total"] or 1)
    combined = segments.unionByName(
        ranks.select("quantile").distinct(), allowMissingColumns=True
    )
    combined = with_running_aggregates(
        combined, [], ["quantile", F.col("stretch").isNull()], at=running_max("stretch")
    )
    targets = combined.where("stretch IS NULL").selectExpr(
        "quantile",
        "at.value + greatest(quantile - at.start, 0) * at.slope AS normalized_log2",
    )
    normalized = attach(
        values, attach(ranks, targets, ["quantile"]), ["sample_id", "value"]
    )
    return normalized.select("gene_id", "sample_id", "normalized_log2")


def _build_quantile_segments(values: DataFrame, n_values: int) -> DataFrame:
    """Build linear interpolation segments between consecutive distinct values' mid-ranks, keyed by start quantile."""
    pooled = values.groupBy("value").agg(F.count("*").alias("tied"))
    next_higher = running_min(F.struct("value", "tied"))
    pooled = with_running_aggregates(
        pooled, [], [F.desc("value")], above=running_sum("tied"), higher=next_higher
    )
    n_below = n_values - F.col("above") - F.col("tied")
    start = (n_below + F.col("tied") / 2) / n_values
    slope = F.zeroifnull(
        F.expr("(higher.value - value) / (higher.tied + tied)") * 2 * n_values
    )
    segment = F.struct(start.alias("start"), "value", slope.alias("slope"))
    return pooled.select(
        F.when(n_below > 0, start).otherwise(0.0).alias("quantile"),
        segment.alias("stretch"),
    )


def median_polish(values: DataFrame, n_iterations: int = 5) -> DataFrame:
    """Run Tukey's median polish to fit GENE and SAMPLE effects whose sum approximates each value."""
    max_group_sizes = {
        key: get_max_group_size(values, [key]) for key in ("gene_id", "sample_id")
    }

    def fit_effects(key: str, other_effects: Lookup | None) -> Lookup:
        residuals = values
        if other_effects is not None:
            residuals = other_effects.attach(values).withColumn(
                "value", F.col("value") - F.col("median")
            )
        n_values = F.count("*").alias("n_values")
        return Lookup(
            compute_grouped_median(
                residuals, [key], "value", n_values, largest=max_group_sizes[key]
            ),
            [key],
        )

    def format_effects(kind: str, effects: Lookup) -> DataFrame:
        return effects.frame.select(
            F.lit(kind).alias("effect_kind"),
            F.col(*effects.keys).alias("member_id"),
            "n_values",
            snap_to_zero(F.col("median")).alias("effect"),
        )

    gene_effects = sample_effects = None
    for _ in range(n_iterations):
        gene_effects = fit_effects("gene_id", sample_effects)
        sample_effects = fit_effects("sample_id", gene_effects)
    return format_effects("GENE", gene_effects).union(
        format_effects("SAMPLE", sample_effects)
    )


def compute_clipped_stats(values: DataFrame, n_sigma: float = 3.0) -> DataFrame:
    """Compute each gene's sigma-clipped mean and standard deviation.

    Values more than ``n_sigma`` standard deviations from the mean are dropped iteratively until convergence. Genes
    that fit in one task are hashed into buckets and clipped to convergence within the task. Larger genes are clipped
    together with one aggregation per iteration.
    """
    n_values = F.col("n_values")
    is_large = n_values > get_max_group_rows(values.sparkSession)
    sizes, metrics = checkpoint_with_metrics(
        values.groupBy("gene_id").agg(F.count("*").alias("n_values")),
        total=F.coalesce(F.sum(n_values), F.lit(0)),
        n_large=F.count_if(is_large),
    )

    def clip_in_buckets(df: DataFrame) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64("gene_id"), F.lit(1 + metrics["total"] // _VALUES_PER_BUCKET)
        )
        grouped = df.select("gene_id", "value").groupBy(bucket)
        return grouped.applyInPandas(
            lambda pdf: _clip_bucket(pdf, n_sigma), _CLIPPED_STATS_SCHEMA
        )

    if not metrics["n_large"]:
        return clip_in_buckets(values)
    large_genes = Lookup(sizes.where(is_large), ["gene_id"])
    small_gene_stats = clip_in_buckets(large_genes.attach(values, "left_anti"))
    return small_gene_stats.union(
        _clip_by_aggregates(values, large_genes, n_sigma).select(
            *small_gene_stats.columns
        )
    )


def _clip_bucket(remaining: pd.DataFrame, n_sigma: float) -> pd.DataFrame:
    n_values = remaining.groupby("gene_id").size()
    results = []
    while len(remaining):
        by_gene = remaining.groupby("gene_id")["value"]
        gene_stats = by_gene.agg(n_kept="size", clipped_mean="mean", clipped_std="std")
        distance = abs(remaining["value"] - by_gene.transform("mean"))
        threshold = n_sigma * by_gene.transform("std")
        is_outlier = (distance > threshold) & (threshold > 0)
        unconverged = remaining["gene_id"][is_outlier].unique()
        results.append(gene_stats.drop(unconverged).assign(n_rounds=len(results)))
        remaining = remaining[remaining["gene_id"].isin(unconverged) & ~is_outlier]
    return pd.concat(results).assign(n_values=n_values).reset_index()


def _clip_by_aggregates(values: DataFrame, genes: Lookup, n_sigma: float) -> DataFrame:
    """Sigma-clip the given genes with one aggregation per iteration.

    A gene's retained values always form a contiguous range, so its lower and upper bounds are the only state needed.
    """
    value = F.col("value")
    mean = F.col("clipped_mean")
    threshold = n_sigma * F.col("clipped_std")
    unbounded = F.lit(None).cast("double")
    remaining = genes.attach(values).withColumns({"low": unbounded, "high": unbounded})
    results = None
    for iteration in itertools.count():
        state = remaining.groupBy("gene_id", "n_values", "low", "high").agg(
            F.count("*").alias("n_kept"),
            F.avg(value).alias("clipped_mean"),
            sample_std(value).alias("clipped_std"),
            F.min(value).alias("least"),
            F.max(value).alias("greatest"),
        )
        has_outliers = (threshold > 0) & (
            (F.col("least") < mean - threshold) | (F.col("greatest") > mean + threshold)
        )
        state = checkpoint(
            state.withColumn("discards", F.coalesce(has_outliers, F.lit(False)))
        )
        converged = state.where("NOT discards").withColumn("n_rounds", F.lit(iteration))
        results = converged if results is None else results.union(converged)
        bounds = F.greatest("low", mean - threshold).alias("low"), F.least(
            "high", mean + threshold
        ).alias("high")
        unconverged = Lookup(
            state.where("discards").select("gene_id", "n_values", *bounds), ["gene_id"]
        )
        if not unconverged.n_rows:
            return results
        remaining = unconverged.attach(values).where(
            value.between(F.col("low"), F.col("high"))
        )
