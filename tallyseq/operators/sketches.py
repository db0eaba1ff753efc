"""Approximate aggregations using mergeable sketches whose size is independent of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.labels import UNKNOWN
from tallyseq.operators.catalogue import standardize_conditions
from tallyseq.operators.quality import usable_counts
from tallyseq.operators.runs import identified_counts
from tallyseq.scaling.lookup import attach
from tallyseq.sources.scratch import checkpoint

GENE_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
COUNT_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# 2**15 HyperLogLog registers give distinct counts a standard error of about 0.6 percent.
_LOG2_REGISTERS = 15


def estimate_gene_quantiles(
    expression: DataFrame, metadata: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate TPM quantiles per gene and condition, with a relative rank error of at most 1/accuracy."""
    conditions = (
        standardize_conditions(metadata)
        .filter(F.col("condition") != UNKNOWN)
        .drop("n_rows")
    )
    labelled = attach(
        expression.select("gene_id", "sample_id", "tpm"), conditions, ["sample_id"]
    )
    return labelled.groupBy("gene_id", "condition").agg(
        F.count("*").alias("n_samples"),
        *_approx_quantiles("tpm", GENE_QUANTILES, accuracy),
    )


def estimate_count_distributions(counts: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute box-plot statistics of each sample's counts. Quantile rank error is at most 1/accuracy."""
    return (
        usable_counts(counts)
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("raw_count").alias("min_count"),
            F.max("raw_count").alias("max_count"),
            *_approx_quantiles("raw_count", COUNT_QUANTILES, accuracy),
        )
    )


def _approx_quantiles(
    column: str, quantiles: dict[str, float], accuracy: int
) -> list[Column]:
    estimates = F.percentile_approx(column, list(quantiles.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_monthly_cardinality(counts: DataFrame) -> DataFrame:
    """Estimate distinct genes, samples and pairs per month, and merge the monthly sketches into an ALL row."""
    metric_keys = {
        "approx_genes": ["gene_id"],
        "approx_samples": ["sample_id"],
        "approx_pairs": ["gene_id", "sample_id"],
    }
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*keys), _LOG2_REGISTERS).alias(name)
        for name, keys in metric_keys.items()
    )
    month = F.trunc(F.col("counted_at").cast("date"), "month").alias("month")
    monthly = checkpoint(
        identified_counts(counts)
        .groupBy(month)
        .agg(F.count("*").alias("n_rows"), *sketches)
    )
    month_label = F.coalesce(F.date_format("month", "yyyy-MM"), F.lit(UNKNOWN))
    overall = monthly.agg(
        F.lit("ALL"), F.zeroifnull(F.sum("n_rows")), *map(F.hll_union_agg, metric_keys)
    )
    return (
        monthly.select(month_label.alias("count_month"), "n_rows", *metric_keys)
        .union(overall)
        .withColumns({name: F.hll_sketch_estimate(name) for name in metric_keys})
    )
