"""Sample quality control based on library size, detected genes and mitochondrial fraction (a sign of dying cells)."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import clean_id, is_mitochondrial
from tallyseq.functions.numbers import at_least_one, is_measurement
from tallyseq.operators.catalogue import get_sample_series_pairs
from tallyseq.sources.scratch import checkpoint

# QC failure reasons, in the order they appear in qc_fail_reason, and the separator between them.
LOW_LIBRARY_SIZE = "LOW_LIBRARY_SIZE"
FEW_GENES_DETECTED = "FEW_GENES_DETECTED"
HIGH_MITO_FRACTION = "HIGH_MITO_FRACTION"
REASON_SEPARATOR = " | "


@dataclass(frozen=True)
class QcLimits:
    """QC thresholds for a bulk RNA sequencing sample. A sample exactly at a threshold passes."""

    min_library_size: float = 500_000
    min_detected_genes: int = 5_000
    max_mito_fraction: float = 0.30


DEFAULT_THRESHOLDS = QcLimits()


def usable_counts(counts: DataFrame) -> DataFrame:
    """Return rows with a non-null sample_id and a finite, non-negative count. IDs are left unchanged."""
    return counts.filter(F.col("sample_id").isNotNull() & is_measurement("raw_count"))


def library_qc_aggregates() -> list[Column]:
    """Return the aggregates that determine QC status. They are additive, so they can be summed across batches."""
    count = F.col("raw_count")
    return [
        F.sum(count).alias("total_counts"),
        F.count_if(count > 0).alias("detected_genes"),
        F.sum(F.when(is_mitochondrial("gene_id"), count).otherwise(0.0)).alias(
            "mito_counts"
        ),
    ]


def mito_fraction() -> Column:
    return F.col("mito_counts") / at_least_one("total_counts")


def with_qc_status(
    totals: DataFrame, thresholds: QcLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add mito_fraction, library_size_log2, qc_pass and qc_fail_reason to totals from ``library_qc_aggregates``."""
    failures = {
        LOW_LIBRARY_SIZE: F.col("total_counts") < thresholds.min_library_size,
        FEW_GENES_DETECTED: F.col("detected_genes") < thresholds.min_detected_genes,
        HIGH_MITO_FRACTION: mito_fraction() > thresholds.max_mito_fraction,
    }
    reasons = F.concat_ws(
        REASON_SEPARATOR,
        *(F.when(failed, reason) for reason, failed in failures.items()),
    )
    return totals.withColumns(
        {
            "mito_fraction": mito_fraction(),
            "library_size_log2": F.log2(at_least_one("total_counts")),
            "qc_pass": reasons == "",
            "qc_fail_reason": reasons,
        }
    )


def sample_qc(
    counts: DataFrame, thresholds: QcLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute each sample's QC metrics and status from long-format counts. Supports streaming input."""
    return with_qc_status(
        usable_counts(counts).groupBy("sample_id").agg(*library_qc_aggregates()),
        thresholds,
    )


def compute_pass_rates(qc: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute QC pass rates and failure counts by reason: per series, for samples without a series, and overall."""
    reason = F.col("qc_fail_reason")
    aggregates = [
        F.count("*").alias("n_samples"),
        F.count_if("qc_pass").alias("n_passed"),
        (100.0 * F.count_if("qc_pass") / at_least_one(F.count("*"))).alias(
            "pct_passed"
        ),
        F.count_if(reason.contains(LOW_LIBRARY_SIZE)).alias("n_low_library"),
        F.count_if(reason.contains(FEW_GENES_DETECTED)).alias("n_few_genes"),
        F.count_if(reason.contains(HIGH_MITO_FRACTION)).alias("n_high_mito"),
    ]
    qc_results = checkpoint(
        qc.select(clean_id("sample_id").alias("sample_id"), "qc_pass", "qc_fail_reason")
    )
    grouping_level = F.when(F.col("series_id").isNull(), "UNLISTED").otherwise("SERIES")
    per_series = (
        qc_results.join(get_sample_series_pairs(metadata), "sample_id", "left")
        .groupBy(
            grouping_level.alias("grouping_level"),
            F.coalesce("series_id", F.lit("")).alias("series_id"),
        )
        .agg(*aggregates)
    )
    overall = qc_results.agg(
        F.lit("ALL").alias("grouping_level"), F.lit("").alias("series_id"), *aggregates
    )
    return per_series.unionByName(overall)


def sweep_thresholds(
    qc: DataFrame,
    library_sizes: Sequence[int] = (250_000, 500_000, 1_000_000),
    detected_genes: Sequence[int] = (100, 2_500, 5_000),
    mito_percents: Sequence[int] = (10, 30, 50),
) -> DataFrame:
    """For each threshold combination, count the samples that would pass and those whose QC status would change."""

    def evaluate_thresholds(
        min_library_size: int, min_detected: int, max_mito_percent: int
    ) -> Column:
        pass_condition = (
            f"total_counts >= {min_library_size:d} AND detected_genes >= {min_detected:d}"
            f" AND mito_fraction <= {max_mito_percent:d} / 100"
        )
        return F.expr(
            f"struct({min_library_size:d} AS min_library_size, {min_detected:d} AS min_detected,"
            f" {max_mito_percent:d} AS max_mito_percent, {pass_condition} AS passes)"
        )

    grid = itertools.product(library_sizes, detected_genes, mito_percents)
    # Add an all-null row so every combination appears even with no samples. It does not affect the counts.
    padded = qc.unionByName(qc.sparkSession.range(1).select(), allowMissingColumns=True)
    passes = F.col("passes")
    passed_before = F.col("qc_pass")
    return (
        padded.select(
            "qc_pass", F.inline(F.array(*itertools.starmap(evaluate_thresholds, grid)))
        )
        .groupBy("min_library_size", "min_detected", "max_mito_percent")
        .agg(
            F.count_if(passes).alias("n_passed"),
            F.count_if(passes & ~passed_before).alias("n_gained"),
            F.count_if(~passes & passed_before).alias("n_lost"),
        )
    )
