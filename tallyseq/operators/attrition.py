"""Attrition reports that explain why each delivered sample or gene does or does not reach the signature table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.labels import is_listed_change
from tallyseq.operators.catalogue import get_condition_flags
from tallyseq.operators.genes import filter_qc_passed
from tallyseq.operators.signatures import sample_sides, side_means, side_totals
from tallyseq.operators.staging import trace_keys
from tallyseq.sources.scratch import materialize

_FUNNEL_COLUMNS = ["n_delivered", "n_staged", "n_passing"]


def compute_sample_coverage(loads: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per delivered or catalogued sample, with its first exclusion reason or USED."""
    is_tumor = F.col("is_tumor")
    is_normal = F.col("is_normal")
    status = (
        F.when(F.col("n_delivered") == 0, "NO_EXPRESSION")
        .when(F.col("n_staged") == 0, "NO_VALID_ROWS")
        .when(F.col("n_passing") == 0, "FAILED_QC")
        .when(is_tumor.isNull(), "NO_METADATA")
        .when(~is_tumor & ~is_normal, "UNKNOWN_CONDITION")
        .when(is_tumor & is_normal, "BOTH_CONDITIONS")
        .otherwise("USED")
    )
    samples = _aggregate_funnel_counts(trace_keys(loads), "sample_id").join(
        get_condition_flags(metadata), "sample_id", "full"
    )
    return samples.fillna(0, _FUNNEL_COLUMNS).select(
        "sample_id", *_FUNNEL_COLUMNS, status.alias("status")
    )


def compute_gene_attrition(loads: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return one row per delivered gene, with the stage that filters it out or IN_SIGNATURES."""
    traced_keys = materialize(
        trace_keys(loads).drop("raw_count", "qc_fail_reason", "loaded_at")
    )
    means = side_means(
        side_totals(filter_qc_passed(traced_keys), sample_sides(metadata))
    )
    outcome = (
        F.when(F.col("n_staged") == 0, "NO_VALID_ROWS")
        .when(F.col("n_passing") == 0, "NO_PASSING_SAMPLE")
        .when(~F.col("is_expressed"), "TOO_SPARSE")
        .when(F.col("log2_fold_change").isNull(), "MISSING_CONDITION")
        .when(~is_listed_change("log2_fold_change"), "SMALL_CHANGE")
        .otherwise("IN_SIGNATURES")
    )
    genes = _aggregate_funnel_counts(traced_keys, "gene_id").join(
        means, "gene_id", "left"
    )
    return genes.select("gene_id", *_FUNNEL_COLUMNS, outcome.alias("outcome"))


def _aggregate_funnel_counts(traced_keys: DataFrame, group_key: str) -> DataFrame:
    return (
        traced_keys.filter(F.col(group_key).isNotNull())
        .groupBy(group_key)
        .agg(
            F.sum("n_delivered").alias("n_delivered"),
            F.count_if("is_staged").alias("n_staged"),
            F.count_if("qc_pass").alias("n_passing"),
        )
    )
