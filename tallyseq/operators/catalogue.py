"""Views of the curated sample catalogue, cleaned to match the staging table.

The catalogue may contain multiple rows per sample. Each view is deduplicated first, so that
joining it never double-counts a sample.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import blank_to_null, clean_id
from tallyseq.functions.labels import (
    NORMAL,
    TUMOR,
    UNKNOWN,
    condition_from_flags,
    curated_condition,
)


def _clean_sample_ids(metadata: DataFrame) -> DataFrame:
    return metadata.filter(F.col("sample_id").isNotNull()).withColumn(
        "sample_id", clean_id("sample_id")
    )


def standardize_conditions(metadata: DataFrame) -> DataFrame:
    """Return one row per sample and condition (TUMOR, NORMAL or UNKNOWN), with the source row count as n_rows."""
    condition = curated_condition("condition").alias("condition")
    return (
        _clean_sample_ids(metadata)
        .groupBy("sample_id", condition)
        .agg(F.count("*").alias("n_rows"))
    )


def get_condition_flags(metadata: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return is_tumor and is_normal, grouped by sample and ``group_cols``. Both flags may be true."""
    return (
        _clean_sample_ids(metadata)
        .withColumn("condition", curated_condition("condition"))
        .groupBy("sample_id", *group_cols)
        .agg(
            F.bool_or(F.col("condition") == TUMOR).alias("is_tumor"),
            F.bool_or(F.col("condition") == NORMAL).alias("is_normal"),
        )
    )


def get_comparison_samples(metadata: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the ``get_condition_flags`` rows of samples labelled tumor, normal or both."""
    return get_condition_flags(metadata, *group_cols).filter(
        F.col("is_tumor") | F.col("is_normal")
    )


def get_labelled_samples(metadata: DataFrame) -> DataFrame:
    """Return sample_id and is_tumor for samples with exactly one condition, as statistical tests require."""
    return (
        get_condition_flags(metadata)
        .filter(F.col("is_tumor") != F.col("is_normal"))
        .drop("is_normal")
    )


def standardize_tissue() -> Column:
    return F.coalesce(F.upper(blank_to_null("tissue")), F.lit(UNKNOWN)).alias("tissue")


def get_sample_series_pairs(metadata: DataFrame) -> DataFrame:
    """Return the distinct (sample_id, series_id) pairs."""
    non_null_rows = _clean_sample_ids(metadata).filter(
        F.col("geo_accession").isNotNull()
    )
    return non_null_rows.select(
        "sample_id", F.col("geo_accession").alias("series_id")
    ).distinct()


def get_min_per_sample(
    metadata: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    """Return each sample's minimum non-null value of ``input_col`` as ``output_col``."""
    non_null_rows = _clean_sample_ids(metadata).filter(F.col(input_col).isNotNull())
    return non_null_rows.groupBy("sample_id").agg(F.min(input_col).alias(output_col))


def get_factor_levels(metadata: DataFrame) -> DataFrame:
    """Return each sample's ``level`` for each ``factor``: CONDITION, TISSUE, SERIES and PLATFORM.

    A sample has no row for a factor whose catalogue values are missing or conflicting.
    """
    factors = {
        "CONDITION": F.nullif(curated_condition("condition"), F.lit(UNKNOWN)),
        "TISSUE": F.upper(blank_to_null("tissue")),
        "SERIES": F.col("geo_accession"),
        "PLATFORM": F.col("platform_id"),
    }
    return (
        _clean_sample_ids(metadata)
        .select(
            "sample_id", *(level.alias(factor) for factor, level in factors.items())
        )
        .unpivot("sample_id", None, "factor", "level")
        .groupBy("sample_id", "factor")
        .agg(F.when(F.min("level") == F.max("level"), F.min("level")).alias("level"))
        .dropna()
    )


def audit_labels(inferred: DataFrame, metadata: DataFrame) -> DataFrame:
    """Cross-tabulate the conditions inferred from keywords with the curated ones."""
    inferred_counts = inferred.groupBy(
        F.upper("sample_id").alias("sample_id"),
        F.col("condition").alias("inferred_condition"),
    ).count()
    is_tumor = F.col("is_tumor")
    is_normal = F.col("is_normal")
    curated_label = (
        F.when(is_tumor.isNull(), "MISSING")
        .when(is_tumor & is_normal, "BOTH")
        .otherwise(condition_from_flags(is_tumor, is_normal))
    )
    crosstab = (
        inferred_counts.join(get_condition_flags(metadata), "sample_id", "left")
        .groupBy(curated_label.alias("curated_condition"), "inferred_condition")
        .agg(F.sum("count").alias("n_listings"), F.count("*").alias("n_samples"))
    )
    total_listings = F.sum("n_listings").over(Window.partitionBy("curated_condition"))
    return crosstab.withColumn("listing_share", F.col("n_listings") / total_listings)
