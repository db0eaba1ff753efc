"""Pivot long-format warehouse data into one gene-by-sample matrix per series, for tools outside Spark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.labels import UNKNOWN
from tallyseq.functions.lists import to_dense_array
from tallyseq.operators.catalogue import get_min_per_sample, standardize_conditions
from tallyseq.scaling.lookup import attach
from tallyseq.scaling.ordering import with_row_number


def cohort_samples(expression: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each sample's series_id, column_no within the series (ordered by ID) and standardised conditions.

    A sample in several series is assigned to the lowest accession. Samples without a series are assigned to UNKNOWN.
    """
    conditions = F.sort_array(F.collect_set("condition")).alias("conditions")
    samples = (
        expression.select("sample_id")
        .distinct()
        .join(
            get_min_per_sample(metadata, "geo_accession", "series_id"),
            "sample_id",
            "left",
        )
        .join(
            standardize_conditions(metadata).groupBy("sample_id").agg(conditions),
            "sample_id",
            "left",
        )
        .fillna(UNKNOWN, ["series_id"])
    )
    return with_row_number(samples, ["series_id"], ["sample_id"], "column_no").select(
        "series_id",
        "column_no",
        "sample_id",
        F.coalesce("conditions", F.lit([UNKNOWN])).alias("conditions"),
    )


def cohort_matrices(expression: DataFrame, samples: DataFrame) -> DataFrame:
    """Return raw_counts and tpms arrays per series and gene, ordered by column_no, with nulls where unmeasured."""
    indexed = attach(
        expression, samples.select("sample_id", "series_id", "column_no"), ["sample_id"]
    )
    cells = F.sort_array(
        F.collect_list(
            F.struct(F.col("column_no").alias("position"), "raw_count", "tpm")
        )
    )
    gene_rows = indexed.groupBy("series_id", "gene_id").agg(
        F.count("*").alias("n_measured"), cells.alias("cells")
    )
    rows_with_size = attach(
        gene_rows,
        samples.groupBy("series_id").agg(F.count("*").alias("n_samples")),
        ["series_id"],
    )
    array_cols = (
        to_dense_array("cells", field, "n_samples").alias(f"{field}s")
        for field in ("raw_count", "tpm")
    )
    return rows_with_size.select(
        "series_id", "gene_id", "n_samples", "n_measured", *array_cols
    )
