"""Input readers for a data folder, and warehouse layers computed on the fly for read-only queries.

If a persisted warehouse is available, pass its tables to the operators instead.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyseq.operators import genes, signatures, staging
from tallyseq.sources.inputs import read_input
from tallyseq.sources.scratch import materialize

# Arrival cutoffs for the scheduled staging runs. A final run reads the feed with no cutoff.
STAGING_CUTOFFS = (datetime(2025, 3, 1), datetime(2025, 5, 1))


def matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "count_matrix", spread=True)


def counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "read_counts", spread=True)


def loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "expression_loads", spread=True)


def metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "sample_metadata")


def annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "gene_annotation")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage(loads(spark, data_dir))


def expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the intermediate table, materialized for reuse."""
    qc_passed = genes.filter_qc_passed(staged(spark, data_dir))
    return genes.filter_expressed_rows(
        materialize(
            qc_passed.select(*staging.KEY_COLUMNS, "tpm", "log2_tpm_plus1", "qc_pass")
        )
    )


def values(spark: SparkSession, data_dir: str) -> DataFrame:
    return genes.log_values(expression(spark, data_dir))


def comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return signatures.compare_conditions(
        genes.filter_qc_passed(staged(spark, data_dir)), metadata(spark, data_dir)
    )
