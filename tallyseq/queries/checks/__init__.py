"""Data quality checks on inputs and outputs, and audits of the records dropped at each layer."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseq.operators import attrition, revisions, staging
from tallyseq.queries import layers
from tallyseq.sources.inputs import input_path, read_input
from tallyseq.sources.scratch import scratch_folder

EXPECTED_UNIQUE_KEYS = {
    "read_counts": ["gene_id", "sample_id"],
    "expression_loads": ["gene_id", "sample_id"],
    "count_matrix": ["gene_id"],
    "sample_metadata": ["sample_id"],
}


def check_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each delivered or catalogued sample is included in or excluded from the comparison."""
    return attrition.compute_sample_coverage(
        layers.loads(spark, data_dir), layers.metadata(spark, data_dir)
    )


def gene_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the layer, if any, at which each delivered gene is dropped before reaching the signature table."""
    return attrition.compute_gene_attrition(
        layers.loads(spark, data_dir), layers.metadata(spark, data_dir)
    )


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the newly arrived rows that each scheduled staging run accepts or skips based on its watermark."""
    return staging.audit_watermarks(
        read_input(spark, data_dir, "expression_loads"), layers.STAGING_CUTOFFS
    )


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each redelivery of a sample added, updated or reclassified."""
    return revisions.delivery_revisions(layers.loads(spark, data_dir))
