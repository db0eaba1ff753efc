"""Queries for the warehouse layers, from delivered rows to the signature table, and the jobs that build them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyseq.operators import genes, signature_reports, staging
from tallyseq.plans import exports
from tallyseq.queries import layers
from tallyseq.sources.inputs import read_input
from tallyseq.sources.scratch import scratch_folder
from tallyseq.sources.store import TableStore

# Load timestamp to use when the raw table has none yet.
FIRST_LOAD_STAMP = datetime(2025, 7, 1)


def _create_scratch_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "warehouse")


def _read_without_write_timestamp(store: TableStore, table: str) -> DataFrame:
    """Read a table without its updated_at column, which differs between runs."""
    return store.read(table).drop("updated_at")


def gene_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's mean, spread and zero count across the samples that passed QC."""
    return genes.compute_gene_stats(layers.staged(spark, data_dir))
