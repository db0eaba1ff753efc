"""Ingestion queries that locate, read and parse series files and label their samples."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseq.functions.numbers import timestamp_ntz_literal
from tallyseq.models import text_classifier
from tallyseq.operators import catalogue, requests, series_tables
from tallyseq.queries import layers
from tallyseq.sources import archives
from tallyseq.sources.inputs import read_input
from tallyseq.sources.scratch import scratch_folder

# Cutoff for the first of the two scheduled ingestion runs, which processes requests made before this time.
FIRST_INGESTION_RUN = datetime(2025, 4, 1)

_LABEL_COUNT_COLUMNS = ["n_tumor", "n_normal", "n_unknown"]


def _read_series_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "series_lines")


def _read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "archive_files")


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each requested accession's archive path and status: malformed, cached or pending download."""
    return requests.download_manifest(
        read_input(spark, data_dir, "series_requests"),
        _read_archive_files(spark, data_dir),
    )


def read_archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered text lines of every readable file in the download cache."""
    return archives.filter_readable_lines(
        archives.decode_files(_read_archive_files(spark, data_dir))
    )


def parse_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each series file's table into long-format rows of gene, sample and count."""
    return series_tables.parse_expression_cells(
        series_tables.extract_data_lines(_read_series_lines(spark, data_dir))
    )


def standardize_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map curated labels to TUMOR, NORMAL or UNKNOWN for each cleaned sample id."""
    return catalogue.standardize_conditions(layers.metadata(spark, data_dir))
