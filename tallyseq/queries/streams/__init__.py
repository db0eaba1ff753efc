"""Queries that run a streaming job until it has processed all available rows of its input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from tallyseq.queries import layers
from tallyseq.sources.inputs import stream_input
from tallyseq.sources.scratch import scratch_folder
from tallyseq.sources.store import TableStore
from tallyseq.streaming import ingestion, monitors, normalization, warehouse


def _await_stream_output(
    spark: SparkSession, query: StreamingQuery, output_dir: str
) -> TableStore:
    query.awaitTermination()
    return TableStore(spark, output_dir)


def stream_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the normalised table incrementally, updating a sample's values whenever it receives new reads."""
    output_dir = scratch_folder(spark, "stream")
    counts = stream_input(spark, data_dir, "read_counts")
    normalization.maintain_normalized(
        counts, output_dir, layers.annotation(spark, data_dir)
    ).awaitTermination()
    return normalization.read_normalized(spark, output_dir)


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily metrics for the warehouse feed: volume, invalid rows, failed samples and late deliveries."""
    output_dir = scratch_folder(spark, "stream")
    query = monitors.monitor_loads(
        stream_input(spark, data_dir, "expression_loads"), output_dir
    )
    return _await_stream_output(spark, query, output_dir).read(
        monitors.DAILY_LOADS_TABLE
    )


def stream_platform_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute zero-count and mitochondrial fractions per sequencing platform over two-week sliding windows."""
    output_dir = scratch_folder(spark, "stream")
    counts = stream_input(spark, data_dir, "read_counts")
    query = monitors.monitor_platforms(
        counts, layers.metadata(spark, data_dir), output_dir
    )
    windows = _await_stream_output(spark, query, output_dir).read(
        monitors.PLATFORM_WINDOWS_TABLE
    )
    return windows.select(
        "platform_id",
        "window_start",
        "n_rows",
        "total_counts",
        "zero_share",
        "mito_fraction",
    )
