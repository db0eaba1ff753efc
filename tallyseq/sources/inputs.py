"""Readers for the input tables in a data folder, each a Parquet file or folder named ``NAME.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyseq.sources.filesystem import FileSystem
from tallyseq.sources.schemas import INPUT_SCHEMAS, conform_to_schema

_MIN_BYTES_PER_CORE = 1024 * 1024
_ROWS_PER_CHUNK = 512
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def input_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read an input table and enforce its declared schema, if any. For ``spread``, see ``read_balanced_parquet``."""
    path = input_path(data_dir, table_name)
    df = read_balanced_parquet(spark, path) if spread else spark.read.parquet(path)
    return (
        conform_to_schema(df, INPUT_SCHEMAS[table_name], table_name)
        if table_name in INPUT_SCHEMAS
        else df
    )


def read_balanced_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with rows distributed across all cores, for work that costs more per row than a shuffle.

    Spark plans one task per few megabytes and never splits a row group, but a few megabytes can hold millions of
    counts. Inputs too small to use every core are therefore repartitioned in chunks of adjacent rows, which still
    aggregate and compress well. Larger inputs keep their original partitioning.
    """
    df = spark.read.parquet(path)
    cores = spark.sparkContext.defaultParallelism
    if FileSystem(spark, path).size(path) >= cores * _MIN_BYTES_PER_CORE:
        return df
    chunk_hash = F.hash(
        "_metadata.file_size", F.expr(f"_metadata.row_index DIV {_ROWS_PER_CHUNK}")
    )
    return (
        df.withColumn("_chunk", chunk_hash).repartition(cores, "_chunk").drop("_chunk")
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a stream with its declared schema, picking up new files as they arrive.

    By default, micro-batches are limited to a few tasks per core, so a backlog is committed incrementally.
    """
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming source rejects a plain path to a single file, whereas a glob matches either a file or a folder.
    escaped_dir = re.sub(r"([*?\[\]{}])", r"\\\1", str(data_dir))
    return reader.parquet(input_path(escaped_dir, "{" + table_name + "}"))
