"""Persist intermediate results to shared storage so that they survive executor loss.

All data is written to an application-specific directory under ``spark.checkpoint.dir``.
"""

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(16 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    Use this for large DataFrames that benefit from column pruning, and for iterative self-joins, where the
    size estimates inherited by a checkpoint would grow without bound. Set ``large_rows`` when rows are
    megabytes each, to keep row groups small enough to read in one batch.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS if large_rows else {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Save a DataFrame as a reliable checkpoint. Faster than ``materialize`` for aggregated results."""
    _get_checkpoint_root(df.sparkSession)
    # toDF assigns new expression IDs, so the result can be joined back to its source in any session.
    return df.toDF(*df.columns).checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics over all rows in the same pass."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return checkpoint(observed_df), observation.get


def checkpoint_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    df, metrics = checkpoint_with_metrics(df, rows=F.count("*"))
    return df, metrics["rows"]


@contextlib.contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files right after each write in this context, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(shared_dir or _get_local_temp_dir().name)
    return sc.getCheckpointDir()


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback checkpoint directory for local mode. It is deleted when Python exits."""
    return tempfile.TemporaryDirectory(prefix="tallyseq-", ignore_cleanup_errors=True)
