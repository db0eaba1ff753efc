"""Task sizing by row count. Count data compresses so well that tasks sized by bytes get too many rows to sort."""

import math

from pyspark.sql import SparkSession

ROWS_PER_TASK = 1_000_000


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses every core and lets each task sort its share of ``n_rows`` in memory."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))
