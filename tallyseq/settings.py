"""Size thresholds that select between the direct and partitioned implementations of an operator.

Both return the same rows. The thresholds are Spark settings, so they can be tuned to a cluster's executors.
"""

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES_KEY = "spark.tallyseq.maxBroadcastBytes"
MAX_GROUP_ROWS_KEY = "spark.tallyseq.maxGroupRows"
BUCKET_BYTES_KEY = "spark.tallyseq.bucketBytes"
TASK_ARRAY_BYTES_KEY = "spark.tallyseq.taskArrayBytes"


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for lookup tables, in measured uncompressed bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_KEY, str(64 * 1024 * 1024)))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a single task may sort or hold in memory."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, "1000000"))


def get_bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size for upserted tables. A bucket is the smallest unit that an update rewrites."""
    return int(spark.conf.get(BUCKET_BYTES_KEY, str(128 * 1024 * 1024)))


def get_task_array_bytes(spark: SparkSession) -> int:
    """Return the memory budget, in bytes, for the partial sums a task holds while processing its input."""
    return int(spark.conf.get(TASK_ARRAY_BYTES_KEY, str(256 * 1024 * 1024)))
