"""Helpers to process documents in size-bounded chunks and join filter results back on a row key."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.sources.filesystem import FileSystem
from tallyseq.sources.inputs import input_path

CHUNK_BYTES = "spark.tallyseq.llm.chunkBytes"

ROW_OVERHEAD_BYTES = 16
_DEFAULT_CHUNK_BYTES = 8 * 1024 * 1024
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BYTES_PER_CORE = 4 * 1024 * 1024
_ROW_KEY = ["id", "row_hash"]


def chunk_bytes(spark: SparkSession) -> int:
    """Return the number of bytes of text that a task processes at once.

    A task's memory use is a few dozen times this size or that of the longest text, whichever is larger.
    """
    return int(spark.conf.get(CHUNK_BYTES, str(_DEFAULT_CHUNK_BYTES)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table of texts, repartitioning it if it is too small to give every core a row group."""
    path = input_path(data_dir, name)
    n_cores = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path)
    return (
        df.repartition(n_cores)
        if FileSystem(spark, path).size(path) < n_cores * _MIN_BYTES_PER_CORE
        else df
    )


def sanitize_text(column: str = "text") -> Column:
    """Convert a column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def document_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        *extra_columns
    )


def row_hash() -> Column:
    """Hash doc_id and text to distinguish rows with a duplicate or null doc_id."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return F.xxhash64(F.col("doc_id").cast("long"), text).alias("row_hash")


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of the decimal doc_id, modulo ``n_folds``, equals ``fold``. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def column_array(chunk: pa.Table, name: str) -> pa.Array:
    return chunk[name].combine_chunks()


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    text_column: str = "text",
    share: float = 1,
) -> DataFrame:
    """Apply ``func`` to chunks of consecutive rows, each with about ``share * chunk_bytes`` bytes of text.

    If the session has no Arrow batch size configured, set it to the default chunk size, since larger batches only
    waste memory.
    """
    spark = df.sparkSession
    target_bytes = chunk_bytes(df.sparkSession) * share
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, _DEFAULT_CHUNK_BYTES)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, text_column, target_bytes):
            yield from func(chunk).to_batches()
        release_memory()

    return df.mapInArrow(process_partition, schema)


def release_memory() -> None:
    """Return memory freed by Arrow and numpy to the OS. A long-lived Python process would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], text_column: str, target_bytes: float
) -> Iterator[pa.Table]:
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        while len(batch):
            cum_bytes = np.cumsum(
                pc.binary_length(batch[text_column]).to_numpy() + ROW_OVERHEAD_BYTES,
                dtype=np.int64,
            )
            n_rows = min(
                int(np.searchsorted(cum_bytes, remaining_bytes)) + 1, len(batch)
            )
            buffer.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cum_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_bytes = [], target_bytes
    if buffer:
        yield pa.Table.from_batches(buffer)


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on doc_id and row_hash, preserving all columns of ``docs``."""
    return attach(
        _with_row_key(docs),
        rejected.select(_id(), "row_hash").distinct(),
        _ROW_KEY,
        "left_anti",
    ).select("row.*")


def filter_and_deduplicate(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Filter ``docs`` by ``filter_results`` (doc_id, row_hash, kept) and deduplicate them on the row key.

    Unique rows are only filtered. Only duplicates are aggregated, to pick one when their other columns differ.
    """
    kept_counts = filter_results.groupBy(_id(), "row_hash").agg(
        F.count_if("kept").alias("n_kept")
    )
    rejected_or_duplicate = Lookup(
        kept_counts.filter("n_kept != 1"),
        _ROW_KEY,
        n_repeated=F.count_if(F.col("n_kept") > 1),
    )
    joined = rejected_or_duplicate.attach(_with_row_key(docs), "left")
    result = joined.filter(F.col("n_kept").isNull()).select("row")
    if rejected_or_duplicate.measured["n_repeated"]:
        duplicates = joined.filter("n_kept > 1").groupBy(*_ROW_KEY)
        result = result.union(
            duplicates.agg(
                F.min_by("row", F.col("row").cast("string")).alias("row")
            ).select("row")
        )
    return result.select("row.*")


def _id() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id")


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key, nesting the input columns in a struct to avoid name collisions."""
    return docs.select(_id(), row_hash(), F.struct("*").alias("row"))
