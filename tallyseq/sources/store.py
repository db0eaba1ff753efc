"""A job's output folder: plain Parquet tables at ``FOLDER/TABLE`` with all-or-nothing, multi-table commits.

Spark's overwrite mode deletes a table before rewriting it, so a failure mid-write loses the table. This store first
writes to a staging directory under ``_history``. A commit logs the pending moves, then renames the staged data into
place and archives the data it replaces. A job that fails before its commit leaves the tables unchanged, and an
interrupted commit is rolled forward the next time the store is opened. Nothing is deleted.

A folder supports one writer at a time, and opening a store counts as a write. Readers need only the table's path.
"""

import json
import math
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyseq.errors import ConcurrentWriteError, SchemaError
from tallyseq.settings import get_bucket_bytes
from tallyseq.sources.filesystem import FileSystem

# Partition column for tables that support merges, derived from a hash of the bucket key.
BUCKET_COLUMN = "bucket"

_TYPICAL_ROW_BYTES = 32
# Large pages let zstd compress the sequence of gene IDs repeated in every sample. A large dictionary would mask it.
_LONG_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": "200000",
    "parquet.dictionary.page.size": str(128 * 1024),
}

# Final transform before a bucketed write, given the bucket count. Its shuffle co-locates each bucket in a few tasks.
BucketPartitioner = Callable[[DataFrame, int], DataFrame]


class TableStore:
    """The tables in an output folder, as of the latest commit plus this instance's uncommitted writes.

    ``notes`` holds metadata committed with the tables, such as the last completed batch ID. DataFrames read
    before a commit must be read again after it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._files = FileSystem(spark, self.folder)
        log_files = self._files.names(f"{self.folder}/_commits")
        self.version = max(
            (
                int(name.removesuffix(".json"))
                for name in log_files
                if name.endswith(".json")
            ),
            default=0,
        )
        state = (
            json.loads(self._files.read_text(self._record("json")))
            if self.version
            else {}
        )
        self._tables: dict[str, dict[str, Any]] = state.get("tables", {})
        self.notes: dict[str, Any] = state.get("notes", {})
        self._drafted: dict[str, DataFrame] = {}
        self._moves: list[tuple[str, str, bool]] = []
        if self.version and not self._files.exists(self._record("done")):
            self._carry_out(state["moves"])

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def path(self, table: str) -> str:
        """Return the path of the table's committed data, which any Parquet reader can load."""
        return f"{self.folder}/{table}"

    def read(self, table: str) -> DataFrame:
        return self.read_buckets(table).drop(BUCKET_COLUMN)

    def read_buckets(
        self, table: str, buckets: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given buckets, or the whole table if None, including ``BUCKET_COLUMN`` if present."""
        df = (
            self._drafted[table]
            if table in self._drafted
            else self._read(table, self._schema(table))
        )
        return df if buckets is None else df.filter(F.col(BUCKET_COLUMN).isin(buckets))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage."""
        staging_dir = self._write(table, df, partition_by)
        if partition_by and not any(
            "=" in name for name in self._files.names(self.path(staging_dir))
        ):
            # An empty DataFrame writes no partitions, but readers need at least one file to infer the schema.
            placeholder_dir = (
                f"{staging_dir}/{BUCKET_COLUMN}=0"
                if BUCKET_COLUMN in partition_by
                else staging_dir
            )
            df.limit(0).drop(BUCKET_COLUMN).write.mode("append").parquet(
                self.path(placeholder_dir)
            )
        self._tables[table] = {"schema": df.schema.jsonValue()}
        self._drafted[table] = self._read(staging_dir, df.schema)
        self._moves.append((staging_dir, table, True))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to an unpartitioned table and return only the new rows, read back from storage."""
        if table not in self:
            return self.replace(table, df)
        staging_dir = self._write(table, self._matching(table, df))
        appended_df = self._read(staging_dir, self._schema(table))
        self._drafted[table] = self.read(table).union(appended_df)
        self._moves.append((staging_dir, table, False))
        return appended_df

    def replace_bucketed(
        self,
        table: str,
        df: DataFrame,
        key: str,
        max_rows: int,
        partitioner: BucketPartitioner | None = None,
    ) -> DataFrame:
        """Overwrite the table, bucketing by ``key`` for later merges. The bucket count is sized for ``max_rows``."""
        n_buckets = math.ceil(
            max_rows * _TYPICAL_ROW_BYTES / get_bucket_bytes(self.spark)
        )
        return self._replace_in(table, df, key, n_buckets, partitioner)

    def replace_buckets(
        self, table: str, df: DataFrame, buckets: Sequence[int] | None
    ) -> None:
        """Overwrite the given buckets, or the whole table if None. ``df`` must include ``BUCKET_COLUMN``."""
        if buckets is None:
            self.replace(table, df, [BUCKET_COLUMN])
        elif buckets:
            staging_dir = self._write(table, self._matching(table, df), [BUCKET_COLUMN])
            unchanged_df = self.read_buckets(table).filter(
                ~F.col(BUCKET_COLUMN).isin(buckets)
            )
            self._drafted[table] = unchanged_df.union(
                self._read(staging_dir, self._schema(table))
            )
            for bucket in buckets:
                self._files.make_folder(
                    self.path(f"{staging_dir}/{BUCKET_COLUMN}={bucket}")
                )
                self._moves.append(
                    (
                        f"{staging_dir}/{BUCKET_COLUMN}={bucket}",
                        f"{table}/{BUCKET_COLUMN}={bucket}",
                        True,
                    )
                )

    def merge(
        self,
        table: str,
        updates_df: DataFrame,
        key: str,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        partitioner: BucketPartitioner | None = None,
    ) -> list[int] | None:
        """Merge ``updates_df`` into a table bucketed by ``key``, reading and rewriting only the affected buckets.

        Those buckets are overwritten with ``merge_fn(existing_df, updates_df)``; ``updates_df`` is evaluated twice.
        Returns the rewritten bucket IDs, or None after a full rewrite, which happens on the first merge and whenever
        the table has doubled in size. All written rows pass through ``partitioner``, which must be idempotent.
        """
        if "n_buckets" not in self._tables.get(table, {}):
            existing_df = self.read(table) if table in self else updates_df.limit(0)
            self.replace_bucketed(
                table,
                merge_fn(existing_df, updates_df),
                key,
                updates_df.count(),
                partitioner,
            )
            return None
        n_buckets = self._tables[table]["n_buckets"]
        target_bytes = get_bucket_bytes(self.spark)
        buckets = sorted(
            updates_df.agg(F.collect_set(_bucket_id(key, n_buckets))).first()[0]
        )
        n_moves = len(self._moves)
        merged_df = merge_fn(
            self.read_buckets(table, buckets).drop(BUCKET_COLUMN), updates_df
        )
        self.replace_buckets(
            table,
            _repartition_by_bucket(merged_df, key, n_buckets, partitioner),
            buckets,
        )

        bytes_written = sum(
            self._files.size(self.path(staging_dir))
            for staging_dir, _, _ in self._moves[n_moves:]
        )
        if bytes_written > 2 * target_bytes * len(buckets):
            required_buckets = math.ceil(
                max(bytes_written, self._files.size(self.path(table))) / target_bytes
            )
            if required_buckets > 2 * n_buckets:
                self._replace_in(
                    table, self.read(table), key, required_buckets, partitioner
                )
                return None
        return buckets

    def commit(self, **notes: Any) -> None:
        """Commit all pending writes together with the metadata in ``notes``."""
        self.notes.update(notes)
        state = json.dumps(
            {"tables": self._tables, "notes": self.notes, "moves": self._moves}
        )
        if not self._files.publish_text(self._record("json", ahead=1), state):
            raise ConcurrentWriteError(
                f"{self.folder} changed after this job read it; run the job again"
            )
        self.version += 1
        moves, self._moves, self._drafted = self._moves, [], {}
        self._carry_out(moves)

    def _carry_out(self, moves: Sequence[tuple[str, str, bool]]) -> None:
        """Move staged data into place, overwriting or appending to each target. Safe to retry after a failure."""
        for staging_dir, target_dir, overwrite in moves:
            staging_dir = self.path(staging_dir)
            target_dir = self.path(target_dir)
            if not overwrite:
                for name in self._files.names(staging_dir):
                    if name.endswith(".parquet"):
                        self._files.rename(
                            f"{staging_dir}/{name}", f"{target_dir}/{name}"
                        )
            elif self._files.exists(staging_dir):
                if self._files.exists(target_dir):
                    self._files.rename(target_dir, f"{staging_dir}.replaced")
                self._files.rename(staging_dir, target_dir)
        self._files.publish_text(self._record("done"), "")

    def _replace_in(
        self,
        table: str,
        df: DataFrame,
        key: str,
        n_buckets: int,
        partitioner: BucketPartitioner | None,
    ) -> DataFrame:
        written_df = self.replace(
            table,
            _repartition_by_bucket(df, key, max(n_buckets, 1), partitioner),
            [BUCKET_COLUMN],
        )
        self._tables[table]["n_buckets"] = max(n_buckets, 1)
        return written_df

    def _schema(self, table: str) -> StructType:
        if table not in self:
            raise KeyError(
                f"{self.folder} has no table {table}; it has {self.tables()}"
            )
        return StructType.fromJson(self._tables[table]["schema"])

    def _matching(self, table: str, df: DataFrame) -> DataFrame:
        expected_types = {
            field.name: field.dataType.simpleString() for field in self._schema(table)
        }
        if dict(df.dtypes) != expected_types:
            raise SchemaError(
                f"Cannot add rows of {dict(df.dtypes)} to {table}, which has {expected_types}"
            )
        return df.select(*expected_types)

    def _read(self, relative_path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(relative_path))
            .select(*schema.names)
        )

    def _write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> str:
        staging_dir = f"_history/{self.version + 1:06d}-{table}-{uuid.uuid4().hex[:12]}"
        options = (
            _LONG_TABLE_OPTIONS if {"gene_id", "sample_id"} <= set(df.columns) else {}
        )
        df.write.options(**options).parquet(
            self.path(staging_dir), partitionBy=list(partition_by) or None
        )
        return staging_dir

    def _record(self, extension: str, ahead: int = 0) -> str:
        return f"{self.folder}/_commits/{self.version + ahead:06d}.{extension}"


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets)).cast("int")


def _repartition_by_bucket(
    df: DataFrame, key: str, n_buckets: int, partitioner: BucketPartitioner | None
) -> DataFrame:
    """Cluster rows by bucket to limit file count. Defaults to a rebalance, which splits large buckets across tasks."""
    df = partitioner(df, n_buckets) if partitioner else df
    if n_buckets == 1:
        return df.withColumn(BUCKET_COLUMN, F.lit(0))
    df = df.withColumn(BUCKET_COLUMN, _bucket_id(key, n_buckets))
    return df if partitioner else df.hint("rebalance", BUCKET_COLUMN)
