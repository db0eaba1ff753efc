"""Tests for input validation, the table store and scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyseq.errors import ConcurrentWriteError, SchemaError
from tallyseq.settings import BUCKET_BYTES_KEY
from tallyseq.sources import schemas
from tallyseq.sources.filesystem import FileSystem
from tallyseq.sources.inputs import read_input
from tallyseq.sources.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_folder
from tallyseq.sources.store import BUCKET_COLUMN, TableStore
from tests.support import Stopped, data_dir, frame, collect_sorted_rows


def test_conform_to_schema_widens_numeric_types_and_reports_all_errors(spark):
    counts = frame(
        spark,
        [(3, "G", "S", "x")],
        "raw_count int, GENE_ID string, sample_id string, extra string",
    )
    assert collect_sorted_rows(
        schemas.conform_to_schema(counts, schemas.COUNTS_SCHEMA, "the counts")
    ) == [("G", "S", 3.0)]
    with pytest.raises(
        SchemaError, match="sample_id is missing; raw_count is string, not double"
    ):
        schemas.conform_to_schema(
            counts.selectExpr("gene_id", "extra AS raw_count"),
            schemas.COUNTS_SCHEMA,
            "the counts",
        )


def test_small_input_is_partitioned_evenly_across_cores(spark):
    partition_sizes = (
        read_input(spark, data_dir("sf0.01"), "read_counts", spread=True)
        .groupBy(F.spark_partition_id())
        .count()
    )
    partition_sizes = [size for _, size in partition_sizes.collect()]
    assert len(partition_sizes) == spark.sparkContext.defaultParallelism and max(
        partition_sizes
    ) < 1.5 * min(partition_sizes)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in uri
        for uri in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_folder(cluster_session, "rows")


def test_writes_become_visible_together_on_commit(spark, folder):
    store = TableStore(spark, folder)
    store.replace("one", spark.range(2))
    store.append("other", spark.range(1))
    store.append("other", spark.range(1))
    assert TableStore(spark, folder).tables() == []

    store.commit(reason="test")
    assert TableStore(spark, folder).notes == {"reason": "test"}
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/other")) == [(0,), (0,)]
    assert collect_sorted_rows(spark.read.parquet(f"{folder}/one")) == [(0,), (1,)]


@pytest.mark.parametrize("n_renames", range(4))
def test_next_job_completes_interrupted_commit(spark, folder, monkeypatch, n_renames):
    def write_batch(store: TableStore, batch_id: int) -> None:
        store.replace("latest", spark.range(batch_id, batch_id + 1, 1, 1))
        store.append("all", spark.range(2 * batch_id, 2 * batch_id + 2, 1, 2))
        store.commit()

    original_rename = FileSystem.rename
    allowed_renames = iter(range(n_renames))

    def failing_rename(*args) -> None:
        if next(allowed_renames, None) is None:
            raise Stopped
        original_rename(*args)

    write_batch(TableStore(spark, folder), 0)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FileSystem, "rename", failing_rename)
        write_batch(TableStore(spark, folder), 1)
    store = TableStore(spark, folder)
    assert (
        collect_sorted_rows(store.read("latest")),
        collect_sorted_rows(store.read("all")),
    ) == ([(1,)], list(zip(range(4))))


def test_table_can_be_overwritten_with_rows_read_from_it(spark, folder):
    store = TableStore(spark, folder)
    old = store.replace("numbers", spark.range(2))
    new = store.replace("numbers", old.selectExpr("id + 10"))
    assert (collect_sorted_rows(old), collect_sorted_rows(new)) == (
        [(0,), (1,)],
        [(10,), (11,)],
    )


def test_store_rejects_concurrent_write_and_schema_mismatch(spark, folder):
    first_writer = TableStore(spark, folder)
    second_writer = TableStore(spark, folder)
    first_writer.append("numbers", spark.range(1))
    first_writer.commit()
    with pytest.raises(ConcurrentWriteError):
        second_writer.commit()
    with pytest.raises(SchemaError):
        first_writer.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_merge_rewrites_only_affected_buckets_and_rebuckets_as_table_grows(
    spark, folder
):
    session = spark.newSession()
    session.conf.set(BUCKET_BYTES_KEY, 2_000)
    store = TableStore(session, folder)

    def merge(start: int, end: int) -> list[int] | None:
        buckets = store.merge(
            "numbers",
            session.range(start, end),
            "id",
            lambda old, new: old.union(new).distinct(),
        )
        store.commit()
        return buckets

    assert (merge(0, 0), merge(0, 6), merge(5, 8), merge(0, 0), merge(8, 5_000)) == (
        None,
        [0],
        [0],
        [],
        None,
    )
    assert store.read_buckets("numbers").select(BUCKET_COLUMN).distinct().count() > 4
    assert len(merge(5_000, 5_001)) == 1
    assert collect_sorted_rows(
        session.read.parquet(store.path("numbers")), "id"
    ) == list(zip(range(5_001)))
