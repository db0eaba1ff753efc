"""Tests that final streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from tallyseq.sources.inputs import read_input, stream_input
from tallyseq.sources.store import TableStore
from tallyseq.streaming import monitors, warehouse
from tests.support import Stopped, assert_same_rows, get_expected_result, frame


@pytest.fixture
def data(data_folders) -> str:
    return data_folders["made_up"]


@pytest.fixture
def follow(spark, data, tmp_path, folder, monkeypatch):
    """Stream a table in three micro-batches, failing the query just before the second commit and, on retry, just after it."""
    original_commit = TableStore.commit
    outcomes = ["survives", "dies before", "dies after", "survives"]

    def flaky_commit(store: TableStore, **notes) -> None:
        outcome = outcomes.pop(0)
        if outcome != "dies before":
            original_commit(store, **notes)
        if outcome != "survives":
            raise Stopped

    def run_stream(
        table: str, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> TableStore:
        rows = pq.read_table(f"{data}/{table}.parquet")
        source_dir = Path(tmp_path, f"{table}.parquet")
        source_dir.mkdir()
        for i in range(3):
            pq.write_table(rows[i::3], source_dir / f"{i}.parquet")
        monkeypatch.setattr(TableStore, "commit", flaky_commit)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="Stopped"):
                start_query(
                    stream_input(spark, tmp_path, table, files_per_batch=1)
                ).awaitTermination()
        start_query(
            stream_input(spark, tmp_path, table, files_per_batch=1)
        ).awaitTermination()
        assert not outcomes
        return TableStore(spark, folder)

    return run_stream


def assert_table_matches_sql(df: DataFrame, statement_name: str, data: str) -> None:
    expected = get_expected_result(statement_name, data)
    assert_same_rows(df.select(*expected.column_names), expected)


def test_load_monitor(follow, data, folder):
    store = follow(
        "expression_loads", lambda loads: monitors.monitor_loads(loads, folder)
    )
    assert_table_matches_sql(
        store.read(monitors.DAILY_LOADS_TABLE), "stream_load_monitor", data
    )


def test_platform_monitor(spark, follow, data, folder):
    metadata = read_input(spark, data, "sample_metadata")
    store = follow(
        "read_counts",
        lambda counts: monitors.monitor_platforms(counts, metadata, folder),
    )
    assert_table_matches_sql(
        store.read(monitors.PLATFORM_WINDOWS_TABLE), "stream_platform_drift", data
    )
