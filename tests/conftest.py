from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from tallyseq.queries import all_queries
from tallyseq.session import build_local_session
from tallyseq.settings import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from tallyseq.sources.store import TableStore
from tests import made_up
from tests.support import QueryCase, Stopped, data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*, 2]",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "FATAL",
    }
    session = build_local_session(cores=8, settings=settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark: SparkSession) -> SparkSession:
    """Return a session with size limits low enough that small inputs use the salting, slicing and sketching paths."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, 0)
    session.conf.set(MAX_GROUP_ROWS_KEY, 7)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture
def session_with(spark: SparkSession) -> Callable[[dict[str, int]], SparkSession]:
    """Return a factory for sessions with custom size limits."""

    def create_session(settings: dict[str, int]) -> SparkSession:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return session

    return create_session


@pytest.fixture(params=["spark", "cramped_spark"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[[int], None]:
    """Return a function that makes the nth subsequent commit raise ``Stopped``, simulating a job crash."""

    def inject_failure(nth: int = 1) -> None:
        original_commit = TableStore.commit
        failure_schedule = [False] * (nth - 1) + [True]

        def failing_commit(store: TableStore, **notes) -> None:
            if failure_schedule and failure_schedule.pop(0):
                raise Stopped
            original_commit(store, **notes)

        monkeypatch.setattr(TableStore, "commit", failing_commit)

    return inject_failure


@pytest.fixture(scope="session")
def data_folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    tables = made_up.tables()
    return {
        "made_up": made_up.write(tables, tmp_path_factory.mktemp("made_up")),
        "empty": made_up.write(
            {name: rows[:0] for name, rows in tables.items()},
            tmp_path_factory.mktemp("empty"),
        ),
        **{
            dataset_dir.name: str(dataset_dir)
            for dataset_dir in Path(data_dir("")).iterdir()
        },
    }


@pytest.fixture
def data(case: QueryCase, data_folders: dict[str, str]) -> str:
    return data_folders[case.data]


@pytest.fixture
def result(case: QueryCase, started_cases: dict[QueryCase, Future]) -> pa.Table:
    """Return the query result for the test's ``case``."""
    return started_cases[case].result()


@pytest.fixture(scope="module")
def started_cases(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    cramped_spark: SparkSession,
    data_folders: dict[str, str],
) -> Iterator[dict[QueryCase, Future]]:
    """Run the module's selected cases concurrently, since single-threaded planning dominates small queries."""

    def run_query(case: QueryCase) -> pa.Table:
        return all_queries()[case.query](
            cramped_spark if case.cramped else spark, data_folders[case.data]
        ).toArrow()

    test_items = (
        item
        for item in request.session.items
        if item.module is request.module and "result" in item.fixturenames
    )
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, case)
        for case in dict.fromkeys(item.callspec.params["case"] for item in test_items)
    }
    pool.shutdown(cancel_futures=True)
