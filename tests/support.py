"""Shared test helpers for locating data, building small inputs and comparing tables."""

import contextlib
import io
import os
import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyseq.queries.statements import render_statement
from tallyseq.sources.schemas import INPUT_SCHEMAS

TABLE_NAMES = [*INPUT_SCHEMAS, "count_matrix"]


class Stopped(Exception):
    """Raised to simulate a killed job."""


class QueryCase(NamedTuple):
    query: str
    data: str
    cramped: bool = False

    def __str__(self) -> str:
        return f"{self.query}-{self.data}{'-cramped' if self.cramped else ''}"


def parametrize_queries(
    *queries: str, data: Sequence[str] = ("made_up", "sf0.01"), cramped: bool = False
) -> pytest.MarkDecorator:
    """Parametrize a test with the ``result`` of each query on each dataset.

    If ``cramped`` is set, also run each query on the synthetic dataset in the resource-constrained session.
    """
    cases = [QueryCase(query, name) for name in data for query in queries]
    cases += [QueryCase(query, "made_up", cramped=True) for query in queries if cramped]
    return pytest.mark.parametrize("case", cases, ids=str)


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(rows: Iterable[Sequence | dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def count_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the physical plan. The DataFrame must not have been executed yet."""
    return len(re.findall(r"\bExchange ", get_query_plan(df)))


def run_sql(sql: str, folder: str | None = None, **tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over a data folder's input tables, with optional overrides from ``tables``."""
    stored_tables = {
        name: pq.read_table(f"{folder}/{name}.parquet")
        for name in TABLE_NAMES
        if folder and name in sql
    }
    with duckdb.connect() as connection:
        for name, table in (stored_tables | tables).items():
            connection.register(name, table)
        return pa.table(connection.sql(sql).arrow())


def get_expected_result(
    name: str, folder: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run the library's named SQL statement in DuckDB and return the result."""
    return run_sql(render_statement(name), folder, **tables)


def load_expression_matrix(folder: str) -> pd.DataFrame:
    """Load a data folder's log expression as a sample-by-gene matrix, with NaN for missing values."""
    return (
        get_expected_result("log_values", folder)
        .to_pandas()
        .pivot(index="sample_id", columns="gene_id", values="value")
    )


def load_labelled_matrix(folder: str) -> tuple[pd.DataFrame, pd.Series]:
    """Return the ``load_expression_matrix`` rows and ``is_tumor`` labels for samples with exactly one condition."""
    conditions = (
        get_expected_result("sample_sides", folder)
        .to_pandas()
        .query("is_tumor != is_normal")
        .set_index("sample_id")
    )
    matrix = load_expression_matrix(folder)
    matrix = matrix[matrix.index.isin(conditions.index)]
    return matrix, conditions.loc[matrix.index, "is_tumor"]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | pd.DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats with a tolerance."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert (
        actual.column_names == expected.column_names
    ), f"columns {actual.column_names}, not {expected.column_names}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    schema = pa.schema(
        [(field.name, _to_nullable_type(field.type)) for field in actual.schema]
    )
    actual, expected = _sort_table(actual.cast(schema)), _sort_table(
        expected.cast(schema)
    )
    for name, actual_col, expected_col in zip(
        schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-8,
                atol=1e-11,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                f"{name} differs: {next(pair for pair in pairs if pair[0][name] != pair[1][name])}"
            )


def _as_arrow(table: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(table, pd.DataFrame):
        return pa.Table.from_pandas(table, preserve_index=False)
    return table.toArrow() if isinstance(table, DataFrame) else table


def _to_nullable_type(data_type: pa.DataType) -> pa.DataType:
    return pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.take(
        pc.sort_indices(table, [(field.name, "ascending") for field in sort_fields])
    )
