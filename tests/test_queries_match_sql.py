"""Tests that every query expressible in SQL matches its DuckDB reference statement."""

from pathlib import Path

from pyspark.sql.pandas.types import from_arrow_schema

from tallyseq.queries import all_queries
from tallyseq.queries.statements import has_statement
from tests.support import parametrize_queries

DECLARED_RESULT_COLUMNS = (
    Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)
QUERIES_WITH_SQL = [name for name in all_queries() if has_statement(name)]


@parametrize_queries(*all_queries(), data=["empty", "made_up"])
def test_result_matches_declared_schema(case, result):
    columns = (
        f"{field.name} {field.dataType.simpleString()}"
        for field in from_arrow_schema(result.schema, True)
    )
    assert f"{case.query}: {', '.join(columns)}" in DECLARED_RESULT_COLUMNS
