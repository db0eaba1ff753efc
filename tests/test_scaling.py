"""Tests that the direct and partitioned scaling primitives are exact on skewed data (a third of the rows on one key)."""

import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyseq.scaling import array_sums
from tallyseq.scaling.components import with_connected_component
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.scaling.medians import compute_grouped_median, compute_global_median
from tallyseq.scaling.ordering import (
    running_max,
    running_min,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from tallyseq.settings import MAX_BROADCAST_BYTES_KEY, MAX_GROUP_ROWS_KEY
from tests.support import frame, collect_sorted_rows

SCHEMA = "key string, id int, value double"


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    rng = random.Random(5)
    keys = (
        ["hot"] * 400
        + ["tied"] * 201
        + [f"k{rng.randrange(90)}" for _ in range(598)]
        + [""]
    )
    rng.shuffle(keys)
    return [
        (key, i, float(rng.randrange(2 if key == "tied" else 10_000)))
        for i, key in enumerate(keys)
    ]


def group_by_key(rows: list[tuple]) -> dict[str, list[tuple]]:
    return {
        key: list(group)
        for key, group in itertools.groupby(sorted(rows), lambda row: row[0])
    }


@pytest.mark.parametrize(
    ("limit", "join"),
    [(1_000, "BroadcastHash"), (100, "ShuffledHash"), (10, "SortMerge")],
)
def test_lookup_selects_join_strategy_by_size_and_matches_plain_join(
    spark, skewed, capsys, limit, join
):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, limit)
    session.conf.set(MAX_GROUP_ROWS_KEY, 7)
    df = frame(session, [*skewed, *[(None, 0, 0.0)] * 50], SCHEMA)
    lookup_df = frame(
        session,
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4), (None, 5)],
        "key string, n int",
    )
    lookup = Lookup(lookup_df, ["key"], total=F.sum("n"))
    assert (lookup.n_rows, lookup.measured["total"]) == (5, 15)
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert collect_sorted_rows(lookup.attach(df, how)) == collect_sorted_rows(
            df.join(lookup_df, "key", how)
        )
    lookup.attach(df).explain()
    assert f"{join}Join [key" in capsys.readouterr().out


def test_lookup_size_includes_binary_arrays(spark):
    lookup_df = frame(
        spark,
        [("a", [b"x" * 1000, None, b"y" * 500]), ("b", None)],
        "key string, parts array<binary>",
    )
    assert 1500 < Lookup(lookup_df, ["key"]).n_bytes < 1700


def test_large_lookup_is_broadcast_when_few_keys_match(spark, capsys):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_BYTES_KEY, 1_000)
    joined = attach(
        session.range(-1, 2),
        session.range(500).selectExpr("id", "id * 2 AS twice"),
        ["id"],
        "left",
    )
    joined.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert collect_sorted_rows(joined) == [(-1, None), (0, 0), (1, 2)]


def test_lookup_too_large_to_broadcast_distributes_identical_rows_across_partitions(
    cramped_spark,
):
    duplicates = cramped_spark.range(0, 3_000, 1, 30).select(
        F.when(F.col("id") >= 0, "hot").alias("key")
    )
    joined = attach(
        duplicates, frame(cramped_spark, [("hot", 1)], "key string, n int"), ["key"]
    )
    partition_sizes = [
        size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000 and max(partition_sizes) < 2_000


def test_running_aggregates(either_spark, skewed):
    aggregates = {
        "total": running_sum("value"),
        "least": running_min("value"),
        "most": running_max("value"),
    }
    expected = []
    for group in group_by_key(skewed).values():
        for i, row in enumerate(group):
            preceding = [value for *_, value in group[:i]]
            expected.append(
                (
                    *row,
                    sum(preceding),
                    min(preceding, default=None),
                    max(preceding, default=None),
                )
            )
    assert (
        collect_sorted_rows(
            with_running_aggregates(
                frame(either_spark, skewed, SCHEMA), ["key"], ["id"], **aggregates
            )
        )
        == expected
    )


def test_global_row_numbers_are_consecutive(either_spark, skewed):
    numbered = with_row_number(
        frame(either_spark, skewed, SCHEMA), [], [F.desc("value"), "id"], "position"
    )
    sorted_rows = sorted(skewed, key=lambda row: (-row[2], row[1]))
    assert collect_sorted_rows(numbered, "position", "id") == [
        (i, row[1]) for i, row in enumerate(sorted_rows, start=1)
    ]


def test_medians_are_exact(either_spark, skewed):
    df = frame(either_spark, skewed, SCHEMA)
    expected = [
        (key, statistics.median(row[2] for row in group), len(group))
        for key, group in group_by_key(skewed).items()
    ]
    assert (
        collect_sorted_rows(compute_grouped_median(df, ["key"], "value", F.count("*")))
        == expected
    )
    assert compute_global_median(df, F.col("value")) == statistics.median(
        row[2] for row in skewed
    )
    assert compute_global_median(df, F.lit(None).cast("double")) is None


def test_connected_components_span_long_chains_across_partitions(cramped_spark):
    names = [f"n{i:03d}" for i in range(400)]
    random.Random(7).shuffle(names)
    chain = names[:250]
    star = names[250:398]
    isolated = names[398:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    nodes = frame(cramped_spark, zip(names), "name string")
    actual = with_connected_component(
        nodes,
        "name",
        frame(cramped_spark, edges, "a string, b string").repartition(6),
        "root",
    )
    components = [chain, star, *zip(isolated)]
    assert collect_sorted_rows(actual) == sorted(
        (name, min(component)) for component in components for name in component
    )


def test_tree_reduce_sums_arrays(spark):
    parts = frame(
        spark,
        [(i, np.array([i, 1.0]).tobytes()) for i in range(300)],
        "part int, packed binary",
    )
    partial_sums = [
        row["packed"]
        for row in array_sums.tree_reduce_parts(parts, [], 300, n_cells=2).collect()
    ]
    assert len(partial_sums) <= array_sums.MAX_FAN_IN
    assert array_sums.sum_packed_arrays(partial_sums).tolist() == [sum(range(300)), 300]
