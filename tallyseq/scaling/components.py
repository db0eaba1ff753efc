"""Connected components of a graph given as an edge list.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014), which converge in a polylogarithmic number of iterations regardless of graph diameter.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions import ColumnOrName
from tallyseq.scaling.lookup import attach
from tallyseq.settings import get_max_group_rows
from tallyseq.sources.scratch import checkpoint_with_count, materialize


def with_connected_component(
    nodes: DataFrame, id_column: str, edge_list: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column`` with the minimum id in each node's component, given a two-column ``edge_list``."""
    edges = _contract_edges(_orient_edges(edge_list, *edge_list.columns))
    while not _is_forest_of_stars(edges):
        edges = _contract_edges(_small_star(materialize(_large_star(edges))))
    roots = edges.distinct().toDF(id_column, output_column)
    return attach(nodes, roots, [id_column], "left").withColumn(
        output_column, F.coalesce(output_column, id_column)
    )


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the components connected by edges ``(src, dst)``, updating ``roots`` in place.

    Nodes are numbered from 0, and ``roots`` maps each node to the smallest node in its component.
    """
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _orient_edges(
    edge_list: DataFrame, src: ColumnOrName, dst: ColumnOrName
) -> DataFrame:
    """Direct each edge from the larger id to the smaller one and drop self-loops."""
    edges = edge_list.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent")
    )
    return edges.filter(F.col("node") != F.col("parent"))


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's children to its minimum parent."""
    joined = attach(
        edges,
        _get_min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return _orient_edges(joined, "node", F.coalesce("lowest", "parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    joined = attach(edges, _get_min_parents(edges), ["node"])
    child = F.when(F.col("parent") == F.col("lowest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return _orient_edges(joined, child, "lowest")


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has exactly one parent, treating each parent as its own parent."""
    with_self_loops = edges.union(edges.select("parent", "parent"))
    conflicts = (
        with_self_loops.groupBy("node")
        .agg((F.min("parent") != F.max("parent")).alias("torn"))
        .filter("torn")
    )
    return conflicts.isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each size-bounded partition of edges into stars, preserving connectivity and saving iterations."""
    edges, n_edges = checkpoint_with_count(edges.distinct())
    partitioned = edges.repartition(
        max(math.ceil(n_edges / get_max_group_rows(edges.sparkSession)), 1)
    )
    # The result depends on how the edges were partitioned, so materialize it before any downstream shuffle.
    return materialize(partitioned.mapInArrow(_contract_partition, edges.schema))


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        edges = pa.Table.from_batches(partition_batches)
        ids, endpoints = np.unique(
            np.concatenate([column.to_numpy() for column in edges.columns]),
            return_inverse=True,
        )
        roots = np.arange(len(ids))
        union_components(roots, *np.split(endpoints, 2))
        is_child = roots != np.arange(len(ids))
        yield pa.record_batch(
            [ids[is_child], ids[roots[is_child]]], schema=edges.schema
        )
