"""K-means clusters of the sample profiles.

Several starts run side by side over all samples, as columns of the same products, and the tightest wins. Starting
centres depend only on the data and the seed, so the clusters can be reproduced on a cluster of any size.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.errors import ConvergenceError
from tallyseq.models.profiles import ProfileMatrix, Tile, centre_by_gene
from tallyseq.scaling.factors import MAX_WIDTH, Factor, map_rows, total
from tallyseq.scaling.lookup import attach
from tallyseq.sources.scratch import checkpoint

_N_INIT = 16
_MAX_PASSES = 300

# A start has settled once no more than this share of the samples is nearer to another cluster's mean than to its own.
_REASSIGNMENT_TOLERANCE = 0.01


def cluster_samples(values: DataFrame, n_clusters: int = 4, seed: int = 0) -> DataFrame:
    """Each sample's cluster, named after its first member, and its squared_distance to the cluster's mean."""
    matrix = ProfileMatrix(centre_by_gene(values))
    if matrix.sum_of_squares == 0:
        placed = matrix.samples.members.withColumn("place", F.lit([0.0, 0.0]))
    else:
        placed = _fit(matrix, n_clusters, seed).table("place")
    placed = checkpoint(
        placed.selectExpr(
            "sample_id", "int(place[0]) AS cluster", "place[1] AS squared_distance"
        )
    )
    clusters = placed.groupBy("cluster").agg(
        F.min("sample_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    named = attach(placed, clusters, ["cluster"])
    return named.select("sample_id", "cluster_id", "cluster_size", "squared_distance")


def _fit(matrix: ProfileMatrix, n_clusters: int, seed: int) -> Factor:
    """Lloyd's algorithm. Gives each sample's cluster and its squared distance to that cluster's exact mean."""
    n_starts = max(min(_N_INIT, MAX_WIDTH // n_clusters), 1)
    rng = np.random.default_rng(seed)
    candidates = matrix.distinct_profiles(n_starts * n_clusters, seed)
    shape = n_starts, min(n_clusters, len(candidates))
    seeds = np.concatenate(
        [rng.choice(candidates, shape[1], replace=False) for _ in range(n_starts)]
    )

    def nearest(distances: np.ndarray) -> np.ndarray:
        by_start = distances.reshape(-1, *shape).round(9)
        return (by_start.argmin(axis=2)[..., None] == np.arange(shape[1])).reshape(
            distances.shape
        )

    def tallies(members: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return (
            np.stack([members, members * distances, members > nearest(distances)])
            .sum(axis=1)
            .reshape(3, *shape)
        )

    distances = _distances_to_means(matrix, matrix.samples.indicators(seeds.tolist()))
    for _ in range(_MAX_PASSES):
        members = map_rows(nearest, distances)
        distances = _distances_to_means(matrix, members)
        sizes, misfits, leavers = total(tallies, members, distances)
        # A start that has lost a cluster is out of the running.
        best = int(
            np.where(
                sizes.all(axis=1), misfits.sum(axis=1) / matrix.sum_of_squares, np.inf
            )
            .round(9)
            .argmin()
        )
        if (
            sizes[best].all()
            and leavers[best].sum() <= _REASSIGNMENT_TOLERANCE * matrix.samples.size
        ):
            return _cluster_assignments(
                members, distances, slice(best * shape[1], (best + 1) * shape[1])
            )
    raise ConvergenceError(f"The clusters did not settle in {_MAX_PASSES} passes")


def _distances_to_means(matrix: ProfileMatrix, members: Factor) -> Factor:
    """The squared distance of every sample to the mean of each column's ``members``."""

    def products(tile: Tile, centres: np.ndarray) -> np.ndarray:
        return (tile.cells**2).sum(axis=1, keepdims=True) - 2 * tile.cells @ centres

    sizes = np.maximum(total(lambda rows: rows.sum(axis=0), members), 1)
    means = matrix.times(members, lambda tile, rows: tile.cells @ rows / sizes)
    lengths = total(lambda rows: (rows**2).sum(axis=0), means)
    # The terms cancel for a sample that is its cluster's mean, up to floating-point residue.
    return map_rows(
        lambda rows: (rows + lengths) * (rows + lengths > 1e-12 * lengths),
        matrix.times(means, products),
    )


def _cluster_assignments(members: Factor, distances: Factor, start: slice) -> Factor:
    def place(member: np.ndarray, distance: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [member[:, start].argmax(axis=1), (member * distance)[:, start].sum(axis=1)]
        )

    return map_rows(place, members, distances)
