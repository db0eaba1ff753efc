"""Approximate nearest-neighbour search over samples, avoiding an all-pairs comparison.

Profiles are projected onto their leading principal components and assigned to k-means cells (an inverted-file index).
Each sample probes its nearest cells for candidates, and exact cosine similarity is computed only for those. The
required probe and candidate counts depend on the data, so they are calibrated to reach the target recall on a small
set of pilot samples, whose true neighbours are computed in one exact pass.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.models.pca import leading_components
from tallyseq.models.profiles import ProfileMatrix, centre_by_gene, iter_rows
from tallyseq.scaling.factors import Factor, list_array_to_matrix, total, unpack_matrix
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.settings import get_task_array_bytes
from tallyseq.sources.scratch import checkpoint, materialize

PROFILES_PER_SHARD = 2_000

_DIMENSIONS, _PROJECTION_PASSES = 80, 2
_PILOT_SAMPLES = 200
_INDEX_PASSES = 4
_GENES_PER_STRIPE = 1_024
_BYTES_PER_PAIR = 64
# A centred profile with a smaller norm is floating-point error and has no meaningful direction.
_MIN_NORM = 1e-6
_MATCHES_SCHEMA = "seeker long, match long, similarity double"


class SearchPlan(NamedTuple):
    """Search parameters: the cell centroids, and the number of cells to probe and candidates to keep per sample."""

    centres: np.ndarray
    depth: int
    n_candidates: int


def similar_samples(
    values: DataFrame, n_neighbors: int = 5, recall: float = 0.9, seed: int = 0
) -> DataFrame:
    """Return ``n_neighbors`` approximate nearest neighbours per sample, ranked by exact cosine similarity.

    ``recall`` is the approximate minimum fraction of true nearest neighbours to retrieve.
    """
    matrix = build_normalized_matrix(values)
    if matrix.samples.size < 2:
        schema = (
            "sample_id string, neighbor_rank int, neighbor_id string, similarity double"
        )
        return values.sparkSession.createDataFrame([], schema)
    vectors, plan = plan_search(matrix, n_neighbors, recall, seed)
    top_k = _top_matches(
        _exact_cosines(matrix, _find_candidates(vectors, plan)), n_neighbors
    )
    for key, id_col in (("seeker", "sample_id"), ("match", "neighbor_id")):
        top_k = top_k.join(
            matrix.samples.members.selectExpr(
                f"number AS {key}", f"sample_id AS {id_col}"
            ),
            key,
        )
    return top_k.select("sample_id", "neighbor_rank", "neighbor_id", "similarity")


def build_normalized_matrix(values: DataFrame) -> ProfileMatrix:
    """Build a matrix of centred, L2-normalised profiles, dropping those with a near-zero norm."""
    cells = centre_by_gene(values)
    norms = cells.groupBy("sample_id").agg(
        F.sqrt(F.sum(F.col("cell") ** 2)).alias("length")
    )
    valid_cells = attach(
        cells, norms.filter(F.col("length") >= _MIN_NORM), ["sample_id"]
    )
    return ProfileMatrix(
        valid_cells.withColumn("cell", F.col("cell") / F.col("length"))
    )


def plan_search(
    matrix: ProfileMatrix, n_neighbors: int, recall: float, seed: int
) -> tuple[Factor, SearchPlan]:
    """Return the projected vectors and a search plan calibrated to reach ``recall`` on the pilot samples."""
    vectors = leading_components(matrix, _DIMENSIONS, seed, _PROJECTION_PASSES).scores
    vectors_df = checkpoint(vectors.table("vector").select("number", "vector"))
    centroids = _collect_vectors(
        vectors_df, matrix.distinct_profiles(math.isqrt(matrix.samples.size), seed)
    )
    for _ in range(_INDEX_PASSES):
        centroids = _update_centroids(vectors, centroids)

    pilot = matrix.distinct_profiles(_PILOT_SAMPLES, seed + 1)
    cosines = matrix.times(matrix.times(matrix.samples.indicators(pilot))).table(
        "cosines"
    )
    pairs = cosines.select(
        F.col("number").alias("match"), F.posexplode("cosines")
    ).select(
        F.lit(np.array(pilot))[F.col("pos")].alias("seeker"),
        "match",
        F.col("col").alias("similarity"),
    )
    ground_truth = _top_matches(pairs, n_neighbors).toArrow()
    queries, matches = (
        _collect_vectors(vectors_df, ground_truth[side].to_pylist())
        for side in ("seeker", "match")
    )

    depths = (
        _rank_cells(queries, centroids) == _rank_cells(matches, centroids)[:, :1]
    ).argmax(axis=1) + 1
    thresholds = (queries * matches).sum(axis=1) + 1e-9
    ranks = (
        total(
            lambda rows: sum(
                (chunk @ queries.T > thresholds).sum(axis=0) for chunk in _parts(rows)
            ),
            vectors,
        )
        + 1
    )
    # Split the allowed recall loss evenly between cell probing and candidate selection.
    depth, n_candidates = (
        math.ceil(np.quantile(required, (1 + recall) / 2))
        for required in (depths, ranks)
    )
    return vectors, SearchPlan(centroids, depth, max(n_candidates, n_neighbors))


def _collect_vectors(vectors_df: DataFrame, indices: list[int]) -> np.ndarray:
    keys_df = vectors_df.sparkSession.createDataFrame(
        pa.table({"number": indices, "place": np.arange(len(indices))})
    )
    return list_array_to_matrix(
        vectors_df.join(F.broadcast(keys_df), "number")
        .toArrow()
        .sort_by("place")["vector"]
    )


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, 1 + len(rows) // 256)


def _rank_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Rank the cells from nearest to farthest for each vector. The first is the vector's assigned cell."""
    return np.argsort(-(vectors @ centroids.T).round(9), axis=1, kind="stable")


def _assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T).round(9).argmax(axis=1)


def _update_centroids(vectors: Factor, centroids: np.ndarray) -> np.ndarray:
    sums = total(
        lambda rows: (
            _assign_cells(rows, centroids) == np.arange(len(centroids))[:, None]
        )
        @ rows,
        vectors,
    )
    return sums / np.maximum(
        np.linalg.norm(sums, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _top_matches(matches: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` matches per query, excluding self-matches.

    Similarities are rounded so duplicate profiles tie exactly. Ties are broken by sample index, which follows id order.
    """
    pairs = matches.filter("seeker != match").withColumn(
        "similarity", F.rint(F.col("similarity") * 1e10) / 1e10
    )
    window = Window.partitionBy("seeker").orderBy(F.desc("similarity"), "match")
    return pairs.withColumn("neighbor_rank", F.row_number().over(window)).filter(
        F.col("neighbor_rank") <= size
    )


def _find_candidates(vectors: Factor, plan: SearchPlan) -> DataFrame:
    """Return each sample's top candidates in the projected space.

    Probe ``depth`` cells, or more if they contain too few candidates.
    """
    centroids, depth, n_candidates = plan
    sizes = total(
        lambda rows: np.bincount(
            _assign_cells(rows, centroids), minlength=len(centroids)
        ),
        vectors,
    )

    def assign_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch.slice(start, 256)
            for batch in batches
            for start in range(0, len(batch), 256)
        ):
            order = _rank_cells(list_array_to_matrix(rows["vector"]), centroids)
            mask = (np.arange(len(centroids)) < depth) | (
                sizes[order].cumsum(axis=1) - sizes[order] <= n_candidates
            )
            probed_cells = pa.ListArray.from_arrays(
                np.append(0, mask.sum(axis=1).cumsum()), order[mask]
            )
            yield rows.append_column("searched", probed_cells)

    def search_shard(shard: pa.Table) -> pa.Table:
        queries = shard.filter(pc.invert(shard["is_filed"]))
        indexed = shard.filter(shard["is_filed"]).sort_by("number")
        if not len(queries) or not len(indexed):
            return pa.table(
                {
                    "seeker": np.empty(0, int),
                    "match": np.empty(0, int),
                    "similarity": np.empty(0),
                }
            )
        products = (
            list_array_to_matrix(queries["vector"])
            @ list_array_to_matrix(indexed["vector"]).T
        ).round(10)
        top_k = np.argsort(-products, axis=1, kind="stable")[:, : n_candidates + 1]
        query_idx = np.repeat(np.arange(len(top_k)), top_k.shape[1])
        match_idx = top_k.ravel()
        columns = (
            queries["number"].take(query_idx),
            indexed["number"].take(match_idx),
            products[query_idx, match_idx],
        )
        return pa.table(list(columns), ["seeker", "match", "similarity"])

    vectors_df = vectors.table("vector").select("number", "profile_hash", "vector")
    probes = vectors_df.mapInArrow(
        assign_probes,
        "number long, profile_hash long, vector array<double>, searched array<long>",
    )
    shards = _build_shards(checkpoint(probes), n_candidates).groupBy(
        "cell", "filed_shard", "seeker_shard"
    )
    return materialize(
        _top_matches(
            shards.applyInArrow(search_shard, _MATCHES_SCHEMA), n_candidates
        ).select("seeker", "match")
    )


def _build_shards(probes: DataFrame, n_candidates: int) -> DataFrame:
    """Pair each cell's indexed vectors with the queries that probe it, in shards of bounded size.

    Only the first ``n_candidates + 1`` duplicates of a normalised profile are indexed, as the rest lose the tie-break.
    """
    queries = probes.select(
        "*", F.explode("searched").alias("cell"), F.lit(False).alias("is_filed")
    )
    duplicate_rank = F.row_number().over(
        Window.partitionBy("profile_hash").orderBy("number")
    )
    indexed = probes.withColumn("copy_no", duplicate_rank).filter(
        F.col("copy_no") <= n_candidates + 1
    )
    combined = queries.union(
        indexed.select(*probes.columns, F.col("searched")[0], F.lit(True))
    )
    is_indexed = F.col("is_filed")
    shard_counts = combined.groupBy("cell").agg(
        F.ceil(F.count_if(is_indexed) / PROFILES_PER_SHARD).alias("n_filed"),
        F.ceil(F.count_if(~is_indexed) / PROFILES_PER_SHARD).alias("n_seeker"),
    )
    sharded = Lookup(shard_counts.filter(F.col("n_filed") > 0), ["cell"]).attach(
        combined
    )
    for side, is_on_side in (("filed", is_indexed), ("seeker", ~is_indexed)):
        n_shards = F.col(f"n_{side}")
        hash_shard = F.array(F.pmod(F.xxhash64("number"), n_shards))
        all_shards = F.sequence(F.lit(0), n_shards - 1)
        sharded = sharded.withColumn(
            f"{side}_shard",
            F.explode(F.when(is_on_side, hash_shard).otherwise(all_shards)),
        )
    return sharded.select(
        "cell", "filed_shard", "seeker_shard", "is_filed", "number", "vector"
    )


def _exact_cosines(matrix: ProfileMatrix, pairs: DataFrame) -> DataFrame:
    """Compute the exact cosine similarity of each pair by summing partial dot products over stripes of genes.

    Pairs are shuffled to the profiles because the profiles are much larger. Each stripe is narrow enough to fit in
    task memory for all samples, and is replicated once per shard of millions of pairs.
    """
    densify = matrix.spreader()
    max_bytes = get_task_array_bytes(pairs.sparkSession)
    n_samples = matrix.samples.size
    block_size = matrix.samples.block_size
    genes = matrix.genes
    # Each task holds two copies of its stripe: the serialised slices and the assembled array.
    width = max(1, min(_GENES_PER_STRIPE, max_bytes // (2 * 8 * n_samples)))
    stripes_per_block = math.ceil(genes.block_size / width)
    n_stripes = genes.size // genes.block_size * stripes_per_block + math.ceil(
        genes.size % genes.block_size / width
    )
    n_shards = max(1, math.ceil(pairs.count() * _BYTES_PER_PAIR / max_bytes))

    def slice_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            cells = densify(row).cells
            sample_offset = row["sample_block"] * block_size
            for stripe, start in enumerate(
                range(0, cells.shape[1], width), row["gene_block"] * stripes_per_block
            ):
                tile_slice = cells[:, start : start + width]
                if tile_slice.any():
                    columns = [
                        [stripe],
                        [sample_offset],
                        [tile_slice.shape[1]],
                        [tile_slice.tobytes()],
                    ]
                    yield pa.record_batch(
                        columns, ["stripe", "first", "n_genes", "piece"]
                    )

    def multiply_stripe(
        key: tuple[pa.Scalar, ...], slices: pa.Table, candidates: pa.Table
    ) -> pa.Table:
        cells = np.zeros((n_samples, width))
        for row in iter_rows(slices.to_batches()):
            tile_slice = unpack_matrix(row["piece"], row["n_genes"])
            cells[row["first"] : row["first"] + len(tile_slice), : row["n_genes"]] = (
                tile_slice
            )
        lists = candidates["matches"].combine_chunks()
        queries = candidates["seeker"].take(lists.value_parent_indices()).to_numpy()
        matches = lists.flatten().to_numpy()
        chunks = zip(_parts(queries), _parts(matches))
        products = np.concatenate(
            [
                np.einsum("ij,ij->i", cells[query], cells[match])
                for query, match in chunks
            ]
        )
        # The first stripe also emits zeros, so pairs with no genes in common are not dropped.
        should_emit = (products != 0) | (key[0].as_py() == 0)
        return pa.table(
            {"seeker": queries, "match": matches, "similarity": products}
        ).filter(should_emit)

    def explode_range(size: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(size - 1)))

    slices = matrix.tiles.mapInArrow(
        slice_tiles, "stripe long, first long, n_genes long, piece binary"
    )
    slices = slices.withColumn("shard", explode_range(n_shards)).groupBy(
        "stripe", "shard"
    )
    candidates = pairs.groupBy("seeker").agg(F.collect_list("match").alias("matches"))
    candidates = candidates.withColumn("shard", F.col("seeker") % n_shards).withColumn(
        "stripe", explode_range(n_stripes)
    )
    partials = slices.cogroup(candidates.groupBy("stripe", "shard")).applyInArrow(
        multiply_stripe, _MATCHES_SCHEMA
    )
    return partials.groupBy("seeker", "match").agg(
        F.sum("similarity").alias("similarity")
    )
