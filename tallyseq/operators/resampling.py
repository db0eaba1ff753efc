"""Permutation tests and bootstrap confidence intervals for each gene's tumour-normal log2 fold change.

Each replicate assigns one weight per sample, shared by all genes, so all replicates can be computed by multiplying
the gene-by-sample value matrix by a sample-by-replicate weight matrix. Tasks multiply tiles of bounded size. The
weight matrix is never materialized: each task generates the rows for its own chunk of samples from the seed.
"""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.operators.catalogue import get_labelled_samples
from tallyseq.operators.significance import has_min_values, summarize_by_label
from tallyseq.scaling.lookup import Lookup
from tallyseq.scaling.ordering import with_row_number

SAMPLES_PER_CHUNK = 4_096
_GENES_PER_TILE = 256
_TIE_TOLERANCE = 1e-9


def run_permutation_test(
    values: DataFrame, metadata: DataFrame, n_permutations: int = 500, seed: int = 0
) -> DataFrame:
    """Compute a two-sided p-value for each gene's log2 fold change by uniformly permuting the sample labels.

    A permutation that leaves a gene with no values for one label counts as at least as extreme as the observed change.
    """
    cohort = _build_cohort_lookup(values, metadata, by_label=False)
    n_samples = cohort.n_rows
    n_tumor = cohort.measured["n_tumor"]
    labelled = cohort.attach(values)
    tumor = F.when(F.col("is_tumor"), F.col("value"))
    normal = F.when(~F.col("is_tumor"), F.col("value"))
    observed = labelled.groupBy("gene_id").agg(
        (F.avg(tumor) - F.avg(normal)).alias("log2_fold_change"),
        F.sum("value").alias("gene_total"),
        F.count("*").alias("gene_weight"),
    )
    genes = Lookup(observed.where(F.col("log2_fold_change").isNotNull()), ["gene_id"])

    def generate_weights(_: int, chunk: int) -> np.ndarray:
        return permute_labels(n_samples, n_tumor, chunk, n_permutations, [seed])

    total, weight = F.col("total"), F.col("weight")
    normal_mean = F.try_divide(
        F.col("gene_total") - total, F.col("gene_weight") - weight
    )
    is_less_extreme = (
        F.abs(F.try_divide(total, weight) - normal_mean)
        < F.abs("log2_fold_change") - _TIE_TOLERANCE
    )
    p_value = (1 + n_permutations - F.count_if(is_less_extreme)) / (1 + n_permutations)
    sums = _compute_weighted_sums(labelled, genes, generate_weights).groupBy(
        "gene_id", "replicate"
    )
    replicates = genes.attach(
        sums.agg(F.sum(total).alias("total"), F.sum(weight).alias("weight"))
    )
    return replicates.groupBy("gene_id", "log2_fold_change").agg(
        p_value.alias("p_value")
    )


def compute_bootstrap_intervals(
    values: DataFrame,
    metadata: DataFrame,
    n_resamples: int = 200,
    min_values: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Bootstrap the standard error and 95% confidence interval of each gene's log2 fold change, stratified by label."""
    cohort = _build_cohort_lookup(values, metadata, by_label=True)
    arm_sizes = cohort.n_rows - cohort.measured["n_tumor"], cohort.measured["n_tumor"]
    labelled = cohort.attach(values)
    observed = summarize_by_label(labelled).where(has_min_values(min_values))
    genes = Lookup(
        observed.select("gene_id", "n_tumor", "n_normal", "log2_fold_change"),
        ["gene_id"],
    )

    def generate_weights(arm: int, chunk: int) -> np.ndarray:
        return draw_bootstrap_counts(arm_sizes[arm], chunk, n_resamples, [seed, arm])

    normal_mean, tumor_mean = (
        F.expr(
            f"try_divide(sum(total) FILTER (WHERE arm = {arm}), sum(weight) FILTER (WHERE arm = {arm}))"
        )
        for arm in (0, 1)
    )
    ci_bounds = F.percentile("change", [0.025, 0.975])
    intervals = (
        _compute_weighted_sums(labelled, genes, generate_weights)
        .groupBy("gene_id", "replicate")
        .agg((tumor_mean - normal_mean).alias("change"))
        .groupBy("gene_id")
        .agg(
            F.stddev_samp("change").alias("std_error"),
            ci_bounds[0].alias("ci_low"),
            ci_bounds[1].alias("ci_high"),
        )
    )
    return genes.frame.join(intervals, "gene_id")


def _build_cohort_lookup(
    values: DataFrame, metadata: DataFrame, by_label: bool
) -> Lookup:
    """Build a lookup that assigns each labelled sample with values to an arm, a chunk and a slot in that chunk.

    An arm is an independently resampled stratum. With ``by_label``, the arms are normal (0) and tumour (1);
    otherwise all samples share one arm.
    """
    samples = get_labelled_samples(metadata).join(
        values.select("sample_id").distinct(), "sample_id"
    )
    arm = F.col("is_tumor").cast("int") if by_label else F.lit(0)
    numbered = with_row_number(
        samples.withColumn("arm", arm), ["arm"], ["sample_id"], "position"
    )
    chunked = numbered.selectExpr(
        "* EXCEPT (position)",
        f"(position - 1) DIV {SAMPLES_PER_CHUNK} AS chunk",
        f"(position - 1) % {SAMPLES_PER_CHUNK} AS slot",
    )
    return Lookup(chunked, ["sample_id"], n_tumor=F.count_if("is_tumor"))


def _compute_weighted_sums(
    labelled: DataFrame, genes: Lookup, weight_fn: Callable[[int, int], np.ndarray]
) -> DataFrame:
    """Compute the weighted sum (``total``) and sum of weights (``weight``) per gene, arm, chunk and replicate."""

    def multiply_tile(key: tuple[int, int, int], tile: pd.DataFrame) -> pd.DataFrame:
        arm, chunk, _ = map(int, key)
        weights = weight_fn(arm, chunk)
        row_indices, gene_ids = pd.factorize(tile["gene_id"])
        value_matrix, presence_mask = np.zeros((2, len(gene_ids), len(weights)))
        value_matrix[row_indices, tile["slot"]] = tile["value"]
        presence_mask[row_indices, tile["slot"]] = 1
        products = {
            "total": list(value_matrix @ weights),
            "weight": list(presence_mask @ weights),
        }
        return pd.DataFrame({"gene_id": gene_ids, "arm": arm, **products})

    n_tiles = max(1, math.ceil(genes.n_rows / _GENES_PER_TILE))
    tile = F.pmod(F.xxhash64("gene_id"), F.lit(n_tiles)).alias("tile")
    return (
        genes.attach(labelled, "left_semi")
        .select("gene_id", "value", "arm", "chunk", "slot", tile)
        .groupBy("arm", "chunk", "tile")
        .applyInPandas(
            multiply_tile,
            "gene_id string, arm int, total array<double>, weight array<double>",
        )
        .select(
            "gene_id",
            "arm",
            "weight",
            F.posexplode("total").alias("replicate", "total"),
        )
        .withColumn("weight", F.get("weight", F.col("replicate")))
    )


def permute_labels(
    n_samples: int, n_tumor: int, chunk: int, n_replicates: int, seed: list[int]
) -> np.ndarray:
    """Return one chunk's sample-by-replicate matrix of permuted labels (1 for tumour, 0 for normal)."""
    rng, chunk_size, tumor_counts = _allocate_chunk_draws(
        n_samples,
        chunk,
        np.full(n_replicates, n_tumor),
        seed,
        np.random.Generator.hypergeometric,
    )
    return rng.permuted(np.arange(chunk_size)[:, None] < tumor_counts, axis=0).astype(
        float
    )


def draw_bootstrap_counts(
    n_samples: int, chunk: int, n_replicates: int, seed: list[int]
) -> np.ndarray:
    """Return one chunk's sample-by-replicate count matrix, where each replicate makes ``n_samples`` draws in total."""

    def split_draws(
        rng: np.random.Generator, n_left: int, n_right: int, draws: np.ndarray
    ) -> np.ndarray:
        return rng.binomial(draws, n_left / (n_left + n_right))

    rng, size, n_draws = _allocate_chunk_draws(
        n_samples, chunk, np.full(n_replicates, n_samples), seed, split_draws
    )
    return rng.multinomial(n_draws, np.full(size, 1 / size)).T.astype(float)


def _allocate_chunk_draws(
    n_samples: int,
    chunk: int,
    draws: np.ndarray,
    seed: list[int],
    split_fn: Callable[..., np.ndarray],
) -> tuple[np.random.Generator, int, np.ndarray]:
    """Return a chunk's random generator, its size and its share of each replicate's ``draws``.

    The chunk range is repeatedly bisected, and the draws are split at random between the halves. Each split has its
    own deterministic seed, so tasks agree without coordination and the chunk allocations sum exactly to ``draws``.
    """

    def count_samples(start: int, end: int) -> int:
        return min(end * SAMPLES_PER_CHUNK, n_samples) - start * SAMPLES_PER_CHUNK

    start, end = 0, math.ceil(n_samples / SAMPLES_PER_CHUNK)
    while True:
        rng = np.random.default_rng([*seed, start, end])
        if end - start == 1:
            return rng, count_samples(start, end), draws
        middle = (start + end) // 2
        left_draws = split_fn(
            rng, count_samples(start, middle), count_samples(middle, end), draws
        )
        start, end, draws = (
            (start, middle, left_draws)
            if chunk < middle
            else (middle, end, draws - left_draws)
        )
