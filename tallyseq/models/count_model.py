"""Tumour-normal differential expression tests on raw counts, using a negative binomial model per gene.

A count has mean ``size factor * baseline of the gene in the series * exp(effect, if tumour)`` and
variance ``mean + dispersion * mean**2``. Because each series has its own baseline, only differences within a series
contribute to the effect.

The counts are aggregated in one pass into a few sums per cell (gene, series and condition). A cell total also has
negative binomial variance, so the model is fitted to the totals by quasi-likelihood. Given the effect, the
baseline of a series has a closed form, which leaves one parameter per gene to solve for iteratively.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.labels import UNKNOWN
from tallyseq.functions.statistics import clamp, student_p_value
from tallyseq.operators.catalogue import get_min_per_sample, get_labelled_samples
from tallyseq.operators.libraries import estimate_size_factors
from tallyseq.operators.quality import DEFAULT_THRESHOLDS, QcLimits, sample_qc
from tallyseq.operators.runs import merge_runs
from tallyseq.operators.significance import with_q_values
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.scaling.packed_groups import PackedGroups, argsort_groups
from tallyseq.sources.scratch import checkpoint, materialize

# Weight, in replicates, of the dispersion prior estimated from genes of similar depth.
_PRIOR_REPLICATES = 10
_DISPERSION_WITHOUT_REPLICATES = 0.1
_DISPERSION_RANGE = (1e-4, 10.0)

# A wide normal prior on the effect keeps it finite when a gene has reads under only one condition.
_EFFECT_PRECISION = 1 / 25

# A fit has converged once a step is less than this fraction of its standard error.
_TOLERANCE = 1e-3
_MAX_STEP = 2.0
_MAX_PASSES = 50

_CONDITIONS = {"tumor": True, "normal": False}
# Terms summed per cell, as functions of a count and its sample's size factor.
_TERMS = {
    "reads": lambda count, factor: count,
    "squares": lambda count, factor: count * count,
    "weighted_squares": lambda count, factor: count * count / factor,
    "depth": lambda count, factor: factor,
    "depth_squares": lambda count, factor: factor * factor,
}


def count_model_tests(
    counts: DataFrame, metadata: DataFrame, thresholds: QcLimits = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Test for differential expression in every gene that has reads in a series with both conditions.

    Runs are merged first. Only samples that pass quality control and have exactly one condition are included.
    """
    paired = materialize(_cell_sums(_build_design(counts, metadata, thresholds)))
    dispersions = Lookup(_estimate_dispersions(_unpivot_cells(paired)), ["gene_id"])
    contrasts = materialize(_build_contrasts(dispersions.attach(paired)))
    sample_counts = contrasts.groupBy("gene_id").agg(
        F.count("*").alias("n_series"),
        F.sum("n_tumor").alias("n_tumor"),
        F.sum("n_normal").alias("n_normal"),
    )
    effect = F.col("effect")
    std_error = 1 / F.sqrt("information")
    results = (
        sample_counts.join(_fit_effects(contrasts), "gene_id")
        .join(dispersions.frame, "gene_id")
        .select(
            *sample_counts.columns,
            "base_mean",
            "dispersion",
            "is_converged",
            (effect / math.log(2)).alias("log2_fold_change"),
            (std_error / math.log(2)).alias("std_error"),
            student_p_value(
                effect / std_error, F.col("replicates") + _PRIOR_REPLICATES
            ).alias("p_value"),
        )
    )
    return with_q_values(results)


def _build_design(
    counts: DataFrame, metadata: DataFrame, thresholds: QcLimits
) -> DataFrame:
    """Return the merged counts of labelled samples that pass QC, with is_tumor, series_id and size_factor."""
    labels = Lookup(get_labelled_samples(metadata), ["sample_id"])
    merged = materialize(labels.attach(merge_runs(counts).drop("n_runs"), "left_semi"))
    qc_passed_ids = sample_qc(merged, thresholds).filter("qc_pass").select("sample_id")
    qc_passed_counts = attach(merged, qc_passed_ids, ["sample_id"], "left_semi")
    samples = (
        estimate_size_factors(qc_passed_counts)
        .select("sample_id", "size_factor")
        .join(labels.frame, "sample_id")
        .join(
            get_min_per_sample(metadata, "geo_accession", "series_id"),
            "sample_id",
            "left",
        )
    )
    return attach(merged, samples.fillna(UNKNOWN, ["series_id"]), ["sample_id"])


def _cell_sums(design: DataFrame) -> DataFrame:
    """Aggregate to one row per gene and series, with sums pivoted by condition (null for a missing condition)."""
    count = F.col("raw_count")
    factor = F.col("size_factor")
    design = design.select("gene_id", "series_id", "is_tumor", count, factor)
    terms = {"n": F.lit(1)} | {
        name: term(count, factor) for name, term in _TERMS.items()
    }
    pivoted_sums = (
        F.sum(F.when(F.col("is_tumor") == is_tumor, term)).alias(f"{name}_{condition}")
        for condition, is_tumor in _CONDITIONS.items()
        for name, term in terms.items()
    )
    paired = design.groupBy("gene_id", "series_id").agg(*pivoted_sums)
    groups = PackedGroups(design, "series_id", "gene_id")
    return paired if groups.is_small else groups.apply(_sum_cells, paired.schema)


def _sum_cells(design: pa.Table) -> pa.Table:
    order, is_first = argsort_groups(design, ["series_id", "gene_id"])
    paired = design.select(["gene_id", "series_id"]).take(order[is_first])
    group_ids = is_first.cumsum() - 1
    labels, counts, factors = (
        design[name].to_numpy()[order]
        for name in ("is_tumor", "raw_count", "size_factor")
    )
    for condition, is_tumor in _CONDITIONS.items():
        in_condition = labels == is_tumor
        groups = group_ids[in_condition]
        count = counts[in_condition]
        factor = factors[in_condition]
        n = np.bincount(groups, minlength=len(paired))
        paired = paired.append_column(f"n_{condition}", pa.array(n, mask=n == 0))
        for name, term in _TERMS.items():
            sums = np.bincount(groups, term(count, factor), len(paired))
            paired = paired.append_column(
                f"{name}_{condition}", pa.array(sums, pa.float64(), mask=n == 0)
            )
    return paired


def _unpivot_cells(paired: DataFrame) -> DataFrame:
    cells = (
        F.struct(*(F.col(f"{name}_{condition}").alias(name) for name in ("n", *_TERMS)))
        for condition in _CONDITIONS
    )
    return paired.select("gene_id", F.inline(F.array(*cells))).filter(F.col("n") > 0)


def _estimate_dispersions(cells: DataFrame) -> DataFrame:
    """Estimate each gene's dispersion and shrink it towards that of genes with a similar mean count.

    Within a cell, the variation in excess of Poisson noise has expectation ``dispersion * scale``. Cells are weighted
    to contribute comparably regardless of their expression level.
    """
    n = F.col("n")
    reads = F.col("reads")
    depth = F.col("depth")
    cell_mean = reads / depth
    excess = F.col("weighted_squares") - reads * cell_mean - (n - 1) * cell_mean
    scale = (reads * reads - F.col("squares")) / depth
    weight = F.when(n > 1, 1 / (cell_mean + 1) ** 2)
    raw_dispersion = F.try_divide(F.sum(weight * excess), F.sum(weight * scale))
    base_mean = F.sum(reads) / F.sum(depth)
    genes = checkpoint(
        cells.groupBy("gene_id").agg(
            base_mean.alias("base_mean"),
            F.floor(F.log2(base_mean + 1)).alias("depth_class"),
            F.when(raw_dispersion.isNotNull(), F.sum(F.when(reads > 0, n - 1)))
            .otherwise(0)
            .alias("replicates"),
            clamp(F.zeroifnull(raw_dispersion), -1.0, _DISPERSION_RANGE[1]).alias(
                "own"
            ),
        )
    )
    replicates = F.col("replicates")
    pooled = F.try_divide(F.sum(replicates * F.col("own")), F.sum(replicates))
    prior_dispersion = clamp(
        F.coalesce(pooled, F.lit(_DISPERSION_WITHOUT_REPLICATES)), *_DISPERSION_RANGE
    )
    trend = genes.groupBy("depth_class").agg(prior_dispersion.alias("typical"))
    weighted_sum = replicates * F.greatest(
        "own", F.lit(0.0)
    ) + _PRIOR_REPLICATES * F.col("typical")
    dispersion = weighted_sum / (replicates + _PRIOR_REPLICATES)
    with_trend = attach(genes, trend, ["depth_class"])
    return with_trend.select(
        "gene_id", "base_mean", "replicates", dispersion.alias("dispersion")
    )


def _build_contrasts(paired: DataFrame) -> DataFrame:
    """Select the model inputs for each gene and series that has reads and both conditions."""
    sums = (
        f"{name}_{cond}" for name in ("n", "reads", "depth") for cond in _CONDITIONS
    )
    dispersions = (
        f"dispersion * depth_squares_{cond} / pow(depth_{cond}, 2) AS spread_{cond}"
        for cond in _CONDITIONS
    )
    return paired.filter("reads_tumor + reads_normal > 0").selectExpr(
        "gene_id", "series_id", *sums, *dispersions
    )


def _fit_effects(contrasts: DataFrame) -> DataFrame:
    """Fit each gene's effect and return it with its Fisher information and an is_converged flag.

    Root finding on the score starts from a weighted mean of the per-series log ratios. When series disagree,
    the information overestimates the slope of the score, so later iterations use the secant method.
    """

    def log_rate(condition: str) -> Column:
        return F.log((F.col(f"reads_{condition}") + 0.5) / F.col(f"depth_{condition}"))

    precision = 1 / sum(
        1 / (F.col(f"reads_{cond}") + 0.5) + F.col(f"spread_{cond}")
        for cond in ("tumor", "normal")
    )
    initial_effect = F.sum(
        precision * (log_rate("tumor") - log_rate("normal"))
    ) / F.sum(precision)
    initial_state = (
        contrasts.groupBy("gene_id")
        .agg(initial_effect.alias("effect"))
        .selectExpr("*", "0d AS score", "0d AS step")
    )
    effects = Lookup(initial_state, ["gene_id"])

    score = F.sum("score_part") - _EFFECT_PRECISION * F.col("effect")
    information = F.sum("information_part") + _EFFECT_PRECISION
    secant = F.coalesce(F.try_divide(F.col("score") - score, "step"), information)
    step = clamp(
        score / clamp(secant, information / 10, information * 10), -_MAX_STEP, _MAX_STEP
    )
    for _ in range(_MAX_PASSES):
        next_state = (
            _with_scores(effects.attach(contrasts))
            .groupBy("gene_id", "effect", "score", "step")
            .agg(
                F.struct(
                    score.alias("score"),
                    step.alias("step"),
                    information.alias("information"),
                ).alias("next")
            )
            .selectExpr("gene_id", "effect + next.step AS effect", "next.*")
            .withColumn(
                "is_converged", F.abs("step") * F.sqrt("information") < _TOLERANCE
            )
        )
        effects = Lookup(
            next_state, ["gene_id"], n_moving=F.count_if(~F.col("is_converged"))
        )
        if not effects.measured["n_moving"]:
            break
    return effects.frame


def _with_scores(contrasts: DataFrame) -> DataFrame:
    """Add each series' contribution to the score and information of the effect, profiling out its baseline.

    The baseline (``level``) at which the scaled residuals of the two cells sum to zero is the positive root of
    ``a * level**2 + b * level - reads``.
    """
    return contrasts.selectExpr(
        "*",
        "depth_tumor * exp(effect) AS exposure",
        "reads_tumor + reads_normal AS reads",
        "exposure * depth_normal * (spread_tumor + spread_normal) AS a",
        "exposure * (1 - reads_normal * spread_tumor) + depth_normal * (1 - reads_tumor * spread_normal) AS b",
        "sqrt(b * b + 4 * a * reads) AS root",
        "if(b > 0, 2 * reads / (root + b), (root - b) / (2 * a)) AS level",
        "(reads_tumor - level * exposure) / (1 + spread_tumor * level * exposure) AS score_part",
        "1 / ((1 / exposure + 1 / depth_normal) / level + spread_tumor + spread_normal) AS information_part",
    )
