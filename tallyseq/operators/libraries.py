"""Composition and depth of each sample's sequencing library."""

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.functions.numbers import share
from tallyseq.functions.statistics import pearson, varies
from tallyseq.operators.annotation import get_valid_gene_lengths
from tallyseq.operators.quality import DEFAULT_THRESHOLDS
from tallyseq.operators.runs import identified_counts
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.scaling.medians import compute_grouped_median
from tallyseq.scaling.ordering import running_sum, with_running_aggregates
from tallyseq.scaling.tasks import estimate_task_count
from tallyseq.settings import get_max_group_rows
from tallyseq.sources.scratch import materialize

_N_TOP_GENES = 20
_GENES_PER_DRAW = 50_000


def sum_gene_counts(counts: DataFrame) -> DataFrame:
    """Sum raw_count by cleaned sample ID and gene ID."""
    return (
        identified_counts(counts)
        .groupBy("sample_id", "gene_id")
        .agg(F.sum("raw_count").alias("raw_count"))
    )


def compute_biotype_composition(counts: DataFrame, annotation: DataFrame) -> DataFrame:
    """Compute total reads, detected genes and share of the sample's reads for each sample and gene biotype."""
    annotated = attach(
        sum_gene_counts(counts),
        annotation.select("gene_id", "gene_biotype"),
        ["gene_id"],
        "left",
    )
    biotype_totals = (
        annotated.fillna("unknown", ["gene_biotype"])
        .groupBy("sample_id", "gene_biotype")
        .agg(
            F.sum("raw_count").alias("total_counts"),
            F.count_if(F.col("raw_count") > 0).alias("n_detected"),
        )
    )
    # Window partitions are small: after aggregation, each sample has only one row per biotype.
    total_reads = F.sum("total_counts").over(Window.partitionBy("sample_id"))
    return biotype_totals.withColumn("read_share", share("total_counts", total_reads))


def compute_library_complexity(counts: DataFrame) -> DataFrame:
    """Compute each non-empty library's top gene, top-20 read share and number of genes covering half its reads."""
    count = F.col("raw_count")
    ranked = with_running_aggregates(
        sum_gene_counts(counts.filter(count > 0)),
        ["sample_id"],
        [count.desc(), "gene_id"],
        genes_before=running_sum(F.lit(1)),
        reads_before=running_sum(count),
    )
    totals = ranked.groupBy("sample_id").agg(F.sum(count).alias("total"))
    genes_before = F.col("genes_before")
    return (
        attach(ranked, totals, ["sample_id"])
        .groupBy("sample_id")
        .agg(
            F.min_by("gene_id", genes_before).alias("top_gene_id"),
            (F.sum(F.when(genes_before < _N_TOP_GENES, count)) / F.sum(count)).alias(
                "top_20_share"
            ),
            F.count_if(F.col("reads_before") < F.col("total") / 2).alias(
                "genes_for_half"
            ),
            F.count("*").alias("n_detected"),
        )
    )


def saturation_curves(
    counts: DataFrame, fractions: Sequence[float] = (0.1, 0.25, 0.5, 0.75)
) -> DataFrame:
    """Compute the expected number of detected genes at ``fractions`` of each non-empty library's depth.

    A rising curve means deeper sequencing would help a sample with too few genes; a plateau indicates low library
    complexity. A gene with n reads is missed with probability (1 - fraction)^n, so no random sampling
    is needed.
    """
    count = F.col("raw_count")
    points = (
        F.struct(
            F.lit(fraction).alias("depth_fraction"),
            F.sum(1 - F.pow(1 - fraction, count)).alias("expected_genes"),
        )
        for fraction in fractions
    )
    by_sample = sum_gene_counts(counts.filter(count > 0)).groupBy("sample_id")
    curves = by_sample.agg(
        F.count("*").alias("n_detected"), F.array(*points).alias("points")
    )
    exploded = curves.select("sample_id", F.inline("points"), "n_detected")
    return exploded.withColumn(
        "detected_share", F.col("expected_genes") / F.col("n_detected")
    )


def compute_length_bias(counts: DataFrame, annotation: DataFrame) -> DataFrame:
    """Compute each sample's slope and correlation of log count on log length, over detected genes of known length.

    TPM divides by length, which assumes a slope near 1. Protocols that sequence only the end of a transcript have a
    slope near 0, and are better normalised without length correction.
    """
    lengths = get_valid_gene_lengths(annotation).select(
        "gene_id", F.log2("gene_length").alias("log_length")
    )
    detected = sum_gene_counts(counts.filter(F.col("raw_count") > 0)).withColumn(
        "log_count", F.log2("raw_count")
    )
    return (
        attach(detected, lengths, ["gene_id"])
        .groupBy("sample_id")
        .agg(
            F.count("*").alias("n_genes"),
            F.when(varies("log_length"), F.regr_slope("log_count", "log_length")).alias(
                "slope"
            ),
            pearson("log_length", "log_count").alias("correlation"),
        )
    )


def estimate_size_factors(gene_counts: DataFrame) -> DataFrame:
    """Estimate each sample's size factor as the median ratio of its counts to the per-gene geometric means.

    This is the estimator of Anders and Huber (2010) over positive counts only. Unlike the total count, it is robust
    to a few dominant genes. ``gene_counts`` must have one row per sample and gene, and is scanned more than once.
    """
    count = F.col("raw_count")
    positive_counts = gene_counts.filter(count > 0).select(
        "sample_id", "gene_id", "raw_count"
    )
    genes = positive_counts.groupBy("gene_id").agg(
        F.exp(F.avg(F.log(count))).alias("typical"), F.count("*").alias("n")
    )
    geomeans = Lookup(genes, ["gene_id"], n_counts=F.zeroifnull(F.sum("n")))
    spark = gene_counts.sparkSession
    if (
        geomeans.fits_broadcast
        and geomeans.n_rows <= get_max_group_rows(spark) < geomeans.measured["n_counts"]
    ):
        # The median sorts each task's rows and shuffles every value anyway, so repartition first to keep tasks small.
        positive_counts = positive_counts.repartition(
            estimate_task_count(spark, geomeans.measured["n_counts"]), "sample_id"
        )
    factors = compute_grouped_median(
        geomeans.attach(positive_counts).withColumn("ratio", count / F.col("typical")),
        ["sample_id"],
        "ratio",
        F.count("*").alias("n_genes"),
        F.sum(count).alias("total_counts"),
        largest=geomeans.n_rows,
    )
    return factors.select(
        "sample_id", "n_genes", "total_counts", F.col("median").alias("size_factor")
    )


def downsample(
    counts: DataFrame, depth: float = DEFAULT_THRESHOLDS.min_library_size, seed: int = 0
) -> DataFrame:
    """Downsample libraries with more than ``depth`` reads by binomial thinning. Counts are floored first.

    Draws are seeded per sample and made in gene order, so results are deterministic across partitionings and retries.
    """
    grouped_counts = identified_counts(counts).groupBy("sample_id", "gene_id")
    reads = materialize(
        grouped_counts.agg(F.sum(F.floor("raw_count")).alias("n_reads"))
    )
    libraries = reads.groupBy("sample_id").agg(
        F.sum("n_reads").alias("total"),
        F.ceil(F.count("*") / _GENES_PER_DRAW).alias("n_draws"),
    )
    deep_libraries = Lookup(libraries.filter(F.col("total") > depth), ["sample_id"])

    def downsample_group(key: tuple[pa.Scalar, ...], genes: pa.Table) -> pa.Table:
        sample_id, bucket, total = (part.as_py() for part in key)
        rng = np.random.default_rng(
            [seed, bucket, *hashlib.sha256(sample_id.encode()).digest()]
        )
        genes = genes.select(["sample_id", "gene_id", "n_reads"]).sort_by("gene_id")
        sampled_reads = rng.binomial(genes["n_reads"].to_numpy(), depth / total)
        return genes.append_column("kept_reads", pa.array(sampled_reads, pa.int64()))

    downsampled = (
        deep_libraries.attach(reads)
        .select(
            *reads.columns,
            "total",
            F.pmod(F.xxhash64("gene_id"), "n_draws").alias("draw"),
        )
        .groupBy("sample_id", "draw", "total")
        .applyInArrow(
            downsample_group,
            "sample_id string, gene_id string, n_reads bigint, kept_reads bigint",
        )
    )
    return (
        deep_libraries.attach(reads, "left_anti")
        .withColumn("kept_reads", F.col("n_reads"))
        .unionByName(downsampled)
    )
