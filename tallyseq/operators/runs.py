"""Merge each sample's sequencing runs, and detect discordant runs and duplicate samples."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import clean_ids
from tallyseq.functions.numbers import share, snap_to_zero
from tallyseq.functions.statistics import pearson
from tallyseq.operators.normalization import PER_MILLION
from tallyseq.operators.quality import usable_counts
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.scaling.packed_groups import PackedGroups, greatest_rows, argsort_groups
from tallyseq.sources.scratch import checkpoint, checkpoint_with_metrics, materialize

# The mean of the other runs is computed by subtraction, so equal means can differ by floating-point error.
_ROUNDOFF_TOLERANCE = 1e-11


def identified_counts(counts: DataFrame) -> DataFrame:
    """Return the usable counts that have a non-null gene_id, with gene_id and sample_id cleaned."""
    identified = usable_counts(counts).filter(F.col("gene_id").isNotNull())
    return identified.withColumns(clean_ids("gene_id", "sample_id"))


def _deduplicate_run_counts(identified: DataFrame) -> DataFrame:
    """Keep the maximum raw_count for each sample, gene and run."""
    return identified.groupBy("sample_id", "gene_id", "run_id").agg(
        F.max("raw_count").alias("raw_count")
    )


def merge_runs(counts: DataFrame) -> DataFrame:
    """Return one row per sample and gene with the number of runs (n_runs) and raw_count summed across them."""
    identified = identified_counts(counts).select(
        "sample_id", "gene_id", "run_id", "raw_count"
    )
    merged = (
        _deduplicate_run_counts(identified)
        .groupBy("sample_id", "gene_id")
        .agg(F.count("*").alias("n_runs"), F.sum("raw_count").alias("raw_count"))
    )
    upcast_counts = identified.withColumn(
        "raw_count", F.col("raw_count").cast(merged.schema["raw_count"].dataType)
    )
    groups = PackedGroups(upcast_counts, "sample_id", "gene_id")
    return (
        merged
        if groups.is_small
        else groups.apply(_sum_runs, merged.schema, thin=_deduplicate_run_counts_arrow)
    )


def _deduplicate_run_counts_arrow(counts: pa.Table) -> pa.Table:
    return greatest_rows(counts, ["sample_id", "run_id", "gene_id"], ["raw_count"])


def _sum_runs(counts: pa.Table) -> pa.Table:
    counts = _deduplicate_run_counts_arrow(counts)
    order, is_group_start = argsort_groups(counts, ["sample_id", "gene_id"])
    group_starts = np.flatnonzero(is_group_start)
    n_runs = pa.array(np.diff(group_starts, append=len(order)))
    sums = pa.array(
        np.add.reduceat(counts["raw_count"].to_numpy()[order], group_starts),
        counts["raw_count"].type,
    )
    merged = counts.select(["sample_id", "gene_id"]).take(order[group_starts])
    return merged.append_column("n_runs", n_runs).append_column("raw_count", sums)


def collapse_runs(counts: DataFrame) -> DataFrame:
    """Merge runs and add ``cpm``, the counts per million of the sample's merged total."""
    merged = materialize(merge_runs(counts))
    totals = merged.groupBy("sample_id").agg(F.sum("raw_count").alias("total"))
    cpm = share("raw_count", "total") * PER_MILLION
    return attach(merged, totals, ["sample_id"]).withColumn("cpm", cpm).drop("total")


def compute_run_concordance(counts: DataFrame) -> DataFrame:
    """Compare the log counts of each run with the mean of its sample's other runs.

    The leave-one-out mean is derived by subtracting the run's value from the gene's total, so a control with
    thousands of runs costs no more per row than a sample with two.
    """
    identified = identified_counts(counts).select(
        "sample_id", "run_id", "gene_id", "raw_count"
    )
    runs = checkpoint(identified.select("sample_id", "run_id").distinct())
    run_counts = runs.groupBy("sample_id").agg(F.count("*").alias("n_runs"))
    multi_run_samples = Lookup(run_counts.filter(F.col("n_runs") > 1), ["sample_id"])

    run_values = _deduplicate_run_counts(
        multi_run_samples.attach(identified, "left_semi")
    )
    run_values = materialize(
        run_values.withColumn("own", F.log2(F.col("raw_count") + 1)).drop("raw_count")
    )
    totals = run_values.groupBy("sample_id", "gene_id").agg(
        F.sum("own").alias("total"), F.count("*").alias("size")
    )
    paired = attach(
        run_values, totals.filter(F.col("size") > 1), ["sample_id", "gene_id"]
    ).withColumn("others", (F.col("total") - F.col("own")) / (F.col("size") - 1))
    concordance = paired.groupBy("sample_id", "run_id").agg(
        F.count("*").alias("n_genes"),
        snap_to_zero(F.sqrt(F.avg((F.col("own") - F.col("others")) ** 2))).alias(
            "rms_difference"
        ),
        pearson("own", "others", _ROUNDOFF_TOLERANCE).alias("correlation"),
    )
    run_stats = multi_run_samples.attach(runs).join(
        concordance, ["sample_id", "run_id"], "left"
    )
    return run_stats.fillna(0, ["n_genes"])


def find_duplicate_samples(counts: DataFrame) -> DataFrame:
    """Find samples whose set of positive (gene, count) pairs equals that of another sample.

    Candidates are grouped by a fingerprint of the set, then compared in full with only the first sample in their
    group. Samples that turn out to be hash collisions are regrouped and compared with each other.
    """
    positive = (
        identified_counts(counts)
        .filter(F.col("raw_count") > 0)
        .select("sample_id", "gene_id", "raw_count")
    )
    pairs = materialize(
        attach(
            positive, _find_duplicate_candidates(positive), ["sample_id"], "left_semi"
        ).distinct()
    )
    fingerprint_aggs = F.count("*").alias("n_pairs"), F.bit_xor(_pair_hash()).alias(
        "fingerprint"
    )
    candidates = checkpoint(pairs.groupBy("sample_id").agg(*fingerprint_aggs))
    confirmed = None
    while True:
        compared, metrics = checkpoint_with_metrics(
            _verify_duplicates(candidates, pairs),
            collisions=F.count_if(~F.col("is_equal")),
        )
        matches = compared.filter("is_equal")
        confirmed = matches if confirmed is None else confirmed.union(matches)
        if not metrics["collisions"]:
            break
        candidates = materialize(
            compared.filter("NOT is_equal").select(*candidates.columns)
        )
    group_sizes = confirmed.groupBy("first_sample_id").agg(
        F.count("*").alias("group_size")
    )
    duplicates = attach(
        confirmed, group_sizes.filter(F.col("group_size") > 1), ["first_sample_id"]
    )
    return duplicates.select("sample_id", "first_sample_id", "group_size", "n_pairs")


def _pair_hash() -> Column:
    return F.xxhash64("gene_id", "raw_count")


def _find_duplicate_candidates(positive_counts: DataFrame) -> DataFrame:
    """Find samples whose min and max pair hashes match another sample's, a necessary condition for duplicates.

    Duplicate rows do not affect the min or max, so this rules out most samples without shuffling their counts.
    """
    hash_bounds = F.min(_pair_hash()).alias("least"), F.max(_pair_hash()).alias(
        "greatest"
    )
    samples = checkpoint(positive_counts.groupBy("sample_id").agg(*hash_bounds))
    shared_bounds = (
        samples.groupBy("least", "greatest").count().filter(F.col("count") > 1)
    )
    return attach(samples, shared_bounds, ["least", "greatest"], "left_semi").select(
        "sample_id"
    )


def _verify_duplicates(samples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return samples that share a fingerprint, with is_equal marking exact matches of the group's first sample."""
    groups = samples.groupBy("n_pairs", "fingerprint").agg(
        F.min("sample_id").alias("first_sample_id"), F.count("*").alias("size")
    )
    group_members = attach(
        samples,
        groups.filter(F.col("size") > 1).drop("size"),
        ["n_pairs", "fingerprint"],
    )
    candidates = Lookup(group_members, ["sample_id"])
    candidate_pairs = candidates.attach(pairs)
    join_keys = ["first_sample_id", "gene_id", "raw_count"]
    reference_pairs = candidate_pairs.filter(
        F.col("sample_id") == F.col("first_sample_id")
    )
    joined = attach(
        candidate_pairs,
        reference_pairs.select(*join_keys, F.lit(1).alias("hit")),
        join_keys,
        "left",
    )
    return joined.groupBy(*group_members.columns).agg(
        (F.count("hit") == F.count("*")).alias("is_equal")
    )
