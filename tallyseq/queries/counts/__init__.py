"""Queries on wide and long read counts: reshaping, quality control, normalisation and library diagnostics."""

from pyspark.sql import DataFrame, SparkSession

from tallyseq.operators import annotation, libraries, matrix, quality, runs, sketches
from tallyseq.queries import layers
from tallyseq.sources.inputs import input_path, read_input
from tallyseq.sources.scratch import materialize, scratch_folder


def melt_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide count matrix to long format, keeping only valid cells."""
    return matrix.melt(layers.matrix(spark, data_dir))


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count matrix's shape and its null, non-finite, negative, zero and positive cells per sample."""
    return matrix.profile_matrix(layers.matrix(spark, data_dir))


def annotate_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a symbol and biotype for every gene in the count matrix, including unannotated genes."""
    return annotation.annotate_genes(
        read_input(spark, data_dir, "count_matrix"), layers.annotation(spark, data_dir)
    )


def sample_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute library size, detected genes, mitochondrial fraction and any QC failure reason per sample."""
    return quality.sample_qc(read_input(spark, data_dir, "read_counts"))


def qc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report QC pass rates and failure reasons per series and overall."""
    return quality.compute_pass_rates(
        sample_qc(spark, data_dir), layers.metadata(spark, data_dir)
    )


def qc_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the samples that would pass under looser and stricter QC thresholds."""
    return quality.sweep_thresholds(sample_qc(spark, data_dir))


def collapse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts across runs per sample and gene, deduplicating repeated deliveries."""
    return runs.collapse_runs(layers.counts(spark, data_dir))


def run_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's concordance with the other runs of its sample to detect sample swaps and drift."""
    return runs.compute_run_concordance(read_input(spark, data_dir, "read_counts"))


def duplicate_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find samples with identical counts under different ids, which would be double-counted in every mean."""
    return runs.find_duplicate_samples(read_input(spark, data_dir, "read_counts"))


def biotype_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each sample's reads by gene biotype."""
    return libraries.compute_biotype_composition(
        layers.counts(spark, data_dir), layers.annotation(spark, data_dir)
    )


def library_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each sample's reads are in a few genes."""
    return libraries.compute_library_complexity(layers.counts(spark, data_dir))


def saturation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the genes detected per sample at lower depths, to show whether deeper sequencing would help."""
    return libraries.saturation_curves(layers.counts(spark, data_dir))


def gene_length_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each sample's counts scale with gene length, to show whether length correction is appropriate."""
    return libraries.compute_length_bias(
        layers.counts(spark, data_dir), layers.annotation(spark, data_dir)
    )


def size_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's sequencing depth using the median-of-ratios method."""
    return libraries.estimate_size_factors(
        materialize(libraries.sum_gene_counts(layers.counts(spark, data_dir)))
    )


def downsample_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly downsample all samples to the minimum library size so they can be compared at equal depth."""
    return libraries.downsample(layers.counts(spark, data_dir))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each sample's counts, for box plots."""
    return sketches.estimate_count_distributions(
        read_input(spark, data_dir, "read_counts")
    )


def approx_count_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct genes, samples and gene-sample pairs, per month and overall."""
    return sketches.estimate_monthly_cardinality(
        read_input(spark, data_dir, "read_counts")
    )
