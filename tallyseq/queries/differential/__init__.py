"""Tumour-normal differential expression queries: significance tests, uncertainty estimates and classification."""

from pyspark.sql import DataFrame, SparkSession

from tallyseq.models import count_model, expression_classifier, holdout
from tallyseq.operators import (
    resampling,
    signature_reports,
    significance,
    sketches,
    strata,
)
from tallyseq.plans import classification
from tallyseq.queries import layers
from tallyseq.sources.scratch import scratch_folder


def signature_meta_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool each gene's within-series fold changes and report the between-series heterogeneity."""
    return strata.run_meta_analysis(
        layers.values(spark, data_dir), layers.metadata(spark, data_dir)
    )


def signature_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test per gene and compute false discovery rates, for volcano plots."""
    return significance.run_welch_tests(
        layers.values(spark, data_dir), layers.metadata(spark, data_dir)
    )


def signature_rank_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rank-sum test per gene to measure how well it separates tumour from normal samples."""
    return significance.run_rank_sum_tests(
        layers.expression(spark, data_dir), layers.metadata(spark, data_dir)
    )


def signature_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test biotypes and chromosomes for enrichment of up- or downregulated genes."""
    return significance.compute_category_enrichment(
        layers.comparison(spark, data_dir), layers.annotation(spark, data_dir)
    )


def signature_permutation_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a nonparametric p-value for each gene's fold change from 500 label permutations."""
    return resampling.run_permutation_test(
        layers.values(spark, data_dir), layers.metadata(spark, data_dir)
    )


def signature_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a confidence interval for each gene's fold change by bootstrapping the samples 200 times."""
    return resampling.compute_bootstrap_intervals(
        layers.values(spark, data_dir), layers.metadata(spark, data_dir)
    )


def count_model_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each gene for differential expression on raw counts, adjusting for sequencing depth and series."""
    return count_model.count_model_tests(
        layers.counts(spark, data_dir), layers.metadata(spark, data_dir)
    )


def approx_gene_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each gene's TPM in tumour and in normal samples."""
    return sketches.estimate_gene_quantiles(
        layers.expression(spark, data_dir), layers.metadata(spark, data_dir)
    )


def classify_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a tumour-normal classifier, and score all samples, including held-out and unlabelled ones."""
    values = layers.values(spark, data_dir)
    metadata = layers.metadata(spark, data_dir)
    store = classification.train_classifier(
        values, metadata, scratch_folder(spark, "classifier")
    )
    return store.read(classification.PREDICTIONS_TABLE)


def select_marker_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to 20 weighted genes that jointly separate tumour from normal, using only the training split."""
    values = layers.values(spark, data_dir)
    split = holdout.split_samples(values, layers.metadata(spark, data_dir))
    return expression_classifier.fit_marker_panel(
        values, holdout.training_labels(split)
    )
