"""Unsupervised analysis of expression data: outliers, batch effects, gene modules and sample clusters."""

from pyspark.sql import DataFrame, SparkSession

from tallyseq.models import clustering, neighbors, pca, programs, variance_trend
from tallyseq.operators import coexpression, genes, robust, strata
from tallyseq.plans import exports
from tallyseq.queries import layers
from tallyseq.sources.scratch import scratch_folder


def gene_variability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most variable genes per expression class, and the 20 most stable as housekeeping candidates."""
    return genes.rank_genes_by_variability(layers.staged(spark, data_dir))


def mean_variance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each gene's variability with the fitted mean-variance trend."""
    return variance_trend.fit_variance_trend(
        genes.compute_gene_stats(layers.staged(spark, data_dir))
    )


def clipped_gene_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gene's mean and spread after iterative outlier removal."""
    return robust.compute_clipped_stats(layers.values(spark, data_dir))


def sample_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the samples that passed QC, flagging those with outlier expression profiles."""
    return robust.flag_sample_outliers(layers.values(spark, data_dir))


def median_polish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate robust gene levels and sample offsets to show the bias remaining after TPM normalisation."""
    return robust.median_polish(layers.values(spark, data_dir))


def center_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-series offsets from log expression so that studies can be pooled."""
    return robust.center_series(
        layers.values(spark, data_dir), layers.metadata(spark, data_dir)
    )


def quantile_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quantile normalisation to log expression so that all samples have the same distribution."""
    return robust.quantile_normalize(layers.values(spark, data_dir))


def impute_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sample's missing values for common genes, plus held-out values for validation."""
    store = exports.impute_missing_expression(
        layers.values(spark, data_dir), scratch_folder(spark, "completed")
    )
    return store.read(exports.ESTIMATES_TABLE)


def variance_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-gene variance explained by biological (condition, tissue) and batch (series, platform) factors."""
    return strata.variance_by_factor(
        layers.values(spark, data_dir), layers.metadata(spark, data_dir)
    )


def tissue_specificity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each gene's tissue specificity. A highly specific gene's pooled signature may reflect only one tissue."""
    return strata.tissue_specificity(
        layers.values(spark, data_dir), layers.metadata(spark, data_dir)
    )


def gene_coexpression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all gene pairs that are positively or negatively correlated across samples."""
    return coexpression.find_correlated_pairs(layers.values(spark, data_dir))


def coexpression_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group genes into modules, defined as connected components of strongly co-expressed pairs."""
    expression = layers.expression(spark, data_dir)
    return coexpression.find_gene_modules(
        expression, coexpression.find_correlated_pairs(genes.log_values(expression))
    )


def sample_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each sample that passed QC onto the first three principal components."""
    return pca.principal_scores(layers.values(spark, data_dir))


def cluster_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group samples into four clusters by expression similarity."""
    return clustering.cluster_samples(layers.values(spark, data_dir))


def approx_similar_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each sample across the warehouse."""
    return neighbors.similar_samples(layers.values(spark, data_dir))


def expression_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five non-negative gene programs and return their gene weights and per-sample proportions."""
    return programs.expression_programs(layers.values(spark, data_dir))
