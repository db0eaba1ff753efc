"""Reporting views built on the signature table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.functions.labels import DOWN, UP, is_listed_change
from tallyseq.operators.annotation import with_annotation
from tallyseq.operators.genes import log_values
from tallyseq.operators.signatures import compare_within
from tallyseq.scaling.lookup import attach
from tallyseq.scaling.medians import compute_grouped_median
from tallyseq.sources.scratch import checkpoint

DASHBOARD_FILTERS = ["direction", "expression_class", "fc_bucket"]


def filter_differential_genes(signatures: DataFrame) -> DataFrame:
    return signatures.filter(F.col("direction").isin(UP, DOWN))


def get_top_signatures(
    signatures: DataFrame, annotation: DataFrame, top_n: int = 25
) -> DataFrame:
    """Return the ``top_n`` upregulated and ``top_n`` downregulated genes with their annotation."""
    rank_window = Window.partitionBy("direction").orderBy("rank_by_change")
    top_genes = filter_differential_genes(signatures).select(
        "direction",
        F.row_number().over(rank_window).alias("rank_in_direction"),
        "gene_id",
        "log2_fold_change",
        "fc_bucket",
        "expression_class",
        "rank_by_change",
    )
    top_genes = top_genes.filter(F.col("rank_in_direction") <= top_n)
    return with_annotation(
        top_genes, annotation, "gene_symbol", "gene_biotype", "chromosome"
    )


def compute_dashboard_counts(signatures: DataFrame) -> DataFrame:
    """Compute the gene count and top-ranked gene for every combination of dashboard filters, including "ALL"."""
    cube = signatures.cube(*DASHBOARD_FILTERS).agg(
        F.count("*").alias("n_genes"),
        F.avg(F.abs("log2_fold_change")).alias("mean_abs_change"),
        F.min_by("gene_id", "rank_by_change").alias("top_gene_id"),
        F.min("rank_by_change").alias("top_rank"),
    )
    return cube.fillna("ALL", DASHBOARD_FILTERS)


def diff_signatures(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Classify each gene in either signature table as ENTERED, LEFT, REDIRECTED or KEPT."""
    previous_genes = previous.selectExpr(
        "gene_id", "rank_by_change AS previous_rank", "direction AS was"
    )
    current_genes = current.select(
        "gene_id", "log2_fold_change", "direction", "rank_by_change"
    )
    change_type = (
        F.when(F.col("previous_rank").isNull(), "ENTERED")
        .when(F.col("rank_by_change").isNull(), "LEFT")
        .when(F.col("direction") != F.col("was"), "REDIRECTED")
        .otherwise("KEPT")
    )
    return (
        current_genes.join(previous_genes, "gene_id", "full")
        .withColumn("movement", change_type)
        .drop("was")
    )


def compute_series_replication(
    signatures: DataFrame, expression: DataFrame, metadata: DataFrame
) -> DataFrame:
    """For each signature gene, count the series that replicate or oppose the direction of its pooled fold change."""
    change = F.col("change")
    per_series = compare_within(
        expression, metadata, F.col("geo_accession"), "series_id"
    )
    changes = checkpoint(
        per_series.select("gene_id", F.col("log2_fold_change").alias("change")).dropna()
    )
    per_gene = compute_grouped_median(
        changes,
        ["gene_id"],
        "change",
        F.count("*").alias("n_series"),
        F.count_if(is_listed_change(change) & (change > 0)).alias("n_raised"),
        F.count_if(is_listed_change(change) & (change < 0)).alias("n_lowered"),
    )
    is_up = F.col("log2_fold_change") > 0
    n_up = F.col("n_raised")
    n_down = F.col("n_lowered")
    joined = signatures.join(per_gene, "gene_id", "left").fillna(
        0, ["n_series", "n_raised", "n_lowered"]
    )
    return joined.select(
        "gene_id",
        "log2_fold_change",
        "n_series",
        F.when(is_up, n_up).otherwise(n_down).alias("n_agreeing"),
        F.when(is_up, n_down).otherwise(n_up).alias("n_opposing"),
        F.col("median").alias("median_change"),
    )


def compute_tumor_scores(signatures: DataFrame, expression: DataFrame) -> DataFrame:
    """Score each sample by the mean z-score of its UP and DOWN genes, negating the z-scores of DOWN genes."""
    values = log_values(expression)
    gene_stats = values.groupBy("gene_id").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    signature_genes = gene_stats.join(
        filter_differential_genes(signatures).select("gene_id", "direction"), "gene_id"
    )
    is_up = F.col("direction") == UP
    z_score = (F.col("value") - F.col("mean")) / F.col("std")
    return (
        attach(values, signature_genes, ["gene_id"])
        .groupBy("sample_id")
        .agg(
            F.count_if(is_up).alias("n_up"),
            F.count_if(~is_up).alias("n_down"),
            F.avg(F.when(is_up, z_score).otherwise(-z_score)).alias("score"),
        )
    )
