"""Classical significance tests for tumour-normal differences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.functions.labels import DOWN, UNKNOWN, UP, change_direction
from tallyseq.functions.statistics import (
    clamp,
    log_factorial,
    clamp_p_value,
    sample_std,
    student_p_value,
)
from tallyseq.operators.annotation import with_annotation
from tallyseq.operators.catalogue import get_labelled_samples
from tallyseq.scaling.lookup import attach
from tallyseq.scaling.ordering import (
    running_min,
    running_sum,
    with_row_number,
    with_running_aggregates,
)
from tallyseq.sources.scratch import checkpoint_with_count

_TERMS_PER_CHUNK = 1_000


def with_labels(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add is_tumor, keeping only rows whose sample has exactly one condition."""
    return attach(df, get_labelled_samples(metadata), ["sample_id"])


def summarize_by_label(labelled: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each label's count and variance, and the log2 fold change, grouped by gene and ``group_cols``."""
    tumor = F.when(F.col("is_tumor"), F.col("value"))
    normal = F.when(~F.col("is_tumor"), F.col("value"))
    return labelled.groupBy("gene_id", *group_cols).agg(
        F.count(tumor).alias("n_tumor"),
        F.count(normal).alias("n_normal"),
        (F.avg(tumor) - F.avg(normal)).alias("log2_fold_change"),
        (sample_std(tumor) ** 2).alias("variance_tumor"),
        (sample_std(normal) ** 2).alias("variance_normal"),
    )


def has_min_values(min_values: int) -> Column:
    """Check whether a gene has at least ``min_values`` values for each label."""
    return F.least("n_tumor", "n_normal") >= min_values


def run_welch_tests(values: DataFrame, metadata: DataFrame) -> DataFrame:
    """Run Welch's t-test per gene, with false discovery rate correction.

    Only genes with at least two values per label and nonzero variance in at least one label are tested.
    """
    n_tumor = F.col("n_tumor")
    n_normal = F.col("n_normal")
    se_sq_tumor = F.col("variance_tumor") / n_tumor
    se_sq_normal = F.col("variance_normal") / n_normal
    se_sq = se_sq_tumor + se_sq_normal
    dof = 1 / (
        (se_sq_tumor / se_sq) ** 2 / (n_tumor - 1)
        + (se_sq_normal / se_sq) ** 2 / (n_normal - 1)
    )
    is_testable = has_min_values(2) & (
        F.greatest("variance_tumor", "variance_normal") > 0
    )
    results = (
        summarize_by_label(with_labels(values, metadata))
        .filter(is_testable)
        .select(
            "gene_id",
            "n_tumor",
            "n_normal",
            "log2_fold_change",
            (F.col("log2_fold_change") / F.sqrt(se_sq)).alias("t_statistic"),
            dof.alias("degrees_of_freedom"),
        )
    )
    return with_q_values(
        results.withColumn(
            "p_value", student_p_value("t_statistic", "degrees_of_freedom")
        )
    )


def with_q_values(results: DataFrame) -> DataFrame:
    """Add the Benjamini-Hochberg q_value to a table with one p_value per gene."""
    results, n_tests = checkpoint_with_count(results)
    ranked = with_row_number(results, [], ["p_value", "gene_id"], "_rank")
    scaled_p_value = F.col("p_value") * n_tests / F.col("_rank")
    with_running_min = with_running_aggregates(
        ranked, [], [F.desc("_rank")], _least_above=running_min(scaled_p_value)
    )
    q_value = clamp(F.least(scaled_p_value, "_least_above"), F.col("p_value"), 1.0)
    return with_running_min.select(*results.columns, q_value.alias("q_value"))


def run_rank_sum_tests(expression: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute each gene's Mann-Whitney U statistic for tumour versus normal TPM, and the equivalent ROC AUC.

    U is derived from a running count of the normal values below each distinct TPM, avoiding pairwise comparisons.
    """
    labelled = with_labels(expression.select("gene_id", "sample_id", "tpm"), metadata)
    value_counts = labelled.groupBy("gene_id", "tpm").agg(
        F.count_if("is_tumor").alias("tumors"),
        F.count_if(~F.col("is_tumor")).alias("normals"),
    )
    value_counts = with_running_aggregates(
        value_counts, ["gene_id"], ["tpm"], normals_below=running_sum("normals")
    )
    results = value_counts.groupBy("gene_id").agg(
        F.sum("tumors").alias("n_tumor"),
        F.sum("normals").alias("n_normal"),
        F.sum(F.col("tumors") * (F.col("normals_below") + F.col("normals") / 2)).alias(
            "u_statistic"
        ),
    )
    n_pairs = F.col("n_tumor").cast("double") * F.col("n_normal")
    return results.filter(has_min_values(1)).withColumn(
        "auc", F.col("u_statistic") / n_pairs
    )


def compute_category_enrichment(
    comparison: DataFrame, annotation: DataFrame
) -> DataFrame:
    """Test each biotype and chromosome for over-representation of UP or DOWN genes.

    The background set is all genes in ``comparison`` with a non-null log2_fold_change. The p_value is the exact
    upper tail of the hypergeometric distribution.
    """
    background = comparison.filter(F.col("log2_fold_change").isNotNull())
    genes = background.select(
        "gene_id", change_direction("log2_fold_change").alias("moved")
    )
    categories = (
        with_annotation(genes, annotation, "gene_biotype", "chromosome")
        .selectExpr("moved", "gene_biotype AS BIOTYPE", "chromosome AS CHROMOSOME")
        .unpivot("moved", None, "category_kind", "category")
        .fillna(UNKNOWN, ["category"])
        .groupBy("category_kind", "category")
        .agg(
            F.count("*").alias("n_genes"),
            *(
                F.count_if(F.col("moved") == direction).alias(direction)
                for direction in (UP, DOWN)
            ),
        )
        .unpivot(
            ["category_kind", "category", "n_genes"], [UP, DOWN], "direction", "n_hits"
        )
    )
    # Each gene is in exactly one category per kind, so a window over these few rows gives the totals.
    window = Window.partitionBy("direction", "category_kind")
    counts = categories.withColumns(
        {
            "all_genes": F.sum("n_genes").over(window),
            "all_hits": F.sum("n_hits").over(window),
        }
    )
    n_genes, n_hits, all_genes, all_hits, k = map(
        F.col, ("n_genes", "n_hits", "all_genes", "all_hits", "k")
    )
    # Only four of the nine factorials in a term depend on k. The tail sum is chunked and spread across partitions.
    margins = (all_hits, all_genes - all_hits, n_genes, all_genes - n_genes)
    cells = (k, all_hits - k, n_genes - k, all_genes - all_hits - n_genes + k)
    max_k = F.least(n_genes, all_hits)
    start = F.col("start")
    return (
        counts.filter(all_hits > 0)
        .withColumn("fold_enrichment", (n_hits / n_genes) / (all_hits / all_genes))
        .withColumn(
            "log_margins", sum(map(log_factorial, margins)) - log_factorial(all_genes)
        )
        .withColumn(
            "start", F.explode(F.sequence(n_hits, max_k, F.lit(_TERMS_PER_CHUNK)))
        )
        .repartition(
            comparison.sparkSession.sparkContext.defaultParallelism,
            "direction",
            "category",
            "start",
        )
        .withColumn(
            "k",
            F.explode(F.sequence(start, F.least(start + _TERMS_PER_CHUNK - 1, max_k))),
        )
        .withColumn(
            "mass", F.exp(F.col("log_margins") - sum(map(log_factorial, cells)))
        )
        .groupBy(
            "direction",
            "category_kind",
            "category",
            "n_genes",
            "n_hits",
            "fold_enrichment",
        )
        .agg(
            F.when(n_hits == 0, 1.0)
            .otherwise(clamp_p_value(F.sum("mass")))
            .alias("p_value")
        )
    )
