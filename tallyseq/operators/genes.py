"""Intermediate layer: per-gene statistics across the samples that passed quality control."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import is_mitochondrial
from tallyseq.functions.labels import expression_class
from tallyseq.functions.statistics import sample_std
from tallyseq.scaling.lookup import attach
from tallyseq.scaling.tasks import estimate_task_count
from tallyseq.settings import get_max_broadcast_bytes, get_max_group_rows

# Genes with zero TPM in at least this fraction of their samples are treated as noise.
SILENT_ZERO_FRACTION = 0.80

_TYPICAL_TRAIT_BYTES = 128
_MAX_LISTED_ROWS = 100_000


def filter_qc_passed(staged: DataFrame) -> DataFrame:
    """Return the staged rows whose sample passed QC. Rows with a null qc_pass are excluded."""
    return staged.filter(F.col("qc_pass"))


def zero_count_aggregates() -> list[Column]:
    """Return the n_samples and n_zero_samples aggregates. Staged keys are unique, so row counts are sample counts."""
    return [
        F.count("*").alias("n_samples"),
        F.count_if(F.col("tpm") == 0).alias("n_zero_samples"),
    ]


def zero_fraction() -> Column:
    return F.col("n_zero_samples") / F.col("n_samples")


def is_expressed() -> Column:
    """Return whether a gene is detected often enough to analyse. Requires the ``zero_count_aggregates`` columns."""
    return zero_fraction() < SILENT_ZERO_FRACTION


def compute_gene_stats(staged: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Compute per-gene statistics over QC-passed samples. Missing measurements are not counted as zeros."""
    n_samples, n_zero_samples = zero_count_aggregates()
    return (
        filter_qc_passed(staged)
        .groupBy("gene_id")
        .agg(
            n_samples,
            F.avg("tpm").alias("mean_tpm"),
            sample_std("tpm").alias("std_tpm"),
            F.avg("log2_tpm_plus1").alias("mean_log2tpm"),
            n_zero_samples,
            *(aggregate.alias(name) for name, aggregate in extra_aggregates.items()),
        )
    )


def compute_gene_traits(staged: DataFrame, **extra_aggregates: Column) -> DataFrame:
    """Compute the expression class, variability, zero fraction and ``extra_aggregates`` of each expressed gene."""
    return (
        compute_gene_stats(staged, **extra_aggregates)
        .filter(is_expressed())
        .select(
            "gene_id",
            "n_samples",
            expression_class("mean_tpm").alias("expression_class"),
            F.try_divide("std_tpm", "mean_tpm").alias("coeff_of_variation"),
            zero_fraction().alias("pct_zero_samples"),
            is_mitochondrial("gene_id").alias("is_mitochondrial"),
            *extra_aggregates,
        )
    )


def gene_expression(staged: DataFrame) -> DataFrame:
    """Return the QC-passed rows of expressed genes, enriched with gene traits. Scans ``staged`` more than once.

    With too many genes to broadcast, both the aggregation and the join would shuffle nearly every row. In that case,
    if there are few samples, rows are shuffled once, collected into an array per gene and exploded after aggregation.
    """
    qc_passed = filter_qc_passed(staged).dropna(subset="gene_id")
    spark = staged.sparkSession
    cardinalities = (
        F.approx_count_distinct(key, 0.1) for key in ("gene_id", "sample_id")
    )
    n_rows, n_genes, n_samples = qc_passed.agg(F.count("*"), *cardinalities).first()
    fits_broadcast = n_genes * _TYPICAL_TRAIT_BYTES <= get_max_broadcast_bytes(spark)
    if fits_broadcast or n_samples > min(_MAX_LISTED_ROWS, get_max_group_rows(spark)):
        return attach(
            qc_passed, compute_gene_traits(staged).drop("n_samples"), ["gene_id"]
        )
    by_gene = qc_passed.repartition(estimate_task_count(spark, n_rows), "gene_id")
    traits_with_rows = compute_gene_traits(
        by_gene, rows=F.collect_list(F.struct(*staged.drop("gene_id").columns))
    )
    return traits_with_rows.select(
        "gene_id",
        F.inline("rows"),
        *traits_with_rows.drop("gene_id", "n_samples", "rows").columns,
    )


def filter_expressed_rows(staged: DataFrame) -> DataFrame:
    """Return the same rows as ``gene_expression``, without the trait columns."""
    qc_passed = filter_qc_passed(staged)
    unexpressed_genes = (
        qc_passed.groupBy("gene_id")
        .agg(*zero_count_aggregates())
        .filter(~is_expressed())
        .select("gene_id")
    )
    return attach(qc_passed, unexpressed_genes, ["gene_id"], "left_anti")


def log_values(expression: DataFrame) -> DataFrame:
    """Return gene_id, sample_id and non-null log2(TPM + 1) as ``value``, the input to the statistical analyses."""
    non_null_rows = expression.filter(F.col("log2_tpm_plus1").isNotNull())
    return non_null_rows.select(
        "gene_id", "sample_id", F.col("log2_tpm_plus1").alias("value")
    )


def rank_genes_by_variability(staged: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most VARIABLE and most STABLE non-mitochondrial genes in each expression class."""
    candidates = (
        compute_gene_traits(staged)
        .filter(~F.col("is_mitochondrial"))
        .dropna(subset="coeff_of_variation")
    )
    variation = F.round("coeff_of_variation", 6)
    sort_key = F.when(F.col("list_name") == "VARIABLE", -variation).otherwise(variation)
    # Spark applies the rank limit in each partition before the shuffle, which avoids a full sort of each group.
    rank_window = Window.partitionBy("expression_class", "list_name").orderBy(
        sort_key, "gene_id"
    )
    return (
        candidates.withColumn("list_name", F.explode(F.lit(["VARIABLE", "STABLE"])))
        .withColumn("list_rank", F.row_number().over(rank_window))
        .filter(F.col("list_rank") <= top_n)
        .select(
            "expression_class",
            "list_name",
            "list_rank",
            "gene_id",
            "coeff_of_variation",
            "n_samples",
        )
    )
