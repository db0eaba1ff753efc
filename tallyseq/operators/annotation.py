"""Gene annotation: symbol, biotype, chromosome and length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.identifiers import biotype_from_id, clean_id, symbol_from_id
from tallyseq.functions.numbers import is_finite


def get_valid_gene_lengths(annotation: DataFrame) -> DataFrame:
    """Return the positive, finite gene_length of each gene that has one, taking the maximum over duplicates."""
    valid_rows = annotation.filter(
        is_finite("gene_length") & (F.col("gene_length") > 0)
    )
    return valid_rows.groupBy("gene_id").agg(F.max("gene_length").alias("gene_length"))


def with_annotation(
    genes: DataFrame, annotation: DataFrame, *columns: str
) -> DataFrame:
    """Left join annotation ``columns`` onto a table with one row per gene. Unmatched genes get nulls."""
    joined = genes.join(annotation.select("gene_id", *columns), "gene_id", "left")
    return joined.select(*genes.columns, *columns)


def annotate_genes(measurements: DataFrame, annotation: DataFrame) -> DataFrame:
    """Annotate each distinct cleaned gene ID in ``measurements``, falling back to values derived from the ID."""
    genes = (
        measurements.select(clean_id("gene_id").alias("gene_id")).dropna().distinct()
    )
    return genes.join(
        annotation.withColumn("found", F.lit(True)), "gene_id", "left"
    ).select(
        "gene_id",
        F.coalesce("gene_symbol", symbol_from_id("gene_id")).alias("gene_symbol"),
        F.coalesce("gene_biotype", biotype_from_id("gene_id")).alias("gene_biotype"),
        "chromosome",
        F.col("found").isNotNull().alias("is_annotated"),
    )
