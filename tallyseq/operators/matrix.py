"""Unpivot and profile wide count matrices, which have one row per gene and one column per sample."""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyseq.errors import SchemaError
from tallyseq.functions.identifiers import SAMPLE_PREFIX
from tallyseq.functions.numbers import is_finite, is_measurement

# A task buffers thousands of values for each column it reads, so wider matrices are melted in column chunks.
_COLUMNS_PER_CHUNK = 1_000


def get_sample_columns(matrix: DataFrame, prefix: str = SAMPLE_PREFIX) -> list[str]:
    """Return the column names that start with ``prefix``, ignoring case.

    Raises SchemaError if the matrix has no gene_id column or no sample columns.
    """
    if "gene_id" not in (name.lower() for name in matrix.columns):
        raise SchemaError("The matrix has no gene_id column")
    names = [name for name in matrix.columns if name.upper().startswith(prefix.upper())]
    if not names:
        raise SchemaError(
            f"The matrix has no sample columns: no column name starts with {prefix}"
        )
    return names


def melt(matrix: DataFrame, prefix: str = SAMPLE_PREFIX) -> DataFrame:
    """Unpivot the matrix into one (gene_id, sample_id, raw_count) row per finite, non-negative cell."""
    return _explode_cells(matrix, prefix).filter(is_measurement("raw_count"))


def _explode_cells(matrix: DataFrame, prefix: str) -> DataFrame:
    """Explode an array of each row's cells, since ``unpivot`` is very slow to plan for thousands of columns."""

    def melt_chunk(names: list[str]) -> DataFrame:
        casts_sql = ", ".join(
            f"TRY_CAST({_quote_identifier(name)} AS DOUBLE)" for name in names
        )
        exploded = matrix.selectExpr(
            "string(gene_id) AS gene_id",
            f"posexplode(array({casts_sql})) AS (index, raw_count)",
        )
        return exploded.select(
            "gene_id",
            _sample_id_array(names)[F.col("index")].alias("sample_id"),
            "raw_count",
        )

    columns = get_sample_columns(matrix, prefix)
    offsets = range(0, len(columns), _COLUMNS_PER_CHUNK)
    return reduce(
        DataFrame.union,
        (
            melt_chunk(columns[offset : offset + _COLUMNS_PER_CHUNK])
            for offset in offsets
        ),
    )


def _sample_id_array(columns: list[str]) -> Column:
    return F.lit(np.array([name.upper() for name in columns]))


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def profile_matrix(matrix: DataFrame, prefix: str = SAMPLE_PREFIX) -> DataFrame:
    """Return row and gene counts, plus counts of null, non-finite, negative, zero and positive cells per sample."""
    cell = F.col("raw_count")
    predicates = {
        "n_null": cell.isNull(),
        "n_not_finite": ~is_finite(cell),
        "n_negative": is_finite(cell) & (cell < 0),
        "n_zero": cell == 0,
        "n_positive": is_finite(cell) & (cell > 0),
    }
    aggregates = (
        F.count_if(predicate).alias(name) for name, predicate in predicates.items()
    )
    cell_counts = (
        _explode_cells(matrix, prefix)
        .groupBy("sample_id")
        .agg(F.count("*").alias("n_rows"), *aggregates)
    )
    # Derive the samples from the column names, so they are reported even if the matrix has no rows.
    sample_ids = _sample_id_array(get_sample_columns(matrix, prefix))
    samples = matrix.sparkSession.range(1).select(
        F.explode(sample_ids).alias("sample_id")
    )
    n_genes = matrix.agg(F.count_distinct("gene_id")).scalar()
    profile = samples.join(cell_counts, "sample_id", "left").fillna(0)
    return profile.select("sample_id", "n_rows", n_genes.alias("n_genes"), *predicates)
