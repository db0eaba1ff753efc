"""Jobs that export warehouse data for downstream tools, as per-series matrices or with missing values imputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.lists import array_to_columns
from tallyseq.models.imputation import fill_missing_values, estimate_cells
from tallyseq.operators.cohorts import cohort_matrices, cohort_samples
from tallyseq.sources.store import TableStore

COHORT_MATRICES_TABLE = "cohort_matrices"
COHORT_SAMPLES_TABLE = "cohort_samples"
ESTIMATES_TABLE = "expression_estimates"
IMPUTED_TABLE = "expression_completed"


def export_cohorts(
    expression: DataFrame, metadata: DataFrame, output_dir: str
) -> TableStore:
    """Export the intermediate table as ``cohort_matrices``, partitioned by series, along with ``cohort_samples``."""
    store = TableStore(expression.sparkSession, output_dir)
    samples = store.replace(COHORT_SAMPLES_TABLE, cohort_samples(expression, metadata))
    store.replace(
        COHORT_MATRICES_TABLE,
        cohort_matrices(expression, samples).hint("rebalance", "series_id"),
        ["series_id"],
    )
    store.commit()
    return store


def read_cohort(
    store: TableStore, series_id: str, value_column: str = "raw_counts"
) -> DataFrame:
    """Read an exported series in wide format: gene_id plus one column of ``raw_counts`` or ``tpms`` per sample."""
    in_series = F.col("series_id") == series_id
    sample_ids = [
        row["sample_id"]
        for row in store.read(COHORT_SAMPLES_TABLE)
        .filter(in_series)
        .orderBy("column_no")
        .collect()
    ]
    return (
        store.read(COHORT_MATRICES_TABLE)
        .filter(in_series)
        .select("gene_id", *array_to_columns(value_column, sample_ids, ["gene_id"]))
    )


def impute_missing_expression(
    values: DataFrame, output_dir: str, seed: int = 0
) -> TableStore:
    """Write estimates for missing and held-out values, and the imputed ``expression_completed`` table."""
    store = TableStore(values.sparkSession, output_dir)
    estimates = store.replace(ESTIMATES_TABLE, estimate_cells(values, seed=seed))
    store.replace(IMPUTED_TABLE, fill_missing_values(values, estimates))
    store.commit()
    return store
