"""Tests for the aggregates used to fit the count model. All counts are synthetic."""

from pyspark.sql import functions as F

from tallyseq.models import count_model
from tallyseq.operators.libraries import estimate_size_factors
from tallyseq.settings import MAX_GROUP_ROWS_KEY
from tests.support import assert_same_rows, count_shuffles, frame

DESIGN_SCHEMA = "gene_id string, sample_id string, series_id string, is_tumor boolean, raw_count double, size_factor double"
DESIGN_ROWS = [
    (
        f"G{gene}",
        f"S{sample}",
        f"GSE{sample // 5}",
        sample % 2 == 0 or sample >= 10,
        float(gene * sample % 7),
        1 + sample / 10,
    )
    for gene in range(6)
    for sample in range(13)
]


def test_cell_sums_and_contrasts_use_one_shuffle(spark, session_with):
    sessions = session_with({MAX_GROUP_ROWS_KEY: 7}), spark
    actual, expected = (
        count_model._cell_sums(frame(session, DESIGN_ROWS, DESIGN_SCHEMA))
        for session in sessions
    )
    contrasts = count_model._build_contrasts(
        actual.withColumn("dispersion", F.lit(0.1))
    )
    assert count_shuffles(contrasts) == 1 and contrasts.count() == 5 * 2
    assert_same_rows(actual, expected)


def test_size_factors_are_unchanged_with_small_partitions(spark, session_with):
    sessions = session_with({MAX_GROUP_ROWS_KEY: 7}), spark
    actual, expected = (
        estimate_size_factors(frame(session, DESIGN_ROWS, DESIGN_SCHEMA))
        for session in sessions
    )
    assert count_shuffles(actual) == 1
    assert_same_rows(actual, expected)
