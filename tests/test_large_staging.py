"""Tests for staging inputs that exceed the per-task row limit. All batches are synthetic."""

import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyseq.operators import staging
from tallyseq.settings import BUCKET_BYTES_KEY, MAX_GROUP_ROWS_KEY
from tallyseq.sources import schemas
from tests.made_up import make_load_row
from tests.support import frame, collect_sorted_rows


@pytest.fixture
def tight_spark(session_with):
    return session_with({MAX_GROUP_ROWS_KEY: 20, BUCKET_BYTES_KEY: 8_000})


def make_skewed_daily_batches(spark, *days: int):
    """Build 400 rows per day, heavily skewed towards one sample."""
    sizes = {"GSM0": 300} | {f"GSM{index}": 20 for index in range(1, 6)}
    keys = [(gene, sample) for sample, size in sizes.items() for gene in range(size)]
    rows = [
        make_load_row(f"G{gene}", sample, index + day, day)
        for day in days
        for index, (gene, sample) in enumerate(keys)
    ]
    return frame(spark, rows, schemas.RAW_LOADS_SCHEMA)


def test_derivable_logs_are_not_shuffled_but_break_ties_and_are_restored_exactly(
    spark, tight_spark
):
    variants = list(
        itertools.product([None, -1.0, 0.0, 1e-15, 1.0], [None, False, True])
    )
    rows = [
        (f"G{index}", f"S{tpm}", tpm, *variant)
        for tpm in (0.0, 2.5)
        for index, variant_pair in enumerate(itertools.combinations(variants, 2))
        for variant in variant_pair
    ]

    def make_duplicates_df(session):
        df = frame(
            session,
            rows,
            "gene_id string, sample_id string, tpm double, error double, qc_pass boolean",
        )
        return df.withColumn(
            "log2_tpm_plus1", F.log2(F.col("tpm") + 1) + F.col("error")
        )

    precedence = ["tpm", "log2_tpm_plus1", "qc_pass"]
    stripped_df, _ = staging._strip_derivable_logs(
        make_duplicates_df(spark).filter("error = 0 AND tpm > 0"), precedence
    )
    assert set(collect_sorted_rows(stripped_df, "log2_tpm_plus1")) == {(None,)}
    actual, expected = (
        collect_sorted_rows(
            staging.deduplicate_by_precedence(make_duplicates_df(session), precedence)
        )
        for session in (tight_spark, spark)
    )
    assert actual == expected
