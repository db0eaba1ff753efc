"""Tests for melting, TPM and quality control, using counts small enough to verify by hand."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyseq.errors import SchemaError
from tallyseq.operators import runs
from tallyseq.operators.matrix import melt
from tallyseq.operators.quality import QcLimits, sample_qc
from tallyseq.sources import schemas
from tests.support import frame, collect_sorted_rows

COUNT_ROWS = [
    ("A", "sound", 600.0),
    ("B", "sound", 300.0),
    ("MT-CO1", "sound", 100.0),
    ("A", "dying", 100.0),
    ("B", "dying", 0.0),
    ("mt-co1", "dying", 700.0),
    ("A", "blank", 0.0),
    ("B", "blank", math.nan),
    ("A", None, 5.0),
]
LENIENT_QC_LIMITS = QcLimits(
    min_library_size=1_000, min_detected_genes=3, max_mito_fraction=0.1
)


@pytest.fixture(scope="module")
def counts(spark):
    return frame(spark, COUNT_ROWS, schemas.COUNTS_SCHEMA)


def test_qc_thresholds_are_inclusive_and_failure_reasons_are_ordered(counts):
    assert collect_sorted_rows(
        sample_qc(counts, LENIENT_QC_LIMITS),
        "sample_id",
        "mito_fraction",
        "qc_pass",
        "qc_fail_reason",
    ) == [
        ("blank", 0.0, False, "LOW_LIBRARY_SIZE | FEW_GENES_DETECTED"),
        (
            "dying",
            0.875,
            False,
            "LOW_LIBRARY_SIZE | FEW_GENES_DETECTED | HIGH_MITO_FRACTION",
        ),
        ("sound", 0.1, True, ""),
    ]


def test_melt_handles_wide_matrix_with_special_characters_in_column_names(spark):
    sample_ids = [f"gsm{i}.`x" for i in range(2_100)]
    matrix = spark.createDataFrame(
        pa.table(
            {
                **{sample_id: [i] for i, sample_id in enumerate(sample_ids)},
                "gene_id": ["A"],
            }
        )
    )
    assert collect_sorted_rows(melt(matrix), "raw_count", "sample_id") == [
        (i, sample_id.upper()) for i, sample_id in enumerate(sample_ids)
    ]


@pytest.mark.parametrize(
    "columns", ["gene_id string, note string", "id string, GSM1 int"]
)
def test_melt_rejects_invalid_count_matrix_schema(spark, columns):
    with pytest.raises(SchemaError):
        melt(frame(spark, [], columns))


def test_duplicate_sample_detection_is_exact_when_all_hashes_collide(
    spark, monkeypatch
):
    monkeypatch.setattr(runs, "_pair_hash", lambda: F.lit(0).cast("bigint"))
    counts = frame(
        spark,
        [("A", f"S{i}", float(1 + i // 2)) for i in range(5)],
        schemas.COUNTS_SCHEMA,
    )
    actual = collect_sorted_rows(
        runs.find_duplicate_samples(counts), "sample_id", "first_sample_id"
    )
    assert actual == [("S0", "S0"), ("S1", "S0"), ("S2", "S2"), ("S3", "S2")]
