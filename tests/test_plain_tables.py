"""Tests that FOLDER/TABLE is readable as plain Parquet and contains exactly the latest rows after a rerun."""

import pyarrow.parquet as pq
import pytest

from tallyseq.plans import exports
from tallyseq.sources import schemas
from tests.made_up import BEGIN, END, make_load_row
from tests.support import frame, collect_sorted_rows


def make_series_lines(n_genes: int) -> list[str]:
    """Return the lines of a synthetic series file."""
    sample_lines = [
        "!Sample_geo_accession\tGSM1",
        *(f"!Sample_note.{i}\tx" for i in range(n_genes)),
    ]
    return [
        *sample_lines,
        BEGIN,
        "ID_REF\tGSM1",
        *(f"G{i}\t{i + 1}" for i in range(n_genes)),
        END,
    ]


def lines(spark, n_genes):
    return frame(
        spark,
        [
            ("F", line_no, text)
            for line_no, text in enumerate(make_series_lines(n_genes), start=1)
        ],
        schemas.LINES_SCHEMA,
    )


def counts(spark, n_genes):
    return frame(
        spark,
        [(f"G{i}", "GSM1", i + 1.0) for i in range(n_genes)],
        schemas.COUNTS_SCHEMA,
    )


def export_cohorts(spark, n_genes, folder):
    loads = frame(
        spark,
        [make_load_row(f"G{i}", f"S{i}", i) for i in range(n_genes)],
        schemas.DELIVERED_SCHEMA,
    )
    metadata_rows = [
        {"sample_id": f"S{i}", "geo_accession": f"GSE{n_genes}", "condition": "pdac"}
        for i in range(n_genes)
    ]
    return exports.export_cohorts(
        loads,
        frame(spark, metadata_rows, schemas.INPUT_SCHEMAS["sample_metadata"]),
        folder,
    )


def test_cohort_export_has_one_column_per_sample_and_a_sample_sheet(spark, folder):
    store = export_cohorts(spark, 2, folder)
    matrix = exports.read_cohort(store, "GSE2", "tpms")
    assert (matrix.columns, collect_sorted_rows(matrix)) == (
        ["gene_id", "S0", "S1"],
        [("G0", 0, None), ("G1", None, 1)],
    )
    assert collect_sorted_rows(store.read(exports.COHORT_SAMPLES_TABLE)) == [
        ("GSE2", 1, "S0", ["TUMOR"]),
        ("GSE2", 2, "S1", ["TUMOR"]),
    ]


def test_empty_partitioned_table_is_readable(spark, folder):
    export_cohorts(spark, 2, folder)
    assert (
        spark.read.parquet(
            export_cohorts(spark, 0, folder).path(exports.COHORT_MATRICES_TABLE)
        ).count()
        == 0
    )
