"""Tests for warehouse job outputs and behavior when interrupted or rerun."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tallyseq.operators import genes, staging
from tallyseq.operators.quality import QcLimits
from tallyseq.sources import schemas
from tallyseq.sources.store import TableStore
from tests.made_up import make_load_row
from tests.support import frame, collect_sorted_rows

NO_LIMITS = QcLimits(0, 0, 1)


@pytest.fixture
def loads(spark):
    return lambda *rows: frame(spark, rows, schemas.RAW_LOADS_SCHEMA)


@pytest.fixture
def metadata(spark):
    return frame(
        spark, [("gsm1", "PDAC"), ("GSM2", "healthy")], schemas.CONDITIONS_SCHEMA
    )


def gene(gene_id: str, tumor_tpm: float, normal_tpm: float, day: int = 0) -> list[dict]:
    return [
        make_load_row(gene_id, "GSM1", tumor_tpm, day),
        make_load_row(gene_id, "GSM2", normal_tpm, day),
    ]


def list_parquet_files(store: TableStore, table: str) -> set[Path]:
    return set(Path(store.path(table)).rglob("*.parquet"))


def test_staging_keeps_latest_valid_row_without_merging_fields(loads):
    raw_df = loads(
        make_load_row("A", "S", 9) | {"loaded_at": None},
        make_load_row("A", "S", 8, day=0),
        make_load_row(" a", "s ", 2, day=1)
        | {"qc_pass": None, "log2_tpm_plus1": math.nan, "qc_fail_reason": " "},
        make_load_row("A", "S", 1, day=1),
        make_load_row("A", "S", -1, day=2),
    )
    assert collect_sorted_rows(staging.stage(raw_df).drop("loaded_at")) == [
        ("A", "S", 2.0, 2.0, None, None, None)
    ]


def test_drops_gene_with_zero_tpm_in_exactly_80_percent_of_samples(loads):
    tpms = {
        "SILENT": [0, 0, 0, 0, 8],
        "RARE": [0, 0, 0, 8],
        "EVEN": [0.1] * 3,
        "ONCE": [100],
    }
    raw_df = loads(
        *(
            make_load_row(gene_id, f"S{i}", tpm)
            for gene_id in tpms
            for i, tpm in enumerate(tpms[gene_id])
        )
    )
    assert collect_sorted_rows(
        genes.compute_gene_traits(raw_df),
        "gene_id",
        "expression_class",
        "coeff_of_variation",
    ) == [
        ("EVEN", "VERY_LOW", 0.0),
        ("ONCE", "HIGH", None),
        ("RARE", "LOW", 2.0),
    ]
