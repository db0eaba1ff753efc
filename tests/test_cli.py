"""End-to-end tests for the CLI commands, chained as shown in the README."""

import gzip

import pyarrow.parquet as pq
import pytest

from tallyseq.cli import main
from tallyseq.queries import all_queries
from tests.made_up import BEGIN, END
from tests.support import assert_same_rows

# Synthetic series matrix file.
SERIES = [
    '!Sample_title\t"PDAC 1"\t"healthy 1"',
    '!Sample_geo_accession\t"GSM1"\t"GSM2"',
    BEGIN,
    "ID_REF\tGSM1\tGSM2",
    "KRAS\t90\t10",
    "SMAD4\t5\t85",
    "ACTB\t100\t100",
    END,
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_pipeline_builds_signatures_from_downloads(run, tmp_path):
    (tmp_path / "downloads").mkdir()
    (tmp_path / "downloads/GSE1_series_matrix.txt.gz").write_bytes(
        gzip.compress("\n".join(SERIES).encode())
    )
    (tmp_path / "downloads/GSE1-1_series_matrix.txt").write_text("\n".join(SERIES))
    commands = [
        "ingest ~/downloads ~/ingested --accessions GSE1",
        "normalize ~/ingested/expression ~/normalized --min-library-size 100 --min-detected-genes 3",
        "validate ~/normalized/expression_normalized ~/normalized/sample_qc",
        "load ~/normalized/expression_normalized ~/warehouse",
        "refresh ~/warehouse/expression_raw ~/ingested/sample_metadata ~/warehouse",
        "show ~/warehouse/signatures --output ~/signatures.parquet",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)

    ranked = (
        pq.read_table(tmp_path / "signatures.parquet")
        .sort_by("rank_by_change")
        .to_pydict()
    )
    assert (ranked["gene_id"], ranked["direction"]) == (
        ["SMAD4", "KRAS"],
        ["DOWN", "UP"],
    )
    assert ranked["mean_tpm_tumor"] == pytest.approx([1e6 * 5 / 195, 1e6 * 90 / 195])
    assert len(pq.read_table(tmp_path / "warehouse/gene_expression")) == 6


def test_wide_matrix_is_normalized_with_annotated_gene_lengths(run, data_folders):
    data = data_folders["made_up"]
    assert (
        run(
            f"normalize {data}/count_matrix.parquet ~/out --lengths {data}/gene_annotation.parquet"
        )
        == 0
    )
    assert (
        run(
            f"validate ~/out/expression_normalized ~/out/sample_qc --lengths {data}/gene_annotation.parquet"
        )
        == 0
    )
    assert run("validate ~/out/expression_normalized ~/out/sample_qc") == 1


def test_follow_signatures_match_full_refresh(spark, run, data_folders, tmp_path):
    data = data_folders["made_up"]
    pq.write_to_dataset(
        pq.read_table(f"{data}/expression_loads.parquet"), tmp_path / "inbox"
    )
    assert run(f"follow ~/inbox {data}/sample_metadata.parquet ~/followed") == 0
    assert run(f"refresh ~/inbox {data}/sample_metadata.parquet ~/built --full") == 0
    incremental_df, full_refresh_df = (
        spark.read.parquet(f"{tmp_path}/{name}/signatures")
        for name in ("followed", "built")
    )
    assert_same_rows(
        incremental_df.drop("updated_at"), full_refresh_df.drop("updated_at")
    )


def test_invalid_input_logs_error_and_returns_exit_code_one(run, data_folders, caplog):
    assert (
        run(f"normalize {data_folders['made_up']}/gene_annotation.parquet ~/normalized")
        == 1
    )
    assert "no sample columns" in caplog.text


def test_queries_run_by_name_and_have_docstrings(run, data_folders, capsys):
    assert run(f"query download_manifest {data_folders['made_up']}") == 0
    assert "TO_FETCH" in capsys.readouterr().out
    assert all(query.__doc__ for query in all_queries().values())
