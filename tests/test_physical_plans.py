"""Tests for the physical plan properties that the main jobs need in order to scale."""

import re
from datetime import datetime

import pytest

from tallyseq.operators import quality, requests, staging
from tallyseq.queries import exploration, layers
from tallyseq.sources.inputs import input_path
from tests.support import data_dir


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def scan(spark):
    return lambda table: spark.read.parquet(input_path(data_dir("sf0.001"), table))


def get_shuffle_partitionings(plan_text: str) -> list[str]:
    return re.findall(r"Arguments: (\w+[pP]artitioning|SinglePartition)", plan_text)


def test_quality_control_prunes_columns_and_shuffles_only_partial_sums(plan, scan):
    plan_text = plan(quality.sample_qc(scan("read_counts")))
    assert "struct<gene_id:string,sample_id:string,raw_count:double>" in plan_text
    assert (
        "GreaterThanOrEqual(raw_count,0.0)" in plan_text
        and "partial_sum" in plan_text
        and len(get_shuffle_partitionings(plan_text)) == 1
    )


def test_staging_pushes_down_watermark_filter_and_deduplicates_before_single_shuffle(
    plan, scan
):
    plan_text = plan(
        staging.stage(
            staging.filter_after_watermark(
                scan("expression_loads"), datetime(2025, 3, 1)
            )
        )
    )
    assert (
        "GreaterThan(loaded_at,2025-03-01" in plan_text
        and "partial_max" in plan_text
        and len(get_shuffle_partitionings(plan_text)) == 1
    )


def test_manifest_does_not_read_file_contents(plan, scan):
    assert "file_bytes" not in plan(
        requests.download_manifest(scan("series_requests"), scan("archive_files"))
    )


def test_top_n_applies_partial_limit_before_shuffle(plan, spark):
    assert "20, Partial" in plan(
        exploration.gene_variability(spark, data_dir("sf0.001"))
    )


def test_repartitioning_small_input_preserves_predicate_pushdown_and_column_pruning(
    plan, spark
):
    plan_text = plan(
        layers.counts(spark, data_dir("sf0.001")).filter("run_id > 7").select("gene_id")
    )
    assert "GreaterThan(run_id,7)" in plan_text and "sample_id" not in plan_text
