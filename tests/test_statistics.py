"""Tests for hypothesis testing, resampling and sketches against brute-force NumPy references."""

import math

import numpy as np
import pandas as pd
import pytest

from tallyseq.models import profiles
from tallyseq.operators import coexpression, libraries, resampling, sketches
from tallyseq.queries import layers
from tallyseq.sources import schemas
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    get_expected_result,
    frame,
    load_labelled_matrix,
    collect_sorted_rows,
    run_sql,
)


def student_tail(t: float, dof: float) -> float:
    """Return the two-sided Student's t p-value by integrating the density, proportional to cos(angle) ** (dof - 1), over the angle."""
    nodes, weights = np.polynomial.legendre.leggauss(100)
    width = math.atan2(math.sqrt(dof), abs(t))
    unit_nodes = (nodes + 1) / 2
    area = width * (weights * unit_nodes) @ np.sin(width * unit_nodes**2) ** (dof - 1)
    return (
        2
        * area
        * math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
        / math.sqrt(math.pi)
    )


def split_by_condition(data: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    matrix, is_tumor = load_labelled_matrix(data)
    return matrix[is_tumor], matrix[~is_tumor]


@parametrize_queries("signature_significance", cramped=True)
def test_welch_tests_and_false_discovery_rates(data, result):
    tumor, normal = split_by_condition(data)
    tumor_se_sq = tumor.var() / tumor.count()
    normal_se_sq = normal.var() / normal.count()
    expected = pd.DataFrame(
        {
            "n_tumor": tumor.count(),
            "n_normal": normal.count(),
            "log2_fold_change": tumor.mean() - normal.mean(),
            "t_statistic": (tumor.mean() - normal.mean())
            / np.sqrt(tumor_se_sq + normal_se_sq),
            "degrees_of_freedom": (tumor_se_sq + normal_se_sq) ** 2
            / (
                tumor_se_sq**2 / (tumor.count() - 1)
                + normal_se_sq**2 / (normal.count() - 1)
            ),
        }
    )[(tumor.nunique() > 1) | (normal.nunique() > 1)].query(
        "n_tumor > 1 and n_normal > 1"
    )
    expected["p_value"] = list(
        map(student_tail, expected["t_statistic"], expected["degrees_of_freedom"])
    )
    scaled_p_values = (
        expected["p_value"] * len(expected) / expected["p_value"].rank(method="max")
    )
    expected["q_value"] = [
        scaled_p_values[expected["p_value"] >= p].min() for p in expected["p_value"]
    ]
    assert_same_rows(result, expected.reset_index())
    np.testing.assert_allclose(
        result.sort_by("gene_id")["q_value"], expected["q_value"], rtol=1e-6
    )


def assert_close_to_permutation_reference(actual: pd.DataFrame, data: str) -> None:
    matrix, is_tumor = load_labelled_matrix(data)
    observed = (matrix[is_tumor].mean() - matrix[~is_tumor].mean()).dropna()
    values = matrix[observed.index].fillna(0).to_numpy()
    present = matrix[observed.index].notna().to_numpy(float)
    permutations = np.random.default_rng(0).permuted(
        np.tile(is_tumor, (5_000, 1)), axis=1
    )
    with np.errstate(invalid="ignore"):
        fold_changes = permutations @ values / (
            permutations @ present
        ) - ~permutations @ values / (~permutations @ present)
    expected_p_values = 1 - np.mean(
        abs(fold_changes) < abs(observed.to_numpy()) - 1e-9, axis=0
    )

    actual = actual.set_index("gene_id").sort_index()
    pd.testing.assert_series_equal(
        actual["log2_fold_change"], observed, check_names=False
    )
    assert np.mean(abs(actual["p_value"] - expected_p_values) <= 0.08) >= 0.99
    np.testing.assert_allclose(
        actual["p_value"] * 501, np.round(actual["p_value"] * 501).clip(1, 501)
    )


def assert_close_to_normal_theory(actual: pd.DataFrame, data: str) -> None:
    tumor, normal = split_by_condition(data)
    has_min_samples = (tumor.count() >= 10) & (normal.count() >= 10)
    std_error = np.sqrt(
        tumor.var(ddof=0) / tumor.count() + normal.var(ddof=0) / normal.count()
    )[has_min_samples]
    fold_change = (tumor.mean() - normal.mean())[has_min_samples]

    actual = actual.set_index("gene_id").sort_index()
    pd.testing.assert_series_equal(
        actual["log2_fold_change"], fold_change, check_names=False
    )
    assert actual["n_tumor"].equals(tumor.count()[has_min_samples]) and actual[
        "n_normal"
    ].equals(normal.count()[has_min_samples])
    deviations = [
        4 * abs(actual["std_error"] - std_error),
        abs(actual["ci_low"] - (fold_change - 1.96 * std_error)),
        abs(actual["ci_high"] - (fold_change + 1.96 * std_error)),
    ]
    assert np.mean(np.max(deviations, axis=0) <= std_error + 1e-12) >= 0.95


@parametrize_queries("signature_permutation_test", cramped=True)
def test_permutation_p_values(data, result):
    assert_close_to_permutation_reference(result.to_pandas(), data)


@parametrize_queries("signature_bootstrap")
def test_bootstrap_intervals(data, result):
    assert_close_to_normal_theory(result.to_pandas(), data)


def assert_quantiles(
    actual: pd.DataFrame,
    groups,
    quantiles: dict[str, float],
    count_col: str,
    slack: float,
) -> None:
    assert len(actual) == len(groups)
    for key, values in groups:
        row, n = actual.loc[key], len(values)
        assert row[count_col] == n and row[list(quantiles)].is_monotonic_increasing
        for name, quantile in quantiles.items():
            ranks = np.flatnonzero(np.sort(values) == row[name]) + 1
            assert abs(ranks - quantile * n).min() <= slack * n + 1


@parametrize_queries("approx_count_quantiles")
def test_count_quantiles_are_within_rank_tolerance(data, result):
    groups = (
        get_expected_result("usable_counts", data)
        .to_pandas()
        .groupby("sample_id")["raw_count"]
    )
    actual = result.to_pandas().set_index("sample_id").sort_index()
    assert_quantiles(actual, groups, sketches.COUNT_QUANTILES, "n_rows", slack=0.002)
    assert actual["min_count"].equals(groups.min()) and actual["max_count"].equals(
        groups.max()
    )


@parametrize_queries("approx_count_shape")
def test_distinct_counts_are_within_five_percent(data, result):
    exact_counts_sql = """
        SELECT count_month, count(*), count(DISTINCT gene_id), count(DISTINCT sample_id),
               count(DISTINCT (gene_id, sample_id))
        FROM (SELECT *, unnest(['ALL', coalesce(strftime(counted_at, '%Y-%m'), 'UNKNOWN')]) AS count_month FROM counts)
        GROUP BY 1 ORDER BY 1
    """
    expected = (
        run_sql(exact_counts_sql, counts=get_expected_result("identified_counts", data))
        .to_pandas()
        .to_numpy()
    )
    actual = result.sort_by("count_month").to_pandas().to_numpy()
    assert (actual[:, :2] == expected[:, :2]).all()
    assert (
        abs(actual[:, 2:] - expected[:, 2:]) <= np.maximum(0.05 * expected[:, 2:], 2)
    ).all()


@parametrize_queries("downsample_depth")
def test_high_depth_samples_are_downsampled_binomially(data, result):
    read_counts_sql = "SELECT sample_id, gene_id, sum(floor(raw_count)) AS n_reads FROM counts GROUP BY ALL"
    expected = run_sql(
        read_counts_sql, counts=get_expected_result("identified_counts", data)
    )
    assert_same_rows(result.drop_columns("kept_reads"), expected)

    actual = result.to_pandas()
    keep_prob = (
        500_000 / actual.groupby("sample_id")["n_reads"].transform("sum")
    ).clip(upper=1)
    assert (
        actual["kept_reads"]
        .between(actual["n_reads"] * (keep_prob == 1), actual["n_reads"])
        .all()
    )
    totals = actual[keep_prob < 1].groupby("sample_id")["kept_reads"].sum()
    assert len(totals) and totals.between(495_000, 505_000).all()
    variance = actual["n_reads"] * keep_prob * (1 - keep_prob)
    assert (
        0.8
        <= ((actual["kept_reads"] - actual["n_reads"] * keep_prob) ** 2 / variance)[
            variance >= 1
        ].mean()
        <= 1.2
    )


def test_downsampling_depends_on_seed_but_not_on_partitioning(spark, monkeypatch):
    monkeypatch.setattr(libraries, "_GENES_PER_DRAW", 16)
    counts = frame(
        spark, [(f"G{i}", "S", 100.0) for i in range(100)], schemas.COUNTS_SCHEMA
    )
    downsampled = collect_sorted_rows(libraries.downsample(counts, depth=5_000))
    assert (
        collect_sorted_rows(libraries.downsample(counts.repartition(5), depth=5_000))
        == downsampled
    )
    assert (
        collect_sorted_rows(libraries.downsample(counts, depth=5_000, seed=1))
        != downsampled
    )


@pytest.fixture(scope="module")
def values(spark, data_folders):
    return layers.values(spark, data_folders["made_up"])


def test_resampling_is_correct_when_samples_span_many_chunks(
    spark, values, data_folders, monkeypatch
):
    monkeypatch.setattr(resampling, "SAMPLES_PER_CHUNK", 9)
    data = data_folders["made_up"]
    metadata = layers.metadata(spark, data)
    assert_close_to_permutation_reference(
        resampling.run_permutation_test(values, metadata).toPandas(), data
    )
    intervals = resampling.compute_bootstrap_intervals(values, metadata).toArrow()
    assert_close_to_normal_theory(intervals.to_pandas(), data)
    assert_same_rows(
        resampling.compute_bootstrap_intervals(values.repartition(5), metadata),
        intervals,
    )

    def compute_bootstrap_means(arm: int, samples: pd.DataFrame) -> pd.DataFrame:
        chunks = range(math.ceil(len(samples) / resampling.SAMPLES_PER_CHUNK))
        draws = np.vstack(
            [
                resampling.draw_bootstrap_counts(len(samples), chunk, 200, [0, arm])
                for chunk in chunks
            ]
        )
        return samples.fillna(0).T @ draws / (samples.notna().T @ draws)

    (tumor, normal), actual = split_by_condition(data), intervals.to_pandas()
    fold_changes = (
        compute_bootstrap_means(1, tumor) - compute_bootstrap_means(0, normal)
    ).loc[actual["gene_id"]]
    np.testing.assert_allclose(
        actual[["ci_low", "ci_high"]].T,
        np.percentile(fold_changes, [2.5, 97.5], axis=1),
        atol=1e-12,
    )


def test_separately_generated_chunks_form_valid_replicates(monkeypatch):
    monkeypatch.setattr(resampling, "SAMPLES_PER_CHUNK", 4)
    labels = np.vstack(
        [resampling.permute_labels(18, 6, chunk, 4_000, [0]) for chunk in range(5)]
    )
    draws = np.vstack(
        [resampling.draw_bootstrap_counts(18, chunk, 4_000, [0]) for chunk in range(5)]
    )
    assert (labels.sum(axis=0) == 6).all() and (draws.sum(axis=0) == 18).all()
    np.testing.assert_allclose(labels.mean(axis=1), np.full(18, 1 / 3), atol=0.03)
    np.testing.assert_allclose(np.cov(draws), np.eye(18) - 1 / 18, atol=0.08)


def test_finds_all_correlated_pairs_across_tile_boundaries(
    values, data_folders, monkeypatch
):
    monkeypatch.setattr(coexpression, "genes_per_block", lambda *_: 13)
    monkeypatch.setattr(coexpression, "_GENES_PER_STRIPE", 5)
    monkeypatch.setattr(coexpression, "SAMPLES_PER_TASK", 5)
    monkeypatch.setattr(profiles, "SAMPLES_PER_BLOCK", 2)
    expected = get_expected_result("gene_coexpression", data_folders["made_up"])
    assert len(expected) > 5
    assert_same_rows(coexpression.find_correlated_pairs(values), expected)
