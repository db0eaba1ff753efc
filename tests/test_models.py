"""Tests for fitted models against exact linear algebra, simulated effects and held-out samples."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from tallyseq.errors import ConvergenceError
from tallyseq.models import (
    clustering,
    count_model,
    imputation,
    neighbors,
    pca,
    programs,
    text_classifier,
)
from tallyseq.models.expression_classifier import fit_classifier
from tallyseq.operators.quality import QcLimits
from tallyseq.plans import classification, exports
from tallyseq.queries import layers
from tallyseq.sources import schemas
from tests.made_up import INVALID_NUMBERS
from tests.support import (
    assert_same_rows,
    parametrize_queries,
    get_expected_result,
    frame,
    load_labelled_matrix,
    collect_sorted_rows,
    load_expression_matrix,
)

VALUES_SCHEMA = "gene_id string, sample_id string, value double"


def profiles(data: str) -> pd.DataFrame:
    matrix = load_expression_matrix(data)
    return (matrix - matrix.mean()).fillna(0)


def matrix_to_long_df(spark, matrix: np.ndarray | list):
    cells = np.ma.ndenumerate(np.ma.masked_invalid(np.array(matrix, float)))
    return frame(
        spark,
        [(f"G{gene:02d}", f"S{sample:02d}", cell) for (sample, gene), cell in cells],
        VALUES_SCHEMA,
    )


def get_expected_splits(sample_ids: pd.Index, data: str) -> pd.DataFrame:
    conditions = (
        get_expected_result("sample_sides", data)
        .to_pandas()
        .query("is_tumor != is_normal")
        .set_index("sample_id")
    )
    labels = (
        conditions["is_tumor"]
        .map({True: "TUMOR", False: "NORMAL"})
        .reindex(sample_ids.sort_values())
    )
    splits = np.where(
        labels.isna(),
        "UNLABELLED",
        np.where(labels.groupby(labels).cumcount() % 5 == 4, "TEST", "TRAIN"),
    )
    return pd.DataFrame({"known_condition": labels, "data_split": splits})


def held_out_accuracy(result, sample_ids: pd.Index, data: str) -> float:
    expected = get_expected_splits(sample_ids, data).reset_index()
    assert_same_rows(result.select(list(expected)), expected)
    actual = result.to_pandas()
    assert actual["tumor_probability"].between(0, 1).all()
    assert (
        actual["predicted_condition"]
        == np.where(actual["tumor_probability"] >= 0.5, "TUMOR", "NORMAL")
    ).all()
    return (
        actual.query("data_split == 'TEST'")
        .eval("predicted_condition == known_condition")
        .mean()
    )


@parametrize_queries("sample_pca", cramped=True)
def test_pca_scores_match_svd(data, result):
    left_vectors, singular_values, _ = np.linalg.svd(
        profiles(data), full_matrices=False
    )
    actual = result.to_pandas().pivot(index="sample_id", columns="component")
    scores = actual["score"].to_numpy()
    expected = left_vectors[:, :3] * singular_values[:3]
    np.testing.assert_allclose(
        scores * np.sign((scores * expected).sum(axis=0)),
        expected,
        atol=1e-4 * singular_values[2],
    )
    np.testing.assert_allclose(
        actual["variance_share"].max(),
        singular_values[:3] ** 2 / (singular_values**2).sum(),
        rtol=1e-7,
    )


@parametrize_queries("cluster_samples")
def test_clustering_converges_and_reports_correct_statistics(data, result):
    matrix = profiles(data)
    actual = result.to_pandas().set_index("sample_id").sort_index()
    clusters = matrix.groupby(actual["cluster_id"])
    distances = pd.DataFrame(
        {
            cluster_id: ((matrix - centroid) ** 2).sum(axis=1)
            for cluster_id, centroid in clusters.mean().iterrows()
        }
    )
    assert [group.index.min() for _, group in clusters] == list(distances) and len(
        clusters
    ) == 4
    assert (actual["cluster_size"] == actual["cluster_id"].map(clusters.size())).all()
    np.testing.assert_allclose(
        actual["squared_distance"],
        ((matrix - clusters.transform("mean")) ** 2).sum(axis=1),
    )
    assert np.mean(actual["squared_distance"] <= distances.min(axis=1) + 1e-9) >= 0.95
    assert 1 - actual["squared_distance"].sum() / (matrix**2).sum().sum() >= 6 / (
        len(matrix) - 1
    )


def assert_mostly_true_neighbors(actual: pd.DataFrame, data: str) -> None:
    matrix = profiles(data)
    norms = np.sqrt((matrix**2).sum(axis=1))
    unit_vectors = matrix.div(norms, axis=0)[norms >= 1e-6]
    cosines = unit_vectors @ unit_vectors.T
    assert set(actual["sample_id"]) == set(unit_vectors.index)
    hits = 0
    for sample, rows in actual.sort_values(
        ["similarity", "neighbor_id"], ascending=[False, True]
    ).groupby("sample_id"):
        similarities = cosines[sample].drop(sample)
        assert (
            list(rows["neighbor_rank"]) == [1, 2, 3, 4, 5]
            and rows["neighbor_id"].is_unique
        )
        np.testing.assert_allclose(
            rows["similarity"], similarities[rows["neighbor_id"]], atol=1e-9
        )
        hits += (rows["similarity"] >= similarities.nlargest(5).min() - 1e-9).sum()
    assert hits >= 0.9 * len(actual)


@parametrize_queries("approx_similar_samples")
def test_approximate_neighbors_have_high_recall(data, result):
    assert_mostly_true_neighbors(result.to_pandas(), data)


def pivot_program_shares(shares: pd.DataFrame) -> pd.DataFrame:
    return shares.pivot(
        index=["member_kind", "member_id"], columns="program", values="share"
    )


@parametrize_queries("expression_programs")
def test_shares_are_normalized_per_sample_and_per_program(data, result):
    shares = pivot_program_shares(result.to_pandas())
    assert list(shares.loc["SAMPLE"].index) == list(
        load_expression_matrix(data).index
    ) and list(shares) == [1, 2, 3, 4, 5]
    assert (shares >= 0).all().all() and shares.loc["SAMPLE"].sum(axis=1).round(9).isin(
        [0, 1]
    ).all()
    np.testing.assert_allclose(shares.loc["GENE"].sum(), 1)


@parametrize_queries("classify_condition")
def test_expression_classifier_is_accurate_on_held_out_samples(data, result):
    assert held_out_accuracy(result, load_expression_matrix(data).index, data) >= 0.8


@parametrize_queries("select_marker_panel")
def test_marker_panel_is_accurate_on_held_out_samples(data, result):
    panel = result.to_pandas().set_index("gene_id")
    matrix, is_tumor = load_labelled_matrix(data)
    is_held_out = get_expected_splits(matrix.index, data)["data_split"] == "TEST"
    assert (
        1 <= len(panel) <= 20
        and (panel["weight"] != 0).all()
        and panel["intercept"].nunique() == 1
    )
    np.testing.assert_allclose(
        panel["train_mean"], matrix.loc[~is_held_out, panel.index].mean()
    )
    score = (matrix[panel.index] - panel["train_mean"]).fillna(0) @ panel[
        "weight"
    ] + panel["intercept"].max()
    assert ((score > 0) == is_tumor)[is_held_out].mean() >= 0.8


def test_count_model_adjusts_for_sequencing_depth_and_confounded_series(spark):
    rng = np.random.default_rng(0)
    series = np.arange(48) // 16
    is_tumor = np.arange(48) % 16 < np.repeat([4, 8, 12], 16)
    effects = np.where(np.arange(400) < 40, np.resize([2.0, -2.0], 400), 0)
    baselines = rng.lognormal(4, 1, (400, 1)) * rng.lognormal(0, 1, (400, 3))
    means = (
        baselines[:, series]
        * rng.uniform(0.5, 2, 48)
        * (1 + is_tumor)
        * 2 ** np.outer(effects, is_tumor)
    )
    counts = rng.poisson(means * rng.gamma(1 / 0.2, 0.2, means.shape))
    rows = [
        (f"G{gene:03d}", f"S{sample}", float(count), None, 1)
        for (gene, sample), count in np.ndenumerate(counts)
    ]
    for i in range(48):
        rows += [
            ("ON", f"s{i} ", 9.0 * is_tumor[i], None, 1),
            ("OFF", f"S{i}", 0.0, None, 1),
        ]
    rows += [
        *rows[:500],
        *(("G000", "S0", invalid_count, None, 2) for invalid_count in INVALID_NUMBERS),
        (None, None, 1.0, None, 1),
    ]
    metadata_rows = [
        (f"S{i}", "tumor" if is_tumor[i] else "normal", f"GSE{series[i]}")
        for i in range(48)
    ]

    gene_tests = count_model.count_model_tests(
        frame(spark, rows, schemas.INPUT_SCHEMAS["read_counts"]),
        frame(
            spark,
            metadata_rows,
            "sample_id string, condition string, geo_accession string",
        ),
        QcLimits(1, 1, 1),
    )

    actual = gene_tests.toPandas().set_index("gene_id").sort_index()
    changed, unchanged = actual[:40], actual[40:400]
    assert (
        list(actual.index[400:]) == ["ON"]
        and 3 < actual.loc["ON", "log2_fold_change"] < math.inf
    )
    assert (
        abs(changed["log2_fold_change"] - effects[:40]).mean() < 0.25
        and (changed["q_value"] < 0.01).all()
    )
    assert 0.02 < (unchanged["p_value"] < 0.05).mean() < 0.09
    assert actual["dispersion"].median() == pytest.approx(0.2, rel=0.2)


def test_recovers_simulated_programs_with_missing_values(spark):
    rng = np.random.default_rng(0)
    matrix = 4.0 * (np.arange(60)[:, None] % 3 == np.arange(24) // 8) + rng.normal(
        5, 0.3, (60, 24)
    )
    values = matrix_to_long_df(
        spark, np.where(rng.random(matrix.shape) < 0.2, np.nan, matrix)
    )
    shares = pivot_program_shares(programs.expression_programs(values, 3).toPandas())
    assert len(shares.loc["SAMPLE"]) == 60
    for sample, sample_shares in shares.loc["SAMPLE"].iterrows():
        top_genes = shares.loc["GENE", sample_shares.idxmax()].nlargest(8).index
        assert sample_shares.max() > 0.8 and {
            int(gene[1:]) // 8 for gene in top_genes
        } == {int(sample[1:]) % 3}


def test_neighbor_search_keeps_high_recall_when_cells_are_sharded(
    spark, data_folders, monkeypatch
):
    monkeypatch.setattr(neighbors, "PROFILES_PER_SHARD", 8)
    data = data_folders["made_up"]
    assert_mostly_true_neighbors(
        neighbors.similar_samples(layers.values(spark, data)).toPandas(), data
    )


def test_neighbor_search_breaks_ties_consistently_for_many_collinear_profiles(spark):
    scales = np.arange(-2_000, 2_001)
    actual = neighbors.similar_samples(
        matrix_to_long_df(spark, np.outer(scales, [0.1, 0.2, -0.3]))
    ).toPandas()
    assert (
        len(actual) == 5 * 4_000
        and (actual["similarity"] == 1).all()
        and actual["neighbor_id"].nunique() == 12
    )


def test_clusters_do_not_depend_on_partitioning(spark, cramped_spark):
    matrix = np.random.default_rng(0).normal(size=(40, 6))
    assert_same_rows(
        *(
            clustering.cluster_samples(matrix_to_long_df(session, matrix))
            for session in (spark, cramped_spark)
        )
    )


def test_two_distinct_profiles_give_one_component_two_clusters_and_all_others_as_neighbors(
    spark,
):
    values = matrix_to_long_df(spark, [[1, 2, 7], [1, 2, np.nan], [4, 8, 7]])
    assert (
        collect_sorted_rows(pca.principal_scores(values), "component", "variance_share")
        == [(1, pytest.approx(1))] * 3
    )
    assert collect_sorted_rows(clustering.cluster_samples(values), "cluster_id") == [
        ("S00",),
        ("S00",),
        ("S02",),
    ]
    assert collect_sorted_rows(
        neighbors.similar_samples(values).where("sample_id != 'S01'")
    ) == [
        ("S00", 1, "S01", 1.0),
        ("S00", 2, "S02", -1.0),
        ("S02", 1, "S00", -1.0),
        ("S02", 2, "S01", -1.0),
    ]


def test_identical_samples_form_one_cluster_without_components(spark):
    values = matrix_to_long_df(spark, [[0.1, 3]] * 3)
    assert (
        collect_sorted_rows(clustering.cluster_samples(values).drop("sample_id"))
        == [("S00", 3, 0.0)] * 3
    )
    assert pca.principal_scores(values).isEmpty()


def test_saved_classifier_scores_new_samples_and_has_no_test_set_leakage(
    spark, tmp_path
):
    metadata = frame(
        spark,
        [(f"S{i:02d}", ["normal", "tumor"][i % 2]) for i in range(12)],
        schemas.CONDITIONS_SCHEMA,
    )
    matrix = np.array([[5 * (i % 2), i] for i in range(12)], float)
    model = classification.train_classifier(
        matrix_to_long_df(spark, matrix), metadata, tmp_path
    ).read(classification.MODEL_TABLE)
    model = model.toArrow()

    new_values = matrix_to_long_df(spark, [[0, np.nan, 9], [5, np.nan, 9]])
    (_, normal_score), (_, tumor_score) = collect_sorted_rows(
        classification.score_samples(new_values, tmp_path)
    )
    assert normal_score < 0.5 < tumor_score

    matrix[[8, 9]] = 99
    retrained_store = classification.train_classifier(
        matrix_to_long_df(spark, matrix), metadata, tmp_path
    )
    assert_same_rows(retrained_store.read(classification.MODEL_TABLE), model)


def test_gene_with_low_training_variance_does_not_dominate_prediction(spark, folder):
    metadata = frame(
        spark,
        [(f"S{i:02d}", ["normal", "tumor"][i % 2]) for i in range(4)],
        schemas.CONDITIONS_SCHEMA,
    )
    values = matrix_to_long_df(
        spark, [[0, 3.0], [5, 3.001], [0, np.nan], [5, np.nan], [0, 6.0]]
    )
    predictions = classification.train_classifier(values, metadata, folder).read(
        classification.PREDICTIONS_TABLE
    )
    assert collect_sorted_rows(
        predictions.where("data_split = 'UNLABELLED'"), "predicted_condition"
    ) == [("NORMAL",)]


def test_classifier_predicts_class_prior_without_informative_features(spark, folder):
    metadata = frame(
        spark,
        [("S00", "tumor"), ("S01", "tumor"), ("S02", "normal")],
        schemas.CONDITIONS_SCHEMA,
    )
    store = classification.train_classifier(
        matrix_to_long_df(spark, [[1]] * 3), metadata, folder
    )
    assert (
        collect_sorted_rows(
            store.read(classification.PREDICTIONS_TABLE), "tumor_probability"
        )
        == [(pytest.approx(2 / 3, 1e-3),)] * 3
    )


def test_predictions_are_null_when_training_set_has_one_class(spark, folder):
    metadata = frame(spark, [("S00", "tumor")], schemas.CONDITIONS_SCHEMA)
    store = classification.train_classifier(
        matrix_to_long_df(spark, [[1], [2]]), metadata, folder
    )
    texts = frame(
        spark, [("s00", "biopsy"), ("S01", "")], "sample_id string, meta_value string"
    )
    expected = [
        ("S00", "TUMOR", "TRAIN", None, None),
        ("S01", None, "UNLABELLED", None, None),
    ]
    assert collect_sorted_rows(store.read(classification.PREDICTIONS_TABLE)) == expected
    assert (
        collect_sorted_rows(
            text_classifier.predict_conditions_from_text(texts, metadata)
        )
        == expected
    )


def test_text_classifier_learns_predictive_token_among_more_frequent_tokens(spark):
    filler = " ".join(
        "".join(letters) for letters in itertools.product("abcdefghijklmn", repeat=4)
    )
    texts = [(f"S{i}", text) for i in range(8) for text in (filler, "zebra" * (i % 2))]
    metadata = frame(
        spark,
        [(f"S{i}", ["normal", "tumor"][i % 2]) for i in range(6)],
        schemas.CONDITIONS_SCHEMA,
    )
    predictions = text_classifier.predict_conditions_from_text(
        frame(spark, texts, "sample_id string, meta_value string"), metadata
    )
    assert collect_sorted_rows(predictions, "sample_id", "predicted_condition")[6:] == [
        ("S6", "NORMAL"),
        ("S7", "TUMOR"),
    ]


def test_sparsely_measured_gene_has_nonzero_weight(spark):
    matrix = np.random.default_rng(0).normal(size=(200, 4))
    matrix[:, 0] = [0, 2, *[np.nan] * 198]
    labels = frame(
        spark,
        [(f"S{i:02d}", i % 2) for i in range(200)],
        "sample_id string, label double",
    )
    assert (
        dict(
            collect_sorted_rows(
                fit_classifier(matrix_to_long_df(spark, matrix), labels),
                "gene_id",
                "weight",
            )
        )["G00"]
        > 0
    )


def fitted_classifier(values):
    labels = frame(
        values.sparkSession,
        [(f"S{i:02d}", i % 2) for i in range(12)],
        "sample_id string, label double",
    )
    return fit_classifier(values, labels, penalty=30)


@pytest.mark.parametrize(
    "model",
    [
        pca.principal_scores,
        clustering.cluster_samples,
        neighbors.similar_samples,
        fitted_classifier,
    ],
)
def test_model_results_do_not_depend_on_block_size(
    spark, cramped_spark, monkeypatch, model
):
    rng = np.random.default_rng(0)
    matrix = np.where(
        rng.random((12, 30)) < 0.2,
        np.nan,
        rng.normal(0, 1, (4, 30))[np.arange(12) % 4] + rng.random((12, 30)),
    )
    single_block_result = model(matrix_to_long_df(spark, matrix)).toArrow()
    monkeypatch.setattr("tallyseq.models.profiles.SAMPLES_PER_BLOCK", 5)
    monkeypatch.setattr("tallyseq.models.profiles.GENES_PER_BLOCK", 7)
    assert_same_rows(
        model(matrix_to_long_df(cramped_spark, matrix)), single_block_result
    )


@pytest.mark.parametrize(
    ("module", "model"),
    [
        (programs, programs.expression_programs),
        (clustering, clustering.cluster_samples),
        (imputation, imputation.estimate_cells),
    ],
    ids=["programs", "clusters", "imputation"],
)
def test_fit_raises_when_not_converged(spark, monkeypatch, module, model):
    monkeypatch.setattr(module, "_MAX_PASSES", 1)
    with pytest.raises(ConvergenceError):
        model(matrix_to_long_df(spark, np.random.default_rng(0).normal(size=(300, 3))))


@parametrize_queries("impute_expression")
def test_imputation_fills_missing_values_and_outperforms_gene_mean_baseline(
    data, result
):
    matrix = load_expression_matrix(data).pipe(
        lambda values: values.loc[:, values.count() * 2 >= len(values)]
    )
    is_held_out = (np.add.outer(*map(np.arange, matrix.shape)) + 2) % 10 == 0
    expected = matrix.stack(future_stack=True)[
        (matrix.isna() | is_held_out).stack()
    ].sort_index()
    actual = result.to_pandas().set_index(["sample_id", "gene_id"]).sort_index()
    pd.testing.assert_series_equal(actual["measured_log2"], expected, check_names=False)
    assert (actual["estimated_log2"] >= 0).all() and (
        (actual["cell_kind"] == "ABSENT") == expected.isna()
    ).all()
    baseline_residuals = expected.sub(matrix.mask(is_held_out).mean(), level="gene_id")
    assert ((expected - actual["estimated_log2"]) ** 2).sum() <= 0.8 * (
        baseline_residuals**2
    ).sum()


def test_held_out_values_do_not_affect_estimates_and_are_preserved_in_imputed_table(
    spark, folder
):
    matrix = np.outer(np.arange(1.0, 13), [1, 2, 3])
    estimates = []
    matrix[0, 0] = np.nan
    for matrix[8, 0] in (9, 99):
        store = exports.impute_missing_expression(
            matrix_to_long_df(spark, matrix), folder
        )
        estimates.append(
            collect_sorted_rows(
                store.read(exports.ESTIMATES_TABLE).drop("measured_log2")
            )
        )
    imputed = store.read(exports.IMPUTED_TABLE)
    assert estimates[0] == estimates[1] and collect_sorted_rows(
        imputed.where("is_estimated"), "sample_id"
    ) == [("S00",)]
    assert collect_sorted_rows(
        imputed.where("NOT is_estimated").drop("is_estimated")
    ) == collect_sorted_rows(matrix_to_long_df(spark, matrix))
