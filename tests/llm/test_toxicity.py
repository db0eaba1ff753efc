import numpy as np
import pyarrow as pa
import pytest

from tallyseq.llm import convnet, toxicity
from tallyseq.llm.convnet import NetworkSettings, Weights
from tallyseq.llm.toxicity import TrainingLimits
from tests.llm.made_up import documents, make_edge_case_documents, generate_text
from tests.support import frame, collect_sorted_rows

LABELS_SCHEMA = "doc_id long, toxic int"
SMALL_NETWORK_SETTINGS = NetworkSettings(n_buckets=2**16, n_steps=200)
# Synthetic toxic word used in place of a real insult.
TOXIC_WORD = "grobnik"


def make_labelled_rows():
    rows = [
        (
            1000 + n,
            f"{generate_text(n, 20)} {TOXIC_WORD if n % 4 == 0 else ''} {generate_text(-n - 500, 15)}",
        )
        for n in range(200)
    ]
    return rows, [(doc_id, int(TOXIC_WORD in text)) for doc_id, text in rows]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = Weights(
        *(
            rng.normal(0, 0.5, shape)
            for shape in [30, (30, 4), (5, 3, 4), (5, 2), (5, 2), 1]
        )
    )
    vectors = rng.normal(0, 0.5, (6, 5, 2, 3, 4))
    labels = np.array([0, 1, 1, 0, 1, 0])

    def compute_loss():
        hidden = np.maximum(
            (vectors * weights.filters[:, None]).sum((3, 4)) + weights.biases, 0
        )
        return np.logaddexp(
            0,
            (1 - 2 * labels)
            * ((hidden * weights.output).sum((1, 2)) + weights.intercept),
        ).mean()

    for values, gradient in zip(
        [vectors, *weights[2:]],
        convnet.compute_gradients(weights, vectors, labels),
        strict=True,
    ):
        perturbation = rng.normal(0, 1e-7, values.shape)
        loss_before = compute_loss()
        values += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_wide_filters_learn_word_order():
    texts = pa.array(
        f"{generate_text(n, 3)} {'dog bites' if n % 2 else 'bites dog'} {generate_text(n + 999, 3)}"
        for n in range(600)
    )
    labels = np.arange(600) % 2
    weights = convnet.fit(texts[:500], labels[:500], NetworkSettings())
    assert (
        (convnet.predict(weights, NetworkSettings(), texts[500:]) >= 0.5)
        == labels[500:]
    ).mean() > 0.95


def test_handles_edge_cases_and_detects_toxic_word_at_end_of_document(either_spark):
    rows, labels = make_labelled_rows()
    rows += [
        *make_edge_case_documents(),
        (500, f"{generate_text(1, 30_000)} {TOXIC_WORD}"),
        (None, TOXIC_WORD.upper() + "!"),
    ]
    labels += [(None, 1), (75, None), (76, 0), (76, 1), (9999, 1), labels[0]]
    result = collect_sorted_rows(
        toxicity.classify(
            documents(either_spark, rows),
            frame(either_spark, labels, LABELS_SCHEMA),
            settings=SMALL_NETWORK_SETTINGS,
        )
    )
    assert len(result) == len(rows) and all(0 <= row[1] <= 1 for row in result)
    assert {row[0] for row in result if row[3]} == {
        doc_id for doc_id, text in rows if TOXIC_WORD in (text or "").lower()
    }


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    rows, labels = make_labelled_rows()
    docs_df, labels = documents(spark, rows), frame(spark, labels, LABELS_SCHEMA)
    model, repartitioned_model = (
        toxicity.train(
            docs_df.repartition(n),
            labels,
            TrainingLimits(rows_per_class=20),
            SMALL_NETWORK_SETTINGS,
        )
        for n in (1, 5)
    )
    assert (
        len(model.fitted_rows) == 40
        and (model.weights.embeddings == repartitioned_model.weights.embeddings).all()
    )
    assert (
        len(
            toxicity.train(
                docs_df,
                labels,
                TrainingLimits(bytes_per_class=1000),
                SMALL_NETWORK_SETTINGS,
            ).fitted_rows
        )
        <= 10
    )


def test_calibrates_threshold_per_language(spark):
    scores_by_lang = {"timid": (0.1, 0.305), "bold": (0.805, 0.95), "plain": (0.2, 0.9)}
    rows = [
        (lang, scores[label], label)
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 3 + [("rare", 0.1, 1), ("rare", 0.0, 0)]
    thresholds_df = toxicity.calibrate(
        frame(spark, rows, "lang string, score double, toxic int")
    )
    assert collect_sorted_rows(thresholds_df) == [
        ("bold", 0.81),
        ("plain", 0.5),
        ("rare", 0.5),
        ("timid", 0.3),
    ]


def test_rejects_nothing_when_labels_or_documents_are_empty(spark):
    assert collect_sorted_rows(
        toxicity.drop_toxic(
            documents(spark, [(1, TOXIC_WORD), (2, None)]),
            frame(spark, [], LABELS_SCHEMA),
        ),
        "doc_id",
    ) == [(1,), (2,)]
    assert (
        toxicity.classify(
            documents(spark, []), frame(spark, [(1, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )
