"""Score documents for toxicity with a convolutional classifier and filter them with per-language thresholds.

A score depends only on the text. The network is trained on a bounded sample of labelled rows, and the thresholds are
calibrated on all remaining labelled rows. Documents are scored without truncation.
"""

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyseq.llm.arrays import combine
from tallyseq.llm.convnet import NetworkSettings, Weights, fit, predict
from tallyseq.llm.corpus import (
    column_array,
    document_texts,
    drop_documents,
    map_chunks,
    release_memory,
    row_hash,
)
from tallyseq.llm.words import hash_strings, split_words
from tallyseq.scaling.lookup import attach
from tallyseq.sources.scratch import checkpoint, materialize

DEFAULT_THRESHOLD = 0.5

# Thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100
# One fold of the labelled rows is held out from training, so that even a small corpus has calibration data.
_CALIBRATION_FOLDS = 10


@dataclass(frozen=True)
class TrainingLimits:
    """Per-class row and byte limits for the training sample. Texts are never truncated."""

    rows_per_class: int = 6000
    bytes_per_class: int = 16 * 1024 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network and the row_hash of each row sampled for training."""

    weights: Weights
    settings: NetworkSettings
    fitted_rows: pa.Table


def classify(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Train on ``labels`` (doc_id, toxic) and classify all ``docs`` (doc_id, text, lang).

    Labels that are null, conflict or match no document are ignored; without toxic examples nothing is rejected.
    Null or empty texts are scored as having no words. A null language is calibrated like any other, and a language
    without labelled rows uses ``DEFAULT_THRESHOLD``.

    Returns one row per input row: doc_id, score (0 to 1), threshold, rejected (score >= threshold) and row_hash.
    """
    labels = checkpoint(_consistent_labels(labels))
    model = train(docs, labels, limits, settings)
    scores = materialize(score(docs, model))
    training_hashes = F.broadcast(docs.sparkSession.createDataFrame(model.fitted_rows))
    thresholds = calibrate(
        scores.join(training_hashes, "row_hash", "left_anti").join(labels, "doc_id")
    )
    with_thresholds = attach(scores, thresholds, ["lang"], "left").fillna(
        {"threshold": DEFAULT_THRESHOLD}
    )
    return with_thresholds.selectExpr(
        "doc_id", "score", "threshold", "score >= threshold AS rejected", "row_hash"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``classify`` rejects, matching on id and text and preserving all columns."""
    return drop_documents(docs, classify(docs, labels).filter("rejected"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    settings: NetworkSettings = NetworkSettings(),
) -> ToxicityModel:
    """Train the network on a deterministic sample: the labelled rows with the lowest hashes in each class."""
    texts = document_texts(docs, row_hash())
    sizes = texts.select(
        "doc_id", "row_hash", F.octet_length("text").alias("size")
    ).join(_consistent_labels(labels), "doc_id")
    is_eligible = (F.col("size") <= limits.bytes_per_class) & (
        F.col("row_hash") % _CALIBRATION_FOLDS != 0
    )
    sizes = checkpoint(sizes.filter(is_eligible).distinct())
    sampled = []
    for label in (0, 1):
        candidates = (
            sizes.filter(F.col("toxic") == label)
            .orderBy("row_hash")
            .limit(limits.rows_per_class)
            .toArrow()
        )
        sampled.append(
            candidates.filter(
                np.cumsum(candidates["size"].to_numpy(), dtype=np.int64)
                <= limits.bytes_per_class
            )
        )
    sampled = pa.concat_tables(sampled).select(["row_hash", "toxic"])
    sampled_texts = texts.join(
        F.broadcast(docs.sparkSession.createDataFrame(sampled)), "row_hash"
    )
    training_set = _deduplicate_sample(
        sampled_texts.distinct().toArrow().sort_by("row_hash")
    )
    weights = fit(
        column_array(training_set, "text"), training_set["toxic"].to_numpy(), settings
    )
    release_memory()
    return ToxicityModel(weights, settings, sampled.select(["row_hash"]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each document, returning doc_id, row_hash, lang (empty if null) and score.

    The size of the broadcast weights depends only on the network settings.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(tuple(model.weights))
    settings = model.settings

    def score_chunk(chunk: pa.Table) -> pa.Table:
        scores = predict(
            Weights(*broadcast_weights.value), settings, column_array(chunk, "text")
        )
        return chunk.drop_columns("text").append_column("score", pa.array(scores))

    texts = document_texts(
        docs,
        row_hash(),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
    )
    return map_chunks(
        texts,
        score_chunk,
        "doc_id long, row_hash long, lang string, score double",
        share=0.5,
    )


def calibrate(scored: DataFrame) -> DataFrame:
    """Select the threshold with the fewest errors for each language in ``scored`` (lang, score, toxic).

    Deviating from the default costs half an error per unit of log-odds, so a noisy label cannot move the threshold far.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = scored.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("n_toxic"), F.sum(1 - F.col("toxic")).alias("n_clean")
    )
    candidates = histogram.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    n_errors = F.expr("sum(if(step >= cut, n_clean, n_toxic)) AS n_errors")
    error_counts = candidates.groupBy(
        "lang", (F.col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(n_errors)
    cost = F.expr("n_errors + abs(ln(threshold / (1 - threshold))) / 2")
    ranked = error_counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy(cost, "threshold")),
    )
    return ranked.filter("rank = 1").select("lang", "threshold")


def _consistent_labels(labels: DataFrame) -> DataFrame:
    toxic = (F.col("toxic").cast("int") != 0).cast("int")
    label_ranges = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.min(toxic).alias("toxic"), F.max(toxic).alias("most")
    )
    return label_ranges.filter("toxic = most").drop("most")


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop duplicates and near-duplicates within each class to avoid overfitting to their rare words.

    Texts match if their signatures (the two lowest and two highest five-word shingle hashes) overlap.
    """
    seen, is_first = set(), []
    for batch in sample.to_batches(max_chunksize=1024):
        words = split_words(batch["text"])
        hashes_by_text = np.split(
            hash_strings(words.vocabulary)[words.codes], words.offsets[1:-1]
        )
        for label, hashes in zip(batch["toxic"].to_pylist(), hashes_by_text):
            shingles = np.sort(
                functools.reduce(
                    combine, (np.roll(hashes, shift) for shift in range(5))
                )
            ).tolist()
            signature = {(label, value) for value in shingles[:2] + shingles[-2:]}
            is_first.append(seen.isdisjoint(signature))
            seen |= signature
    return sample.filter(pa.array(is_first, pa.bool_()))
