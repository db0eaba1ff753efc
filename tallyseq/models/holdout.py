"""Train/test split and prediction helpers shared by the condition classifiers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.functions.labels import NORMAL, TUMOR
from tallyseq.operators.catalogue import get_labelled_samples
from tallyseq.scaling.ordering import with_row_number
from tallyseq.sources.scratch import checkpoint

TRAIN = "TRAIN"
TEST = "TEST"
UNLABELLED = "UNLABELLED"
HOLDOUT_INTERVAL = 5


def split_samples(df: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return each distinct sample in ``df`` with its known_condition and data_split.

    Every fifth sample within each condition, ordered by id, is held out. This makes the split stratified
    and deterministic.
    """
    samples = checkpoint(df.select("sample_id").distinct())
    labelled = get_labelled_samples(metadata).join(samples, "sample_id")
    numbered = with_row_number(labelled, ["is_tumor"], ["sample_id"], "position")
    is_tumor = F.col("is_tumor")
    position = F.col("position")
    data_split = (
        F.when(position.isNull(), UNLABELLED)
        .when(position % HOLDOUT_INTERVAL == 0, TEST)
        .otherwise(TRAIN)
    )
    condition = F.when(is_tumor, TUMOR).when(~is_tumor, NORMAL)
    joined = samples.join(numbered, "sample_id", "left")
    return checkpoint(
        joined.select(
            "sample_id",
            condition.alias("known_condition"),
            data_split.alias("data_split"),
        )
    )


def training_labels(split_df: DataFrame) -> DataFrame:
    """Return the sample_id and label (1 for tumour, 0 for normal) of each training sample."""
    label = (F.col("known_condition") == TUMOR).cast("double").alias("label")
    return split_df.filter(F.col("data_split") == TRAIN).select("sample_id", label)


def prior_log_odds(labels: DataFrame) -> float | None:
    """Return the prior tumour log-odds from the output of ``training_labels``, or None if either class is missing."""
    n_tumor, n_normal = labels.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    return math.log(n_tumor / n_normal) if n_tumor and n_normal else None


def with_predictions(split_df: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Add tumor_probability and predicted_condition columns. Both are null for unscored samples."""
    probability = F.col("tumor_probability")
    predicted = F.when(probability >= 0.5, TUMOR).when(probability < 0.5, NORMAL)
    return split_df.join(probabilities, "sample_id", "left").withColumn(
        "predicted_condition", predicted
    )
