"""Text classifier that predicts a sample's condition from its metadata.

Unlike the keyword rule, a unigram and bigram model can learn that "non-tumor" means normal and that
"tumour" means tumor. Feature hashing maps each term to one of a fixed number of slots, which bounds the model size
without dropping any terms. The model is a DataFrame with slot, weight and intercept columns.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.models.holdout import (
    prior_log_odds,
    split_samples,
    training_labels,
    with_predictions,
)
from tallyseq.scaling.lookup import Lookup, attach
from tallyseq.sources.scratch import checkpoint

MODEL_SCHEMA = "slot bigint, weight double, intercept double"
N_FEATURES = 2**20

# Skip tokens that contain digits, since they are IDs and serial numbers.
_WORD_PATTERN = r"(?<![\p{L}\p{N}])\p{L}++(?!\p{N})"

# Weights are quantised to this power of two, so their sums are exact and identical texts get identical scores.
_WEIGHT_STEP = 2.0**-30


def predict_conditions_from_text(
    metadata_values: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Train on the curated TRAIN samples and predict the condition of every sample with metadata values."""
    terms = checkpoint(extract_hashed_terms(metadata_values))
    split = split_samples(terms, catalogue)
    return with_predictions(
        split,
        predict_tumor_probabilities(
            terms, fit_text_classifier(terms, training_labels(split))
        ),
    )


def extract_hashed_terms(metadata_values: DataFrame) -> DataFrame:
    """Return the distinct hash slots of each sample's unigrams and bigrams. A value with no terms yields null."""
    words = F.regexp_extract_all(F.lower("meta_value"), F.lit(_WORD_PATTERN), 0)
    word = F.col("word")
    next_word = F.get("words", F.col("position") + 1)
    term = F.col("term")
    return (
        metadata_values.select(
            F.upper("sample_id").alias("sample_id"), words.alias("words")
        )
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select(
            "sample_id",
            F.explode(F.array(word, F.concat(word, F.lit(" "), next_word))).alias(
                "term"
            ),
        )
        .select(
            "sample_id",
            F.when(term.isNotNull(), F.pmod(F.xxhash64(term), F.lit(N_FEATURES))).alias(
                "slot"
            ),
        )
        .distinct()
    )


def fit_text_classifier(
    terms: DataFrame, labels: DataFrame, reg_param: float = 0.02
) -> DataFrame:
    """Fit a logistic regression on all terms of the labelled samples.

    Returns an empty model if either class is missing. Otherwise the model includes a sentinel slot that no term
    hashes to, so the intercept is stored even if every term has zero weight.
    """
    spark = terms.sparkSession
    if prior_log_odds(labels) is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    slots = (
        F.array_append(F.collect_list("slot"), N_FEATURES)
        .cast("array<string>")
        .alias("slots")
    )
    training_df = checkpoint(
        attach(terms, labels, ["sample_id"]).groupBy("sample_id", "label").agg(slots)
    )
    # Index only the slots in use, so the optimiser does not process empty features.
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=N_FEATURES + 1
    ).fit(training_df)
    # Most words are uninformative, and the L1 part of the penalty shrinks their weights to zero.
    lr_model = LogisticRegression(
        regParam=reg_param, elasticNetParam=0.5, tol=1e-4
    ).fit(vectorizer.transform(training_df))
    weights = np.round(lr_model.coefficients.toArray() / _WEIGHT_STEP) * _WEIGHT_STEP
    model = spark.createDataFrame(
        pa.table({"slot": np.array(vectorizer.vocabulary, np.int64), "weight": weights})
    )
    return model.filter(f"weight != 0 OR slot = {N_FEATURES}").withColumn(
        "intercept", F.lit(lr_model.intercept)
    )


def predict_tumor_probabilities(terms: DataFrame, model: DataFrame) -> DataFrame:
    """Return the tumor_probability of each sample in ``terms``, which is null if the model is empty."""
    weights = Lookup(model, ["slot"], intercept=F.max("intercept"))
    log_odds = F.lit(weights.measured["intercept"]).cast("double") + F.zeroifnull(
        F.sum("weight")
    )
    probability = 1 / (1 + F.exp(-log_odds))
    return (
        weights.attach(terms, "left")
        .groupBy("sample_id")
        .agg(probability.alias("tumor_probability"))
    )
