"""Jobs that train a tumour-normal classifier and score new samples."""

from pyspark.sql import DataFrame

from tallyseq.models import holdout
from tallyseq.models.expression_classifier import fit_classifier, tumor_probabilities
from tallyseq.sources.store import TableStore

MODEL_TABLE = "condition_model"
PREDICTIONS_TABLE = "condition_predictions"


def train_classifier(
    values: DataFrame, metadata: DataFrame, output_dir: str
) -> TableStore:
    """Fit a classifier on the TRAIN split, and save the model, its gene list and predictions for all samples."""
    store = TableStore(values.sparkSession, output_dir)
    split = holdout.split_samples(values, metadata)
    model = store.replace(
        MODEL_TABLE, fit_classifier(values, holdout.training_labels(split))
    )
    store.replace(
        PREDICTIONS_TABLE,
        holdout.with_predictions(split, tumor_probabilities(values, model)),
    )
    store.commit()
    return store


def score_samples(values: DataFrame, model_dir: str) -> DataFrame:
    """Predict tumor_probability for each sample in ``values`` using the model saved in ``model_dir``."""
    return tumor_probabilities(
        values, values.sparkSession.read.parquet(f"{model_dir}/{MODEL_TABLE}")
    )
