"""Tumour versus normal classification from gene expression.

A model is a DataFrame of gene_id, weight, train_mean and intercept. A sample's tumour log-odds are the
intercept plus the sum of weight * (value - train_mean), so missing genes contribute zero and scoring
requires only a join and an aggregation.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyseq.errors import ConvergenceError
from tallyseq.functions.statistics import sample_std
from tallyseq.models.holdout import prior_log_odds
from tallyseq.models.profiles import ProfileMatrix
from tallyseq.operators.significance import summarize_by_label
from tallyseq.scaling.factors import Factor, map_rows, total
from tallyseq.scaling.lookup import Lookup, attach

MODEL_SCHEMA = "gene_id string, weight double, train_mean double, intercept double"

# Added to each gene's variance during marker selection, so genes with low variance by chance don't rank highest.
_VARIANCE_FLOOR = 0.25

# Lower bound on a gene's scale, as a fraction of the mean standard deviation across genes. Without it,
# standardisation would give near-constant genes very large weights.
_MIN_RELATIVE_SCALE = 0.5

_MAX_PASSES = 300
# The fit converges when the gradient norm falls to this fraction of its initial value.
_TOLERANCE = 1e-3
_NEWTON_STEPS = 3


def fit_classifier(
    values: DataFrame, labels: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge logistic regression on all genes that vary among the labelled samples.

    Return an empty model if either class is missing, or a single intercept-only row if no gene varies.
    """
    spark = values.sparkSession
    prior = prior_log_odds(labels)
    if prior is None:
        return spark.createDataFrame([], MODEL_SCHEMA)
    train_df = attach(values, labels.select("sample_id"), ["sample_id"], "left_semi")
    stats_df = train_df.groupBy("gene_id").agg(
        F.avg("value").alias("train_mean"), sample_std("value").alias("spread")
    )
    gene_stats = Lookup(
        stats_df.filter("spread > 0"), ["gene_id"], typical=F.avg("spread")
    )
    if not gene_stats.n_rows:
        return spark.createDataFrame([(None, 0.0, None, prior)], MODEL_SCHEMA)

    scale = F.greatest(
        "spread", F.lit(_MIN_RELATIVE_SCALE * gene_stats.measured["typical"])
    )
    cells = gene_stats.attach(train_df).withColumn(
        "cell", (F.col("value") - F.col("train_mean")) / scale
    )
    matrix = ProfileMatrix(
        cells.unionByName(labels, allowMissingColumns=True),
        F.max("label").alias("label"),
    )
    weights, intercept = _fit_ridge_logistic(matrix, penalty, prior)
    return (
        weights.table("weights")
        .join(gene_stats.frame, "gene_id")
        .select(
            "gene_id",
            (F.col("weights")[0] / scale).alias("weight"),
            "train_mean",
            F.lit(intercept).alias("intercept"),
        )
    )


def _fit_ridge_logistic(
    matrix: ProfileMatrix, penalty: float, intercept: float
) -> tuple[Factor, float]:
    """Minimise the penalised total log loss by conjugate gradient, using two matrix multiplications per pass."""
    ridge = penalty * matrix.samples.size
    # Sample rows hold [label, log-odds]. Gene rows hold [weight, previous gradient, previous direction].
    samples = matrix.samples.factor(F.array("label", F.lit(intercept)), 2)
    genes = matrix.genes.factor(F.lit([0.0] * 3), 3)
    initial_sq_norm = None
    prev_sq_norm = np.inf
    for _ in range(_MAX_PASSES):
        loss_gradient = matrix.times(
            samples,
            lambda tile, rows: tile.cells @ (_logistic(rows[:, 1:]) - rows[:, :1]),
        )
        gradient = map_rows(
            lambda rows, state: rows + ridge * state[:, :1], loss_gradient, genes
        )
        sq_norm, grad_dot = total(
            lambda rows, state: rows[:, 0] @ np.hstack([rows, state[:, 1:2]]),
            gradient,
            genes,
        )
        initial_sq_norm = sq_norm if initial_sq_norm is None else initial_sq_norm
        if sq_norm <= max(_TOLERANCE**2 * initial_sq_norm, 1e-18):
            return genes, float(intercept)
        beta = max((sq_norm - grad_dot) / prev_sq_norm, 0)
        prev_sq_norm = sq_norm
        samples, genes, intercept_delta = _conjugate_gradient_step(
            matrix, samples, genes, gradient, beta, ridge
        )
        intercept += intercept_delta
    raise ConvergenceError(f"The classifier did not settle in {_MAX_PASSES} passes")


def _conjugate_gradient_step(
    matrix: ProfileMatrix,
    samples: Factor,
    genes: Factor,
    gradient: Factor,
    beta: float,
    ridge: float,
) -> tuple[Factor, Factor, float]:
    """Step along ``beta`` * previous direction - gradient, finding the step size and intercept by Newton's method."""
    direction = map_rows(
        lambda rows, state: beta * state[:, 2:] - rows, gradient, genes
    )
    l2_hess, l2_grad = ridge * total(
        lambda d, state: d[:, 0] @ np.hstack([d, state[:, :1]]), direction, genes
    )
    jacobian, step = map_rows(
        lambda rows: np.hstack([rows, np.ones_like(rows)]), matrix.times(direction)
    ), np.zeros(2)

    def compute_derivatives(state: np.ndarray, jac: np.ndarray) -> np.ndarray:
        probs = _logistic(state[:, 1] + jac @ step)
        return np.vstack(
            [(probs - state[:, 0]) @ jac, jac.T * (probs * (1 - probs)) @ jac]
        )

    for _ in range(_NEWTON_STEPS):
        grad, *hessian = total(compute_derivatives, samples, jacobian)
        step = step - np.linalg.solve(
            hessian + np.diag([l2_hess, 1e-9]), grad + [l2_grad + l2_hess * step[0], 0]
        )

    def update_gene_state(
        state: np.ndarray, gradient_rows: np.ndarray, direction_rows: np.ndarray
    ) -> np.ndarray:
        return np.hstack(
            [state[:, :1] + step[0] * direction_rows, gradient_rows, direction_rows]
        )

    samples = map_rows(
        lambda state, jac: state + np.outer(jac @ step, [0, 1]), samples, jacobian
    )
    return samples, map_rows(update_gene_state, genes, gradient, direction), step[1]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_marker_panel(
    values: DataFrame, labels: DataFrame, size: int = 20, penalty: float = 0.1
) -> DataFrame:
    """Fit a classifier on the top ``size`` genes by absolute moderated t statistic in the labelled samples."""
    classes = labels.select("sample_id", (F.col("label") == 1).alias("is_tumor"))
    diff_variance = sum(
        F.try_divide(F.zeroifnull(f"variance_{name}") + _VARIANCE_FLOOR, f"n_{name}")
        for name in ("tumor", "normal")
    )
    t_stat = F.round(F.abs("log2_fold_change") / F.sqrt(diff_variance), 9)
    markers = (
        summarize_by_label(attach(values, classes, ["sample_id"]))
        .orderBy(t_stat.desc(), "gene_id")
        .limit(size)
    )
    panel_values = attach(values, markers.select("gene_id"), ["gene_id"], "left_semi")
    return fit_classifier(panel_values, labels, penalty).filter(F.col("weight") != 0)


def tumor_probabilities(values: DataFrame, model: DataFrame) -> DataFrame:
    """Return the tumor_probability of each sample in ``values``, or null if the model is empty."""
    model_lookup = Lookup(model, ["gene_id"], intercept=F.max("intercept"))
    weighted_sum = F.zeroifnull(
        F.sum(F.col("weight") * (F.col("value") - F.col("train_mean")))
    )
    log_odds = F.lit(model_lookup.measured["intercept"]).cast("double") + weighted_sum
    probability = 1 / (1 + F.exp(-log_odds))
    return (
        model_lookup.attach(values, "left")
        .groupBy("sample_id")
        .agg(probability.alias("tumor_probability"))
    )
