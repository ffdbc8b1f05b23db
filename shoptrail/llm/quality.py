"""A positive-unlabelled (PU) quality classifier, trained on known good documents and the unlabelled corpus.

It minimises the non-negative unbiased risk of Kiryo et al. (2017), "Positive-Unlabeled Learning with
Non-Negative Risk Estimator". The class prior that this risk requires is estimated from all rows using
the best-bin method of Garg et al. (2021), "Mixture Proportion Estimation and PU Learning".
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.documents import select_id_and_text
from shoptrail.llm.text_features import FEATURES, text_features
from shoptrail.llm.workers import apply_text_udf
from shoptrail.workspace import ScratchFolder, materialize

CHUNK_BYTES = 4 << 20
SCORE_BINS = 1000
CORPUS_PASSES = 2
OPTIMIZER_STEPS = 600
LEARNING_RATE = 0.05
WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``FEATURES``, with the class prior (estimated fraction of good documents) used to fit it."""

    weights: tuple[float, ...] = (0.0,) * len(FEATURES)
    bias: float = 0.0
    prior: float | None = None

    def acceptance(self, features: Column) -> Column:
        logit = sum(
            (features[index] * weight for index, weight in enumerate(self.weights)),
            F.lit(self.bias),
        )
        return (1 + F.tanh(logit / 2)) / 2

    def score(self, features: Column) -> Column:
        has_words = features[FEATURES.index("log_words")] > 0
        return F.when(has_words, self.acceptance(features)).otherwise(0.0)


class _FeatureScaler(NamedTuple):
    """Standardises features and prepends an intercept column for fitting."""

    centre: np.ndarray
    spread: np.ndarray

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.insert((features - self.centre) / self.spread, 0, 1, axis=1)

    def model(
        self, coefficients: np.ndarray, prior: float | None = None
    ) -> QualityModel:
        weights = coefficients[1:] / self.spread
        return QualityModel(
            tuple(weights.tolist()),
            float(coefficients[0] - weights @ self.centre),
            prior,
        )


def extract_document_features(documents: DataFrame) -> DataFrame:
    """Materialise ``doc_id`` and ``features`` for every row, so fitting and scoring read the texts only once."""
    features = apply_text_udf(
        documents.sparkSession, text_features, "array<float>", CHUNK_BYTES
    )
    return materialize(
        select_id_and_text(documents).select("doc_id", features.alias("features"))
    )


def fit_quality_model(
    doc_features: DataFrame, trusted_ids: DataFrame, sample_size: int = 20_000
) -> QualityModel:
    """Fit a model with all of ``doc_features`` as the unlabelled set and the rows in ``trusted_ids`` as positives.

    Gradient steps use up to about ``sample_size`` distinct rows per set, sampled by hash. The prior is
    estimated from all rows, as is the unlabelled term of the risk, which is used to correct the sampled gradient.

    Duplicate and null trusted ids have no effect. If there are no positive rows, the returned model is
    untrained and gives a score of 0.5 to every text that contains words.
    """
    trusted = trusted_ids.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    with ScratchFolder(doc_features.sparkSession, "quality") as scratch:
        hashed_rows = doc_features.select(
            "doc_id", "features", F.xxhash64("doc_id", "features").alias("draw")
        )
        rows = scratch.keep(hashed_rows.join(trusted, "doc_id", "left"))
        hash_cols = F.col("draw"), F.when(F.col("trusted"), F.col("draw"))
        row_count, positive_count = rows.agg(
            *map(F.approx_count_distinct, hash_cols)
        ).first()
        if not positive_count:
            return QualityModel()
        samples = _sample_features(
            rows.filter("trusted"), positive_count, sample_size
        ), _sample_features(rows, row_count, sample_size)
        corpus_sample = np.vstack(samples[1])
        scaler = _FeatureScaler(
            corpus_sample.mean(axis=0), corpus_sample.std(axis=0).clip(0.01)
        )

        # Cross-fitting: score each fold with the model trained on the other fold to avoid leakage.
        initial_weights = np.zeros(len(FEATURES) + 1)
        fold_weights = [
            _optimize_adam(
                partial(_logistic_loss_gradient, *map(scaler.inputs, fold)),
                initial_weights,
            )
            for fold in zip(*samples)
        ]
        first_score, second_score = (
            scaler.model(coefs).score(F.col("features")) for coefs in fold_weights
        )
        prior = estimate_prior(
            _score_histogram(
                rows, F.when(F.col("draw") < 0, second_score).otherwise(first_score)
            )
        )

        positive, unlabelled = (scaler.inputs(np.vstack(folds)) for folds in samples)
        gradient_fn = partial(risk_gradient, positive, unlabelled, prior)
        weights = _optimize_adam(gradient_fn, np.mean(fold_weights, axis=0))
        for _ in range(CORPUS_PASSES):
            # Round so that Spark's floating-point summation order does not affect the model.
            correction = (
                _corpus_mean_score_and_gradient(rows, scaler, weights)
                - _mean_score_and_gradient(unlabelled, weights)
            ).round(6)
            weights = _optimize_adam(
                partial(gradient_fn, correction=correction), weights
            )
    return scaler.model(weights, prior)


def score_quality(doc_features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for every row. A score of 0.5 or more counts as good.

    Null, empty and blank texts score 0. Duplicate rows and rows with a null id are preserved.
    """
    return doc_features.select("doc_id", model.score(F.col("features")).alias("score"))


def _sample_features(
    rows: DataFrame, row_count: int, sample_size: int
) -> list[np.ndarray]:
    """Sample the features of about ``sample_size`` rows into two folds: negative and non-negative ``draw``."""
    sample = (
        rows.filter(F.pmod("draw", F.lit(row_count)) < sample_size)
        .select("draw", "features")
        .distinct()
    )
    table = sample.toArrow().sort_by("draw")
    features = (
        pc.list_flatten(table["features"])
        .to_numpy()
        .astype(float)
        .reshape(-1, len(FEATURES))
    )
    return np.split(features, np.searchsorted(table["draw"].to_numpy(), [0]))


def _score_histogram(rows: DataFrame, score: Column) -> list[tuple[int, int]]:
    bins = rows.groupBy(F.floor(score * SCORE_BINS).alias("bin"))
    return [
        row[1:]
        for row in sorted(
            bins.agg(F.count("*"), F.count("trusted")).collect(), reverse=True
        )
    ]


def estimate_prior(histogram: list[tuple[int, int]]) -> float:
    """Estimate the class prior from the total and trusted row counts per bin, in descending score order.

    Above a score that only good texts reach, the fraction of corpus rows is the prior times the fraction of
    positives. The threshold with the lowest upper bound on that ratio is used. An overestimate makes the risk
    miss bad texts, while a slight underestimate is harmless, so one standard error is subtracted.
    """
    cum_total, cum_positive = np.cumsum(histogram, axis=0).T
    cum_total = cum_total[cum_positive > 0]
    cum_positive = cum_positive[cum_positive > 0]
    ratio = (cum_total / cum_total[-1]) / (cum_positive / cum_positive[-1])
    uncertainty = np.sqrt(cum_positive[-1]) / cum_positive
    prior = min(ratio[np.argmin(ratio + 2 * uncertainty)], 1.0)
    return float(prior - np.sqrt(prior * (1 - prior) / cum_positive[-1]))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _logistic_loss_gradient(
    positive: np.ndarray, unlabelled: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the logistic loss gradient of a positive-vs-unlabelled model, which ranks good texts above bad ones."""
    positive_term = _sigmoid(-positive @ weights) @ positive / max(len(positive), 1)
    return (
        _sigmoid(unlabelled @ weights) @ unlabelled / max(len(unlabelled), 1)
        - positive_term
    )


def _mean_score_and_gradient(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the mean sigmoid score followed by its gradient, in one array."""
    scores = _sigmoid(inputs @ weights)
    return np.append(scores.mean(), (scores * (1 - scores)) @ inputs / len(inputs))


def _corpus_mean_score_and_gradient(
    rows: DataFrame, scaler: _FeatureScaler, weights: np.ndarray
) -> np.ndarray:
    """Compute :func:`_mean_score_and_gradient` over all rows as a Spark aggregation."""
    features = F.col("features")
    score = F.col("accepted")
    feature_stats = enumerate(zip(scaler.centre.tolist(), scaler.spread.tolist()))
    inputs = [
        F.lit(1),
        *[(features[index] - mean) / std for index, (mean, std) in feature_stats],
    ]
    gradient_cols = [F.avg(score * (1 - score) * input_col) for input_col in inputs]
    scored = rows.withColumn("accepted", scaler.model(weights).acceptance(features))
    return np.array(scored.agg(F.avg(score), *gradient_cols).first())


def risk_gradient(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    weights: np.ndarray,
    correction: np.ndarray | float = 0,
) -> np.ndarray:
    """Return the gradient of ``prior * R_p+ + max(0, R_u- - prior * R_p-)`` under the sigmoid loss.

    The second term estimates the negative-class risk. If it would fall below zero, the model has overfitted, and
    the step does gradient ascent on that term instead. ``correction`` is added to ``R_u-`` and its gradient.
    """
    positive_term = prior * _mean_score_and_gradient(positive, weights)
    negative_term = (
        _mean_score_and_gradient(unlabelled, weights) + correction - positive_term
    )
    return (
        -negative_term[1:]
        if negative_term[0] < 0
        else negative_term[1:] - positive_term[1:]
    )


def _optimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray], weights: np.ndarray
) -> np.ndarray:
    """Optimise ``weights`` with Adam (Kingma and Ba 2015), decaying the learning rate linearly to zero."""
    first_moment = second_moment = np.zeros_like(weights)
    for step in range(1, OPTIMIZER_STEPS + 1):
        gradient = gradient_fn(weights) + WEIGHT_DECAY * weights
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
        weights = weights - LEARNING_RATE * (1 - step / OPTIMIZER_STEPS) * direction
    return weights
