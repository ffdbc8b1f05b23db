"""Tests for the positive-unlabelled quality classifier, using synthetic low-quality texts."""

import zlib

import numpy as np
import pytest

from shoptrail.llm import queries
from shoptrail.llm.quality import (
    estimate_prior,
    fit_quality_model,
    extract_document_features,
    risk_gradient,
    score_quality,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    write_tables,
)


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 80).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "$$$ ".join(words),
        f"{words[0]} " * 80,
    ][seed % 4]


def generate_mixed_quality_rows(count: int) -> list[tuple]:
    """Generate (doc_id, text) rows in which every fifth text is low quality."""
    return [
        (n, generate_text(n, 30 + n % 170) if n % 5 else generate_low_quality_text(n))
        for n in range(count)
    ]


def test_held_out_predictions_match_labels(spark, large_dir):
    labels_df = spark.read.parquet(f"{large_dir}/labels.parquet")
    predictions = (
        queries.quality_scores(spark, large_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    recall_by_class = (
        (predictions["predicted"] == predictions["quality"])
        .groupby(predictions["quality"])
        .mean()
    )
    assert recall_by_class[1] > 0.99
    assert recall_by_class[0] > 0.95


def test_learns_classifier_and_prior_without_negative_labels(spark):
    rows = [
        *generate_mixed_quality_rows(1000),
        *EDGE_CASE_ROWS,
        (2000, generate_text(1, 100_000)),
    ]
    features_df = extract_document_features(create_documents_df(spark, rows))
    positives_df = make_df(
        spark, "doc_id long", zip([n for n in range(600) if n % 5] + [1, 1, None])
    )
    model = fit_quality_model(features_df, positives_df, sample_size=400)
    assert model.prior == pytest.approx(0.79, abs=0.06)
    assert (
        fit_quality_model(features_df.repartition(5), positives_df, sample_size=400)
        == model
    )

    scores = score_quality(features_df, model).collect()
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    scores_by_id = dict(scores)
    assert [n for n in range(600, 1000) if scores_by_id[n] < 0.5] == list(
        range(600, 1000, 5)
    )
    assert [scores_by_id[n] for n in range(1000, 1004)] == [0.0] * 4


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(labels):
        data_dir = write_tables(
            tmp_path, documents=generate_mixed_quality_rows(150), labels=labels
        )
        return sorted(queries.quality_scores(spark, data_dir).collect())

    held_out = [zlib.crc32(str(n).encode()) % 3 == 1 for n in range(150)]
    baseline = compute_scores([(n, int(n % 5 > 0), 0) for n in range(150)])
    assert [row.held_out for row in baseline] == held_out
    assert (
        compute_scores([(n, int((n % 5 > 0) != held_out[n]), 0) for n in range(150)])
        == baseline
    )


@pytest.mark.parametrize("rows", [[], [(1, "Some words."), (2, None)]])
def test_returns_default_scores_without_positive_labels(spark, tmp_path, rows):
    scores_df = queries.quality_scores(spark, write_tables(tmp_path, documents=rows))
    assert_same_rows(
        scores_df.select("doc_id", "score"),
        [(doc_id, 0.5 if text else 0.0) for doc_id, text in rows],
    )


def test_prior_is_fraction_of_corpus_matching_positive_score_distribution():
    assert estimate_prior(
        [(30_000, 6000), (40_000, 8000), (30_000, 0)]
    ) == pytest.approx(0.7, abs=0.005)


@pytest.mark.parametrize(("prior", "is_negative"), [(0.3, False), (0.95, True)])
def test_risk_gradient_matches_finite_differences_with_non_negative_correction(
    prior, is_negative
):
    rng = np.random.default_rng(5)
    positive = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))
    weights = np.ones(3)

    def compute_risk_terms(w: np.ndarray) -> tuple[float, float]:
        mean_scores = [
            np.mean(1 / (1 + np.exp(-features @ w)))
            for features in (positive, unlabelled)
        ]
        return prior * (1 - mean_scores[0]), mean_scores[1] - prior * mean_scores[0]

    def objective(w: np.ndarray) -> float:
        return -compute_risk_terms(w)[1] if is_negative else sum(compute_risk_terms(w))

    assert (compute_risk_terms(weights)[1] < 0) == is_negative
    numerical_gradient = [
        (objective(weights + delta) - objective(weights - delta)) / 2e-6
        for delta in 1e-6 * np.eye(3)
    ]
    assert risk_gradient(positive, unlabelled, prior, weights) == pytest.approx(
        numerical_gradient, abs=1e-7
    )
