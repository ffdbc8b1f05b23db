"""Tests for language identification, using synthetic languages."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from shoptrail.llm import queries
from shoptrail.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
    extract_ngrams,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    write_tables,
)

SYLLABLES = {
    "aa": "ka lo mi ren tu".split(),
    "bb": "sch ung lo ei ß".split(),
    "cc": "ция но ка mi ть".split(),
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_labelled_rows(count: int, words: int = 25) -> list[tuple]:
    return [
        (n, generate_text(n, words, SYLLABLES[lang]), lang)
        for n, lang in zip(range(count), [*SYLLABLES] * count)
    ]


def compute_reference_kernel(left: list[str], right: list[str]) -> np.ndarray:
    def get_ngrams(text: str) -> set[str]:
        normalized = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
        return {
            normalized[i : i + n]
            for n in (1, 2, 3)
            for i in range(len(normalized) - n + 1)
        } - {" "}

    return np.array(
        [
            [len(a & b) / math.sqrt(len(a) * len(b)) for b in map(get_ngrams, right)]
            for a in map(get_ngrams, left)
        ]
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, "aa"),
        (901, "123", "aa"),
        (902, "unlabelled", None),
        (None, generate_text(1, 30_000), "aa"),
    ]
    return fit_language_model(
        make_df(spark, LABELLED_SCHEMA, generate_labelled_rows(300) + edge_cases),
        landmarks=30,
        rows_per_language=60,
    )


def test_fit_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = generate_labelled_rows(36, words=6)
    train_texts = [text for _, text, _ in rows[:24]]
    test_texts = [text for _, text, _ in rows[24:]]
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows[:24]), ridge=0.3)
    one_hot = np.array(
        [[lang == name for name in model.languages] for *_, lang in rows[:24]], float
    )
    expected = compute_reference_kernel(test_texts, train_texts) @ np.linalg.solve(
        compute_reference_kernel(train_texts, train_texts) + 0.3 * np.eye(24), one_hot
    )
    assert model.weights.times(
        extract_ngrams(pa.array(test_texts), 3)
    ) == pytest.approx(expected, abs=1e-9)


def test_predicts_language_of_held_out_documents(spark, small_dir):
    labelled_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    predictions = (
        queries.language_predictions(spark, small_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
        .toPandas()
    )
    assert len(predictions) > 30
    assert (predictions["lang_pred"] == predictions["lang"]).mean() > 0.97


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(90)]
    rows = [
        (n, text, "wrong" if held_out[n] else lang)
        for n, text, lang in generate_labelled_rows(90)
    ]
    predictions_df = queries.language_predictions(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert_same_rows(
        predictions_df.drop("score"),
        [(n, held_out[n], lang) for n, _, lang in generate_labelled_rows(90)],
    )


@pytest.mark.parametrize("long_ones", [["cc"], [*SYLLABLES]])
def test_learns_language_with_only_long_texts(spark, long_ones):
    rows = [
        (n, generate_text(n, 4000 if lang in long_ones else 25, SYLLABLES[lang]), lang)
        for n, _, lang in generate_labelled_rows(12)
    ]
    labelled_df = make_df(spark, LABELLED_SCHEMA, rows)
    predictions_df = identify_language(
        labelled_df, fit_language_model(labelled_df)
    ).where("score >= 0.9")
    assert_same_rows(predictions_df.drop("score"), [(n, lang) for n, _, lang in rows])


def test_every_language_gets_a_landmark_with_minimal_budget(spark, monkeypatch):
    monkeypatch.setattr("shoptrail.llm.language.LANDMARK_GRAMS", 1)
    rows = generate_labelled_rows(12)
    model = fit_language_model(make_df(spark, LABELLED_SCHEMA, rows), landmarks=1)
    predicted = model.predict(pa.array([text for _, text, _ in rows])).field(
        "lang_pred"
    )
    assert predicted.to_pylist() == [lang for *_, lang in rows]


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "1 " * 400_000 + generate_text(5, 30, SYLLABLES["bb"])),
        *[(n, "ka") for n in range(2000, 7000)],
    ]
    predictions = identify_language(
        create_documents_df(spark, rows, partitions=1), model
    ).collect()
    assert len(predictions) == len(rows)
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        1000,
        1001,
        1002,
        1003,
        1014,
    }
    assert all(
        0 <= row.score <= 1 and (row.lang_pred in SYLLABLES or row.score == 0)
        for row in predictions
    )
    assert [row.lang_pred for row in predictions if row.doc_id == 1] == ["bb"]


def test_filter_keeps_only_known_languages(spark, model):
    known = [
        (n, generate_text(n + 999, 4 + n, SYLLABLES[lang]))
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    unknown = [
        (50, None),
        (51, "12 + 30 = 42"),
        (52, "καλημέρα σε όλους"),
        (53, "茶器を買う"),
    ]
    assert_same_rows(
        filter_by_language(create_documents_df(spark, known * 2 + unknown), model),
        with_extra_columns(known * 2),
    )


@pytest.mark.parametrize("rows", [[], [(1, "words without a label")]])
def test_language_is_undetermined_without_training_rows(spark, tmp_path, rows):
    predictions_df = queries.language_predictions(
        spark, write_tables(tmp_path, documents=rows)
    )
    assert_same_rows(
        predictions_df.drop("held_out"), [(doc_id, "und", 0.0) for doc_id, _ in rows]
    )
