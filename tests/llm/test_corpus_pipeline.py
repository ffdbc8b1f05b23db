"""End-to-end tests of the corpus pipeline on synthetic documents. The password is a dummy value."""

import hashlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm.encoders import resolve_tokenizer_path
from shoptrail.workspace import materialize
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.corpus import CONFLICTING_COLUMNS, SCHEMAS, generate_text, write_tables

BENCHMARK_TEXT = generate_text(200, 20)
LONG_TEXT = generate_text(201, 50_000)
EDGE_CASE_DOCUMENTS = {
    "plain": (1, generate_text(1, 60), "aa", "web", 7),
    "repeated": (1, generate_text(1, 60), "aa", "web", 7),
    "same id": (1, generate_text(2, 60), "aa", "web", 7),
    "only text": (None, generate_text(3, 60), None, None, None),
    "all null": (None, None, None, None, None),
    "null text": (4, None, "aa", "web", 7),
    "empty text": (5, "", "aa", "web", 7),
    "long": (6, f"{LONG_TEXT} {BENCHMARK_TEXT} token=hunter2hunter2", "aa", None, None),
}
EXTRA_COLUMNS = [*CONFLICTING_COLUMNS, "original"]


@pytest.fixture
def odd_documents(spark):
    df = make_df(spark, SCHEMAS["documents"], EDGE_CASE_DOCUMENTS.values())
    return materialize(df.withColumns({name: F.lit(name) for name in EXTRA_COLUMNS}))


def test_each_stage_drops_expected_rows_and_preserves_clean_documents(spark, tmp_path):
    benchmark_text = generate_text(100, 20)
    original = generate_text(101, 4000)
    texts = {n: generate_text(n, 60) for n in range(20)} | {
        20: None,
        21: "404 -- 12:30",
        30: original,
        31: original.upper(),
        32: f"{original} Kalo.",
        40: f"{generate_text(102, 50)} {benchmark_text}",
        50: f"{generate_text(103, 50)} password=hunter2hunter2 end",
    }
    rows = [(n, text, "aa", "web", text and len(text)) for n, text in texts.items()]
    data_dir = write_tables(
        tmp_path, documents=[*rows, rows[0]], benchmark=[(1, benchmark_text)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    remaining_ids = [*texts, 0]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [(20, 21), (0, 31, 32), (40,), ()]
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert docs_df.dtypes == expected_dtypes
        assert_same_rows(docs_df.select("doc_id"), zip(remaining_ids))

    texts[50] = f"{generate_text(103, 50)} [REDACTED] end"
    assert_same_rows(
        docs_df, [(n, texts[n], "aa", "web", len(texts[n])) for n in remaining_ids]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    token_ids = {n: tuple(tokenizer.encode(texts[n]).ids) for n in remaining_ids}
    expected = [
        (n, len(ids), ids, hashlib.sha256(texts[n].encode()).hexdigest())
        for n, ids in token_ids.items()
    ]
    assert_same_rows(corpus_pipeline.tokenize(spark, docs_df, data_dir), expected)


@pytest.mark.parametrize(
    ("stage", "leaving"),
    [
        (corpus_pipeline.keep_known_languages, ["all null", "null text", "empty text"]),
        (
            corpus_pipeline.keep_one_of_each_group,
            ["repeated", "all null", "empty text"],
        ),
        (corpus_pipeline.drop_benchmark_leaks, ["long"]),
    ],
)
def test_filter_stage_leaves_retained_edge_case_rows_unchanged(
    spark, tmp_path, odd_documents, stage, leaving
):
    data_dir = write_tables(
        tmp_path,
        benchmark=[(1, BENCHMARK_TEXT), (1, BENCHMARK_TEXT), (None, None), (2, "")],
    )
    expected = [
        (*row, *EXTRA_COLUMNS)
        for case, row in EDGE_CASE_DOCUMENTS.items()
        if case not in leaving
    ]
    assert_same_rows(stage(spark, odd_documents, data_dir), expected)


def test_redaction_only_modifies_rows_with_secrets(spark, tmp_path, odd_documents):
    text = f"{LONG_TEXT} {BENCHMARK_TEXT} [REDACTED]"
    expected = EDGE_CASE_DOCUMENTS | {"long": (6, text, "aa", None, len(text))}
    redacted_df = corpus_pipeline.hide_secrets(spark, odd_documents, str(tmp_path))
    assert_same_rows(redacted_df, [(*row, *EXTRA_COLUMNS) for row in expected.values()])


def test_tokenization_round_trips_edge_case_rows(spark, tmp_path, odd_documents):
    tokenized_df = corpus_pipeline.tokenize(spark, odd_documents, str(tmp_path))
    expected = [
        (n, hashlib.sha256((text or "").encode()).hexdigest())
        for n, text, *_ in EDGE_CASE_DOCUMENTS.values()
    ]
    assert_same_rows(tokenized_df.select("doc_id", "decoded_sha256"), expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
    assert result.collect() == []
