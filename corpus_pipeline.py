"""Pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and ``sf_dir``
is the directory of the input tables. All stages but the last preserve the schema of ``documents``.

Every stage processes texts without truncation, returns an empty result for empty input, and accepts null ids.
Extra columns, regardless of name, do not affect the result and are passed through until the last stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import encode_documents
from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.documents import unique_column_name
from shoptrail.llm.encoders import resolve_tokenizer_path
from shoptrail.llm.language import fit_language_model, filter_by_language
from shoptrail.llm.secrets import redact_secrets
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.sources.tables import table_path
from shoptrail.workspace import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or cannot be confidently classified as a language found in ``lang``.

    Null and empty texts are dropped. Rows with a null ``lang`` are excluded from training but still classified;
    if no row has a ``lang``, all rows are dropped. Ties resolve to the more frequent language. Duplicate rows
    are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster. Identical rows collapse to one. Null ids sort last, and ties
    between different texts with the same id are broken by text hash.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty documents are kept, and null or empty benchmark items match nothing. Rows that share an id are
    checked independently, so duplicate rows are kept or dropped together. An empty benchmark drops nothing.
    """
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact each secret with a placeholder and recompute ``n_chars`` for the affected rows.

    All rows are kept, including duplicates. Overlapping secrets share one placeholder. Rows without secrets,
    including those with null or empty text, are returned unchanged.
    """
    original_text_col = unique_column_name(docs, "original")
    redacted_df = redact_secrets(docs.withColumn(original_text_col, F.col("text")))
    n_chars = F.when(
        F.col("text") != F.col(original_text_col), F.length("text")
    ).otherwise(F.col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded text for round-trip validation.

    A null or empty text yields no ids and the digest of the empty string. Duplicate rows are preserved.
    """
    return encode_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", hide_secrets),
    ("bpe_encode_decode", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
