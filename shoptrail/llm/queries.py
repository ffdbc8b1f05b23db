"""Predefined queries that each apply one operator to a full table at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import encode_documents
from shoptrail.llm.cross_entropy import cross_entropy_difference
from shoptrail.llm.decontamination import flag_contamination
from shoptrail.llm.embeddings import embedding_components
from shoptrail.llm.encoders import resolve_tokenizer_path
from shoptrail.llm.language import fit_language_model, identify_language
from shoptrail.llm.quality import (
    fit_quality_model,
    extract_document_features,
    score_quality,
)
from shoptrail.llm.secrets import SECRET_PATTERNS, scan_secrets
from shoptrail.llm.simhash import simhash_components
from shoptrail.llm.token_counts import count_tokens
from shoptrail.llm.token_files import read_token_files, write_token_files
from shoptrail.sources.tables import table_path
from shoptrail.workspace import output_folder

EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096


def _read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the fold count. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a 13-gram from a benchmark item, allowing up to two word substitutions."""
    return flag_contamination(
        _read_table(spark, data_dir, "documents"),
        _read_table(spark, data_dir, "benchmark"),
    )


def token_id_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to binary token files, then read back each document's offset and checksum."""
    folder = output_folder(spark, output_dir)
    write_token_files(
        _read_table(spark, data_dir, "documents"),
        folder,
        resolve_tokenizer_path("word_bpe_49k.json"),
        EOS_TOKEN_ID,
    )
    stored_tokens = read_token_files(spark, folder, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score by cross-entropy difference between documents labelled good and the corpus; lower is closer to good."""
    positives = _read_table(spark, data_dir, "labels").filter(F.col("quality") == 1)
    return cross_entropy_difference(
        _read_table(spark, data_dir, "documents"), positives
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, using those labelled good as positives. A third are held out from training."""
    is_held_out = _in_fold(1, of=3)
    doc_features = extract_document_features(_read_table(spark, data_dir, "documents"))
    positives = _read_table(spark, data_dir, "labels").filter(
        (F.col("quality") == 1) & ~is_held_out
    )
    scored = score_quality(
        doc_features, fit_quality_model(doc_features.filter(~is_held_out), positives)
    )
    prediction = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", prediction.alias("predicted")
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text. A quarter are held out from training."""
    is_held_out = _in_fold(2, of=4)
    documents = _read_table(spark, data_dir, "documents")
    predictions = identify_language(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern matches, plus all spans including high-entropy ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(_read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ],
        F.sha2(format_spans(filter_spans(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its connected component at Hamming distance <= 2."""
    components = simhash_components(
        _read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's edges and connected component within its label, at cosine similarity >= 0.93."""
    components = embedding_components(
        _read_table(spark, data_dir, "embeddings"), threshold=0.93, within="label"
    )
    return components.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and SentencePiece tokens per document, and flag documents that exceed the context window."""
    counts = count_tokens(
        _read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path("piece_bpe_32k.model"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded text."""
    documents = _read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path("byte_bpe_50k.json"), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
