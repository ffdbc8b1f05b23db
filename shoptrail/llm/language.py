"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the distinct character n-grams, up to a maximum length, that two
texts share, and is normalised so that self-similarity is 1. It is approximated with a set of landmark texts
(the Nyström method; Williams and Seeger 2001), and a one-vs-rest regression is fitted for each
language.
"""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.documents import select_id_and_text, row_key, unique_column_name
from shoptrail.llm.workers import (
    Batches,
    to_list_array,
    to_python_objects,
    sizes_to_offsets,
    apply_text_udf,
    map_batches,
    chunk_texts,
)
from shoptrail.workspace import ScratchFolder

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
LANDMARK_GRAMS = 1 << 20
FITTING_TASKS = 8
# Outputs that sum to less than this are weak evidence, so the score is scaled down proportionally.
FULL_EVIDENCE_THRESHOLD = 0.1

# A text index and an n-gram hash are packed into 64 bits. A chunk of this size holds fewer than 4096 texts.
CHUNK_BYTES = 512 << 10
NGRAM_HASH_BITS = 52
NGRAMS_PER_MATMUL = 4096
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_OTHER, _MARK, _LETTER = range(3)


class NgramSets(NamedTuple):
    """The distinct n-grams of each text, as parallel arrays of text indices (``owners``) and hashes (``grams``)."""

    owners: np.ndarray
    grams: np.ndarray
    has_letter: np.ndarray

    def norms(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.owners, minlength=len(self.has_letter)).clip(1))


class NgramMatrix(NamedTuple):
    """A matrix with one row of ``values`` for each of the sorted hashes in ``grams``."""

    grams: np.ndarray
    values: np.ndarray

    def times(self, ngram_sets: NgramSets) -> np.ndarray:
        """Multiply the texts' normalised presence vectors by this matrix."""
        rows = np.searchsorted(self.grams, ngram_sets.grams)
        in_vocab = np.append(self.grams, -1)[rows] == ngram_sets.grams
        text_ids = ngram_sets.owners[in_vocab]
        rows = rows[in_vocab]
        product = np.zeros((len(ngram_sets.has_letter), self.values.shape[1]))
        for start in range(0, len(self.grams), NGRAMS_PER_MATMUL):
            block = self.values[start : start + NGRAMS_PER_MATMUL]
            in_block = (rows >= start) & (rows < start + len(block))
            presence = np.zeros((len(product), len(block)))
            presence[text_ids[in_block], rows[in_block] - start] = 1
            product += presence @ block
        return product / ngram_sets.norms()[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``weights`` are the landmark presence matrix times the regression coefficients.

    Multiplying by ``weights`` is equivalent to evaluating the kernel against each landmark first, but much cheaper.
    """

    languages: list[str]
    weights: NgramMatrix
    longest_gram: int

    def predict(self, texts: pa.Array) -> pa.StructArray:
        ngram_sets = extract_ngrams(texts, self.longest_gram)
        outputs = np.pad(self.weights.times(ngram_sets).clip(0), ((0, 0), (0, 1)))
        best_indices = np.where(
            ngram_sets.has_letter, outputs.argmax(axis=1), len(self.languages)
        )
        score = (
            ngram_sets.has_letter
            * outputs.max(axis=1)
            / outputs.sum(axis=1).clip(FULL_EVIDENCE_THRESHOLD)
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [labels, score.round(9)], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled: DataFrame,
    landmarks: int = 256,
    longest_gram: int = 3,
    ridge: float = 0.1,
    rows_per_language: int = 5000,
) -> LanguageModel:
    """Fit a language classifier on the rows that have a ``lang`` and at least one letter in ``text``.

    About ``rows_per_language`` rows per language are sampled by hash and deduplicated. One full text per
    language is always a landmark, regardless of length. More are added as long as there are at most
    ``landmarks`` and their distinct n-gram counts sum to at most ``LANDMARK_GRAMS``, so the model size does
    not grow with the corpus.
    """
    rows = labelled.select(
        F.col("lang").cast("string"), "text", F.xxhash64(row_key()).alias("draw")
    )
    rows = rows.filter(F.col("lang") != UNDETERMINED)
    row_counts = dict(
        rows.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(row_counts) > MAX_LANGUAGES or landmarks > 1 << (64 - NGRAM_HASH_BITS):
        raise ValueError("There are too many languages or landmarks.")
    languages = list(row_counts)
    lang_id = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    # Stratified sampling: hash each row into one of N buckets, where N is the row count of its language.
    bucket = F.pmod(
        "draw", F.lit(list(row_counts.values())).cast("array<long>")[lang_id]
    )
    sampled = rows.select(
        lang_id.alias("language"), "text", bucket.alias("lot")
    ).filter(F.col("lot") < rows_per_language)

    with ScratchFolder(labelled.sparkSession, "language") as scratch:
        training_rows = scratch.keep(
            sampled.filter(F.col("text").rlike(r"\p{L}")).distinct()
        )
        landmark_ngrams = _select_landmarks(
            training_rows, landmarks, longest_gram, scratch
        )
        vocab, row_indices = np.unique(landmark_ngrams.grams, return_inverse=True)
        presence = NgramMatrix(
            vocab, np.zeros((len(vocab), len(landmark_ngrams.has_letter)), bool)
        )
        presence.values[row_indices, landmark_ngrams.owners] = True
        moments = _compute_moments(
            training_rows, presence, len(languages), longest_gram
        )

    # The dot product of the projected features is the approximate kernel, so plain ridge regression applies.
    eigvals, eigvecs = np.linalg.eigh(
        presence.times(landmark_ngrams) / landmark_ngrams.norms()
    )
    projection = (
        eigvecs[:, eigvals > 1e-8]
        / np.sqrt(eigvals[eigvals > 1e-8])
        / landmark_ngrams.norms()[:, None]
    )
    second_moments, targets = np.hsplit(projection.T @ moments, [len(projection)])
    coefficients = np.linalg.solve(
        second_moments @ projection + ridge * np.eye(len(second_moments)), targets
    )
    return LanguageModel(
        languages,
        NgramMatrix(vocab, presence.values @ (projection @ coefficients)),
        longest_gram,
    )


def _select_landmarks(
    sample: DataFrame, max_landmarks: int, longest_gram: int, scratch: ScratchFolder
) -> NgramSets:
    """Return the n-grams of each language's first text in sampling order, and of further texts within the limits."""
    text_hash = F.xxhash64("text").alias("key")
    sort_keys = sample.select("language", F.struct("lot", text_hash).alias("place"))
    required_keys = {
        sort_key.key
        for _, sort_key in sort_keys.groupBy("language").agg(F.min("place")).collect()
    }
    extra_keys = [
        sort_key.key for _, sort_key in sort_keys.orderBy("place").take(max_landmarks)
    ]
    candidates = list(dict.fromkeys([*sorted(required_keys), *extra_keys]))[
        : max(max_landmarks, len(required_keys))
    ]

    def extract_ngram_lists(texts: pa.Array) -> pa.ListArray:
        ngram_sets = extract_ngrams(texts, longest_gram)
        return to_list_array(
            ngram_sets.grams,
            sizes_to_offsets(np.bincount(ngram_sets.owners, minlength=len(texts))),
        )

    ngrams = apply_text_udf(
        sample.sparkSession, extract_ngram_lists, "array<long>", CHUNK_BYTES
    ).alias("grams")
    ngram_rows = scratch.keep(
        sample.filter(text_hash.isin(candidates))
        .select("text")
        .distinct()
        .select(text_hash, ngrams)
    )
    ngram_counts = dict(ngram_rows.select("key", F.size("grams")).collect())
    selected_keys = []
    remaining_budget = LANDMARK_GRAMS
    for candidate in candidates:
        if candidate in required_keys or ngram_counts[candidate] <= remaining_budget:
            selected_keys.append(candidate)
            remaining_budget -= ngram_counts[candidate]
    hashes = (
        ngram_rows.filter(F.col("key").isin(selected_keys))
        .toArrow()
        .sort_by("key")["grams"]
        .combine_chunks()
    )
    return NgramSets(
        hashes.value_parent_indices().to_numpy(),
        hashes.flatten().to_numpy(),
        np.ones(len(hashes), bool),
    )


def _compute_moments(
    sample: DataFrame, presence: NgramMatrix, language_count: int, longest_gram: int
) -> np.ndarray:
    """Sum ``outer(k, [k, y])`` over all rows, where ``k`` is the landmark overlaps and ``y`` the one-hot label."""
    presence_bc = sample.sparkSession.sparkContext.broadcast(presence)
    partition_fn = partial(
        _compute_partition_moments,
        presence=presence_bc,
        language_count=language_count,
        longest_gram=longest_gram,
    )
    partial_sums = map_batches(
        sample.repartition(FITTING_TASKS), partition_fn, "moments array<double>"
    ).collect()
    presence_bc.unpersist()
    landmark_count = presence.values.shape[1]
    shape = (landmark_count, landmark_count + language_count)
    return sum(
        (np.reshape(row.moments, shape) for row in partial_sums), np.zeros(shape)
    )


def _compute_partition_moments(
    batches: Batches, presence: Broadcast, language_count: int, longest_gram: int
) -> Batches:
    landmark_count = presence.value.values.shape[1]
    moments = np.zeros((landmark_count, landmark_count + language_count))
    for batch in batches:
        for chunk in chunk_texts(batch["text"], CHUNK_BYTES):
            overlaps = presence.value.times(
                extract_ngrams(batch["text"][chunk], longest_gram)
            )
            one_hot = np.eye(language_count)[batch["language"][chunk].to_numpy()]
            moments += overlaps.T @ np.hstack([overlaps, one_hot])
    yield pa.record_batch({"moments": [moments.ravel()]})


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its full text only, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score, from 0 to 1, is the top language's share of the positive outputs. Ties go to the language with
    more training rows. The result is ``und`` with score 0 if the text is null or has no letters, or if the model
    had no training rows. Duplicate rows and rows with a null id are preserved.
    """
    predictions = select_id_and_text(documents).select(
        "doc_id", _prediction_column(documents.sparkSession, model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_by_language(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, that are in one of the model's languages with a score of at least ``min_score``."""
    pred_col = unique_column_name(documents, "found")
    is_accepted = (F.col(pred_col).lang_pred != UNDETERMINED) & (
        F.col(pred_col).score >= min_score
    )
    return (
        documents.withColumn(
            pred_col, _prediction_column(documents.sparkSession, model)
        )
        .filter(is_accepted)
        .drop(pred_col)
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return apply_text_udf(
        spark,
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
        CHUNK_BYTES,
    )


def extract_ngrams(texts: pa.Array, longest_gram: int) -> NgramSets:
    """Extract distinct n-grams from lowercased texts, collapsing runs of anything but letters and marks to a space."""
    padded = [f" {text} " for text in to_python_objects(pc.utf8_lower(texts))]
    lengths = np.fromiter(map(len, padded), np.int64)
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    char_kinds = _character_kinds()[code_points]
    text_starts = sizes_to_offsets(lengths)[:-1]
    in_word = char_kinds != _OTHER
    keep_mask = in_word | np.roll(in_word, 1)
    keep_mask[text_starts] = True
    symbols = np.where(in_word, code_points, ord(" "))[keep_mask]
    text_ids = np.repeat(np.arange(len(padded), dtype=np.uint16), lengths)[keep_mask]

    # Process very long texts in overlapping chunks, so that only distinct n-grams accumulate in memory.
    pairs = np.zeros(0, np.uint64)
    for start in range(0, len(symbols), CHUNK_BYTES):
        chunk = slice(start, start + CHUNK_BYTES + longest_gram - 1)
        pairs = np.sort(
            np.concatenate(
                [
                    pairs,
                    *_hash_ngrams_by_text(
                        symbols[chunk], text_ids[chunk], longest_gram
                    ),
                ]
            )
        )
        pairs = np.concatenate([pairs[:1], pairs[1:][pairs[1:] != pairs[:-1]]])
    has_letter = np.maximum.reduceat(char_kinds, text_starts) == _LETTER
    return NgramSets(
        (pairs >> NGRAM_HASH_BITS).view(np.int64),
        (pairs & ((1 << NGRAM_HASH_BITS) - 1)).view(np.int64),
        has_letter,
    )


def _hash_ngrams_by_text(
    symbols: np.ndarray, text_ids: np.ndarray, longest_gram: int
) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes for each n-gram length, with the text index packed into the high bits."""
    hashes = np.zeros(len(symbols), np.uint64)
    prefixes = text_ids.astype(np.uint64) << NGRAM_HASH_BITS
    for offset in range(longest_gram):
        count = len(symbols[offset:])
        hashes = (hashes[:count] + symbols[offset:]) * _GOLDEN_RATIO
        # Skip space unigrams, which carry no signal, and n-grams that span two texts.
        is_valid = (
            text_ids[:count] == text_ids[offset:] if offset else symbols != ord(" ")
        )
        yield (prefixes[:count] | hashes >> (64 - NGRAM_HASH_BITS))[is_valid]


@cache
def _character_kinds() -> np.ndarray:
    kind_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    return np.fromiter(
        (kind_by_category.get(category[0], _OTHER) for category in categories), np.uint8
    )
