"""Exact token counts without a word-level shuffle.

Each task uses a two-tier lookup: first a broadcast hash table with the token counts of frequent words,
then a worker-local cache that calls the tokenizer on a miss.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.documents import select_id_and_text
from shoptrail.llm.encoders import load_encoder
from shoptrail.llm.workers import (
    Batches,
    to_python_objects,
    sizes_to_offsets,
    apply_text_udf,
    map_batches,
    string_hashes,
    rebatch_by_text_size,
)

CHUNK_BYTES = 8 << 20
SAMPLE_TASKS = 4
MAX_TABLE_WORD_LENGTH = 64
MISSING = -1


class TokenCountTable:
    """Token counts keyed by 64-bit word hash: open addressing, 10 bytes per slot, load factor at most 0.5."""

    def __init__(self, hashes: np.ndarray, lengths: np.ndarray):
        self._mask = (1 << (2 * len(hashes) - 1).bit_length()) - 1
        self._hashes = np.zeros(self._mask + 1, np.int64)
        self._lengths = np.full(self._mask + 1, MISSING, np.int16)
        slots = hashes & self._mask
        while len(slots):
            is_free = self._lengths[slots] == MISSING
            self._hashes[slots[is_free]] = hashes[is_free]
            inserted = self._hashes[slots] == hashes
            self._lengths[slots[inserted]] = lengths[inserted]
            hashes = hashes[~inserted]
            lengths = lengths[~inserted]
            slots = (slots[~inserted] + 1) & self._mask

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the token count for each hash, or ``MISSING`` if it is not in the table."""
        slots = hashes & self._mask
        pending = np.arange(len(hashes))
        while len(pending):
            probe_slots = slots[pending]
            pending = pending[
                (self._lengths[probe_slots] != MISSING)
                & (self._hashes[probe_slots] != hashes[pending])
            ]
            slots[pending] = (slots[pending] + 1) & self._mask
        return self._lengths[slots].astype(np.int64)


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    table_words: int = 1 << 18,
    sample_documents: int = 20_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row. Counts match tokenizing the full text.

    The broadcast table holds up to ``table_words`` of the most frequent words in a random sample of about
    ``sample_documents`` rows. Both settings affect only how often the tokenizer is called, not the counts.

    Null and empty texts have a count of 0. Duplicate rows and rows with a null id are counted like any other.
    """
    texts = select_id_and_text(documents)
    table = build_token_count_table(
        texts, tokenizer_path, table_words, sample_documents
    )
    broadcast_table = documents.sparkSession.sparkContext.broadcast(table)

    def count_chunk_tokens(chunk: pa.Array) -> pa.Array:
        encoder = load_encoder(tokenizer_path)
        words, offsets = encoder.split(chunk)
        lengths = broadcast_table.value.get(string_hashes(words.dictionary))
        misses = np.flatnonzero(lengths == MISSING)
        lengths[misses] = _lengths(
            encoder.recall_words(to_python_objects(words.dictionary.take(misses)))
        )
        return pa.array(
            np.diff(sizes_to_offsets(lengths[words.indices.to_numpy()])[offsets])
        )

    n_tokens = apply_text_udf(
        documents.sparkSession, count_chunk_tokens, "long", CHUNK_BYTES
    )
    return texts.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
    )


def build_token_count_table(
    texts: DataFrame, tokenizer_path: str, table_words: int, sample_documents: int
) -> TokenCountTable:
    """Build the first-tier lookup table. A fixed number of tasks each return at most ``table_words`` words."""
    fraction = min(1.0, sample_documents / max(texts.count(), 1))
    sampled = texts.select("text").sample(fraction, seed=0).repartition(SAMPLE_TASKS)
    count_words = partial(
        _count_frequent_words, tokenizer_path=tokenizer_path, limit=table_words
    )
    partial_counts = map_batches(
        sampled, count_words, "hash long, length short, uses long"
    ).toArrow()
    top_words = _top_by_frequency(partial_counts, ["hash", "length"], table_words)
    return TokenCountTable(top_words["hash"].to_numpy(), top_words["length"].to_numpy())


def _count_frequent_words(batches: Batches, tokenizer_path: str, limit: int) -> Batches:
    encoder = load_encoder(tokenizer_path)
    top_words = pa.schema({"word": pa.large_string(), "uses": pa.int64()}).empty_table()
    for batch in rebatch_by_text_size(batches, CHUNK_BYTES):
        words, _ = encoder.split(batch["text"])
        word_counts = pa.table(
            {"word": words.dictionary, "uses": np.bincount(words.indices.to_numpy())}
        )
        word_counts = word_counts.filter(
            pc.less_equal(pc.binary_length(word_counts["word"]), MAX_TABLE_WORD_LENGTH)
        )
        top_words = _top_by_frequency(
            pa.concat_tables([top_words, word_counts]), ["word"], limit
        )
    for chunk in top_words.to_batches():
        lengths = _lengths(
            encoder.encode_words(to_python_objects(chunk["word"]))
        ).astype(np.int16)
        yield pa.record_batch(
            {
                "hash": string_hashes(chunk["word"]),
                "length": lengths,
                "uses": chunk["uses"],
            }
        )


def _top_by_frequency(word_counts: pa.Table, keys: list[str], limit: int) -> pa.Table:
    totals = word_counts.group_by(keys, use_threads=False).aggregate([("uses", "sum")])
    return (
        totals.rename_columns({"uses_sum": "uses"})
        .sort_by([("uses", "descending")])
        .slice(0, limit)
    )


def _lengths(packed: list[bytes]) -> np.ndarray:
    return np.fromiter(map(len, packed), np.int64, len(packed)) // 4
