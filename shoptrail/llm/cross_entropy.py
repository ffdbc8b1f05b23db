"""Cross-entropy difference scoring for data selection (Moore and Lewis 2010).

Two word n-gram models share the same vocabulary, order and smoothing. The target model is trained on the target
documents and the background model on all documents. Counts are unpruned and stay distributed: each block of
documents sends its n-gram counts to the shards that own them, which aggregate them and return the totals.

The vocabulary includes every word in the corpus. Words and n-grams are identified by 64-bit hashes, so no central
dictionary is needed. Among n distinct n-grams, about n ** 2 / 2 ** 65 pairs collide and are counted together.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.blocks import (
    to_single_row_list,
    compress_ints,
    shard_count,
    store_blocks,
    decompress_ints,
    cogroup_with_responses,
)
from shoptrail.llm.documents import select_id_and_text
from shoptrail.llm.workers import (
    Batches,
    to_list_array,
    sizes_to_offsets,
    map_batches,
    group_consecutive_rows,
    splitmix64_hash,
    string_hashes,
    rebatch_by_text_size,
)

# Marks both the start and the end of a document. Uses the hash of the empty string, which is never a word.
BOUNDARY_HASH = string_hashes(pa.array([""]))[0]
BLOCK_BYTES = 6 << 20
TOKENS_PER_SHARD = 2_000_000
MERGE_BYTES = 16 << 20
COUNT_COLUMNS = ("in_target", "in_corpus")


class NgramConfig(NamedTuple):
    """Settings shared by both models. ``smoothing`` is the pseudo-count weight of the next lower order."""

    order: int
    word_count: int
    smoothing: float

    @property
    def uniform_probability(self) -> float:
        """The uniform probability over the vocabulary plus the end-of-document token."""
        return 1 / (self.word_count + 1)


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    *,
    smoothing: float = 100.0,
    block_bytes: int = BLOCK_BYTES,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Score every row against the documents whose ``doc_id`` is in ``target_ids``. Lower means more similar.

    Returns ``doc_id``, ``in_target``, ``n_tokens``, the ``target_loss`` and ``background_loss`` in bits per
    token, and their difference as ``score``. Text is lowercased and split on whitespace, then an end token is
    appended. Every distinct word is its own token, regardless of frequency or length. To avoid favoring either
    model, background counts are scaled to the target size and each document is scored leave-one-out.

    Null or empty text yields only the end token. Duplicate rows are counted and returned once per occurrence,
    and a row with a null ID is never a target. With no targets, both models are uniform and all scores are 0.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    block_schema = "doc_ids array<long>, lengths array<long>, size long, words array<long>, tokens binary"
    blocks = store_blocks(
        map_batches(
            select_id_and_text(documents),
            partial(_pack_blocks, block_bytes=block_bytes),
            block_schema,
        )
    )
    config = NgramConfig(
        order, blocks.select(F.explode("words")).distinct().count(), smoothing
    )
    shards = shard_count(blocks, tokens_per_shard)

    doc_positions = blocks.select(
        "block", F.posexplode("doc_ids").alias("index", "doc_id")
    )
    targets = doc_positions.join(
        target_ids.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    labeled_blocks = blocks.join(
        targets.groupBy("block").agg(F.collect_list("index").alias("targets")),
        "block",
        "left",
    )

    count_schema = (
        "block long, shard long, in_target binary, in_corpus binary, keys array<long>"
    )
    partial_counts = map_batches(
        labeled_blocks,
        partial(_partition_counts_by_shard, shape=config, shards=shards),
        count_schema,
    )
    response_schema = "block long, shard long, in_target binary, in_corpus binary"
    totals = (
        _shuffle_counts_and_requests(partial_counts)
        .groupBy("shard")
        .applyInArrow(_lookup_total_counts, response_schema)
    )
    loss_schema = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"
    losses = cogroup_with_responses(
        labeled_blocks,
        totals,
        lambda block, responses: _score_block(block, responses, config, shards),
        loss_schema,
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = pc.ascii_split_whitespace(pc.utf8_lower(texts))
    non_empty = pc.not_equal(words.values, "")
    return (
        words.values.filter(non_empty),
        sizes_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
            words.offsets.to_numpy()
        ],
    )


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    """Tokenize documents into dictionary-encoded blocks.

    ``words`` holds the block's distinct word hashes. ``tokens`` indexes them from 1, and 0 ends a document.
    """
    for batch in rebatch_by_text_size(batches, block_bytes):
        words, offsets = _split_words(batch["text"])
        encoded = words.dictionary_encode()
        tokens = np.insert(encoded.indices.to_numpy() + 1, offsets[1:], 0)
        yield pa.record_batch(
            {
                "doc_ids": to_single_row_list(batch["doc_id"]),
                "lengths": to_single_row_list(np.diff(offsets) + 1),
                "size": [len(tokens)],
                "words": to_single_row_list(string_hashes(encoded.dictionary)),
                "tokens": [compress_ints(tokens)],
            }
        )


class _NgramBlock:
    """N-gram index for one stored block.

    ``keys`` holds the distinct n-gram hashes of all orders, grouped by shard. ``grams[n]`` maps each token to
    the index in ``keys`` of the n-gram ending at that token. The single 0-gram gives the total token count.
    """

    def __init__(self, row: pa.Table | pa.RecordBatch, shape: NgramConfig, shards: int):
        self.lengths = row["lengths"][0].values.to_numpy()
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.in_target = np.isin(
            np.arange(len(self.lengths)), row["targets"][0].as_py() or []
        )

        word_hashes = np.append(BOUNDARY_HASH, row["words"][0].values.to_numpy())
        tokens = word_hashes[decompress_ints(row["tokens"][0], row["size"][0].as_py())]
        ngram_hashes = np.zeros_like(tokens)
        keys_by_order = [ngram_hashes[:1].copy()]
        ngram_indices = [np.zeros(len(tokens), np.int32)]
        for _ in range(shape.order):
            ngram_hashes = splitmix64_hash(ngram_hashes).view(np.int64) + tokens
            keys, indices = np.unique(ngram_hashes, return_inverse=True)
            ngram_indices.append(
                indices.astype(np.int32) + sum(map(len, keys_by_order))
            )
            keys_by_order.append(keys)
            tokens = self.shifted(tokens, BOUNDARY_HASH)

        keys = np.concatenate(keys_by_order)
        shard_ids = (splitmix64_hash(keys) % shards).astype(np.min_scalar_type(shards))
        sort_order = np.argsort(shard_ids, kind="stable")
        ranks = np.empty(len(keys), np.int32)
        ranks[sort_order] = np.arange(len(keys))
        self.keys = keys[sort_order]
        self.shard_of = shard_ids[sort_order]
        self.grams = [ranks[indices] for indices in ngram_indices]

    def shifted(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        lagged = np.roll(values, 1)
        lagged[self.starts] = fill_value
        return lagged

    def counts(self, token_selector: np.ndarray | slice) -> np.ndarray:
        """Count the occurrences of each n-gram key that end at one of the selected tokens."""
        return sum(
            np.bincount(indices[token_selector], minlength=len(self.keys))
            for indices in self.grams
        ).astype(np.int32)

    def own_counts(self) -> list[np.ndarray]:
        """Return, for each order, the within-document count of the n-gram ending at each token."""
        doc_prefix = np.repeat(np.arange(len(self.lengths)) << 32, self.lengths)
        counts_by_order = [np.repeat(self.lengths.astype(np.int32), self.lengths)]
        for indices in self.grams[1:]:
            _, inverse, counts = np.unique(
                doc_prefix | indices, return_inverse=True, return_counts=True
            )
            counts_by_order.append(counts.astype(np.int32)[inverse])
        return counts_by_order


def _compress_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Compress the 64-bit counts between consecutive offsets. Most are small, so they are byte-shuffled first."""
    count_bytes = counts.astype("<i8").view(np.uint8).reshape(-1, 8)
    chunks = (count_bytes[start:stop].T.tobytes() for start, stop in pairwise(offsets))
    return pa.array(
        [pa.compress(chunk, "zstd", asbytes=True) for chunk in chunks], pa.binary()
    )


def _decompress_counts(
    packed: pa.Array | pa.ChunkedArray, sizes: np.ndarray
) -> pa.ListArray:
    """Decompress the output of :func:`_compress_counts` into lists of the given sizes."""
    offsets = sizes_to_offsets(sizes)
    count_bytes = np.empty((offsets[-1], 8), np.uint8)
    for chunk, (start, stop) in zip(packed, pairwise(offsets), strict=True):
        decompressed = pa.decompress(chunk.as_buffer(), 8 * (stop - start), "zstd")
        count_bytes[start:stop] = np.frombuffer(decompressed, np.uint8).reshape(8, -1).T
    return to_list_array(count_bytes.view("<i8").ravel(), offsets)


def _partition_counts_by_shard(
    batches: Batches, shape: NgramConfig, shards: int
) -> Batches:
    for row in (
        batch.slice(index, 1) for batch in batches for index in range(len(batch))
    ):
        block = _NgramBlock(row, shape, shards)
        shard_ids, sizes = np.unique(block.shard_of, return_counts=True)
        offsets = sizes_to_offsets(sizes)
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(shard_ids)),
                "shard": shard_ids.astype(np.int64),
                "in_target": _compress_counts(
                    block.counts(np.repeat(block.in_target, block.lengths)), offsets
                ),
                "in_corpus": _compress_counts(block.counts(slice(None)), offsets),
                "keys": to_list_array(block.keys, offsets),
            }
        )


def _shuffle_counts_and_requests(sent: DataFrame) -> DataFrame:
    """Emit each shard's rows twice from a single shuffle: first as partial counts, then as requests for totals."""
    duplicated = sent.repartition("shard").withColumn(
        "is_request", F.explode(F.lit([False, True]))
    )
    counts_and_requests = duplicated.withColumns(
        {name: F.when(~F.col("is_request"), F.col(name)) for name in COUNT_COLUMNS}
    )
    return counts_and_requests.sortWithinPartitions("shard", "is_request")


def _lookup_total_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the global totals for the keys each block requests from one shard, in request order.

    Frequent n-grams arrive from every block, so rows are streamed and only distinct keys are kept in memory.
    """
    for group_index, (is_request, group_batches) in enumerate(
        group_consecutive_rows(batches, "is_request", MERGE_BYTES)
    ):
        if group_index != int(is_request):
            raise RuntimeError("All counts of a shard must arrive before its requests.")
        if not is_request:
            keys, totals = _sum_counts_by_key(
                map(_decompress_count_batch, group_batches)
            )
            continue
        for requests in group_batches:
            key_indices = np.searchsorted(keys, requests["keys"].flatten().to_numpy())
            offsets = sizes_to_offsets(requests["keys"].value_lengths().to_numpy())
            responses = {
                name: _compress_counts(totals[name][key_indices], offsets)
                for name in COUNT_COLUMNS
            }
            yield pa.record_batch(
                {"block": requests["block"], "shard": requests["shard"], **responses}
            )


def _decompress_count_batch(sent: pa.RecordBatch) -> pa.RecordBatch:
    sizes = sent["keys"].value_lengths().to_numpy()
    return pa.record_batch(
        {
            "keys": sent["keys"],
            **{name: _decompress_counts(sent[name], sizes) for name in COUNT_COLUMNS},
        }
    )


def _sum_counts_by_key(batches: Batches) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return one shard's distinct keys in ascending order, along with their total counts."""
    keys = np.zeros(0, np.int64)
    totals = dict.fromkeys(COUNT_COLUMNS, keys)
    for batch in batches:
        keys, inverse = np.unique(
            np.append(keys, batch["keys"].flatten()), return_inverse=True
        )
        for name in COUNT_COLUMNS:
            totals[name] = np.bincount(
                inverse, np.append(totals[name], batch[name].flatten())
            ).astype(np.int64)
    return keys, totals


def _score_block(
    row: pa.Table, responses: pa.Table, shape: NgramConfig, shards: int
) -> pa.Table:
    block = _NgramBlock(row, shape, shards)
    responses = responses.sort_by("shard")
    _, sizes = np.unique(block.shard_of, return_counts=True)
    target_counts, corpus_counts = (
        _decompress_counts(responses[name], sizes).values.to_numpy()
        for name in COUNT_COLUMNS
    )
    own_counts = block.own_counts()
    zero_gram_idx = block.grams[0][0]
    target_size = target_counts[zero_gram_idx] - block.in_target * block.lengths
    background_scale = target_size / np.maximum(
        corpus_counts[zero_gram_idx] - block.lengths, 1
    )

    def compute_loss(
        totals: np.ndarray, in_training_set: np.ndarray, scale: np.ndarray
    ) -> np.ndarray:
        """Compute each document's leave-one-out cross-entropy in bits per token.

        Each order's estimate is ``(count + smoothing * lower-order estimate) / (context count + smoothing)``.
        """
        in_training_set, scale = np.repeat(in_training_set, block.lengths), np.repeat(
            scale, block.lengths
        )
        counts = (
            scale * (totals[indices] - in_training_set * own_count)
            for indices, own_count in zip(block.grams, own_counts)
        )
        context_count = next(counts)
        probability = shape.uniform_probability
        num_documents = None
        for count in counts:
            probability = (count + shape.smoothing * probability) / (
                context_count + shape.smoothing
            )
            # Every document has one start and one final end token, so the end-token count is also the start count.
            num_documents = (
                count[block.starts + block.lengths - 1]
                if num_documents is None
                else num_documents
            )
            context_count = block.shifted(count, num_documents)
        return np.add.reduceat(-np.log2(probability), block.starts) / block.lengths

    ones = np.ones(len(block.lengths), bool)
    return pa.table(
        {
            "doc_id": row["doc_ids"][0].values,
            "in_target": block.in_target,
            "n_tokens": block.lengths,
            "target_loss": compute_loss(target_counts, block.in_target, ones),
            "background_loss": compute_loss(corpus_counts, ones, background_scale),
        }
    )
