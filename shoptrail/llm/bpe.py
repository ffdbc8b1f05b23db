"""Byte-level BPE encoding using a lookup table of distinct words, and decoding using a vocabulary table."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, decoders

from shoptrail.llm.blocks import (
    to_single_row_list,
    compress_ints,
    shard_count,
    store_blocks,
    decompress_ints,
    cogroup_with_responses,
)
from shoptrail.llm.documents import select_id_and_text
from shoptrail.llm.encoders import load_encoder, unpack_ids
from shoptrail.llm.workers import (
    Batches,
    to_list_array,
    to_python_objects,
    sizes_to_offsets,
    map_batches,
    coalesce_batches,
    chunk_by_size,
    raw_bytes,
    string_hashes,
)
from shoptrail.workspace import distribute_library

# A word is a run of non-whitespace characters plus its leading whitespace; "!", "," and "." after letters are
# split off. No pre-token crosses these boundaries, regardless of the tokenizer's Unicode version.
WORD_PATTERN = r"(?U)\s*+(?:\p{L}++(?:(?=[!,.])|\S*+)|\S++)|\s++"
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
BLOCK_BYTES = 64 << 20
WORDS_PER_SHARD = 500_000
MERGE_BYTES = 8 << 20
WORDS_PER_CHUNK = 200_000
IDS_PER_CHUNK = 1_000_000


def encode_documents(
    documents_df: DataFrame,
    tokenizer_path: str,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
    words_per_shard: int = WORDS_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizers library's encoding of the full text.

    Spark splits the texts into words, which are dictionary-encoded and stored in blocks of about ``block_bytes``.
    The block dictionaries are hash-partitioned into shards, where each distinct word in the corpus is encoded
    once, and the token ids are joined back to the blocks by position. Even the most frequent word is therefore
    shuffled only once per block.

    With ``decode``, the same task also decodes the ids as :func:`decode_ids` does, which avoids the memory
    overhead of a second Python worker per core.

    Null and empty texts yield no ids. Duplicate rows and rows with a null ``doc_id`` are preserved.
    """
    _load_byte_level_tokenizer(tokenizer_path)
    words_df = select_id_and_text(documents_df).select(
        "doc_id", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words")
    )
    block_schema = "doc_ids array<long>, lengths array<int>, slots binary, words array<string>, size long"
    blocks_df = store_blocks(
        map_batches(
            words_df, partial(_pack_blocks, block_bytes=block_bytes), block_schema
        )
    )
    shards = shard_count(blocks_df, words_per_shard)

    build_requests = partial(_partition_words_by_shard, shards=shards)
    requests_df = map_batches(
        blocks_df.select("block", "words"),
        build_requests,
        "block long, shard long, words binary",
    )

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_shard(coalesce_batches(batches, MERGE_BYTES), tokenizer_path)

    responses_df = requests_df.groupBy("shard").applyInArrow(
        encode_requests, "block long, shard long, ids array<int>"
    )
    vocab_broadcast = (
        documents_df.sparkSession.sparkContext.broadcast(
            build_vocab_table(tokenizer_path)
        )
        if decode
        else None
    )

    def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        encoded = _assemble_block_ids(block, responses, shards)
        if not decode:
            return encoded
        decoded_chunks = [
            _decode_id_arrays(chunk, vocab_broadcast.value)
            for chunk in encoded["ids"].chunks
        ]
        return encoded.append_column("decoded", pa.chunked_array(decoded_chunks))

    return cogroup_with_responses(
        blocks_df,
        responses_df,
        process_block,
        "doc_id long, ids array<int>" + (", decoded string" if decode else ""),
    )


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    chunk_size = min(WORDS_PER_CHUNK, block_bytes // 16)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_by_size(
            batch["words"].value_lengths().to_numpy(), chunk_size
        )
    )
    for batch in coalesce_batches(chunks, block_bytes):
        words = batch["words"].flatten().dictionary_encode()
        # Assign the lowest dictionary indices to the most frequent words for better compression.
        frequency_order = np.argsort(
            -np.bincount(words.indices.to_numpy()), kind="stable"
        )
        word_indices = pa.array(np.argsort(frequency_order), pa.int32()).take(
            words.indices
        )
        yield pa.record_batch(
            {
                "doc_ids": to_single_row_list(batch["doc_id"]),
                "lengths": to_single_row_list(batch["words"].value_lengths()),
                "slots": [compress_ints(word_indices.to_numpy())],
                "words": to_single_row_list(words.dictionary.take(frequency_order)),
                "size": [len(frequency_order)],
            }
        )


def _partition_words_by_shard(batches: Batches, shards: int) -> Batches:
    """Hash-partition each block's words into one row per block and shard, preserving dictionary index order."""
    for batch in batches:
        for block_id, words in zip(batch["block"], batch["words"]):
            word_shards = string_hashes(words.values) % shards
            shard_ids, shard_sizes = np.unique(word_shards, return_counts=True)
            words_by_shard = words.values.cast(pa.binary()).take(
                np.argsort(word_shards, kind="stable")
            )
            joined_words = pc.binary_join(
                to_list_array(words_by_shard, sizes_to_offsets(shard_sizes)), SEPARATOR
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(block_id, len(shard_ids)),
                    "shard": shard_ids,
                    "words": joined_words,
                }
            )


def _encode_shard(batches: Batches, tokenizer_path: str) -> Batches:
    """Encode one shard's words and yield the ids for each request. A word's last id is bit-inverted to mark its end.

    Frequent words are requested by every block, so requests are streamed and only distinct words are cached.
    """
    cached_words = cached_ids = pa.array([], pa.binary())
    for batch in batches:
        requested_words = pc.split_pattern(batch["words"], SEPARATOR)
        # Dictionary indices follow first occurrence, so cached words keep their existing indices.
        words = pa.concat_arrays(
            [cached_words, requested_words.flatten()]
        ).dictionary_encode()[len(cached_words) :]
        new_words = to_python_objects(
            words.dictionary[len(cached_words) :].cast(pa.string())
        )
        cached_words = words.dictionary
        cached_ids = pa.concat_arrays(
            [
                cached_ids,
                pa.array(
                    load_encoder(tokenizer_path).encode_words(new_words), pa.binary()
                ),
            ]
        )

        ids, offsets = unpack_ids(
            cached_ids.take(words.indices), np.arange(len(words) + 1)
        )
        ids = ids.copy()
        ids[offsets[1:] - 1] ^= -1
        yield batch.select(["block", "shard"]).append_column(
            "ids", to_list_array(ids, offsets[requested_words.offsets.to_numpy()])
        )


def _assemble_block_ids(block: pa.Table, responses: pa.Table, shards: int) -> pa.Table:
    marked_ids = pc.list_flatten(responses.sort_by("shard")["ids"]).to_numpy()
    ids_by_word = to_list_array(
        np.maximum(marked_ids, ~marked_ids),
        np.append(0, np.flatnonzero(marked_ids < 0) + 1),
    )
    response_positions = np.argsort(
        np.argsort(string_hashes(block["words"][0].values) % shards, kind="stable")
    )

    doc_lengths = block["lengths"][0].values.to_numpy()
    doc_offsets = sizes_to_offsets(doc_lengths)
    word_indices = decompress_ints(block["slots"][0], doc_offsets[-1])
    id_chunks = []
    for row_slice in chunk_by_size(doc_lengths, WORDS_PER_CHUNK):
        encoded_words = ids_by_word.take(
            response_positions[
                word_indices[doc_offsets[row_slice.start] : doc_offsets[row_slice.stop]]
            ]
        )
        id_chunks.append(
            to_list_array(
                encoded_words.values,
                encoded_words.offsets.to_numpy()[
                    sizes_to_offsets(doc_lengths[row_slice])
                ],
            )
        )
    return pa.table(
        {"doc_id": block["doc_ids"][0].values, "ids": pa.chunked_array(id_chunks)}
    )


def build_vocab_table(tokenizer_path: str) -> pa.RecordBatch:
    """Build a lookup table that maps each token ``id`` to its raw bytes in ``piece``."""
    # Vocabulary files represent printable bytes as themselves and map the rest, in order, to code points from U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    vocabulary = _load_byte_level_tokenizer(tokenizer_path).get_vocab()
    return pa.record_batch(
        {
            "id": pa.array(vocabulary.values(), pa.int32()),
            "piece": list(map(token_to_bytes, vocabulary)),
        }
    )


def decode_ids(
    encoded_df: DataFrame,
    tokenizer_path: str,
    ids_col: str = "ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add ``output_col`` with the text decoded from the token ids in ``ids_col``, including special tokens.

    This is a broadcast hash join of the ids with :func:`build_vocab_table`, bounded by the vocabulary size. It runs
    on Arrow columns, where each row's tokens stay contiguous and ordered, so concatenating them needs no shuffle.

    A null or empty array yields an empty string. Null and unknown ids are skipped; invalid UTF-8 becomes U+FFFD.
    """
    distribute_library(encoded_df.sparkSession)
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(
        build_vocab_table(tokenizer_path)
    )

    @F.arrow_udf("string")
    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        row_slices = chunk_by_size(
            id_arrays.value_lengths().fill_null(0).to_numpy(), IDS_PER_CHUNK
        )
        return pa.concat_arrays(
            [
                _decode_id_arrays(id_arrays[row_slice], vocab_broadcast.value)
                for row_slice in row_slices
            ]
        )

    return encoded_df.withColumn(output_col, decode_batch(ids_col))


def _decode_id_arrays(id_arrays: pa.ListArray, vocab_table: pa.RecordBatch) -> pa.Array:
    token_bytes, token_offsets = raw_bytes(
        vocab_table["piece"].take(pc.index_in(id_arrays.flatten(), vocab_table["id"]))
    )
    row_buffers = np.split(
        token_bytes,
        token_offsets[
            sizes_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())[1:-1]
        ],
    )
    return pa.array(
        [buffer.tobytes().decode(errors="replace") for buffer in row_buffers],
        pa.string(),
    )


def _load_byte_level_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        raise ValueError(f"{path} is not a byte-level tokenizer.")
    return tokenizer
