"""Tests for token counts, binary token files and BPE against whole-text encoding by the tokenizer libraries."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from shoptrail.llm import bpe, encoders, queries
from shoptrail.llm.bpe import decode_ids, encode_documents
from shoptrail.llm.encoders import load_encoder, resolve_tokenizer_path
from shoptrail.llm.token_counts import MISSING, TokenCountTable, count_tokens
from shoptrail.llm.token_files import read_token_files, write_token_files
from tests.builders import make_df
from tests.compare import as_tuples, assert_same_rows, plan_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    write_tables,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r.,!'aZé1\xa0\x85 ▁́茶",
    "  ",
    "'s",
    "the",
    " of",
    "<|endoftext|>",
    "<s>",
]


def encode_with_reference_tokenizer(name: str, texts) -> list[list[int]]:
    texts = [text or "" for text in texts]
    if name == PIECES:
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode(
            texts
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    random_texts = ["".join(rng.choice(FRAGMENTS, 25)) for _ in range(300)]
    return [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *random_texts,
                generate_text(1, 60_000),
                "x" * 30_000,
                *[generate_text(2, 50)] * 20,
            ]
        ),
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=14).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    encoder = load_encoder(resolve_tokenizer_path(name))
    ids, offsets = encoder.encode_texts(pa.array(texts))
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == encoder.encode_whole(texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoders, "CACHE_BYTES", 1000)
    encoder = load_encoder(resolve_tokenizer_path(WORDS))
    texts = [generate_text(seed, 40) for seed in range(5)]
    assert [
        encoder.encode_texts(pa.array([text]))[0].tolist() for text in texts
    ] == encode_with_reference_tokenizer(WORDS, texts)


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="word by word"):
        load_encoder(str(tmp_path / "prefixed.json"))


@pytest.mark.parametrize("count", [0, 1, 500])
def test_token_count_table_handles_hash_collisions(count):
    hashes = (np.arange(2 * count + 1) - count) << 7
    table = TokenCountTable(hashes[1::2], np.arange(count))
    assert table.get(hashes[1::2]).tolist() == list(range(count))
    assert set(table.get(hashes[::2])) == {MISSING}


@pytest.mark.parametrize(
    ("name", "table_words"), [(PIECES, 100_000), (PIECES, 0), (WORDS, 20)]
)
def test_token_counts_are_exact_for_each_lookup_tier_without_shuffle(
    spark, rows, name, table_words
):
    counts_df = count_tokens(
        create_documents_df(spark, rows), resolve_tokenizer_path(name), table_words
    )
    expected = zip(
        rows, encode_with_reference_tokenizer(name, [text for _, text in rows])
    )
    assert_same_rows(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(ids))
            for (doc_id, text), ids in expected
        ],
    )
    assert "hashpartitioning" not in plan_of(counts_df)


@pytest.mark.parametrize(("tasks", "shard_bytes"), [(8, 1 << 30), (2, 2000)])
def test_token_files_store_all_ids_in_order_across_shards(
    spark, configure, rows, tmp_path, tasks, shard_bytes
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(tasks),
        }
    )
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        create_documents_df(spark, rows),
        str(output_dir),
        resolve_tokenizer_path(WORDS),
        2,
        shard_bytes,
    )
    (output_dir / "shard-000001-of-a-lost-task.ids").write_bytes(b"\x07\x00")

    stored_rows = as_tuples(read_token_files(spark, str(output_dir)).orderBy("start"))
    doc_ids, starts, lengths, ids = zip(*stored_rows)
    expected = [
        (row[0], (*doc_tokens, 2))
        for row, doc_tokens in zip(
            rows, encode_with_reference_tokenizer(WORDS, [text for _, text in rows])
        )
    ]
    assert sorted(zip(doc_ids, ids), key=repr) == sorted(expected, key=repr)
    assert list(doc_ids) == [*sorted(doc_ids[:-1]), None]
    assert starts == tuple(accumulate(lengths[:-1], initial=0))

    shards = manifest_df.orderBy("shard").collect()
    flat_ids = [token_id for doc_tokens in ids for token_id in doc_tokens]
    assert len(shards) > 2
    assert (
        np.concatenate(
            [np.memmap(output_dir / f"{shard.name}.ids", "<u2") for shard in shards]
        ).tolist()
        == flat_ids
    )
    offsets = [
        shard.base + np.memmap(output_dir / f"{shard.name}.offsets", "<u8")[:-1]
        for shard in shards
    ]
    assert tuple(np.concatenate(offsets)) == starts


def test_single_task_splits_empty_texts_into_bounded_shards(spark, configure, tmp_path):
    configure({"spark.sql.shuffle.partitions": "1"})
    null_text_df = create_documents_df(spark, [(n, None) for n in range(3000)])
    shards = write_token_files(
        null_text_df,
        str(tmp_path),
        resolve_tokenizer_path(WORDS),
        end_id=2,
        shard_bytes=10_000,
    ).collect()
    assert sum(shard.n_documents for shard in shards) == 3000
    assert (
        max(
            sum(file.stat().st_size for file in tmp_path.glob(f"{shard.name}.*"))
            for shard in shards
        )
        < 12_000
    )


def test_large_end_id_widens_dtype_and_truncated_file_raises(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, [(1, None)]),
        str(tmp_path),
        resolve_tokenizer_path(PIECES),
        end_id=70_000,
    )
    assert as_tuples(read_token_files(spark, str(tmp_path))) == [(1, 0, 1, (70_000,))]
    next(tmp_path.glob("*.ids")).write_bytes(b"")
    with pytest.raises(Exception, match="size that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_bpe_matches_reference_across_blocks_and_round_trips(spark, rows):
    tokenizer_path = resolve_tokenizer_path(BYTES)
    tables_before = spark.catalog.listTables()
    decoded_df = decode_ids(
        encode_documents(
            create_documents_df(spark, rows),
            tokenizer_path,
            block_bytes=4000,
            words_per_shard=999,
        ),
        tokenizer_path,
    )
    expected = zip(
        rows, encode_with_reference_tokenizer(BYTES, [text for _, text in rows])
    )
    assert_same_rows(
        decoded_df,
        [(doc_id, tuple(ids), text or "") for (doc_id, text), ids in expected],
    )
    assert spark.catalog.listTables() == tables_before
    assert "Bucketed: true" in plan_of(decoded_df)


def test_encodes_each_word_once_across_shard_batches(monkeypatch):
    encoder = load_encoder(resolve_tokenizer_path(BYTES))
    encoded_words = []
    original_encode = encoder.encode_words
    monkeypatch.setattr(
        encoder,
        "encode_words",
        lambda words: encoded_words.extend(words) or original_encode(words),
    )
    word_lists = [
        [" the", " kalomi"],
        [" vorbel", " the"],
        [" kalomi", " the", " vorbel"],
    ]
    batches = [
        pa.record_batch(
            {
                "block": [block],
                "shard": [0],
                "words": [bpe.SEPARATOR.join(map(str.encode, words))],
            }
        )
        for block, words in enumerate(word_lists)
    ]
    ids_per_block = [
        batch["ids"][0].as_py()
        for batch in bpe._encode_shard(batches, resolve_tokenizer_path(BYTES))
    ]
    assert encoded_words == [" the", " kalomi", " vorbel"]
    assert [
        [max(token_id, ~token_id) for token_id in ids] for ids in ids_per_block
    ] == encode_with_reference_tokenizer(BYTES, map("".join, word_lists))


def test_decoding_arbitrary_ids_matches_reference(spark):
    rng = np.random.default_rng(2)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    random_byte_ids = [tuple(rng.integers(0, 256, 12).tolist()) for _ in range(200)]
    id_sequences = [
        None,
        (),
        (50_256,),
        (99_999,),
        (64, 99_999, 65),
        tuple(range(50_257)),
        *random_byte_ids,
    ]
    ids_df = make_df(
        spark,
        "ids array<int>, position int, piece string",
        [(ids, 7, "own") for ids in id_sequences],
    )
    expected = [
        (ids, 7, "own", tokenizer.decode(list(ids or ()), skip_special_tokens=False))
        for ids in id_sequences
    ]
    assert_same_rows(decode_ids(ids_df, resolve_tokenizer_path(BYTES)), expected)


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, "a " * 4095, "a " * 4096]], ids=["empty", "odd"]
)
def test_query_counts_and_checksums_match_reference(spark, tmp_path, texts):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    data_dir = write_tables(tmp_path, documents=enumerate(texts))
    byte_encodings = enumerate(
        zip(texts, encode_with_reference_tokenizer(BYTES, texts))
    )
    expected = [
        (n, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text or ""))
        for n, (text, ids) in byte_encodings
    ]
    assert_same_rows(queries.bpe_round_trip(spark, data_dir), expected)

    piece_encodings = enumerate(
        zip(texts, encode_with_reference_tokenizer(PIECES, texts))
    )
    expected = [
        (n, len((text or "").encode()), len(ids), len(ids) > 4096)
        for n, (text, ids) in piece_encodings
    ]
    assert_same_rows(queries.token_counts(spark, data_dir), expected)

    ids_with_eos = [
        np.array([*ids, 2], "<u4")
        for ids in encode_with_reference_tokenizer(WORDS, texts)
    ]
    ids_with_offsets = enumerate(
        zip(ids_with_eos, accumulate(map(len, ids_with_eos), initial=0))
    )
    expected = [
        (n, start, len(ids), zlib.crc32(ids)) for n, (ids, start) in ids_with_offsets
    ]
    assert_same_rows(queries.token_id_files(spark, data_dir), expected)
