"""Wrappers for public tokenizers that encode word by word, so repeated words can be served from a cache.

A word here is a pre-token, or a few pre-tokens that are not worth splitting. Texts are split only at boundaries
that no token can span, so concatenating the token ids of the words gives exactly the token ids of the text.
"""

import os
from abc import ABC, abstractmethod
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm.workers import to_python_objects, raw_bytes

# Memory budget of the word cache per worker process, and the overhead of each cache entry.
CACHE_BYTES = 128 << 20
ENTRY_BYTES = 130
WORDS_PER_CALL = 4096

# Non-ASCII whitespace, plus the SentencePiece space marker.
WIDE_BLANKS = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000\u2581" + "".join(
    map(chr, range(0x2000, 0x200B))
)
# Sample text used to check that whole-text and word-by-word encoding agree.
PROBE = "  It's one of the  tests, isn't it?\n\n In the café:\t12 345.6 !  Yes.\nNo "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return a vocabulary file's path in ``folder`` (default ``$TOKENIZER_DIR``). Executors need the file too."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder(ABC):
    """Splits texts into words and encodes them, caching the token ids of each word.

    A split is allowed before any of ``blanks`` that follows a visible character, and before any of ``marks``
    that follows an ASCII letter.
    """

    def __init__(self, vocab_size: int, blanks: bytes, marks: bytes):
        self.id_count = vocab_size
        self._may_cut = np.zeros((256, 256), bool)
        self._may_cut[ord("!") :, list(blanks)] = True
        self._may_cut[
            np.ix_([byte for byte in range(128) if chr(byte).isalpha()], list(marks))
        ] = True
        self._highest_opener = max(blanks + marks)
        self._remembered: dict[str, bytes] = {}
        self._remembered_bytes = 0

    @abstractmethod
    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        """Encode with the underlying library, without added special tokens, truncation or padding."""

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words of ``texts`` in order, and the offsets of each text into those words."""
        data, text_offsets = raw_bytes(texts)
        split_points = np.flatnonzero(data[1:] <= self._highest_opener) + 1
        split_points = split_points[
            self._may_cut[data[split_points - 1], data[split_points]]
        ]
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[split_points] = True
        is_word_start[_cuts_after_multibyte_space(data, split_points)] = False
        # Never split before a text's last byte: a lone space cannot be encoded with SentencePiece.
        is_word_start[text_offsets - 1] = False
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        return words.dictionary_encode(), np.searchsorted(word_offsets, text_offsets)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word, packed as 32-bit integers."""
        return [
            array("I", ids).tobytes()
            for start in range(0, len(words), WORDS_PER_CALL)
            for ids in self.encode_whole(words[start : start + WORDS_PER_CALL])
        ]

    def recall_words(self, words: list[str]) -> list[bytes]:
        """Call :meth:`encode_words` through the per-process cache, which is cleared when full."""
        if self._remembered_bytes > CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        packed_ids = list(map(self._remembered.get, words))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        for index, ids in zip(
            cache_misses, self.encode_words([words[index] for index in cache_misses])
        ):
            packed_ids[index] = self._remembered[words[index]] = ids
            self._remembered_bytes += len(words[index]) + len(ids) + ENTRY_BYTES
        return packed_ids

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all ``texts`` as a flat array, and the offsets of each text into it."""
        words, text_offsets = self.split(texts)
        packed_ids = pa.array(
            self.recall_words(to_python_objects(words.dictionary)), pa.large_binary()
        )
        return unpack_ids(packed_ids.take(words.indices), text_offsets)


def unpack_ids(words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the packed token ids of ``words``, and convert ``offsets`` from word to token positions."""
    data, byte_offsets = raw_bytes(words)
    return data.view(np.int32), byte_offsets[offsets] // 4


def _cuts_after_multibyte_space(data: np.ndarray, splits: np.ndarray) -> np.ndarray:
    splits = splits[data[splits - 1] >= 0x80]
    prev_bytes = sum(
        data.take(splits - lag, mode="clip").astype(np.int32) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    whitespace_codes = [int.from_bytes(char.encode()) for char in WIDE_BLANKS]
    return splits[
        np.isin(prev_bytes, whitespace_codes)
        | np.isin(prev_bytes & 0xFFFF, whitespace_codes)
    ]


class _TokenizersEncoder(WordEncoder):
    def __init__(self, path: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        super().__init__(self._tokenizer.get_vocab_size(), blanks=b" \n", marks=b"!,.")

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SentencePieceEncoder(WordEncoder):
    """Prepends a space to each text and strips one from each word, since SentencePiece adds its own prefix space."""

    def __init__(self, path: str):
        self._processor = SentencePieceProcessor(model_file=path)
        super().__init__(self._processor.get_piece_size(), blanks=b" ", marks=b"")

    def encode_whole(self, texts: list[str]) -> list[list[int]]:
        return self._processor.encode(texts, num_threads=1)

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        return super().split(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )

    def encode_words(self, words: list[str]) -> list[bytes]:
        return super().encode_words([word[1:] for word in words])


@cache
def load_encoder(path: str) -> WordEncoder:
    """Load an encoder from a SentencePiece ``.model`` file or a tokenizers ``.json`` file, cached per process.

    Raises ``ValueError`` if word-by-word and whole-text encoding of ``PROBE`` differ.
    """
    encoder = (
        _SentencePieceEncoder(path)
        if path.endswith(".model")
        else _TokenizersEncoder(path)
    )
    if [encoder.encode_texts(pa.array([PROBE]))[0].tolist()] != encoder.encode_whole(
        [PROBE]
    ):
        raise ValueError(f"{path} cannot be applied word by word.")
    return encoder
