"""Language-agnostic text features for separating prose from low-quality text."""

import math
import string
from collections import Counter
from operator import eq

import numpy as np
import pyarrow as pa

from shoptrail.llm.workers import to_list_array, to_python_objects

# Each byte class yields one feature, based on its fraction of the text.
BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "line_breaks": "\n",
    "stops": ".,;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>",
    "dividers": "|/\\-_=~",
    "symbols": "#$%&*+@^`",
}
RATIO_FEATURES = (
    *BYTE_CLASSES,
    "stutters",
    "top_word",
    "repeated_pairs",
    "repeated_lines",
    "open_lines",
)
FEATURES = (*RATIO_FEATURES, "variety", "log_words", "log_word_length")

_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in chars for byte in range(256)] for chars in BYTE_CLASSES.values()],
    float,
)
# Smooth ratios by adding this many neutral words to every text, so short texts do not get extreme values.
_SMOOTHING_WORDS = 10


def text_features(texts: pa.Array) -> pa.Array:
    """Return a feature vector for each full text, in ``FEATURES`` order."""
    values = np.array(
        [
            _extract_features(text)
            for text in to_python_objects(texts.cast(pa.large_binary()))
        ],
        np.float32,
    )
    return to_list_array(values.ravel(), np.arange(len(texts) + 1) * len(FEATURES))


def _extract_features(text: bytes) -> list[float]:
    words, lines = text.split(), text.splitlines()
    if not words:
        return [0.0] * len(FEATURES)
    word_counts = Counter(words)
    word_total = len(words) + _SMOOTHING_WORDS
    byte_total = len(text) + 6 * _SMOOTHING_WORDS
    ratios = [
        *_BYTE_CLASS_MATRIX
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / byte_total,
        sum(map(eq, words, words[1:])) / word_total,
        max(word_counts.values()) / word_total,
        (len(words) - 1 - len(set(zip(words, words[1:])))) / word_total,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / byte_total,
        sum(len(line) for line in lines if not line.endswith((b".", b"?", b'"')))
        / byte_total,
    ]
    lexical_diversity = math.log(len(word_counts) + _SMOOTHING_WORDS) / math.log(
        word_total
    )
    return [
        *map(math.sqrt, ratios),
        lexical_diversity,
        math.log1p(len(words)),
        math.log(byte_total / word_total),
    ]
