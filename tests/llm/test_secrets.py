"""Tests for secret scanning against a pure Python reference. All keys and passwords are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

import pytest

from shoptrail.llm import queries
from shoptrail.llm.secrets import CHARACTER_CLASSES, redact_secrets, scan_secrets
from tests.compare import assert_same_rows, plan_of
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    with_extra_columns,
    write_tables,
)

HEX = "7f3a9c04e1b8d52690af4c7e3b15d8a2"
BASE64 = "q7Zt/K2mXw9+RbL4vYc8HdN1sJf6Gp3A"
SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_KINDS = [
    "assign",
    "access",
    "hex",
    *[char_class.kind for char_class in CHARACTER_CLASSES],
]


def compute_entropy(window: str) -> float:
    return -sum(
        count / len(window) * math.log2(count / len(window))
        for count in Counter(window).values()
    )


def plain_spans(text: str) -> list[tuple]:
    """Return all secret spans, recomputing entropy for each window and applying no allow-list."""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    for kind, alphabet, window_size, min_bits in CHARACTER_CLASSES:
        mask = bytearray(len(text))
        for match in re.finditer(
            f"(?=([{re.escape(alphabet)}]{{{window_size}}}))", text
        ):
            if compute_entropy(match[1]) >= min_bits - 1e-9:
                mask[match.start() : match.start() + window_size] = b"x" * window_size
        spans += [(kind, *match.span()) for match in re.finditer(b"x+", mask)]
    return sorted(spans, key=lambda span: (span[1], SECRET_KINDS.index(span[0])))


def collect_spans_by_row(scanned_df) -> list[tuple]:
    return sorted(
        (
            (row.doc_id, [tuple(span) for span in row.spans])
            for row in scanned_df.collect()
        ),
        key=repr,
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    fragments = [
        "token",
        "API_KEY",
        "passwd",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "AKIA",
        "Q7ZT2M",
        "\U0001f6d2é",
        "0" * 14,
    ]
    fragments += [HEX, HEX[:31], HEX.upper(), BASE64, BASE64[:19], "1234567"]
    texts = [
        "token=token:abcdefghij",
        "paſſword=abcdefghij secret=1234567 Secret='12345678'",
        "AKIA12345678901 AKIA123456789012",
        *["".join(rng.choices(fragments, k=12)) for _ in range(150)],
        " ".join(f"é token={rng.getrandbits(40):x}" for _ in range(5000)),
        "".join(f"{rng.getrandbits(200):x}{'0' * 40}" for _ in range(150)),
        generate_text(1, 50_000),
    ]
    return [*EDGE_CASE_ROWS, *enumerate(texts), (None, HEX), (0, HEX), (0, HEX)]


def test_spans_match_brute_force_scan(spark, rows):
    scanned_df = scan_secrets(create_documents_df(spark, rows), allow_list=())
    assert collect_spans_by_row(scanned_df) == sorted(
        ((doc_id, plain_spans(text or "")) for doc_id, text in rows), key=repr
    )
    assert not re.search("Python|Arrow|hashpartitioning", plan_of(scanned_df))


def test_allow_list_suppresses_entropy_spans_but_not_known_patterns(spark):
    false_positives = [
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "sphinx_of_black/quartz-judge/MY_VOW2",
        "3f8a1c90-b2d7-4e65-9a0c-71e4d5b28f36",
        f"sha256-{BASE64}",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    ]
    assert all(map(plain_spans, false_positives))
    texts = [" ".join(false_positives), BASE64, f"token:{BASE64}EXAMPLE"]
    actual = collect_spans_by_row(
        scan_secrets(create_documents_df(spark, enumerate(texts)))
    )
    assert actual == [
        (0, []),
        (1, [("entropy_base64", 0, 32)]),
        (2, [("assign", 0, 45)]),
    ]


def test_redacts_only_detected_spans(spark, rows):
    def redact_with_reference(text):
        characters = list(text or "")
        for _, start, end in plain_spans(text or ""):
            characters[start:end] = "█" * (end - start)
        return text and re.sub("█+", "[REDACTED]", "".join(characters))

    expected = with_extra_columns(
        (doc_id, redact_with_reference(text)) for doc_id, text in rows
    )
    assert_same_rows(
        redact_secrets(create_documents_df(spark, rows), allow_list=()), expected
    )


def test_random_single_case_keys_are_fully_redacted(spark):
    rng = random.Random(5)
    alphabets = [
        letters + numbers
        for letters in (ascii_lowercase, ascii_uppercase)
        for numbers in (digits, "234567")
    ]
    key_formats = [(alphabet, length) for alphabet in alphabets for length in (20, 32)]
    # These keys are randomly generated, not real credentials.
    keys = [
        (n, "".join(rng.choices(charset, k=length)))
        for n, (charset, length) in enumerate(key_formats)
        for _ in range(500)
    ]
    fully_redacted_counts = Counter(
        row.doc_id
        for row in redact_secrets(create_documents_df(spark, keys)).collect()
        if row.text == "[REDACTED]"
    )
    assert min(fully_redacted_counts[n] for n in range(len(key_formats))) >= 0.95 * 500


def test_secret_findings_counts_and_hashes_known_pattern_spans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, documents=[(1, f'\U0001f6d2 token = "{HEX}"'), (2, None)]
    )
    pattern_spans = "assign:2:43,hex:11:43"
    empty_digest = hashlib.sha256().hexdigest()
    all_spans = f"{pattern_spans},entropy_hex:11:43"
    expected = [
        (1, 1, 0, 1, hashlib.sha256(pattern_spans.encode()).hexdigest(), all_spans),
        (2, 0, 0, 0, empty_digest, ""),
    ]
    actual = sorted(queries.secret_findings(spark, data_dir).collect())
    assert [
        (*row[:-1], row.spans.partition(",entropy_base64")[0]) for row in actual
    ] == expected
    assert queries.secret_findings(spark, write_tables(tmp_path)).collect() == []
