"""Credential detection and redaction using only built-in column expressions, with no shuffle.

Known formats are detected by regex. Keys in unknown formats are detected by entropy: a window slides over
each long run of one character class, and high-entropy windows are merged into spans.
"""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.documents import select_id_and_text, text_or_empty
from shoptrail.llm.expressions import let, find_match_spans, prefix_scan


class SecretPattern(NamedTuple):
    """A match of ``pattern`` is a secret if its capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


class CharacterClass(NamedTuple):
    """A rule that flags ``window`` characters of ``alphabet`` if their Shannon entropy is at least ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Values assigned to a credential keyword, access key ids, and long hexadecimal keys.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", r"[0-9a-f]{32,}"),
)
# Over 90% of random windows in each class reach its threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_bits=3.8,
    ),
    # A key is fully covered only if its first and last windows reach the threshold. Even in base32, 99.9% do.
    CharacterClass(
        "entropy_lower", string.ascii_lowercase + string.digits, window=20, min_bits=3.2
    ),
    CharacterClass(
        "entropy_upper", string.ascii_uppercase + string.digits, window=20, min_bits=3.2
    ),
)
_NAME_PART = r"(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z])?+[0-9]*+"
# High-entropy false positives: words, numbers, identifiers and paths; UUIDs; integrity hashes; sequential
# letters or digits; and documentation placeholders.
ALLOW_LIST = (
    rf"^{_NAME_PART}(?:[-_/+]{_NAME_PART})*+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)abcdefgh|12345678",
    r"(?i)example|placeholder",
)

# Entropy uses fixed-point arithmetic, so that millions of updates accumulate no rounding error.
_UNITS_PER_BIT = 1 << 32
_SPANS_TYPE = "array<struct<start:int,end:int>>"


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in a non-null text as ``(kind, start, end)`` spans in code points, ``end`` exclusive.

    Spans are sorted by start, then by rule order; spans of different kinds may overlap. A pattern span covers
    the entire match. Runs that contain an ``allow_list`` match produce no entropy spans, but matches of
    ``patterns`` are never suppressed.
    """

    def label_spans(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span.start.alias("start"),
                F.lit(rank).alias("rank"),
                span.end.alias("end"),
                F.lit(kind).alias("kind"),
            ),
        )

    findings = [
        (pattern.kind, _find_pattern_spans(text, pattern)) for pattern in patterns
    ]
    findings += [
        (char_class.kind, _find_entropy_spans(text, char_class, allow_list))
        for char_class in classes
    ]
    ordered = F.sort_array(
        F.concat(
            *[
                label_spans(spans, rank, kind)
                for rank, (kind, spans) in enumerate(findings)
            ]
        )
    )
    return F.transform(
        ordered,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("kind", "start", "end")]
        ),
    )


def scan_secrets(documents: DataFrame, **rules) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` of every row, passing ``rules`` to :func:`secret_spans`.

    Null and empty texts have no spans. Duplicate rows and rows with a null id are scanned like any other.
    """
    return select_id_and_text(documents).select(
        "doc_id", secret_spans(F.col("text"), **rules).alias("spans")
    )


def redact_secrets(
    documents: DataFrame, placeholder: str = "[REDACTED]", **rules
) -> DataFrame:
    """Replace secrets in ``text`` with ``placeholder``, merging overlapping or adjacent spans.

    All rows and columns are preserved. Null texts and texts without secrets are left unchanged.
    """

    def redact(spans: Column) -> Column:
        redacted_text = let(
            F.split(text_or_empty(), ""),
            lambda chars: _redact_spans(chars, spans, placeholder),
        )
        return F.when(F.size(spans) > 0, redacted_text).otherwise(F.col("text"))

    return documents.withColumn(
        "text", let(secret_spans(text_or_empty(), **rules), redact)
    )


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _redact_spans(chars: Column, spans: Column, placeholder: str) -> Column:
    def extract_gap_text(gap: Column) -> Column:
        gap_chars = F.transform(
            F.sequence(gap.start, gap.end - 1), lambda index: chars[index]
        )
        return F.when(gap.start < gap.end, F.array_join(gap_chars, "")).otherwise("")

    gap_starts = F.concat(F.array(F.lit(0)), prefix_scan(spans.end, F.greatest))
    gaps = F.zip_with(
        gap_starts, F.concat(spans.start, F.array(F.size(chars))), _make_span
    )
    retained_gaps = F.filter(
        gaps,
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(spans)),
    )
    return F.array_join(F.transform(retained_gaps, extract_gap_text), placeholder)


def _find_pattern_spans(text: Column, shape: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match.value, shape.pattern, shape.group))
            >= shape.min_length
        )

    return F.filter(find_match_spans(text, shape.pattern), meets_min_length)


def _find_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    runs = find_match_spans(
        text, f"[{_to_regex_ranges(char_class.alphabet)}]{{{char_class.window},}}"
    )
    if allow_list:
        runs = F.filter(
            runs,
            lambda run: ~run.value.rlike(
                "|".join(f"(?:{pattern})" for pattern in allow_list)
            ),
        )
    return F.flatten(
        F.transform(runs, lambda run: _high_entropy_spans_in_run(run, char_class))
    )


def _to_regex_ranges(alphabet: str) -> str:
    """Convert an alphabet to regex character ranges. Java would otherwise test each character individually."""
    code_points = set(map(ord, alphabet))
    range_starts = sorted(code for code in code_points if code - 1 not in code_points)
    range_ends = sorted(code for code in code_points if code + 1 not in code_points)
    return "".join(
        f"{re.escape(chr(start))}-{re.escape(chr(end))}"
        for start, end in zip(range_starts, range_ends)
    )


def _high_entropy_spans_in_run(run: Column, char_class: CharacterClass) -> Column:
    """Return the merged spans covered by the high-entropy windows of a run.

    A window's entropy is ``log2(w) - mass / w``, where ``mass`` is the sum of ``c * log2(c)`` over its
    character counts. Each step changes two counts and updates the mass incrementally. The window is
    initially filled with the padding symbol 0.
    """
    window = char_class.window
    alphabet = char_class.alphabet
    masses = [
        round(count * math.log2(count or 1) * _UNITS_PER_BIT)
        for count in range(window + 1)
    ]
    mass_increments = F.array(
        *[
            F.lit(after - before).cast("long")
            for before, after in zip(masses, masses[1:])
        ]
    )
    # Allow for rounding in up to ``window`` terms, so that a window exactly at the threshold is still flagged.
    max_mass = (
        masses[window] - round(window * char_class.min_bits * _UNITS_PER_BIT) + window
    )

    def make_state(
        counts: Column, mass: Column, closed_spans: Column, last_span: Column
    ) -> Column:
        return F.struct(
            counts.alias("counts"),
            mass.alias("mass"),
            closed_spans.alias("closed"),
            last_span.alias("last"),
        )

    def build_window_steps(symbols: Column) -> Column:
        return F.transform(
            symbols,
            lambda symbol, index: F.struct(
                symbol.alias("enters"),
                F.coalesce(F.get(symbols, index - window), F.lit(0)).alias("leaves"),
                (run.start + index + 1).alias("end"),
            ),
        )

    def slide_window(acc: Column, step: Column) -> Column:
        counts = F.transform(
            acc.counts,
            lambda count, i: count
            + (i == step.enters).cast("int")
            - (i == step.leaves).cast("int"),
        )
        mass_delta = (
            mass_increments[acc.counts[step.enters]]
            - mass_increments[acc.counts[step.leaves] - 1]
        )
        start = step.end - window

        def update_state(mass: Column) -> Column:
            is_high_entropy = (start >= run.start) & (mass <= max_mass)
            is_new_span = is_high_entropy & (start > acc.last.end)
            closed_spans = F.when(
                is_new_span, F.concat(acc.closed, F.array(acc.last))
            ).otherwise(acc.closed)
            current_span = _make_span(
                F.when(is_new_span, start).otherwise(acc.last.start), step.end
            )
            return make_state(
                counts,
                mass,
                closed_spans,
                F.when(is_high_entropy, current_span).otherwise(acc.last),
            )

        return let(
            acc.mass + F.when(step.enters != step.leaves, mass_delta).otherwise(0),
            update_state,
        )

    initial_counts = F.concat(
        F.array(F.lit(window)), F.array_repeat(F.lit(0), len(alphabet))
    )
    sentinel_span = _make_span(F.lit(-1), F.lit(-1))
    return F.aggregate(
        let(
            F.transform(
                F.split(run.value, ""), lambda char: F.instr(F.lit(alphabet), char)
            ),
            build_window_steps,
        ),
        make_state(
            initial_counts,
            F.lit(masses[window]).cast("long"),
            F.array().cast(_SPANS_TYPE),
            sentinel_span,
        ),
        slide_window,
        lambda acc: F.filter(
            F.concat(acc.closed, F.array(acc.last)), lambda span: span.end >= 0
        ),
    )
