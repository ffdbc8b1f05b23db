"""Strict parsing of JSON objects from string columns.

By default, Spark's JSON parser accepts single quotes and ``NaN``, ignores trailing content after the first
value, does not distinguish ``"1"`` from ``1``, and normalizes ``1.50`` to ``1.5``. These expressions avoid those
behaviors and never raise.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL = "_seal"
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'
# Captures the text before the next string value (skipping keys), then the contents of that string.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+)"({_STRING_BODY})"'
# Captures the text before the next number, then the number itself unless it is in key position.
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|"{_STRING_BODY}")*+)({_NUMBER})(?!\s*+:)'
# In marked text, captures the text before the next value, then the number or the string on both sides of its marker.
_NEXT_MARKED_VALUE = (
    rf'\G((?:[^"]++|"{_STRING_BODY}"\s*+:)*+)(?:"#([^"]*+)"|(")\\"({_STRING_BODY}"))'
)


def _parse_single_object(text: Column, shape: DataType) -> Column:
    """Parse ``[text, sentinel]``; the sentinel is the second and last element only if ``text`` is exactly one value."""
    sentinel_hash = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL}":"'), sentinel_hash, F.lit('"}]')
    )

    def validate_and_unwrap(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & (F.get(values, 1)[_SENTINEL] == sentinel_hash),
            F.get(values, 0),
        )

    # Transforming a one-element array binds the parsed value to a lambda variable, so the text is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped_json, ArrayType(shape), _STRICT_JSON_OPTIONS)),
        validate_and_unwrap,
    )[0]


def object_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Return a struct of the given top-level fields as strings, or null if ``text`` is not a single JSON object.

    Strings are unescaped and other values are reserialized as JSON. For duplicate keys, the last value is used.
    """
    return _parse_single_object(
        text,
        StructType(
            [StructField(name, StringType()) for name in (*field_names, _SENTINEL)]
        ),
    )


def object_keys(text: Column) -> Column:
    """Return the top-level keys, or null if ``text`` is not a single JSON object."""
    return F.map_keys(_parse_single_object(text, MapType(StringType(), StringType())))


def object_members(text: Column) -> Column:
    """Return the top-level ``(key, value)`` pairs deduplicated by key, or null if ``text`` is not a single JSON object."""

    def deduplicate_keep_last(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~F.array_contains(
                F.slice(keys, i + 2, F.size(keys)), entry["key"]
            ),
        )
        return F.when(
            F.size(F.array_distinct(keys)) == F.size(keys), entries
        ).otherwise(deduplicated)

    entries = F.map_entries(
        _parse_single_object(text, MapType(StringType(), StringType()))
    )
    return F.transform(F.array(entries), deduplicate_keep_last)[0]


def mark_values(text: Column) -> Column:
    """Add type markers to JSON text so that parsed strings are prefixed with a quote and numbers with ``#``.

    Invalid JSON remains invalid.
    """
    return F.regexp_replace(
        F.regexp_replace(text, _NEXT_STRING_VALUE, r'$1"\\"$2"'),
        _NEXT_NUMBER,
        '$1"#$2"',
    )


def marked_text(value: Column) -> Column:
    """Strip :func:`mark_values` markers from a parsed value, returning its content if a string, else its JSON text."""
    is_scalar = value.startswith('"') | value.startswith("#")
    unmarked_json = F.regexp_replace(value, _NEXT_MARKED_VALUE, "$1$2$3$4")
    return F.when(is_scalar, F.substr(value, F.lit(2))).otherwise(unmarked_json)


def marked_number(value: Column) -> Column:
    """Return the text of a value parsed from :func:`mark_values` output, or null if it is not a number."""
    return F.when(value.startswith("#"), F.substr(value, F.lit(2)))


def extract_marked_string(value: Column) -> Column:
    """Return the content of a value parsed from :func:`mark_values` output, or null if it is not a string."""
    return F.when(value.startswith('"'), F.substr(value, F.lit(2)))


def get_marked_type(value: Column) -> Column:
    """Return the JSON type of a value parsed from :func:`mark_values` output."""
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
