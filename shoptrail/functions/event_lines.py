"""Checks on raw event lines that avoid JSON parsing.

Most lines have the standard layout: exactly the eight event fields, in order, with simple values. Matching that
layout with a regex is much cheaper than extracting a line's keys and types, and gives the same information.
"""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schema import EVENT_FIELDS

_PLAIN_STRING = r'"[^"\\\x00-\x1f]*"'
_PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,17})(?:\.\d{1,17})?"
_FIELDS_PATTERN = ", ?".join(
    f'"{name}": ?{_PLAIN_NUMBER if name == "price" else _PLAIN_STRING}'
    for name in EVENT_FIELDS
)
_STANDARD_LINE_PATTERN = rf"\A\{{{_FIELDS_PATTERN}\}}\z"
_TEMPLATE_LINE = json.dumps(
    {name: 0 if name == "price" else "" for name in EVENT_FIELDS}, separators=(",", ":")
)


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces and tabs."""
    return ~line.startswith("{") & ~line.rlike(r"[^ \t]")


def normalize_line_layout(line: Column) -> Column:
    """Replace standard-layout lines with one template that has the same keys and types; leave others unchanged."""
    return F.when(line.rlike(_STANDARD_LINE_PATTERN), _TEMPLATE_LINE).otherwise(line)
