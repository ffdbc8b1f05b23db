"""Schema drift detection. Reading with a fixed schema hides drift, so these checks inspect the raw text."""

from collections.abc import Collection, Sequence
from typing import TypedDict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.event_lines import normalize_line_layout
from shoptrail.functions.json_text import (
    mark_values,
    get_marked_type,
    object_keys,
    object_members,
)
from shoptrail.operators.skew import evaluate_once
from shoptrail.schema import EVENT_FIELDS


class ColumnDrift(TypedDict):
    missing_columns: list[str]
    unexpected_columns: list[str]
    drift_detected: bool


def column_drift(
    columns: Collection[str], expected: Collection[str] = EVENT_FIELDS
) -> ColumnDrift:
    """Compare column names, such as ``df.columns``, with the expected ones. Order does not matter."""
    missing = sorted({name for name in expected if name not in columns})
    unexpected = sorted({name for name in columns if name not in expected})
    return ColumnDrift(
        missing_columns=missing,
        unexpected_columns=unexpected,
        drift_detected=bool(missing or unexpected),
    )


def _count_line_layouts(lines: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Group each batch's lines by normalized layout, returning one ``line`` and ``count`` per group."""
    return lines.groupBy(
        *batch, normalize_line_layout(F.col("line")).alias("line")
    ).count()


def line_drift(
    lines: DataFrame, batch: Sequence[str] = (), expected: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Compare the top-level keys of each batch's JSON lines with the expected ones.

    Lines that are not JSON objects are ignored. A key counts as present if any line of the batch has it.
    """
    layouts = _count_line_layouts(lines, batch).select(
        *batch, evaluate_once(object_keys(F.col("line"))).alias("keys")
    )
    keys = (
        layouts.filter(F.col("keys").isNotNull())
        .select(*batch, F.explode_outer("keys").alias("key"))
        .distinct()
    )
    expected_keys = F.lit(list(expected))
    drift = keys.groupBy(*batch).agg(
        F.sort_array(F.array_except(expected_keys, F.collect_list("key"))).alias(
            "missing_columns"
        ),
        F.sort_array(F.array_except(F.collect_list("key"), expected_keys)).alias(
            "unexpected_columns"
        ),
    )
    return drift.withColumn(
        "drift_detected", F.size("missing_columns") + F.size("unexpected_columns") > 0
    )


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count the lines and files per top-level JSON key and value type, and flag the expected pairs."""
    per_file = (
        _count_line_layouts(lines, ["file_id"])
        .select(
            "file_id", "count", F.inline(object_members(mark_values(F.col("line"))))
        )
        .groupBy(
            F.col("key").alias("json_key"),
            get_marked_type(F.col("value")).alias("json_type"),
            "file_id",
        )
        .agg(F.sum("count").alias("count"))
    )
    expected_type = F.when(F.col("json_key") == "price", "number").otherwise("string")
    return (
        per_file.groupBy("json_key", "json_type")
        .agg(F.sum("count").alias("line_count"), F.count("*").alias("file_count"))
        .withColumn(
            "expected",
            F.col("json_key").isin(*EVENT_FIELDS)
            & F.col("json_type").isin(expected_type, "null"),
        )
    )
