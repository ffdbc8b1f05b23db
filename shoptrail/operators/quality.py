"""Data quality metrics for raw batches, and the quality gate a batch must pass before it is published."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, rounded_ratio, total
from shoptrail.functions.times import parse_instant, utc_date
from shoptrail.operators.cleaning import clean_events
from shoptrail.schema import EVENT_TYPES

# Quality gate: the maximum fraction of rows that cleaning may drop, and the columns that must be non-null afterwards.
MAX_DROP_RATE = 0.25
REQUIRED_CLEAN_COLUMNS = ("user_id", "event_timestamp", "price")
# The raw columns whose null rates are reported.
MONITORED_RAW_COLUMNS = ("user_id", "event_timestamp", "price", "product_id")


def _null_count(column: str) -> Column:
    return F.count_if(F.col(column).isNull())


def _unknown_type_count() -> Column:
    return F.count_if(~is_event_type(*EVENT_TYPES))


def null_rate_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its null count and null rate, computed in a single pass."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            _null_count(name).alias("null_count"),
            rounded_ratio(_null_count(name), F.count("*")).alias("null_rate"),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def duplicate_rate(df: DataFrame, key: str = "event_id") -> DataFrame:
    """Compute the fraction of rows that are duplicates by ``key``. Nulls count as one key, as in deduplication."""
    counts = (
        df.groupBy(key)
        .count()
        .agg(total("count").alias("total_rows"), F.count("*").alias("distinct_keys"))
    )
    duplicate_count = F.col("total_rows") - F.col("distinct_keys")
    return counts.withColumn(
        "duplicate_rate", rounded_ratio(duplicate_count, "total_rows")
    )


def invalid_event_type_rate(events: DataFrame) -> DataFrame:
    """Compute the fraction of rows with an unknown event type. Null types do not count as invalid."""
    counts = events.agg(
        F.count("*").alias("total_rows"), _unknown_type_count().alias("invalid_rows")
    )
    return counts.withColumn(
        "invalid_event_type_rate", rounded_ratio("invalid_rows", "total_rows")
    )


def parse_error_rates(raw_df: DataFrame) -> DataFrame:
    """Compute the rates of corrupt lines and malformed non-null timestamps, which null rates do not reveal."""
    is_malformed = (
        F.isnotnull("event_timestamp") & parse_instant("event_timestamp").isNull()
    )
    return raw_df.agg(
        rounded_ratio(F.count("corrupt_line"), F.count("*")).alias(
            "corrupt_line_rate_raw"
        ),
        rounded_ratio(F.count_if(is_malformed), F.count("*")).alias(
            "malformed_timestamp_rate_raw"
        ),
    )


def quality_report(
    raw_df: DataFrame,
    clean_df: DataFrame,
    batch_keys: Sequence[str] = (),
    max_dropped_share: float = MAX_DROP_RATE,
    expected: DataFrame | None = None,
) -> DataFrame:
    """Compare raw and clean rows per batch, scanning each input once, and report the gate result as ``passed``.

    A batch passes if its reported drop rate is at most ``max_dropped_share`` and no clean row has a null in a
    required column. Empty batches pass, and are included in the report if listed in ``expected``.
    """
    null_counts = [
        _null_count(name).alias(f"clean_{name}") for name in REQUIRED_CLEAN_COLUMNS
    ]
    clean_counts = clean_df.groupBy(*batch_keys).agg(
        F.count("*").alias("clean_rows"), *null_counts
    )
    expected_dfs = [] if expected is None else [expected.select(*batch_keys)]
    return _build_report(
        _sum_counts_by_batch(
            batch_keys,
            _counts_per_event_id(raw_df, batch_keys),
            clean_counts,
            *expected_dfs,
        ),
        batch_keys,
        max_dropped_share,
    )


def _counts_per_event_id(raw_df: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    counts = raw_df.groupBy(*batch_keys, "event_id").agg(
        F.count("*").alias("raw_rows"),
        F.lit(1).alias("event_ids"),
        _unknown_type_count().alias("unknown_types"),
        *[_null_count(name).alias(f"raw_{name}") for name in MONITORED_RAW_COLUMNS],
    )
    return counts.drop("event_id")


def _sum_counts_by_batch(batch_keys: Sequence[str], *counts: DataFrame) -> DataFrame:
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    return unioned.groupBy(*batch_keys).agg(
        *[total(name).alias(name) for name in unioned.columns if name not in batch_keys]
    )


def _build_report(
    totals: DataFrame, batch_keys: Sequence[str], max_dropped_share: float
) -> DataFrame:
    dropped_count = F.col("raw_rows") - F.col("clean_rows")
    clean_null_count = sum(F.col(f"clean_{name}") for name in REQUIRED_CLEAN_COLUMNS)
    return totals.select(
        *batch_keys,
        F.col("raw_rows").alias("raw_row_count"),
        F.col("clean_rows").alias("clean_row_count"),
        dropped_count.alias("rows_dropped"),
        rounded_ratio(dropped_count, "raw_rows").alias("rows_dropped_pct"),
        *_null_rates("raw", MONITORED_RAW_COLUMNS),
        rounded_ratio(F.col("raw_rows") - F.col("event_ids"), "raw_rows").alias(
            "duplicate_rate_raw"
        ),
        rounded_ratio("unknown_types", "raw_rows").alias("invalid_event_type_rate_raw"),
        *_null_rates("clean", REQUIRED_CLEAN_COLUMNS),
        (
            (rounded_ratio(dropped_count, "raw_rows") <= max_dropped_share)
            & (clean_null_count == 0)
        ).alias("passed"),
    )


def _null_rates(layer: str, columns: Sequence[str]) -> list[Column]:
    return [
        rounded_ratio(f"{layer}_{name}", f"{layer}_rows").alias(
            f"null_rate_{layer}_{name}"
        )
        for name in columns
    ]


def quality_trend(
    raw_df: DataFrame, baseline_days: int = 7, alert_factor: float = 2.0
) -> DataFrame:
    """Evaluate each landing date as a separate batch and compare it with a rolling baseline.

    ``alert`` is true if a date fails the quality gate or its drop rate exceeds ``alert_factor`` times the
    combined drop rate of the previous ``baseline_days`` calendar days.
    """
    batch_keys = ["landing_date"]
    dated_df = raw_df.withColumn("landing_date", utc_date("landed_at"))
    # An unpartitioned window is safe here because the report has only one row per calendar day.
    baseline_window = Window.orderBy(F.unix_date("landing_date")).rangeBetween(
        -baseline_days, -1
    )
    baseline = F.round(
        F.try_divide(
            F.sum("rows_dropped").over(baseline_window),
            F.sum("raw_row_count").over(baseline_window),
        ),
        4,
    )
    exceeds_threshold = F.col("rows_dropped_pct") > alert_factor * F.col(
        "baseline_dropped_pct"
    )
    return (
        quality_report(dated_df, clean_events(dated_df, batch_keys), batch_keys)
        .select(
            "landing_date",
            "raw_row_count",
            "clean_row_count",
            "rows_dropped_pct",
            "duplicate_rate_raw",
            "null_rate_raw_price",
            "passed",
            baseline.alias("baseline_dropped_pct"),
        )
        .withColumn(
            "alert", ~F.col("passed") | F.coalesce(exceeds_threshold, F.lit(False))
        )
    )
