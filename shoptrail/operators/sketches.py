"""Approximate aggregations using bounded-size sketches, for when an exact result is not worth the shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import week_start
from shoptrail.operators.sessions import summarize_source_sessions
from shoptrail.operators.skew import coalesce_to_cores


def approx_session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2_000
) -> DataFrame:
    """Estimate session duration percentiles per start date, with relative rank error at most ``1 / accuracy``."""
    quantiles = F.percentile_approx(
        "duration_sec", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        summarize_source_sessions(events)
        .groupBy("session_date")
        .agg(
            F.count("*").alias("sessions"),
            *[quantiles[i].alias(f"p{p}_sec") for i, p in enumerate(percentiles)],
        )
    )


def daily_user_sketches(events: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of user IDs per date. The default precision uses 16 KB with about 0.8% error."""
    # Prefix the ID because the sketch ignores empty strings, which are valid user IDs here.
    prefixed_user_id = F.concat(F.lit("u"), "user_id")
    return events.groupBy("event_date").agg(
        F.count("*").alias("event_count"),
        F.hll_sketch_agg(prefixed_user_id, precision_bits).alias("users"),
    )


def active_users_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate active users per day, week, month and overall using only :func:`daily_user_sketches` output."""
    period_starts = {
        "day": F.col("event_date"),
        "week": week_start("event_date"),
        "month": F.trunc("event_date", "month"),
        "all": F.lit(None),
    }
    periods = F.map_from_arrays(
        F.lit(list(period_starts)), F.array(*period_starts.values())
    )
    return (
        sketches.select("*", F.explode(periods).alias("grain", "start"))
        .groupBy("grain", "start")
        .agg(
            F.coalesce("start", F.min("event_date")).alias("period_start"),
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        )
        .drop("start")
    )


def hot_keys(
    df: DataFrame, columns: Sequence[str], share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find each column's non-null values that account for at least ``share`` of the rows, in a single pass.

    Counts come from frequent-items sketches and are off by less than ``error / 2`` as a fraction of all
    rows. No value at or above ``share`` is missed, and none below ``share - error`` is returned.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share.")
    top_k = math.ceil(1 / (share - error))
    # A sketch that tracks t items has a count error of at most 2.7 / t of all rows.
    max_items_tracked = max(math.ceil(6 / error), top_k)
    top_k_exprs = [
        F.call_function(
            "approx_top_k",
            F.col(name).cast("string"),
            F.lit(top_k),
            F.lit(max_items_tracked),
        ).alias(name)
        for name in columns
    ]
    return (
        coalesce_to_cores(df)
        .agg(F.count("*").alias("total_rows"), *top_k_exprs)
        .unpivot("total_rows", list(columns), "column_name", "items")
        .select(
            "column_name",
            F.inline("items").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("estimated_rows") >= (share - error / 2) * F.col("total_rows"))
        )
    )
