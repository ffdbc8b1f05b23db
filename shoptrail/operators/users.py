"""User analytics: active users, cohort retention, RFM scores and bot-like burst detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import (
    exact_revenue,
    is_event_type,
    purchase_count,
    revenue,
)
from shoptrail.functions.times import MICROS_PER_SECOND, week_start
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.skew import attach_totals, split_hot_keys
from shoptrail.operators.timelines import compute_running_aggregates
from shoptrail.schema import PURCHASE

# The trailing windows of the activity report, in calendar days.
ACTIVITY_WINDOWS = {"dau": 1, "wau": 7, "mau": 30}


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU, new users and stickiness for each date with events.

    A visit counts towards a window until the user's next visit or until it expires, whichever is sooner. Each
    visit therefore becomes a +1 and a -1 delta, and a running sum avoids exploding every row 30 times.
    """
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    days_to_next_visit = F.datediff(
        F.lead("event_date").over(user_window), "event_date"
    )
    visits = (
        events.select("user_id", "event_date")
        .distinct()
        .select(
            "event_date",
            F.least(days_to_next_visit, F.lit(max(ACTIVITY_WINDOWS.values()))).alias(
                "stay"
            ),
            F.lag("event_date").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("event_date", "stay")
        .agg(F.count("*").alias("users"), F.count_if("is_first").alias("new_users"))
    )

    def build_delta(date: Column, metric: str, amount: Column) -> Column:
        return F.struct(
            date.alias("event_date"),
            F.lit(metric).alias("figure"),
            amount.alias("amount"),
        )

    deltas = [build_delta(F.col("event_date"), "new_users", F.col("new_users"))]
    for metric, days in ACTIVITY_WINDOWS.items():
        expiry_date = F.date_add("event_date", F.least("stay", F.lit(days)))
        deltas += [
            build_delta(F.col("event_date"), metric, F.col("users")),
            build_delta(expiry_date, metric, -F.col("users")),
        ]

    metrics = [*ACTIVITY_WINDOWS, "new_users"]
    date_window = Window.orderBy("event_date")
    return (
        visits.select(F.inline(F.array(*deltas)))
        .groupBy("event_date")
        .agg(
            *[
                F.sum(F.when(F.col("figure") == name, F.col("amount"))).alias(name)
                for name in metrics
            ]
        )
        .withColumns({name: F.sum(name).over(date_window) for name in ACTIVITY_WINDOWS})
        .filter(F.col("dau") > 0)
        .withColumn("stickiness", F.col("dau") / F.col("mau"))
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Group users into cohorts by the week of their first event and compute weekly retention."""
    user_weeks = events.groupBy("user_id", week_start("event_date").alias("week")).agg(
        revenue().alias("revenue")
    )
    weeks_since = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every user is active in their first week, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_users"), F.sum("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
        .select(
            "cohort_week",
            "weeks_since",
            "cohort_size",
            "active_users",
            "retention",
            "revenue",
        )
    )


def user_value_scores(events: DataFrame, levels: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``levels`` on recency, frequency and revenue (RFM). Ties get the same score.

    A score is 1 plus the number of exact quantile thresholds that the buyer's value exceeds, which avoids
    a global sort of all buyers.
    """
    buyers = (
        events.filter(is_event_type(PURCHASE))
        .groupBy("user_id")
        .agg(
            F.max("event_date").alias("last_date"),
            F.count("*").alias("purchases"),
            exact_revenue().alias("revenue"),
        )
    )

    def to_revenue_struct(value: Column) -> Column:
        return F.struct(
            value.cast("double").alias("amount"),
            value.cast("decimal(38,2)").alias("exact"),
        )

    rfm_metrics = {
        "recency_score": to_revenue_struct(F.unix_date("last_date")),
        "frequency_score": to_revenue_struct(F.col("purchases")),
        "revenue_score": F.col("revenue"),
    }
    unpivoted_df = buyers.withColumns(rfm_metrics).unpivot(
        [], list(rfm_metrics), "score", "merit"
    )
    thresholds = exact_quantiles(
        unpivoted_df, ["score"], "merit", levels, magnitude="merit.amount"
    ).agg(
        *[
            F.collect_list(F.when(F.col("score") == name, F.col("merit"))).alias(name)
            for name in rfm_metrics
        ]
    )

    def compute_score(name: str) -> Column:
        return 1 + F.size(
            F.filter(name, lambda threshold: rfm_metrics[name] > threshold)
        )

    latest_event_date = events.agg(F.max("event_date")).scalar()
    scored_buyers = attach_totals(buyers, thresholds).withColumns(
        {name: compute_score(name) for name in rfm_metrics}
    )
    recency = F.datediff(latest_event_date, "last_date").alias("recency_days")
    return scored_buyers.select(
        "user_id",
        recency,
        "purchases",
        F.col("revenue.amount").alias("revenue"),
        *rfm_metrics
    )


def burst_users(
    events: DataFrame, window_seconds: int = 60, min_events: int = 30
) -> DataFrame:
    """Return users with at least ``min_events`` events within ``window_seconds``, along with their peak window.

    Window counts are the difference of two running sums, so the cost stays linear in dense bursts. Hot user
    keys are detected eagerly and counted in range-partitioned slices.
    """
    lookahead_micros = window_seconds * MICROS_PER_SECOND - 1
    regular_df, hot_df = split_hot_keys(events, ["user_id"])
    lookahead_counts = _with_lookahead_counts(
        _count_by_user_timestamp(regular_df), lookahead_micros
    )
    if hot_df is not None:
        lookahead_counts = lookahead_counts.unionByName(
            _with_lookahead_counts_sliced(
                _count_by_user_timestamp(hot_df), lookahead_micros
            )
        )
    peak = F.min(F.struct((-F.col("in_window")).alias("rank"), "event_timestamp"))
    return (
        lookahead_counts.withColumn("in_window", F.col("events") + F.col("later"))
        .groupBy("user_id")
        .agg(
            F.max("in_window").alias("peak_events"),
            peak["event_timestamp"].alias("peak_start"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
        .filter(F.col("peak_events") >= min_events)
    )


def _count_by_user_timestamp(events: DataFrame) -> DataFrame:
    counts = F.count("*").alias("events"), purchase_count().alias("purchases")
    return (
        events.filter(F.isnotnull("event_timestamp"))
        .groupBy("user_id", "event_timestamp")
        .agg(*counts)
    )


def _with_lookahead_counts(
    timestamp_counts: DataFrame, lookahead_micros: int
) -> DataFrame:
    """Add ``later``: the user's event count in the ``lookahead_micros`` microseconds after each timestamp."""
    user_window = Window.partitionBy("user_id").orderBy(
        F.unix_micros("event_timestamp")
    )
    lookahead_window = user_window.rangeBetween(
        Window.unboundedPreceding, lookahead_micros
    )
    return timestamp_counts.withColumn(
        "later",
        F.sum("events").over(lookahead_window) - F.sum("events").over(user_window),
    )


def _with_lookahead_counts_sliced(
    timestamp_counts: DataFrame, lookahead_micros: int
) -> DataFrame:
    """Add ``later`` using one running sum: an event at ``t`` adds 1 at ``t - lookahead_micros`` and -1 at ``t``."""
    window_start = F.timestamp_micros(
        F.unix_micros("event_timestamp") - lookahead_micros
    )
    increments = timestamp_counts.select(
        "user_id", window_start.alias("event_timestamp"), F.col("events").alias("later")
    )
    deltas = (
        timestamp_counts.withColumn("later", -F.col("events"))
        .unionByName(increments, allowMissingColumns=True)
        .groupBy("user_id", "event_timestamp")
        .agg(*[F.sum(name).alias(name) for name in ("events", "purchases", "later")])
    )
    return compute_running_aggregates(deltas, ["user_id"], {"later": F.sum}).filter(
        F.isnotnull("events")
    )
