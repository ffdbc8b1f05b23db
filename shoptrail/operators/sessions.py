"""Session metrics and sessionization, using source session IDs or a per-user inactivity gap.

Session reconstruction never sorts a user's events. Events are pre-aggregated per user into time buckets too
short to contain an inactivity gap. Only the buckets are sorted: at most 48 per user per day at the default
gap, regardless of event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import (
    is_event_type,
    purchase_count,
    reported_revenue,
    revenue,
    total,
)
from shoptrail.functions.times import epoch_period_index, seconds_between, utc_date
from shoptrail.operators.funnels import stage_bit
from shoptrail.operators.skew import lookup, shuffle_once
from shoptrail.operators.timelines import with_adjacent_events
from shoptrail.schema import FUNNEL_STAGES, SESSION_GAP_MINUTES

_TOTAL_COLUMNS = ("event_count", "purchase_count", "session_revenue")


def _time_bucket(gap_minutes: int) -> Column:
    return epoch_period_index("event_timestamp", gap_minutes * 60 + 1).alias("_cell")


def _session_bounds(
    start: str = "event_timestamp", end: str = "event_timestamp"
) -> list[Column]:
    return [F.min(start).alias("session_start"), F.max(end).alias("session_end")]


def _session_totals() -> list[Column]:
    aggregates = (F.count("*"), purchase_count(), reported_revenue())
    return [
        aggregate.alias(name) for aggregate, name in zip(aggregates, _TOTAL_COLUMNS)
    ]


def _duration() -> Column:
    return seconds_between("session_start", "session_end")


def _with_duration_and_conversion(sessions: DataFrame) -> DataFrame:
    return sessions.withColumns(
        {"session_duration_sec": _duration(), "converted": F.col("purchase_count") > 0}
    )


def _session_number(gap_minutes: int) -> Column:
    """Return the 1-based session number for each of a user's activity spans. Spans may overlap."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return 1 + F.count(
        F.when(seconds_between(max_previous_end, "session_start") > gap_minutes * 60, 1)
    ).over(user_window)


def _reconstructed_session_id() -> Column:
    return F.concat_ws("_", "user_id", "session_no").alias("reconstructed_session_id")


def activity_spans(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Aggregate events into per-user activity spans that contain no inactivity gap."""
    return (
        events.groupBy("user_id", _time_bucket(gap_minutes))
        .agg(*_session_bounds(), *_session_totals())
        .drop("_cell")
    )


def merge_spans(spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Merge each user's spans into sessions. Sessions are valid spans, so they can be merged incrementally."""
    return (
        spans.withColumn("session_no", _session_number(gap_minutes))
        .groupBy("user_id", "session_no")
        .agg(
            *_session_bounds("session_start", "session_end"),
            *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        )
    )


def reconstruct_sessions(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Add ``reconstructed_session_id`` as ``<user_id>_<session_no>``, numbering sessions chronologically.

    A session ends after more than ``gap_minutes`` of inactivity, with timestamps truncated to seconds. Every
    event must have a user ID and a timestamp, which cleaning guarantees.
    """
    bucket_sessions = (
        events.groupBy("user_id", _time_bucket(gap_minutes))
        .agg(*_session_bounds())
        .select("user_id", "_cell", _session_number(gap_minutes).alias("session_no"))
    )
    sessionized_events = lookup(
        events.select("*", _time_bucket(gap_minutes)),
        bucket_sessions,
        ["user_id", "_cell"],
    )
    return sessionized_events.select(*events.columns, _reconstructed_session_id())


def summarize_reconstructed_sessions(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one summary row per reconstructed session, without first assigning session IDs to events."""
    return summarize_sessions_from_spans(
        activity_spans(events, gap_minutes), gap_minutes
    )


def summarize_sessions_from_spans(
    spans: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Compute :func:`summarize_reconstructed_sessions` from each user's complete :func:`activity_spans`."""
    sessions = merge_spans(spans, gap_minutes)
    return _with_duration_and_conversion(
        sessions.select(
            _reconstructed_session_id(),
            "user_id",
            "session_start",
            "session_end",
            *_TOTAL_COLUMNS,
        )
    )


def session_summary(events: DataFrame, session_column: str = "session_id") -> DataFrame:
    """Return one summary row per session and user. Start and end times cover all users in the session."""
    return _with_session_bounds(
        events.groupBy(session_column, "user_id").agg(
            *_session_bounds(), *_session_totals()
        ),
        session_column,
    )


def session_parts(events: DataFrame, per: Sequence[str]) -> DataFrame:
    """Pre-aggregate by session, user and ``per`` (e.g. date), with a ``reached`` bitmask of funnel stages."""
    stage_mask = F.bit_or(stage_bit()).alias("reached")
    return events.groupBy("session_id", "user_id", *per).agg(
        *_session_bounds(), *_session_totals(), stage_mask
    )


def merge_session_parts(partial_aggregates: DataFrame) -> DataFrame:
    """Compute :func:`session_summary` plus ``reached`` from each session's complete :func:`session_parts`."""
    user_sessions = partial_aggregates.groupBy("session_id", "user_id").agg(
        *_session_bounds("session_start", "session_end"),
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS],
        F.bit_or("reached").alias("reached"),
    )
    return _with_session_bounds(user_sessions, "session_id")


def _with_session_bounds(user_sessions: DataFrame, session_column: str) -> DataFrame:
    """Replace each user's start and end times with those of the whole session.

    Only the few multi-user sessions need updating. Their bounds are joined in because a window would
    shuffle all rows with a null session ID into a single task.
    """
    user_sessions = shuffle_once(user_sessions)
    multi_user_sessions = (
        user_sessions.groupBy(session_column)
        .agg(
            F.min("session_start").alias("_start"),
            F.max("session_end").alias("_end"),
            F.count("*").alias("_users"),
        )
        .filter(F.col("_users") > 1)
    )
    bounds = {
        "session_start": F.coalesce("_start", "session_start"),
        "session_end": F.coalesce("_end", "session_end"),
    }
    return _with_duration_and_conversion(
        lookup(user_sessions, multi_user_sessions, [session_column])
        .withColumns(bounds)
        .select(*user_sessions.columns)
    )


def summarize_source_sessions(events: DataFrame) -> DataFrame:
    """Return one summary row per non-null ``session_id``, aggregated across users, with its start date."""
    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            *_session_bounds(),
            F.count("*").alias("events"),
            purchase_count().alias("purchases"),
            revenue().alias("revenue"),
        )
        .withColumns(
            {"session_date": utc_date("session_start"), "duration_sec": _duration()}
        )
    )


def daily_session_metrics(events: DataFrame) -> DataFrame:
    """Compute daily session starts, bounce rate, conversion rate, exact median duration and revenue per session."""
    duration_histogram = (
        summarize_source_sessions(events)
        .groupBy("session_date", "duration_sec")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("events") == 1).alias("bounced"),
            F.count_if(F.col("purchases") > 0).alias("converted"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Each window partition has one row per distinct duration in seconds, not one per session.
    cumulative_window = Window.partitionBy("session_date").orderBy("duration_sec")
    day_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    at_or_above_median = 2 * F.sum("sessions").over(cumulative_window) >= F.sum(
        "sessions"
    ).over(day_window)
    session_count = F.sum("sessions")
    return (
        duration_histogram.withColumn("reaches_half", at_or_above_median)
        .groupBy("session_date")
        .agg(
            session_count.alias("sessions"),
            (F.sum("bounced") / session_count).alias("bounce_rate"),
            (F.sum("converted") / session_count).alias("conversion_rate"),
            F.min(F.when(F.col("reaches_half"), F.col("duration_sec"))).alias(
                "median_duration_sec"
            ),
            (F.sum("revenue") / session_count).alias("revenue_per_session"),
        )
    )


def session_gap_sweep(
    events: DataFrame, gaps_minutes: Sequence[int] = (5, 15, 30, 60, 360)
) -> DataFrame:
    """Compute session counts, total duration and funnel counts for several gaps with one scan and one sort."""
    gaps = sorted(set(gaps_minutes))
    buckets = events.groupBy("user_id", _time_bucket(gaps[0])).agg(
        *_session_bounds(),
        F.count("*").alias("events"),
        *[
            F.bool_or(is_event_type(event_type)).alias(stage)
            for stage, event_type in FUNNEL_STAGES.items()
        ],
    )
    session_number_by_gap = F.map_from_arrays(
        F.lit(gaps), F.array(*map(_session_number, gaps))
    )
    sessions = (
        buckets.withColumn("numbers", session_number_by_gap)
        .select(
            *buckets.columns, F.explode("numbers").alias("gap_minutes", "session_no")
        )
        .groupBy("user_id", "gap_minutes", "session_no")
        .agg(
            *_session_bounds("session_start", "session_end"),
            F.sum("events").alias("events"),
            *[F.bool_or(stage).alias(stage) for stage in FUNNEL_STAGES],
        )
    )
    gaps_df = events.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(gaps)).alias("gap_minutes")
    )
    return (
        sessions.unionByName(gaps_df, allowMissingColumns=True)
        .groupBy("gap_minutes")
        .agg(
            F.count("session_no").alias("sessions"),
            F.count_if(F.col("events") == 1).alias("single_event_sessions"),
            *[F.count_if(stage).alias(stage) for stage in FUNNEL_STAGES],
            total(_duration()).alias("total_duration_sec"),
        )
    )


def session_id_agreement(
    events: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Classify each source session and user as unchanged, split, merged or both by gap-based sessionization."""
    source_spans = events.groupBy(
        "user_id", _time_bucket(gap_minutes), "session_id"
    ).agg(*_session_bounds(), F.count("*").alias("events"))
    session_window = Window.partitionBy("user_id", "session_no")
    bucket_sessions = (
        source_spans.groupBy("user_id", "_cell")
        .agg(
            *_session_bounds("session_start", "session_end"),
            F.min("session_id").alias("lowest_id"),
            F.max("session_id").alias("highest_id"),
        )
        .withColumn("session_no", _session_number(gap_minutes))
        .withColumn(
            "mixed",
            F.min("lowest_id").over(session_window)
            != F.max("highest_id").over(session_window),
        )
        .select("user_id", "_cell", "session_no", "mixed")
    )
    is_split = F.col("rebuilt_sessions") > 1
    is_merged = F.col("merged")
    verdict = (
        F.when(is_split & is_merged, "split_and_merged")
        .when(is_split, "split")
        .when(is_merged, "merged")
        .otherwise("same")
    )
    return (
        lookup(
            source_spans.filter(F.col("session_id").isNotNull()),
            bucket_sessions,
            ["user_id", "_cell"],
        )
        .groupBy("session_id", "user_id")
        .agg(
            F.sum("events").alias("event_count"),
            F.count_distinct("session_no").alias("rebuilt_sessions"),
            F.bool_or("mixed").alias("merged"),
        )
        .select(
            "session_id",
            "user_id",
            "event_count",
            "rebuilt_sessions",
            verdict.alias("verdict"),
        )
    )


def fit_session_gap(events: DataFrame, max_gap_minutes: int = 1440) -> DataFrame:
    """Find the inactivity gap that best predicts where the source ``session_id`` changes in a user's history.

    Each pair of consecutive events for a user is one labelled example. Pairs are binned by their gap in minutes,
    and cumulative sums over this small histogram give the error counts for all candidate gaps at once.
    """
    labelled_events = events.filter(F.col("session_id").isNotNull())
    event_pairs = with_adjacent_events(
        labelled_events,
        "user_id",
        ties=["session_id"],
        carry=["event_timestamp", "session_id"],
    )
    idle_minutes = F.ceil(
        seconds_between("previous.event_timestamp", "event_timestamp") / 60
    )
    is_boundary = F.col("previous.session_id") != F.col("session_id")
    histogram = event_pairs.groupBy(
        F.least(idle_minutes, F.lit(max_gap_minutes + 1)).alias("minutes")
    ).agg(
        F.count_if(is_boundary).alias("boundaries"),
        F.count_if(~is_boundary).alias("continuations"),
        F.sum(F.col("copies") - 1).alias("repeats"),
    )
    candidate_gaps = events.sparkSession.range(
        1, max_gap_minutes + 1, numPartitions=1
    ).toDF("minutes")

    cumulative_window = Window.orderBy("minutes")
    global_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    false_negatives = F.sum("boundaries").over(cumulative_window)
    false_positives = F.sum("continuations").over(global_window) - F.sum(
        "continuations"
    ).over(cumulative_window)
    example_count = F.col("boundaries") + F.col("continuations") + F.col("repeats")
    default_gap_errors = F.max(
        F.when(F.col("minutes") == SESSION_GAP_MINUTES, F.col("errors"))
    ).over(global_window)
    return (
        histogram.unionByName(candidate_gaps, allowMissingColumns=True)
        .fillna(0)
        .withColumn("errors", false_negatives + false_positives)
        .select(
            F.sum(example_count).over(global_window).alias("examples"),
            F.sum("boundaries").over(global_window).alias("boundaries"),
            F.col("minutes").cast("int").alias("gap_minutes"),
            "errors",
            default_gap_errors.alias(f"errors_at_{SESSION_GAP_MINUTES}"),
        )
        .filter(F.col("gap_minutes").between(1, max_gap_minutes))
        .orderBy("errors", "gap_minutes")
        .limit(1)
    )
