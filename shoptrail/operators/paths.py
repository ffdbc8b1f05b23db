"""Session path analysis: event type transitions and the most common event sequences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import revenue
from shoptrail.functions.times import seconds_between
from shoptrail.operators.skew import lookup, top_rows
from shoptrail.operators.timelines import (
    with_adjacent_events,
    with_adjacent_events_sliced,
)
from shoptrail.workspace import materialize

_SESSION_KEY = ["session_id"]
_TIEBREAK_COLUMNS = ["event_id", "event_type"]


def event_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and mean time gap of in-session event type transitions, including ``start`` and ``end``."""

    def build_transition(
        source: Column, target: Column, count: Column, gap: Column
    ) -> Column:
        return F.struct(
            source.alias("from_type"),
            target.alias("to_type"),
            count.alias("times"),
            gap.alias("gap"),
        )

    current_type = F.col("event_type")
    gap_seconds = seconds_between("previous.event_timestamp", "event_timestamp")
    incoming_transition = build_transition(
        F.coalesce("previous.event_type", F.lit("start")),
        current_type,
        F.lit(1),
        gap_seconds,
    )
    duplicate_transition = build_transition(
        current_type, current_type, F.col("copies") - 1, F.lit(0)
    )
    end_transition = build_transition(
        current_type, F.lit("end"), F.col("next").isNull().cast("int"), F.lit(None)
    )
    share = F.col("transitions") / F.sum("transitions").over(
        Window.partitionBy("from_type")
    )
    return (
        with_adjacent_events(
            events,
            "session_id",
            _TIEBREAK_COLUMNS,
            carry=["event_type", "event_timestamp"],
        )
        .select(
            F.inline(F.array(incoming_transition, duplicate_transition, end_transition))
        )
        .filter(F.col("times") > 0)
        .groupBy("from_type", "to_type")
        .agg(
            F.sum("times").alias("transitions"),
            (F.sum("gap") / F.sum("times")).alias("mean_gap_sec"),
        )
        .select(
            "from_type", "to_type", "transitions", share.alias("share"), "mean_gap_sec"
        )
    )


def top_session_paths(
    events: DataFrame, limit: int = 100, max_collect_rows: int = 10_000
) -> DataFrame:
    """Return the most common event type sequences and their revenue, collapsing consecutive repeats.

    Paths for sessions of up to ``max_collect_rows`` rows are built in a single aggregation. Larger sessions
    are still counted in full, but are first reduced to the rows where the event type changes. A path that
    still exceeds the threshold is built only if enough sessions share its length for it to rank in the top
    ``limit``. Triggers Spark jobs to compute session sizes.
    """
    session_events = events.dropna(subset=_SESSION_KEY)
    large_sessions = materialize(
        session_events.groupBy(*_SESSION_KEY)
        .count()
        .filter(F.col("count") > max_collect_rows)
    )
    sessions = (
        lookup(session_events, large_sessions, _SESSION_KEY, "left_anti")
        .groupBy(*_SESSION_KEY)
        .agg(_path(), revenue().alias("revenue"))
    )
    if large_sessions.isEmpty():
        return _rank_paths(sessions, limit)

    large_session_events = lookup(
        session_events, large_sessions, _SESSION_KEY, "left_semi"
    )
    is_type_change = ~F.col("previous.event_type").eqNullSafe(F.col("event_type"))
    adjacent_events = with_adjacent_events_sliced(
        large_session_events, "session_id", _TIEBREAK_COLUMNS, carry=["event_type"]
    )
    type_changes = materialize(
        adjacent_events.filter(is_type_change).select(
            *_SESSION_KEY, "event_timestamp", *_TIEBREAK_COLUMNS
        )
    )
    session_stats = lookup(
        type_changes.groupBy(*_SESSION_KEY).agg(F.count("*").alias("length")),
        large_session_events.groupBy(*_SESSION_KEY).agg(revenue().alias("revenue")),
        _SESSION_KEY,
    )

    def build_paths(selected_sessions: DataFrame) -> DataFrame:
        per_session = lookup(
            type_changes, selected_sessions, _SESSION_KEY, "inner"
        ).groupBy(*_SESSION_KEY)
        return per_session.agg(_path(), F.min("revenue").alias("revenue"))

    is_short = F.col("length") <= max_collect_rows
    sessions = materialize(
        sessions.unionByName(build_paths(session_stats.filter(is_short)))
    )
    cutoff_row = _rank_paths(sessions, limit).filter(F.col("position") == limit).first()
    min_sessions = cutoff_row["sessions"] if cutoff_row else 1
    candidate_lengths = (
        session_stats.filter(~is_short)
        .groupBy("length")
        .count()
        .filter(F.col("count") >= min_sessions)
    )
    return _rank_paths(
        sessions.unionByName(
            build_paths(
                lookup(session_stats, candidate_lengths, ["length"], "left_semi")
            )
        ),
        limit,
    )


def _path() -> Column:
    sort_key = F.struct(
        "event_timestamp", F.col("event_id").isNull(), "event_id", "event_type"
    )
    full_path = F.array_join(F.sort_array(F.collect_list(sort_key))["event_type"], ">")
    return F.regexp_replace(full_path, r"\b(\w+)(?:>\1\b)++", "$1").alias("path")


def _rank_paths(sessions: DataFrame, limit: int) -> DataFrame:
    paths = sessions.groupBy("path").agg(
        F.count("*").alias("sessions"), F.sum("revenue").alias("revenue")
    )
    return top_rows(paths, limit, [F.desc("sessions"), F.asc("path")])
