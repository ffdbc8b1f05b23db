"""Incrementally refresh summaries of a date-partitioned table without recomputing its history.

A summary's ``progress`` is the last source version it processed. A refresh compares that version with
the current one, so it can catch up on any number of loads, and repeating it is a no-op.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.partitions import in_date_partitions, partition_day
from shoptrail.functions.times import (
    SECONDS_PER_DAY,
    epoch_period_index,
    utc_date_parts,
)
from shoptrail.operators.sessions import (
    activity_spans,
    merge_session_parts,
    session_parts,
    summarize_sessions_from_spans,
)
from shoptrail.operators.skew import lookup, diff_row_counts
from shoptrail.schema import DATE_PARTITIONS, SESSION_GAP_MINUTES
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import ScratchFolder, run_concurrently

Summarizer = Callable[[DataFrame], DataFrame]

# The subfolder of a summary that holds the per-date partial aggregates it is built from.
BY_DATE = "by_date"

_SESSION_INPUT_COLUMNS = ["user_id", "event_timestamp", "event_type", "price"]


def open_summary(
    source: VersionedTable,
    root: str,
    summarize: Summarizer,
    partition_by: Sequence[str] = (),
) -> tuple[VersionedTable, VersionedTable]:
    """Open or create the summary table, and return it with the last source version it processed."""
    if VersionedTable.exists(source.spark, root):
        summary = VersionedTable.open(source.spark, root)
    else:
        summary = VersionedTable.open_or_create(
            source.spark, root, summarize(source.read([])).schema, partition_by
        )
    return summary, VersionedTable.open(source.spark, source.root, summary.progress)


def get_partitions_for_days(table: VersionedTable, days: Collection[int]) -> list[str]:
    """Return the table's partitions for the given epoch days."""
    return [name for name in table.partitions if partition_day(name) in days]


def get_session_days(sessions: DataFrame) -> set[int]:
    """Return the epoch days spanned by any of the sessions."""
    start, end = (
        epoch_period_index(name, SECONDS_PER_DAY)
        for name in ("session_start", "session_end")
    )
    day_ranges = sessions.groupBy(start).agg(F.max(end)).collect()
    return {day for first, last in day_ranges for day in range(first, last + 1)}


def _changed_keys(
    source: VersionedTable, last_processed: VersionedTable, key: str
) -> DataFrame:
    """Return the distinct values of ``key`` whose session input rows changed since ``last_processed``."""
    columns = dict.fromkeys([key, *_SESSION_INPUT_COLUMNS])
    current, previous = (
        df.select(*columns) for df in source.rewritten_since(last_processed)
    )
    return diff_row_counts(current, minus=previous).select(key).distinct()


def refresh_by_date(
    source: VersionedTable, root: str, summarize: Summarizer
) -> VersionedTable:
    """Refresh a small summary that has separate rows per ``event_date``, reading only the dates that changed."""
    summary, last_processed = open_summary(source, root, summarize)
    changed = source.changed_since(last_processed)
    if not changed:
        return summary
    unchanged = summary.read().filter(~in_date_partitions("event_date", changed))
    return summary.overwrite(
        unchanged.unionByName(summarize(source.read(changed))), source.version
    )


def refresh_partitions(
    source: VersionedTable, root: str, summarize: Summarizer
) -> VersionedTable:
    """Refresh a large summary that is partitioned like its source, reading and writing only changed partitions."""
    summary, last_processed = open_summary(source, root, summarize, source.partition_by)
    changed = source.changed_since(last_processed)
    return (
        summary.replace_partitions(
            changed, summarize(source.read(changed)), source.version
        )
        if changed
        else summary
    )


def refresh_full(
    source: VersionedTable, root: str, summarize: Summarizer
) -> VersionedTable:
    """Fully recompute the summary of a small source if the source has changed."""
    summary, last_processed = open_summary(source, root, summarize)
    return (
        summary.overwrite(summarize(source.read()), source.version)
        if source.changed_since(last_processed)
        else summary
    )


def refresh_session_summary(facts: VersionedTable, root: str) -> VersionedTable:
    """Refresh the summary of each source-provided ``session_id`` whose events changed.

    Only changed fact partitions are read. They update a table of partial aggregates per session and date,
    which is read for the dates that the affected sessions span. The summary is partitioned by session start
    date, and only partitions containing affected sessions are rewritten.
    """

    def summarize(partials: DataFrame) -> DataFrame:
        return merge_session_parts(partials).withColumns(
            utc_date_parts("session_start")
        )

    aggregate_by_date = partial(session_parts, per=DATE_PARTITIONS)
    refresh_partials = partial(
        refresh_partitions, facts, f"{root}/{BY_DATE}", aggregate_by_date
    )
    summary, last_processed = open_summary(
        facts, root, lambda df: summarize(aggregate_by_date(df)), DATE_PARTITIONS
    )
    changed = facts.changed_since(last_processed)
    if not changed:
        return summary
    if not last_processed.partitions:
        return summary.overwrite(summarize(refresh_partials().read()), facts.version)
    with ScratchFolder(facts.spark, "refresh") as scratch:
        affected_ids = _changed_keys(facts, last_processed, "session_id")
        partials, session_ids = run_concurrently(
            facts.spark, refresh_partials, partial(scratch.keep, affected_ids)
        )
        stored = lookup(summary.read(), session_ids, ["session_id"], "left_semi")
        days = get_session_days(stored).union(map(partition_day, changed))
        rebuilt = summarize(
            lookup(
                partials.read(get_partitions_for_days(partials, days)),
                session_ids,
                ["session_id"],
                "left_semi",
            )
        )
        return summary.upsert(
            rebuilt,
            ["session_id"],
            session_ids,
            facts.version,
            get_partitions_for_days(summary, days),
        )


def refresh_rebuilt_sessions(
    facts: VersionedTable, root: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> VersionedTable:
    """Refresh the table of reconstructed sessions for the users whose events changed.

    A late-arriving event can merge two sessions and renumber the rest, so facts are read for every date on which
    an affected user was active. The table is partitioned by session end date, and only partitions in which a
    session changed are rewritten.
    """

    def summarize(events: DataFrame, user_ids: DataFrame | None = None) -> DataFrame:
        spans = activity_spans(events, gap_minutes)
        if user_ids is not None:
            # Even a hot user key has few spans. If the ids can be broadcast, Spark pushes this join down to the scan.
            spans = lookup(spans, user_ids, ["user_id"], "left_semi")
        sessions = summarize_sessions_from_spans(spans, gap_minutes).drop(
            "session_duration_sec", "converted"
        )
        return sessions.fillna({"session_revenue": 0.0}).withColumns(
            utc_date_parts("session_end")
        )

    sessions, last_processed = open_summary(facts, root, summarize, DATE_PARTITIONS)
    changed = facts.changed_since(last_processed)
    if not changed:
        return sessions
    if not last_processed.partitions:
        return sessions.overwrite(summarize(facts.read()), facts.version)

    with ScratchFolder(facts.spark, "refresh") as scratch:
        user_ids = scratch.keep(_changed_keys(facts, last_processed, "user_id"))
        stored = scratch.keep(
            lookup(sessions.read(), user_ids, ["user_id"], "left_semi")
        )
        active_partitions = get_partitions_for_days(
            facts, get_session_days(stored).union(map(partition_day, changed))
        )
        rebuilt = scratch.keep(summarize(facts.read(active_partitions), user_ids))
        diff_partitions = (
            diff_row_counts(rebuilt, minus=stored)
            .select(sessions.partition_of_row())
            .distinct()
        )
        stale_partitions = [name for (name,) in diff_partitions.collect()]
        unaffected = lookup(
            sessions.read(stale_partitions), user_ids, ["user_id"], "left_anti"
        )
        merged = unaffected.unionByName(
            rebuilt.filter(sessions.partition_of_row().isin(stale_partitions))
        )
        return sessions.replace_partitions(stale_partitions, merged, facts.version)
