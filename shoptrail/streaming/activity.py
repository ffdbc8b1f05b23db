"""Streaming jobs over cleaned events, which may arrive out of order.

Each job takes a streaming DataFrame and the root directory of its output table.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, purchase_count, revenue, total
from shoptrail.functions.partitions import partition_day
from shoptrail.functions.times import (
    SECONDS_PER_DAY,
    epoch_period_index,
    seconds_between,
    utc_date,
    utc_date_parts,
)
from shoptrail.operators.carts import (
    CART_TIMEOUT_MINUTES,
    cart_outcomes,
    select_cart_events,
)
from shoptrail.operators.sessions import activity_spans, merge_spans
from shoptrail.operators.skew import lookup
from shoptrail.plans.refresh import (
    get_session_days,
    open_summary,
    get_partitions_for_days,
)
from shoptrail.schema import DATE_PARTITIONS, FUNNEL_STAGES, SESSION_GAP_MINUTES
from shoptrail.sources.versioned import VersionedTable
from shoptrail.streaming.arrivals import is_first_seen_in_batch, with_running_counts
from shoptrail.streaming.runner import StreamJob, create_append_job, create_upsert_job
from shoptrail.workspace import Materializer, ScratchFolder, materialize


def _find_mergeable_sessions(
    sessions: DataFrame, spans: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the existing sessions that may merge with new ``spans`` from the same user."""
    bounds = spans.groupBy("user_id").agg(
        F.min("session_start").alias("earliest"), F.max("session_end").alias("latest")
    )
    distance = F.greatest(
        seconds_between("session_end", "earliest"),
        seconds_between("latest", "session_start"),
    )
    return (
        lookup(sessions, bounds, ["user_id"], "inner")
        .filter(distance <= gap_seconds)
        .select(*sessions.columns)
    )


def _find_candidate_partitions(
    sessions: VersionedTable, spans: DataFrame, gap_seconds: int
) -> list[str]:
    """Return the partitions that may contain sessions within ``gap_seconds`` of a day covered by ``spans``."""
    days = get_session_days(spans)
    margin_days = math.ceil(gap_seconds / SECONDS_PER_DAY)

    def is_candidate(partition: str) -> bool:
        end_day = partition_day(partition)
        duration_days = int(partition.rpartition("=")[2])
        return any(
            end_day - duration_days - margin_days <= day <= end_day + margin_days
            for day in days
        )

    return list(filter(is_candidate, sessions.partitions))


def session_stream(
    events: DataFrame, root: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> StreamJob:
    """Sessionize events by inactivity gap. Late events extend or merge existing sessions.

    The sessions table is the only state. Each batch is merged with its users' sessions that fall within the
    gap. Partition names encode the session end date and the number of midnights crossed, so only partitions
    near the batch's dates are read, and only segments containing merged sessions are rewritten.
    """

    def build_sessions(spans: DataFrame) -> DataFrame:
        sessions = (
            merge_spans(spans, gap_minutes)
            .drop("session_no")
            .fillna({"session_revenue": 0.0})
        )
        midnights = F.datediff(utc_date("session_end"), utc_date("session_start"))
        return sessions.withColumns(
            {**utc_date_parts("session_end"), "midnights": midnights}
        )

    def upsert_sessions(
        table: VersionedTable, batch: DataFrame, progress: int
    ) -> VersionedTable:
        spans = activity_spans(batch, gap_minutes)
        if not table.partitions:
            return table.append(build_sessions(spans), progress)
        with ScratchFolder(table.spark, "micro-batch") as scratch:
            spans = scratch.keep(spans)
            candidate_partitions = _find_candidate_partitions(
                table, spans, gap_minutes * 60
            )
            mergeable = scratch.keep(
                _find_mergeable_sessions(
                    table.read(candidate_partitions), spans, gap_minutes * 60
                )
            )
            merged = build_sessions(spans.unionByName(mergeable.select(*spans.columns)))
            return table.upsert(
                merged,
                ["user_id", "session_start"],
                mergeable,
                progress,
                candidate_partitions,
            )

    schema = build_sessions(activity_spans(events, gap_minutes)).schema
    table = VersionedTable.open_or_create(
        events.sparkSession, root, schema, [*DATE_PARTITIONS, "midnights"]
    )
    return StreamJob(events, table, upsert_sessions)


def funnel_stream(events: DataFrame, root: str) -> StreamJob:
    """Maintain a single row of funnel totals. A session counts toward a stage in the batch where it first reaches it."""
    stages = {"sessions": F.lit(True)} | {
        name: is_event_type(event_type) for name, event_type in FUNNEL_STAGES.items()
    }
    events_with_counts = with_running_counts(
        events.select("session_id", "event_type"), "session_id", stages
    )

    def compute_deltas(batch: DataFrame) -> DataFrame:
        first_seen_flags = [
            is_first_seen_in_batch(name).cast("long").alias(name) for name in stages
        ]
        return batch.groupBy("session_id").agg(*first_seen_flags).drop("session_id")

    def update_totals(
        table: VersionedTable, deltas: DataFrame, progress: int
    ) -> VersionedTable:
        totals = (
            table.read()
            .unionByName(deltas)
            .agg(*[total(name).alias(name) for name in stages])
        )
        return table.overwrite(totals, progress)

    table = VersionedTable.open_or_create(
        events.sparkSession, root, compute_deltas(events_with_counts).schema
    )
    if not table.partitions:
        table = update_totals(table, table.read(), 0)
    return StreamJob(
        events_with_counts,
        table,
        lambda latest, batch, progress: update_totals(
            latest, compute_deltas(batch), progress
        ),
    )


def category_window_stream(
    events: DataFrame, root: str, length: str = "1 hour", slide: str = "15 minutes"
) -> StreamJob:
    """Aggregate events, purchases and revenue per category over sliding event-time windows."""
    windows = (
        events.groupBy(F.window("event_timestamp", length, slide), "category")
        .agg(
            F.count("*").alias("total_events"),
            purchase_count().alias("purchases"),
            revenue().alias("revenue"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
        .withColumns(utc_date_parts("window_start"))
    )
    return create_upsert_job(
        windows, root, ["window_start", "category"], DATE_PARTITIONS
    )


def cart_timeout_stream(
    events: DataFrame, root: str, timeout_minutes: int = CART_TIMEOUT_MINUTES
) -> StreamJob:
    """Track the outcome of each add-to-cart event. A late-arriving purchase can correct a timed-out outcome.

    Cart additions and purchases are logged by date. Each batch recomputes only its own (user, product) pairs
    on the affected dates, and only new or changed outcomes are written.
    """
    join_keys = ["user_id", "product_id"]

    def to_log_rows(df: DataFrame) -> DataFrame:
        return select_cart_events(df).withColumns(utc_date_parts("event_timestamp"))

    def compute_outcomes(
        df: DataFrame, materializer: Materializer = materialize
    ) -> DataFrame:
        return cart_outcomes(df, timeout_minutes, materializer).withColumns(
            utc_date_parts("added_at")
        )

    def refresh_outcomes(log: VersionedTable) -> VersionedTable:
        table, processed_snapshot = open_summary(
            log, root, compute_outcomes, DATE_PARTITIONS
        )
        changed_days = set(map(partition_day, log.changed_since(processed_snapshot)))
        if not changed_days:
            return table
        if not processed_snapshot.partitions:
            with ScratchFolder(log.spark, "micro-batch") as scratch:
                return table.overwrite(
                    compute_outcomes(log.read(), scratch.keep), log.version
                )

        day_offsets = range(math.ceil(timeout_minutes * 60 / SECONDS_PER_DAY) + 1)
        stale_days = {day - offset for day in changed_days for offset in day_offsets}
        input_days = {day + offset for day in stale_days for offset in day_offsets}
        stale_partitions = get_partitions_for_days(table, stale_days)
        with ScratchFolder(log.spark, "micro-batch") as scratch:
            changed_keys = scratch.keep(
                log.written_since(processed_snapshot).select(*join_keys).distinct()
            )
            recomputed = compute_outcomes(
                log.read(get_partitions_for_days(log, input_days)).join(
                    changed_keys, join_keys, "left_semi"
                ),
                scratch.keep,
            )
            recomputed = recomputed.filter(
                epoch_period_index("added_at", SECONDS_PER_DAY).isin(stale_days)
            )
            updates = scratch.keep(
                recomputed.subtract(
                    table.read(stale_partitions).join(
                        changed_keys, join_keys, "left_semi"
                    )
                )
            )
            return table.upsert(
                updates,
                [*join_keys, "added_at"],
                progress=log.version,
                within=stale_partitions,
            )

    return create_append_job(
        events, f"{root}/log", to_log_rows, DATE_PARTITIONS, derive=refresh_outcomes
    )
