"""Streaming jobs over the raw feeds. Each takes a streaming DataFrame and its output table's root directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import (
    is_event_type,
    is_valid_row,
    revenue,
    rejection_conditions,
)
from shoptrail.functions.times import (
    SECONDS_PER_HOUR,
    date_parts,
    epoch_period_index,
    utc_date,
)
from shoptrail.operators.cleaning import parse_timestamps, valid_events
from shoptrail.operators.landing import parse_notifications
from shoptrail.plans.refresh import open_summary
from shoptrail.schema import DATE_PARTITIONS, EVENT_FIELDS, PURCHASE
from shoptrail.sources.versioned import VersionedTable
from shoptrail.streaming.arrivals import deduplicate_new_keys, with_running_counts
from shoptrail.streaming.runner import StreamJob, create_append_job, create_upsert_job
from shoptrail.workspace import ScratchFolder


def _valid_events_with_counts(raw: DataFrame) -> DataFrame:
    return with_running_counts(
        valid_events(raw.select(*EVENT_FIELDS, "landed_at")), "event_id"
    )


def _deduplicate_events(tallied_batch: DataFrame) -> DataFrame:
    return deduplicate_new_keys(
        tallied_batch,
        "event_id",
        [F.col("landed_at"), -F.unix_micros("event_timestamp")],
    )


def valid_event_stream(raw: DataFrame, root: str) -> StreamJob:
    """Append deduplicated valid events, keeping the first to land no matter how late its duplicates arrive."""
    return create_append_job(_valid_events_with_counts(raw), root, _deduplicate_events)


def daily_active_user_stream(raw: DataFrame, root: str) -> StreamJob:
    """Maintain exact daily active users, event counts and revenue. Late events update their event date.

    Each batch logs its deltas per date and user; a user increments ``dau`` only if not yet logged for that date.
    The daily table is then updated incrementally from the new log rows.
    """
    visit_keys = ["event_date", "user_id"]
    metrics = {
        "dau": F.lit(1).cast("long"),
        "event_count": F.count("*"),
        "revenue": revenue(),
        "unpriced_purchases": F.count_if(
            is_event_type(PURCHASE) & F.col("price").isNull()
        ),
    }

    def aggregate_visits(tallied_batch: DataFrame) -> DataFrame:
        return (
            _deduplicate_events(tallied_batch)
            .groupBy(utc_date("event_timestamp").alias("event_date"), "user_id")
            .agg(*[expr.alias(name) for name, expr in metrics.items()])
            .withColumns(date_parts("event_date"))
        )

    def append_visits(
        log: VersionedTable, batch: DataFrame, progress: int
    ) -> VersionedTable:
        with ScratchFolder(log.spark, "micro-batch") as scratch:
            visits = scratch.keep(aggregate_visits(batch))
            if log.partitions:
                partitions = [
                    name
                    for (name,) in visits.select(log.partition_of_row())
                    .distinct()
                    .collect()
                ]
                already_counted = (
                    log.read(partitions)
                    .filter(F.col("dau") == 1)
                    .join(visits, visit_keys, "left_semi")
                )
                visits = visits.join(
                    already_counted.select(*visit_keys, F.lit(0).alias("_again")),
                    visit_keys,
                    "left",
                )
                visits = visits.withColumn("dau", F.coalesce("_again", "dau"))
            return log.append(visits, progress)

    def aggregate_by_date(df: DataFrame) -> DataFrame:
        return df.groupBy("event_date").agg(
            *[F.sum(name).alias(name) for name in metrics]
        )

    def refresh_daily_totals(log: VersionedTable) -> VersionedTable:
        daily_table, processed_snapshot = open_summary(log, root, aggregate_by_date)
        if not log.changed_since(processed_snapshot):
            return daily_table
        added, removed = (
            df.select(*daily_table.schema.names)
            for df in log.rewritten_since(processed_snapshot)
        )
        # Only compaction removes log rows, and they reappear in `added`, so retract them to avoid double counting.
        retractions = removed.withColumns({name: -F.col(name) for name in metrics})
        return daily_table.overwrite(
            aggregate_by_date(daily_table.read().union(added).union(retractions)),
            log.version,
        )

    events = _valid_events_with_counts(raw)
    log = VersionedTable.open_or_create(
        raw.sparkSession,
        f"{root}/log",
        aggregate_visits(events).schema,
        DATE_PARTITIONS,
    )
    return StreamJob(events, log, append_visits, refresh_daily_totals)


def quality_monitor_stream(
    raw: DataFrame, root: str, alert_share: float = 0.25
) -> StreamJob:
    """Count quality issues per landing hour, and alert if the invalid or missing-price rate exceeds ``alert_share``."""
    event_time = F.col("event_timestamp")
    checks = {
        **rejection_conditions(event_time),
        "unusable_rows": ~is_valid_row(event_time),
        "missing_price": F.col("price").isNull(),
    }
    hour_start = F.timestamp_seconds(
        epoch_period_index("landed_at", SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
    hourly_metrics = (
        parse_timestamps(raw)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            *[F.count_if(condition).alias(name) for name, condition in checks.items()],
        )
        .withColumn(
            "alert",
            F.greatest("unusable_rows", "missing_price")
            > alert_share * F.col("row_count"),
        )
    )
    return create_upsert_job(hourly_metrics, root, ["hour_start"])


def run_queue_stream(notices: DataFrame, root: str) -> StreamJob:
    """Queue one run per event file on its first notification, ignoring duplicates."""
    notifications = parse_notifications(notices)
    runs = notifications.select(
        "input_path",
        "output_path",
        "file_name",
        "notice_id",
        "received_at",
        "record_no",
    )
    order_by = [F.col("received_at"), F.col("notice_id"), F.col("record_no")]

    def deduplicate_runs(tallied_batch: DataFrame) -> DataFrame:
        return deduplicate_new_keys(tallied_batch, "input_path", order_by).drop(
            "record_no"
        )

    return create_append_job(
        with_running_counts(runs, "input_path"), root, deduplicate_runs
    )
