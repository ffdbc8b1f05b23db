"""Streaming queries, each run by replaying a full table with a stop and restart partway through."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.queries import sql_parts as sql
from shoptrail.sources.tables import read_table
from shoptrail.streaming import activity, feeds
from shoptrail.streaming.replay import replay
from shoptrail.streaming.runner import StreamJob
from shoptrail.workspace import new_folder


def _replay_and_read(
    df: DataFrame,
    job: Callable[[DataFrame, str], StreamJob],
    arrival: str | None = None,
) -> DataFrame:
    root = new_folder(df.sparkSession, job.__name__)
    table = replay(
        df,
        lambda stream: job(stream, root).catch_up(),
        F.col(arrival) if arrival else None,
    )
    return table.read().drop(*table.partition_by)


def _read_clean_events(spark: SparkSession, data_dir: str, *details: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_events").select(
        "event_type", "event_timestamp", *details
    )


def stream_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stream, keeping the first valid record to arrive for each event ID."""
    return _replay_and_read(
        read_table(spark, data_dir, "raw_events"), feeds.valid_event_stream, "landed_at"
    )


STREAM_VALID_EVENTS_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, landed_at FROM {sql.filter_valid_events()}
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at, event_timestamp DESC, {sql.EVENT_ATTRIBUTE_COLUMNS}) = 1"""


def stream_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users, event counts and revenue directly from the raw stream."""
    return _replay_and_read(
        read_table(spark, data_dir, "raw_events"),
        feeds.daily_active_user_stream,
        "landed_at",
    )


STREAM_DAILY_ACTIVE_USERS_SQL = f"""
SELECT {sql.utc_date("event_timestamp")} AS event_date, count(DISTINCT user_id) AS dau, count(*) AS event_count,
    {sql.REVENUE} AS revenue, count(*) FILTER (event_type = 'purchase' AND price IS NULL) AS unpriced_purchases
FROM ({STREAM_VALID_EVENTS_SQL}) GROUP BY 1"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues per hour of the raw stream and flag hours above the alert threshold."""
    raw_df = read_table(spark, data_dir, "raw_events")
    monitored_df = raw_df.select(
        "user_id", "event_type", "price", "event_timestamp", "landed_at"
    )
    return _replay_and_read(monitored_df, feeds.quality_monitor_stream, "landed_at")


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT to_timestamp(floor({sql.epoch_seconds("landed_at")} / 3600) * 3600) AS hour_start, count(*) AS row_count,
    count(*) FILTER (no_user) AS missing_user, count(*) FILTER (no_time) AS bad_timestamp,
    count(*) FILTER (no_type) AS bad_event_type, count(*) FILTER (no_user OR no_time OR no_type) AS unusable_rows,
    count(*) - count(price) AS missing_price, 4 * greatest(unusable_rows, missing_price) > row_count AS alert
FROM (SELECT *, user_id IS NULL AS no_user, {sql.parse_timestamp()} IS NULL AS no_time,
    ({sql.IS_KNOWN_EVENT_TYPE}) IS NOT TRUE AS no_type FROM raw_events)
GROUP BY 1"""


def stream_landing_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the run queue with one run per event file, deduplicating repeated notifications."""
    return _replay_and_read(
        read_table(spark, data_dir, "landing_notices"),
        feeds.run_queue_stream,
        "received_at",
    )


STREAM_LANDING_JOBS_SQL = f"""
SELECT input_path, output_path, file_name, notice_id, received_at FROM {sql.PARSED_NOTIFICATIONS}
QUALIFY row_number() OVER (PARTITION BY input_path ORDER BY received_at, notice_id, record_no) = 1"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events by inactivity gap, allowing for out-of-order arrival."""
    return _replay_and_read(
        _read_clean_events(spark, data_dir, "user_id", "price"), activity.session_stream
    )


STREAM_SESSIONS_SQL = f"""
SELECT user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end, count(*) AS event_count,
    {sql.PURCHASES} AS purchase_count, {sql.REVENUE} AS session_revenue
FROM {sql.rebuilt("warehouse_events")} GROUP BY user_id, reconstructed_session_id"""


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel totals for sessions whose events may span micro-batches."""
    return _replay_and_read(
        _read_clean_events(spark, data_dir, "session_id"), activity.funnel_stream
    )


STREAM_FUNNEL_SQL = """
SELECT count(DISTINCT [session_id]) AS sessions,
    count(DISTINCT [session_id]) FILTER (event_type = 'view') AS view_sessions,
    count(DISTINCT [session_id]) FILTER (event_type = 'add_to_cart') AS cart_sessions,
    count(DISTINCT [session_id]) FILTER (event_type = 'purchase') AS purchase_sessions
FROM warehouse_events"""


def stream_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, purchases and revenue per category in one-hour windows sliding every 15 minutes."""
    return _replay_and_read(
        _read_clean_events(spark, data_dir, "category", "price"),
        activity.category_window_stream,
    )


STREAM_CATEGORY_WINDOWS_SQL = f"""
SELECT to_timestamp(start) AS window_start, to_timestamp(start + 3600) AS window_end, category,
    count(*) AS total_events, {sql.PURCHASES} AS purchases, {sql.REVENUE} AS revenue
FROM (SELECT *, (floor({sql.epoch_seconds("event_timestamp")} / 900) - unnest([0, 1, 2, 3])) * 900 AS start
    FROM warehouse_events)
GROUP BY 1, 2, 3"""


def stream_cart_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-cart event to the first purchase within 30 minutes, or mark it as timed out."""
    return _replay_and_read(
        _read_clean_events(spark, data_dir, "user_id", "product_id"),
        activity.cart_timeout_stream,
    )


STREAM_CART_TIMEOUTS_SQL = """
SELECT a.user_id, a.product_id, a.event_timestamp AS added_at, min(p.event_timestamp) AS purchased_at,
    purchased_at IS NULL AS timed_out
FROM (FROM warehouse_events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL) a
LEFT JOIN (FROM warehouse_events WHERE event_type = 'purchase') p
    ON p.user_id = a.user_id AND p.product_id = a.product_id
    AND p.event_timestamp BETWEEN a.event_timestamp AND a.event_timestamp + INTERVAL 30 MINUTE
GROUP BY 1, 2, 3"""
