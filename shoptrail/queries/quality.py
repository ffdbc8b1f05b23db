"""Data quality reports and audits for the input feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import audits, drift, feed_health, quality, rules
from shoptrail.operators.cleaning import clean_events, valid_events
from shoptrail.operators.landing import filter_event_files
from shoptrail.plans.batch_etl import QUALITY_REPORT
from shoptrail.queries import sql_parts as sql
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources.files import FileStore
from shoptrail.sources.sinks import (
    report_to_dataframe,
    format_quality_report,
    write_report,
)
from shoptrail.sources.tables import read_table, table_path
from shoptrail.workspace import output_folder


def quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare raw and cleaned events, write the quality report as JSON and return its metrics."""
    raw_events = read_table(spark, data_dir, "raw_events")
    schema_drift = drift.column_drift(
        spark.read.parquet(table_path(data_dir, "raw_events")).drop("landed_at").columns
    )
    report = quality.quality_report(raw_events, clean_events(raw_events))
    metrics = report.first().asDict()
    write_report(
        format_quality_report(metrics, schema_drift),
        FileStore(spark, output_folder(spark, output_dir)),
        QUALITY_REPORT,
    )

    clean_null_rate_columns = [
        name for name in report.columns if name.startswith("null_rate_clean_")
    ]
    return report_to_dataframe(spark, metrics, report.schema).select(
        *report.drop(*clean_null_rate_columns, "passed").columns,
        F.lit(schema_drift["drift_detected"]).alias("drift_detected"),
        *clean_null_rate_columns,
        "passed",
    )


def _null_rates_sql(side: str, columns: str) -> str:
    rate_template = "(SELECT {share} FROM {side}) AS null_rate_{side}_{name}"
    return ", ".join(
        rate_template.format(
            share=sql.rounded_ratio(f"count(*) - count({name})", "count(*)"),
            side=side,
            name=name,
        )
        for name in columns.split()
    )


QUALITY_REPORT_SQL = f"""
WITH raw AS (FROM raw_events), clean AS {sql.clean()}
SELECT *, rows_dropped_pct <= 0.25
    AND null_rate_clean_user_id + null_rate_clean_event_timestamp + null_rate_clean_price = 0 AS passed
FROM (SELECT raw_row_count, clean_row_count, raw_row_count - clean_row_count AS rows_dropped,
        {sql.rounded_ratio("raw_row_count - clean_row_count", "raw_row_count")} AS rows_dropped_pct,
        {_null_rates_sql("raw", "user_id event_timestamp price product_id")},
        (SELECT {sql.rounded_ratio("count(*) - count(DISTINCT [event_id])", "count(*)")} FROM raw) AS duplicate_rate_raw,
        (SELECT {sql.rounded_ratio(f"count(*) FILTER (NOT {sql.IS_KNOWN_EVENT_TYPE})", "count(*)")} FROM raw)
            AS invalid_event_type_rate_raw,
        false AS drift_detected, {_null_rates_sql("clean", "user_id event_timestamp price")}
    FROM (SELECT (SELECT count(*) FROM raw) AS raw_row_count, (SELECT count(*) FROM clean) AS clean_row_count))"""


def null_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null count and null rate for each raw event field."""
    return quality.null_rate_report(
        read_table(spark, data_dir, "raw_events"), EVENT_FIELDS
    )


NULL_RATE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
    {sql.rounded_ratio(f"count(*) - count({name})", "count(*)")} AS null_rate FROM raw_events"""
    for name in EVENT_FIELDS
)


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duplicate rate of raw events by event ID."""
    return quality.duplicate_rate(read_table(spark, data_dir, "raw_events"))


DUPLICATE_RATE_SQL = f"""
SELECT *, {sql.rounded_ratio("total_rows - distinct_keys", "total_rows")} AS duplicate_rate
FROM (SELECT count(*) AS total_rows, count(DISTINCT [event_id]) AS distinct_keys FROM raw_events)"""


def invalid_event_type_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of raw events with an unknown event type."""
    return quality.invalid_event_type_rate(read_table(spark, data_dir, "raw_events"))


INVALID_EVENT_TYPE_RATE_SQL = f"""
SELECT *, {sql.rounded_ratio("invalid_rows", "total_rows")} AS invalid_event_type_rate
FROM (SELECT count(*) AS total_rows, count(*) FILTER (NOT {sql.IS_KNOWN_EVENT_TYPE}) AS invalid_rows FROM raw_events)"""


def schema_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns for each landed file."""
    return drift.line_drift(read_table(spark, data_dir, "landing_lines"), ["file_id"])


SCHEMA_DRIFT_CHECK_SQL = f"SELECT * FROM {sql.FILE_DRIFT}"


def json_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types observed in landed lines."""
    return drift.profile_json_keys(read_table(spark, data_dir, "landing_lines"))


JSON_KEY_DRIFT_SQL = f"""
SELECT json_key, json_type, count(*) AS line_count, count(DISTINCT file_id) AS file_count,
    list_contains({sql.FIELD_NAMES}, json_key)
        AND json_type IN ('null', CASE WHEN json_key = 'price' THEN 'number' ELSE 'string' END) AS expected
FROM (SELECT file_id, json_key, CASE WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type
    FROM (SELECT file_id, unnest(json_keys(document)) AS json_key, unnest(json_type(document, '$.*')) AS kind
        FROM {sql.JSON_DOCUMENTS}))
GROUP BY 1, 2"""


def quality_trend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality per landing date, alerting on gate failures or drop rates over twice the prior week's."""
    return quality.quality_trend(read_table(spark, data_dir, "raw_events"))


QUALITY_TREND_ALERTS_SQL = f"""
WITH raw AS (SELECT *, {sql.utc_date("landed_at")} AS landing_date FROM raw_events),
clean AS {sql.clean("raw", "landing_date")},
days AS {sql.verdicts("raw", "clean", "(SELECT DISTINCT landing_date FROM raw)", "landing_date")}
SELECT *, NOT passed OR coalesce(rows_dropped_pct > 2 * baseline_dropped_pct, false) AS alert
FROM (SELECT *, (SELECT {sql.rounded_ratio("sum(b.raw_row_count - b.clean_row_count)", "sum(b.raw_row_count)")} FROM days b
    WHERE days.landing_date - b.landing_date BETWEEN 1 AND 7 HAVING count(*) > 0) AS baseline_dropped_pct FROM days)"""


def quality_rule_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw events against the standard data quality rules and return one result per rule."""
    standard_rules = rules.raw_event_rules(
        read_table(spark, data_dir, "product_catalog")
    )
    return rules.check_rules(read_table(spark, data_dir, "raw_events"), standard_rules)


QUALITY_RULE_SUITE_SQL = f"""
WITH raw AS (SELECT *, {sql.parse_timestamp()} AS instant, count(*) OVER (PARTITION BY event_id) AS copies FROM raw_events),
outcomes(rule_name, checked_rows, failed_rows) AS (
    SELECT 'user_present', count(*), count(*) - count(user_id) FROM raw
    UNION ALL SELECT 'time_valid', count(*), count(*) - count(instant) FROM raw
    UNION ALL SELECT 'type_known', count(*), count(*) - count(*) FILTER ({sql.IS_KNOWN_EVENT_TYPE}) FROM raw
    UNION ALL SELECT 'event_id_unique', count(event_id), count(event_id) FILTER (copies > 1) FROM raw
    UNION ALL SELECT 'price_positive', count(price), count(*) FILTER (price <= 0) FROM raw
    UNION ALL SELECT 'not_after_landing', count(instant), count(*) FILTER (instant > landed_at) FROM raw
    UNION ALL SELECT 'product_known', count(raw.product_id), count(raw.product_id) - count(listed.product_id)
        FROM raw LEFT JOIN product_catalog listed ON raw.product_id = listed.product_id)
SELECT *, failed_rows * 100 <= checked_rows AS passed FROM outcomes"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event ids that arrived more than once, and where their copies disagree."""
    return audits.duplicate_conflicts(read_table(spark, data_dir, "raw_events"))


_VARIED_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in EVENT_FIELDS
)
DUPLICATE_CONFLICTS_SQL = f"""
SELECT event_id, count(*) AS copies, count(DISTINCT ({sql.EVENT_COLUMNS})) AS versions,
    list_sort(list_distinct([{_VARIED_FIELDS}])) AS differing_fields,
    min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM raw_events WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving events by landing date and event date."""
    return audits.late_arrival_profile(
        valid_events(read_table(spark, data_dir, "raw_events"))
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT landing_date, event_date, (landing_date - event_date)::INT AS days_late, row_count, max_delay_sec,
    sum(row_count) OVER (PARTITION BY event_date ORDER BY landing_date)
        / sum(row_count) OVER (PARTITION BY event_date) AS completeness
FROM (SELECT {sql.utc_date("landed_at")} AS landing_date, {sql.utc_date("event_timestamp")} AS event_date,
        count(*) AS row_count, max({sql.epoch_seconds("landed_at")} - {sql.epoch_seconds("event_timestamp")}) AS max_delay_sec
    FROM {sql.filter_valid_events()} GROUP BY 1, 2)"""


def imputed_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily revenue that comes from imputed prices."""
    return audits.imputed_revenue_share(read_table(spark, data_dir, "raw_events"))


IMPUTED_REVENUE_SHARE_SQL = f"""
SELECT *, filled_revenue / nullif(revenue, 0) AS filled_share
FROM (SELECT event_date, count(*) AS purchases, count(*) FILTER (price_source = 'product_median') AS product_filled,
        count(*) FILTER (price_source = 'global_median') AS global_filled, coalesce(sum(price), 0) AS revenue,
        coalesce(sum(price) FILTER (price_source <> 'own'), 0) AS filled_revenue
    FROM {sql.clean()} WHERE event_type = 'purchase' GROUP BY 1)"""


def recover_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the user ID of each anonymous raw event from other events in the same session."""
    return audits.recover_anonymous_events(read_table(spark, data_dir, "raw_events"))


RECOVER_ANONYMOUS_EVENTS_SQL = f"""
WITH timed AS (FROM (SELECT *, {sql.parse_timestamp()} AS instant FROM raw_events) WHERE instant IS NOT NULL),
donors AS (FROM timed WHERE user_id IS NOT NULL AND session_id <> '')
SELECT event_id, session_id, instant AS event_timestamp, coalesce(earlier, later) AS recovered_user_id,
    CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later' ELSE 'none' END AS donor_side
FROM (SELECT *,
        (SELECT user_id FROM donors d WHERE d.session_id = e.session_id AND d.instant <= e.instant
            ORDER BY d.instant DESC, d.user_id LIMIT 1) AS earlier,
        (SELECT user_id FROM donors d WHERE d.session_id = e.session_id AND d.instant > e.instant
            ORDER BY d.instant, d.user_id LIMIT 1) AS later
    FROM timed e WHERE user_id IS NULL)"""


def product_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check raw events against the catalog for unknown products, category mismatches and prices above list."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return audits.product_catalog_check(
        read_table(spark, data_dir, "raw_events"), catalog
    )


PRODUCT_CATALOG_CHECK_SQL = """
SELECT e.product_id, count(c.product_id) > 0 AS in_catalog, count(*) AS event_count,
    count(*) FILTER (e.category <> c.category) AS category_mismatches,
    count(*) FILTER (e.price > c.price) AS above_list_price
FROM raw_events e LEFT JOIN product_catalog c ON e.product_id = c.product_id
WHERE e.product_id IS NOT NULL GROUP BY 1"""


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods when the hourly landed row count falls below 25% of its baseline."""
    return feed_health.feed_outages(read_table(spark, data_dir, "raw_events"))


FEED_OUTAGES_SQL = f"""
WITH RECURSIVE landings AS (SELECT floor({sql.epoch_seconds("landed_at")} / 3600)::BIGINT AS hour, 1 AS one FROM raw_events),
hours AS MATERIALIZED (SELECT hour, count(one) AS landed
    FROM (SELECT unnest(generate_series(min(hour), max(hour))) AS hour FROM landings)
    LEFT JOIN landings USING (hour) GROUP BY 1),
judged(hour, landed, usual, is_low, baseline) AS (
    SELECT hour, landed, NULL::DOUBLE, false, [landed] FROM hours WHERE hour < (SELECT min(hour) + 24 FROM hours)
    UNION ALL
    SELECT h.hour, h.landed, list_median(baseline) AS median, median >= 10 AND 4 * h.landed < median AS lacking,
        CASE WHEN lacking THEN baseline ELSE list_prepend(h.landed, baseline)[:7] END
    FROM judged JOIN hours h ON h.hour = judged.hour + 24),
low AS (FROM judged WHERE is_low)
SELECT to_timestamp(min(hour) * 3600) AS outage_start, to_timestamp((max(hour) + 1) * 3600) AS outage_end,
    sum(landed)::BIGINT AS landed_rows, sum(usual) AS usual_rows
FROM (SELECT *, hour - row_number() OVER (ORDER BY hour) AS stretch FROM low) GROUP BY stretch"""


def reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event files whose content duplicates a file that landed earlier."""
    files = filter_event_files(read_table(spark, data_dir, "landing_files"))
    return feed_health.reuploaded_files(
        files, read_table(spark, data_dir, "landing_lines")
    )


REUPLOADED_FILES_SQL = f"""
SELECT file_id, first(file_id) OVER alike AS original_file_id, len(content) AS line_count,
    landed - first(landed) OVER alike AS delay_sec
FROM (SELECT file_id, list((line_no, line) ORDER BY line_no) AS content FROM landing_lines GROUP BY 1)
JOIN (SELECT *, {sql.epoch_seconds("landed_at")} AS landed FROM landing_files WHERE {sql.IS_EVENT_FILE}) USING (file_id)
WINDOW alike AS (PARTITION BY content ORDER BY landed_at, file_id) QUALIFY file_id <> original_file_id"""


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map category spelling variants in raw events to their most common spelling."""
    return feed_health.spelling_variants(
        read_table(spark, data_dir, "raw_events"), "category"
    )
