"""Queries that clean the bulk feed, as individual steps and as a full pipeline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators import cleaning, faults
from shoptrail.queries import sql_parts as sql
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources.sinks import write_dataset
from shoptrail.sources.tables import read_table
from shoptrail.workspace import output_folder


def _read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_events").select(*EVENT_FIELDS)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw timestamp string with its parsed value, which is null if the string is malformed."""
    parsed = cleaning.parse_timestamps(
        _read_raw_events(spark, data_dir).withColumn(
            "raw_timestamp", F.col("event_timestamp")
        )
    )
    return parsed.select("event_id", "raw_timestamp", "event_timestamp")


PARSE_TIMESTAMPS_SQL = f"""
SELECT event_id, raw_timestamp, {sql.parse_timestamp("raw_timestamp")} AS event_timestamp
FROM (SELECT event_id, event_timestamp AS raw_timestamp FROM raw_events)"""


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that have a user id, a parseable timestamp and a known event type."""
    return cleaning.valid_events(_read_raw_events(spark, data_dir))


DROP_INVALID_ROWS_SQL = f"SELECT {sql.EVENT_COLUMNS} FROM {sql.filter_valid_events()}"


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw events by ``event_id``."""
    return cleaning.dedupe_events(_read_raw_events(spark, data_dir))


DEDUPE_EVENTS_SQL = f"""
SELECT {sql.EVENT_COLUMNS} FROM raw_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {sql.EVENT_COLUMNS}) = 1"""


def product_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact lower median price per product and across the whole feed."""
    return cleaning.product_median_prices(_read_raw_events(spark, data_dir))


PRODUCT_MEDIAN_PRICE_SQL = """
SELECT product_id, count(*) AS price_count, quantile_disc(price, 0.5) AS median_price,
    (SELECT quantile_disc(price, 0.5) FROM raw_events) AS global_median_price
FROM raw_events WHERE price IS NOT NULL AND product_id IS NOT NULL GROUP BY 1"""


def fill_missing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing prices in the raw events, and record the source of each price."""
    return cleaning.fill_missing_price(
        _read_raw_events(spark, data_dir).select("event_id", "product_id", "price")
    )


FILL_MISSING_PRICE_SQL = f"SELECT event_id, product_id, price, price_source FROM {sql.impute_prices('raw_events')}"


def add_date_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC date and partition columns to the valid raw events."""
    return cleaning.add_date_partitions(drop_invalid_rows(spark, data_dir))


ADD_DATE_PARTITIONS_SQL = (
    f"SELECT {sql.FACT_COLUMNS} FROM {sql.add_date_columns(sql.filter_valid_events())}"
)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed as a single batch and return the fact rows."""
    return cleaning.clean_events(_read_raw_events(spark, data_dir))


CLEAN_EVENTS_SQL = f"SELECT {sql.FACT_COLUMNS} FROM {sql.clean()}"


def rejected_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every raw row that cleaning drops, with the reason."""
    rejected = cleaning.rejected_rows(read_table(spark, data_dir, "raw_events"))
    return write_dataset(
        rejected.hint("rebalance"), f"{output_folder(spark, output_dir)}/quarantine"
    )


REJECTED_ROWS_SQL = f"""
SELECT {sql.EVENT_COLUMNS}, landed_at, coalesce(fault, 'duplicate') AS reason
FROM (SELECT *, CASE WHEN user_id IS NULL THEN 'missing_user' WHEN instant IS NULL THEN 'bad_timestamp'
        WHEN ({sql.IS_KNOWN_EVENT_TYPE}) IS NOT TRUE THEN 'bad_event_type' END AS fault
    FROM (SELECT *, {sql.parse_timestamp()} AS instant FROM raw_events))
QUALIFY fault IS NOT NULL OR row_number() OVER (
    PARTITION BY event_id, fault ORDER BY instant DESC, {sql.EVENT_ATTRIBUTE_COLUMNS}, landed_at, event_timestamp) > 1"""


def inject_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse events in raw form, with a known data quality issue injected into 5% of them."""
    return faults.inject_quality_issues(read_table(spark, data_dir, "warehouse_events"))
