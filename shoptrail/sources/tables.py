"""Input tables for the built-in queries, stored at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

_EVENT_ATTRIBUTES_SCHEMA = (
    "event_id string, user_id string, session_id string, event_type string, "
    "product_id string, category string, price double"
)
_DATED_EVENT_SCHEMA = (
    f"{_EVENT_ATTRIBUTES_SCHEMA}, event_timestamp timestamp_ltz, event_date date"
)

TABLE_SCHEMAS = {
    "raw_events": f"{_EVENT_ATTRIBUTES_SCHEMA}, event_timestamp string, landed_at timestamp_ltz",
    "warehouse_events": f"{_DATED_EVENT_SCHEMA}, year int, month int, day int",
    "staged_events": f"{_DATED_EVENT_SCHEMA}, load_id bigint",
    "landing_lines": "file_id bigint, line_no bigint, line string",
    "landing_files": "file_id bigint, bucket string, object_key string, size_bytes bigint, landed_at timestamp_ltz",
    "landing_notices": "notice_id bigint, received_at timestamp_ltz, body string",
    "product_catalog": "product_id string, category string, price double",
    "erasure_requests": "request_id bigint, user_id string, requested_at timestamp_ltz",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema, which also avoids a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))
