"""Builders for small test DataFrames. Naive datetimes are treated as UTC."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.sources.tables import TABLE_SCHEMAS

BASE_TIME = datetime(2026, 3, 2, 10)

_DEFAULT_EVENT = {
    "event_id": "e1",
    "user_id": "ann",
    "session_id": "s1",
    "event_type": "view",
    "product_id": "kettle",
    "category": "kitchen",
    "price": 20.0,
}


def time_at(**offset: float) -> datetime:
    return BASE_TIME + timedelta(**offset)


def day(offset: int) -> date:
    return time_at(days=offset).date()


def partition(time: datetime) -> str:
    return f"year={time.year}/month={time.month}/day={time.day}"


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def raw_event(event_id: str | None = "e1", **fields) -> dict:
    return {
        **_DEFAULT_EVENT,
        "event_id": event_id,
        "event_timestamp": BASE_TIME.isoformat(),
        **fields,
    }


def fact(event_id: str | None = "e1", time: datetime = BASE_TIME, **fields) -> dict:
    date_fields = {
        "event_date": time.date(),
        "year": time.year,
        "month": time.month,
        "day": time.day,
    }
    return {
        **_DEFAULT_EVENT,
        "event_id": event_id,
        "event_timestamp": time,
        **date_fields,
        **fields,
    }


def raw_events(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(
        spark,
        TABLE_SCHEMAS["raw_events"],
        [{"landed_at": time_at(hours=1), **row} for row in rows],
    )


def make_facts(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, TABLE_SCHEMAS["warehouse_events"], rows)


def make_notification_body(bucket: object, *keys: object) -> str:
    return json.dumps(
        {
            "Records": [
                {"s3": {"bucket": {"name": bucket}, "object": {"key": key}}}
                for key in keys
            ]
        }
    )


def write_event_file(path: Path, *events: dict | str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "".join(
            f"{event if isinstance(event, str) else json.dumps(event)}\n"
            for event in events
        )
    )


def data_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def collect_ids_and_prices(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.select("event_id", "price").collect()), key=repr)
