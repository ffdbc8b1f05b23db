"""Landing zone ingestion: object-created notifications, file listings and JSON Lines event files."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.event_lines import is_blank
from shoptrail.functions.json_text import (
    mark_values,
    marked_number,
    extract_marked_string,
    marked_text,
    object_fields,
    object_members,
)
from shoptrail.functions.object_keys import (
    PROCESSED_PREFIX,
    decode_key,
    is_event_file,
    object_url,
)
from shoptrail.operators.skew import evaluate_once, lookup
from shoptrail.schema import EVENT_FIELDS, RAW_EVENT_SCHEMA

OBJECT_ID_COLUMNS = ["bucket", "object_key"]

_S3_RECORD_SCHEMA = (
    "s3 struct<bucket: struct<name: string>, object: struct<key: string>>"
)
# Matches input that standard parsing could misread: a quoted price, a number or nested value under any other key,
# or a key containing a Unicode-escaped letter.
_SPECIAL_PARSING_PATTERN = (
    r"""["\\](?:(?<="price")\s*+:\s*+"|(?<!"price")\s*+:\s*+[-\d{\[]|u00[67])"""
)


def parse_event_lines(
    lines: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the JSON in ``line`` with the fixed event schema, skipping blank lines and preserving other columns.

    If a line is not a single JSON object, all eight event fields are null. If the price is not a JSON number
    or overflows a double, the price is null. In both cases ``corrupt_line`` holds the raw text, regardless of
    downstream column pruning. Numbers in string fields keep their original formatting.

    ``aliases`` maps alternative keys to schema fields, in order of precedence. An alias is used only when a
    line lacks the canonical key, in which case the added ``repaired`` column is true.
    """
    line, is_marked = F.col("line"), F.col("_marked")
    if aliases and not (
        set(aliases.values()) <= set(EVENT_FIELDS)
        and aliases.keys().isdisjoint(EVENT_FIELDS)
    ):
        raise ValueError(
            f"Aliases must map other keys to the fields {EVENT_FIELDS}, unlike {dict(aliases)}."
        )
    # Marking values distinguishes "9.5" from 9.5 and 1.50 from 1.5. Most lines skip it to avoid the overhead.
    source = F.when(is_marked, mark_values(line)).otherwise(line)
    parsed = (
        lines.filter(~is_blank(line))
        .withColumn(
            "_marked",
            evaluate_once(
                F.lit(True) if aliases else line.rlike(_SPECIAL_PARSING_PATTERN)
            ),
        )
        .withColumn("_source", evaluate_once(source))
    )
    if aliases:
        parsed = _parse_with_aliases(parsed, aliases)
    else:
        parsed = parsed.withColumn(
            "_event", evaluate_once(object_fields(F.col("_source"), EVENT_FIELDS))
        )

    def extract_field(name: str, unmark: Callable[[Column], Column]) -> Column:
        return F.when(is_marked, unmark(F.col("_event")[name])).otherwise(
            F.col("_event")[name]
        )

    price = F.when(F.abs("_price") < math.inf, F.col("_price"))
    is_corrupt = F.isnull("_event") | (F.isnotnull("_event.price") & price.isNull())
    numeric_price = extract_field("price", marked_number).try_cast(
        RAW_EVENT_SCHEMA["price"].dataType
    )
    return parsed.withColumn("_price", numeric_price).select(
        *[name for name in lines.columns if name != "line"],
        *[
            (price if name == "price" else extract_field(name, marked_text)).alias(name)
            for name in EVENT_FIELDS
        ],
        F.when(is_corrupt, line).alias("corrupt_line"),
        *(["repaired"] if aliases else []),
    )


def _parse_with_aliases(lines: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    def find_member(key: str) -> Column:
        return F.get(F.filter("_members", lambda member: member.key == key), 0)

    member_by_field = {
        field: F.coalesce(
            find_member(field),
            *[find_member(alias) for alias in aliases if aliases[alias] == field],
        )
        for field in EVENT_FIELDS
    }
    event = F.struct(
        *[member.value.alias(field) for field, member in member_by_field.items()]
    )
    is_repaired = F.greatest(
        F.lit(False),
        *[member_by_field[field].key != field for field in aliases.values()],
    )
    parsed = lines.withColumn(
        "_members", evaluate_once(object_members(F.col("_source")))
    )
    return parsed.withColumns(
        {"_event": F.when(F.isnotnull("_members"), event), "repaired": is_repaired}
    )


def parse_notifications(notifications: DataFrame) -> DataFrame:
    """Return one row per event file in a notification's ``body``, with the input and output paths for its run.

    Malformed bodies and records, and references to other objects, are silently skipped.
    """
    records = F.from_json(
        object_fields(mark_values(F.col("body")), ["Records"])["Records"],
        "array<string>",
    )
    passthrough_columns = [name for name in notifications.columns if name != "body"]
    bucket, key = map(F.col, OBJECT_ID_COLUMNS)
    return (
        notifications.select(
            *passthrough_columns, F.posexplode(records).alias("_index", "_record")
        )
        .withColumn("_record", evaluate_once(F.from_json("_record", _S3_RECORD_SCHEMA)))
        .select(
            *passthrough_columns,
            (F.col("_index") + 1).alias("record_no"),
            extract_marked_string(F.col("_record.s3.bucket.name")).alias("bucket"),
            decode_key(extract_marked_string(F.col("_record.s3.object.key"))).alias(
                "object_key"
            ),
        )
        .filter(bucket.isNotNull() & is_event_file(key))
        .withColumns(
            {
                "input_path": object_url(bucket, key),
                "output_path": object_url(bucket, F.lit(PROCESSED_PREFIX)),
                "file_name": F.substring_index(key, "/", -1),
            }
        )
    )


def filter_event_files(listing: DataFrame) -> DataFrame:
    """Filter an object listing to event files."""
    return listing.filter(is_event_file(F.col("object_key")))


def get_landed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``lines`` that belong to ``files``, with each file's ``landed_at``.

    Adds one blank placeholder line per file so that empty files are still included in quality checks.
    """
    files = files.select("file_id", "landed_at")
    matched_lines = lookup(lines.select("file_id", "line"), files, ["file_id"], "inner")
    return matched_lines.unionByName(files.withColumn("line", F.lit("")))


def get_notified_files(listing: DataFrame, notifications: DataFrame) -> DataFrame:
    """Return the listed event files that have a notification, ignoring duplicate notifications."""
    return listing.join(
        parse_notifications(notifications).select(*OBJECT_ID_COLUMNS).distinct(),
        OBJECT_ID_COLUMNS,
        "left_semi",
    )


def reconcile_landing_files(listing: DataFrame, notifications: DataFrame) -> DataFrame:
    """Full outer join event files with their notifications and assign each object a reconciliation ``status``."""
    notification_stats = (
        parse_notifications(notifications)
        .groupBy(*OBJECT_ID_COLUMNS)
        .agg(
            F.count("*").alias("announcements"),
            F.min("received_at").alias("first_received_at"),
        )
    )
    status = (
        F.when(F.col("file_id").isNull(), "missing_file")
        .when(F.col("announcements") == 0, "unannounced")
        .when(F.col("announcements") == 1, "ok")
        .otherwise("repeated")
    )
    return (
        filter_event_files(listing)
        .select(*OBJECT_ID_COLUMNS, "file_id")
        .join(notification_stats, OBJECT_ID_COLUMNS, "full")
        .fillna({"announcements": 0})
        .withColumn("status", status)
    )
