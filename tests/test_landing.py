"""Test parsing of S3 object-created notifications. Buckets, keys and malformed bodies are synthetic."""

import json
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from shoptrail.functions.object_keys import decode_key
from shoptrail.operators.landing import parse_notifications
from tests.builders import make_df, make_notification_body
from tests.compare import as_tuples


def create_manifest_df(spark, *bodies):
    return parse_notifications(
        make_df(spark, "body string", [(body,) for body in bodies])
    )


def test_notification_yields_input_and_output_paths(spark):
    assert create_manifest_df(
        spark, make_notification_body("shop", "raw/2026/new+events.json")
    ).first().asDict() == {
        "record_no": 1,
        "bucket": "shop",
        "object_key": "raw/2026/new events.json",
        "input_path": "s3://shop/raw/2026/new events.json",
        "output_path": "s3://shop/processed/",
        "file_name": "new events.json",
    }


def test_decode_key_decodes_once_and_tolerates_malformed_escapes(spark):
    keys = [
        "a+b%20c%2Fd",
        "%2B",
        "%2520",
        "50%",
        "%zz%4",
        "%%41",
        "%-1%+1",
        "caf%C3%a9",
        "café",
        "%F0%9F%9B%92",
    ]
    keys += [
        "%FF",
        "%C3",
        "%C3x%A9",
        "%E2%82",
        "%F0%9F%9B",
        "%C0%80",
        "%ED%A0%80",
        "%ed%bf",
        "%F4%90%80%80",
    ]
    decoded_df = make_df(spark, "key string", [(key,) for key in keys]).select(
        decode_key(F.col("key"))
    )
    assert as_tuples(decoded_df) == [(unquote_plus(key),) for key in keys]


def test_record_number_includes_skipped_records(spark):
    valid_record = json.loads(make_notification_body("shop", "raw/a.json"))["Records"][
        0
    ]
    skipped = [
        None,
        7,
        "text",
        json.dumps(valid_record),
        [valid_record],
        {},
        {"s3": "flat"},
        {"s3": {"object": valid_record["s3"]["object"]}},
    ]
    body = json.dumps({"Records": [*skipped, valid_record]}, indent=2)
    assert as_tuples(
        create_manifest_df(spark, body).select("record_no", "file_name")
    ) == [(len(skipped) + 1, "a.json")]


def test_bodies_without_event_files_yield_empty_manifest(spark):
    valid_body = make_notification_body("shop", "raw/a.json")
    records = json.loads(valid_body)["Records"]
    bodies = [
        None,
        "",
        "{}",
        valid_body[:-1],
        f"{valid_body} extra",
        f"[{valid_body}]",
        valid_body.replace("Records", "records"),
    ]
    bodies += [
        json.dumps({"Records": records[0]}),
        json.dumps({"Records": json.dumps(records)}),
    ]
    bodies += [
        make_notification_body(5, "raw/a.json"),
        make_notification_body("shop", "Raw/a.json", "raw/a.JSON", "raw/", None),
    ]
    assert create_manifest_df(spark, *bodies).isEmpty()
