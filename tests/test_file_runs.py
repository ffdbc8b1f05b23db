"""Tests for incremental file ingestion. The corrupt lines and notifications are synthetic test data."""

import json
import os
from urllib.parse import quote_plus

import pytest

from shoptrail.operators import cleaning
from shoptrail.plans import file_runs
from shoptrail.plans.batch_etl import (
    CATEGORY_PERFORMANCE,
    DAILY_ACTIVE_USERS,
    FACT_EVENTS,
    FUNNEL_REPORT,
    SESSION_SUMMARY,
)
from shoptrail.plans.file_runs import FILE_VERDICTS, KEYLESS_EVENTS
from shoptrail.plans.warehouse import create_table, load_table
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources import json_lines
from shoptrail.sources.catalog import create_unique_database
from shoptrail.sources.versioned import VersionedTable
from shoptrail.streaming.ingest import follow_landing_folder
from tests.builders import (
    BASE_TIME,
    time_at,
    fact,
    make_facts,
    make_df,
    collect_ids_and_prices,
    make_notification_body,
    partition,
    raw_event,
    write_event_file,
)
from tests.compare import assert_same_rows

INITIAL_BATCH = [
    raw_event("a", price=1.0),
    raw_event("b", price=None),
    raw_event(None, price=3.0),
]
BAD_BATCH = [raw_event("a", price=666.0), "{torn"]
CORRECTION_BATCH = [
    raw_event("a", price=5.0, event_timestamp=time_at(days=1).isoformat()),
    raw_event(None, price=6.0),
]


@pytest.fixture
def land(tmp_path):
    def write_landing_file(key, minute, lines):
        path = tmp_path / "the bucket" / key
        write_event_file(path, *lines)
        os.utime(path, (0, time_at(minutes=minute).timestamp()))
        return str(tmp_path / "the bucket")

    return write_landing_file


def read_table(spark, folder, name):
    return VersionedTable.open(spark, f"{folder}/{name}").read()


def read_audit_results(spark, folder):
    rows = read_table(spark, folder, FILE_VERDICTS).orderBy("landed_at").collect()
    return [row["passed"] for row in rows]


def test_files_are_published_independently_and_rerun_removes_failed_file_output(
    spark, tmp_path, land
):
    def process_files():
        _, events_table = file_runs.process_each_file(
            json_lines.read_landed_lines(spark, bucket), str(tmp_path)
        )
        return collect_ids_and_prices(events_table.read().dropna())

    bucket = land("raw/first.json", 1, INITIAL_BATCH)
    land("raw/bad.json", 2, BAD_BATCH)
    land("raw/later/correction.json", 3, CORRECTION_BATCH)
    land("raw/upload.tmp", 4, INITIAL_BATCH)
    assert process_files() == [("a", 1.0), ("a", 5.0), ("b", 1.0)]
    assert read_audit_results(spark, tmp_path) == [True, False, True]

    land("raw/first.json", 5, BAD_BATCH)
    assert process_files() == [("a", 5.0)]
    assert read_audit_results(spark, tmp_path) == [False, True, False]


def test_ingest_resumes_after_a_crash_between_two_commits(
    spark, tmp_path, land, crash_on_commit
):
    def ingest():
        follow_landing_folder(spark, bucket, str(tmp_path)).awaitTermination()
        return VersionedTable.open(spark, f"{tmp_path}/{FACT_EVENTS}")

    bucket = land("raw/first.json", 1, INITIAL_BATCH)
    ingest()
    land("raw/correction.json", 2, CORRECTION_BATCH)
    land("raw/bad.json", 3, BAD_BATCH)
    land("raw/no bytes.json", 4, [])
    with crash_on_commit(tmp_path / FILE_VERDICTS):
        ingest()

    table = ingest()
    assert_same_rows(
        table.read().select("event_id", "price", "day"), [("a", 5.0, 3), ("b", 1.0, 2)]
    )
    assert collect_ids_and_prices(read_table(spark, tmp_path, KEYLESS_EVENTS)) == [
        (None, 3.0),
        (None, 6.0),
    ]
    assert read_audit_results(spark, tmp_path) == [True, True, False, True]
    assert ingest().version == table.version


@pytest.mark.parametrize(
    "preloaded",
    [[], [fact("a", price=9.0)]],
    ids=["new table", "table without origins"],
)
def test_out_of_order_file_does_not_overwrite_newer_correction(
    spark, tmp_path, land, preloaded
):
    if preloaded:
        create_table(
            f"{tmp_path}/{FACT_EVENTS}", make_facts(spark, *preloaded), DATE_PARTITIONS
        )
    for day, minute, lines in (
        ("tuesday", 2, CORRECTION_BATCH),
        ("monday", 1, INITIAL_BATCH),
    ):
        bucket = land(f"raw/{day}/events.json", minute, lines)
        table = file_runs.ingest_files(
            json_lines.read_landed_lines(spark, f"{bucket}/raw/{day}"), str(tmp_path)
        )
    assert collect_ids_and_prices(table.read()) == [("a", 5.0), ("b", 1.0)]


def test_arrival_time_tie_reads_only_partitions_with_matching_ids(
    spark, tmp_path, land, folders_read
):
    def ingest(name, *lines):
        bucket = land(f"raw/{name}/events.json", 1, lines)
        return file_runs.ingest_files(
            json_lines.read_landed_lines(spark, f"{bucket}/raw/{name}"), str(tmp_path)
        )

    table = ingest(
        "a",
        *[
            raw_event(f"e{day}", event_timestamp=time_at(days=day).isoformat())
            for day in range(3)
        ],
    )
    make_facts(spark, fact("e2", time_at(days=7))).write.parquet(
        str(tmp_path / "batch")
    )
    load_table(spark, str(tmp_path / "batch"), table.root)
    folders_read(table.root)
    table = ingest("b", raw_event("e1", price=1.0), raw_event("e2", price=2.0))
    assert folders_read(table.root) == {
        partition(time_at(days=1)),
        partition(time_at(days=7)),
    }
    assert collect_ids_and_prices(table.read()) == [
        ("e0", 20.0),
        ("e1", 1.0),
        ("e2", 2.0),
    ]


def test_null_price_after_cleaning_fails_file_quality_gate(
    spark, tmp_path, land, monkeypatch
):
    monkeypatch.setattr(cleaning, "fill_missing_price", lambda events, *_: events)
    lines = json_lines.read_landed_lines(
        spark, land("raw/first.json", 1, INITIAL_BATCH)
    )
    audit_table, events_table = file_runs.process_each_file(lines, str(tmp_path))
    assert_same_rows(
        audit_table.read().select("null_rate_clean_price", "passed"), [(0.3333, False)]
    )
    assert events_table.read().isEmpty()


def test_per_file_reports_record_schema_drift_and_run_timestamp(spark, tmp_path, land):
    drifted_event = {
        "department" if name == "category" else name: value
        for name, value in raw_event().items()
    }
    for minute, (day, lines) in enumerate(
        {"monday": [drifted_event], "tuesday": []}.items()
    ):
        bucket = land(f"raw/{day}/évents + more.json", minute, lines)
        reports = file_runs.report_files(
            json_lines.read_landed_lines(spark, f"{bucket}/raw/{day}"), str(tmp_path)
        )

    first, second = reports.read().orderBy("landed_at").collect()
    assert first.run_timestamp < second.run_timestamp
    assert second.file_id == first.file_id.replace("monday", "tuesday")
    assert_same_rows(
        reports.read().select(
            "raw_row_count",
            "missing_columns",
            "unexpected_columns",
            "drift_detected",
            "passed",
        ),
        [(1, ("category",), ("department",), True, True), (0, (), (), False, True)],
    )


def test_replay_respects_original_arrival_order(spark, tmp_path, land):
    drifted_lines = [
        json.dumps(raw_event(event_id, price=2.0)).replace("user_id", "userId")
        for event_id in ("a", "b", "c", None)
    ]
    for minute, lines in enumerate(
        [INITIAL_BATCH, drifted_lines, CORRECTION_BATCH, BAD_BATCH]
    ):
        bucket = land(f"raw/{minute}.json", minute, lines)
    file_runs.ingest_files(json_lines.read_landed_lines(spark, bucket), str(tmp_path))

    listing = json_lines.list_event_files(spark, bucket)
    aliases = {"userId": "user_id"}
    for _ in range(2):
        table = file_runs.replay_failed_files(
            listing, json_lines.read_listed_lines, str(tmp_path), aliases
        )
        assert collect_ids_and_prices(table.read()) == [
            ("a", 5.0),
            ("b", 2.0),
            ("c", 2.0),
        ]
    assert read_audit_results(spark, tmp_path) == [True, True, True, False]
    assert collect_ids_and_prices(read_table(spark, tmp_path, KEYLESS_EVENTS)) == [
        (None, 2.0),
        (None, 3.0),
        (None, 6.0),
    ]


def test_ingests_only_files_with_notifications_exactly_once(
    spark, tmp_path, land, crash_on_commit, monkeypatch
):
    monkeypatch.setattr(file_runs, "FILES_PER_RUN", 2)
    database = create_unique_database(spark)

    def notify_and_ingest(*keys):
        notifications_df = make_df(
            spark,
            "body string",
            [(make_notification_body("shop", quote_plus(key)),) for key in keys],
        )
        listing = json_lines.list_bucket(spark, "shop", bucket)
        return file_runs.landing_to_warehouse(
            notifications_df,
            listing,
            json_lines.read_listed_lines,
            str(tmp_path),
            database,
        )

    keys = [
        "raw/first [1] 50%+{x}.json",
        "raw/correction.json",
        "raw/blank.json",
        "raw/no bytes.json",
    ]
    bucket = land(keys[0], 1, INITIAL_BATCH)
    land(keys[1], 2, CORRECTION_BATCH)
    land(keys[2], 3, [""])
    land(keys[3], 3, [])
    land("raw/unannounced.json", 4, [raw_event("c")])
    notify_and_ingest(keys[0], keys[0], "raw/missing.json")
    with crash_on_commit(tmp_path / SESSION_SUMMARY):
        notify_and_ingest(*keys)

    tables = {
        name: spark.table(view) for name, view in notify_and_ingest(*keys).items()
    }
    assert read_audit_results(spark, tmp_path) == [True] * 4
    assert collect_ids_and_prices(tables[FACT_EVENTS]) == [("a", 5.0), ("b", 1.0)]
    assert_same_rows(
        tables[SESSION_SUMMARY],
        [("s1", "ann", BASE_TIME, time_at(days=1), 2, 0, 0.0, 86_400, False)],
    )
    assert_same_rows(
        tables[DAILY_ACTIVE_USERS],
        [(time_at(days=n).date(), 1, 1, 0.0) for n in (0, 1)],
    )
    assert_same_rows(tables[CATEGORY_PERFORMANCE], [("kitchen", 2, 0, 0.0, 0.0)])
    funnel = json.loads((tmp_path / FUNNEL_REPORT).read_text())
    assert funnel == {"view_sessions": 1, "cart_sessions": 0, "purchase_sessions": 0}
