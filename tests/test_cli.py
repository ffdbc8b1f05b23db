"""End-to-end tests of CLI workflows. The corrupt lines and notifications are synthetic test data."""

import json

import pytest

from shoptrail.cli import main
from shoptrail.sources.catalog import create_unique_database
from shoptrail.sources.versioned import VersionedTable
from tests.builders import (
    fact,
    make_facts,
    collect_ids_and_prices,
    make_notification_body,
    raw_event,
    raw_events,
    write_event_file,
)
from tests.compare import as_tuples


@pytest.fixture
def shell(spark, tmp_path, capsys):
    """Run a CLI command with ``~`` expanded to ``tmp_path``, and return its stdout and stderr."""

    def run_command(command, status=0):
        assert (
            main([arg.replace("~", str(tmp_path)) for arg in command.split()]) == status
        )
        return "".join(capsys.readouterr())

    return run_command


def test_pipeline_from_event_files_to_warehouse_tables(spark, shell, tmp_path):
    lake_db = create_unique_database(spark)
    warehouse_db = create_unique_database(spark)
    write_event_file(
        tmp_path / "raw/events.json", raw_event("a"), raw_event("b", price=None)
    )
    assert "kitchen" in shell("run --input ~/raw --output ~/processed")
    assert "end with this process" in shell(
        f"crawl --folder ~/processed --database {lake_db}"
    )
    assert len(spark.catalog.listTables(lake_db)) == 4

    table_arg = "--table ~/warehouse/fact_events"
    shell(
        f"create-table --source ~/processed/fact_events {table_arg} --partition-by year month day"
    )
    assert "already" in shell(
        f"create-table --source ~/processed/session_summary {table_arg}", status=1
    )
    make_facts(spark, fact("c", price=3.0)).write.parquet(str(tmp_path / "batch"))
    shell(f"load --source ~/batch {table_arg}")
    shell(f"compact {table_arg}")
    assert len(shell(f"unused {table_arg}").splitlines()) == 2

    write_event_file(
        tmp_path / "replay.json", raw_event("d", event_timestamp="2026-03-01")
    )
    shell(
        f"backfill --input ~/replay.json {table_arg} --first 2026-03-01 --last 2026-03-01"
    )
    shell(f"publish --warehouse ~/warehouse --database {warehouse_db}")
    published_df = spark.table(f"{warehouse_db}.fact_events")
    assert collect_ids_and_prices(published_df) == [
        ("a", 20.0),
        ("b", 20.0),
        ("c", 3.0),
        ("d", 20.0),
    ]

    assert "dim_user" in shell(f"star {table_arg} --catalog ~/batch --output ~/star")
    assert "fact_events/data" in shell(
        f"erase --accounts ~/batch --warehouse ~/warehouse --database {warehouse_db}"
    )
    assert spark.table(f"{warehouse_db}.fact_events").isEmpty()


def test_injected_bad_records_fail_quality_gate_and_are_quarantined(
    shell, small_dir, tmp_path
):
    shell(
        f"spoil --source {small_dir}/warehouse_events.parquet --output ~/raw --dirty-rate 0.6"
    )
    assert "failed the quality gate" in shell(
        "run --input ~/raw --output ~/processed", status=1
    )
    assert not (tmp_path / "processed/fact_events").exists()
    assert "false" in shell("run-files --input ~/raw --output ~/files")
    assert "bad_timestamp" in shell("quarantine --input ~/raw --output ~/quarantine")


def test_trigger_skips_file_already_ingested_by_stream(spark, shell, tmp_path):
    write_event_file(tmp_path / "bucket/raw/a.json", raw_event("a"))
    shell("ingest --input ~/bucket/raw --warehouse ~/warehouse")
    write_event_file(tmp_path / "bucket/raw/b.json", raw_event("a", price=1.0))
    write_event_file(
        tmp_path / "notices.log",
        make_notification_body("shop", "raw/b.json", "raw/a.json"),
        "{torn",
    )

    database = create_unique_database(spark)
    landing_args = "--notices ~/notices.log --bucket shop --bucket-url ~/bucket"
    shell(f"trigger {landing_args} --warehouse ~/warehouse --database {database}")
    assert collect_ids_and_prices(spark.table(f"{database}.fact_events")) == [
        ("a", 1.0)
    ]
    assert (
        VersionedTable.open(spark, f"{tmp_path}/warehouse/file_verdicts").read().count()
        == 2
    )


def test_file_with_renamed_field_is_reported_and_recovered_by_replay(
    spark, shell, tmp_path
):
    write_event_file(
        tmp_path / "raw/a.json", json.dumps(raw_event()).replace("user_id", "userId")
    )
    assert "| false|          true|" in shell(
        "report-files --input ~/raw --output ~/reports"
    )
    shell("ingest --input ~/raw --warehouse ~/warehouse")
    shell("replay --input ~/raw --warehouse ~/warehouse --alias userId user_id")
    assert (
        VersionedTable.open(spark, f"{tmp_path}/warehouse/fact_events").read().count()
        == 1
    )


def test_stalled_feed_is_reported_as_outage(spark, shell, tmp_path):
    raw_events(spark, *[raw_event()] * 10).write.parquet(str(tmp_path / "feed"))
    assert "10.0|" in shell("outages --source ~/feed --as-of 2026-03-04")


def test_streams_and_queries_run_by_name(spark, shell, small_dir, tmp_path):
    make_facts(spark, fact()).write.parquet(str(tmp_path / "inbox"))
    shell("stream funnel --source ~/inbox --table ~/funnel")
    assert as_tuples(VersionedTable.open(spark, str(tmp_path / "funnel")).read()) == [
        (1, 1, 0, 0)
    ]

    assert "null_rate" in shell(
        f"query null_rate_report --data-dir {small_dir} --output ~/nulls"
    )
    assert spark.read.parquet(str(tmp_path / "nulls")).count() == 8


def test_load_into_missing_table_fails(shell):
    assert "no table" in shell("load --source ~/batch --table ~/nowhere", status=1)
