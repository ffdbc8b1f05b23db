"""Tests for the batch ETL job on real files. The corrupt lines are synthetic test data."""

import json
from pathlib import Path

import pytest

from shoptrail.plans import batch_etl
from shoptrail.queries import cleaning, quality, reports
from shoptrail.queries.registry import get_reference_sql
from shoptrail.sources.tables import read_table, table_path
from shoptrail.workspace import shared_folder
from tests.builders import (
    time_at,
    data_file_mtimes,
    collect_ids_and_prices,
    raw_event,
    write_event_file,
)
from tests.compare import assert_matches_sql

EVENTS = [
    raw_event("a"),
    raw_event("b", event_type="add_to_cart", price=None, coupon="WINTER"),
    raw_event(
        "c",
        event_type="purchase",
        price=25.0,
        event_timestamp=time_at(days=1).isoformat(),
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    def run_etl(*lines):
        write_event_file(tmp_path / "raw/2026/events.json", *lines)
        return batch_etl.run_batch_etl(
            spark, str(tmp_path / "raw"), str(tmp_path / "out")
        )

    return run_etl


def test_run_publishes_all_outputs_and_rerun_overwrites_them(
    spark, run, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    output_dir = tmp_path / "out"
    report = run(*EVENTS, "{torn")

    assert json.loads((output_dir / batch_etl.QUALITY_REPORT).read_text()) == report
    assert (report["raw_row_count"], report["rows_dropped_pct"], report["passed"]) == (
        4,
        0.25,
        True,
    )
    assert report["null_rates_raw"] == {
        "user_id": 0.25,
        "event_timestamp": 0.25,
        "price": 0.5,
        "product_id": 0.25,
    }
    assert report["schema_drift"] == {
        "missing_columns": [],
        "unexpected_columns": ["coupon"],
        "drift_detected": True,
    }
    funnel = json.loads((output_dir / batch_etl.FUNNEL_REPORT).read_text())
    assert funnel == {"view_sessions": 1, "cart_sessions": 1, "purchase_sessions": 1}
    assert {
        str(path.parent.relative_to(output_dir))
        for path in data_file_mtimes(output_dir)
    } == {
        "fact_events/year=2026/month=3/day=2",
        "fact_events/year=2026/month=3/day=3",
        "session_summary",
        "daily_active_users",
        "category_performance",
    }

    run(raw_event("z"))
    assert collect_ids_and_prices(
        spark.read.parquet(str(output_dir / "fact_events"))
    ) == [("z", 20.0)]


def test_quality_gate_failure_overwrites_only_the_report(spark, run, tmp_path):
    run(*EVENTS)
    mtimes_before = data_file_mtimes(tmp_path)
    with pytest.raises(batch_etl.QualityGateError) as exc_info:
        run(*EVENTS, "{torn", raw_event(event_timestamp="Invalid Date"))

    rate_metrics = (
        "rows_dropped_pct",
        "corrupt_line_rate_raw",
        "malformed_timestamp_rate_raw",
    )
    assert [exc_info.value.report[name] for name in rate_metrics] == [0.4, 0.2, 0.2]
    assert (
        json.loads((tmp_path / "out" / batch_etl.QUALITY_REPORT).read_text())["passed"]
        is False
    )
    assert data_file_mtimes(tmp_path) == mtimes_before
    assert not list(Path(shared_folder(spark)).glob("batch-etl-*"))


@pytest.mark.parametrize(
    "query",
    [reports.fact_events_write, reports.daily_active_users, cleaning.rejected_rows],
)
def test_query_overwrites_its_previous_output(
    spark, small_dir, awkward_dir, tmp_path, query
):
    query(spark, small_dir, str(tmp_path))
    mtimes_before = data_file_mtimes(tmp_path)
    assert_matches_sql(
        query(spark, awkward_dir, str(tmp_path)), awkward_dir, get_reference_sql(query)
    )
    assert mtimes_before and mtimes_before.keys().isdisjoint(data_file_mtimes(tmp_path))


def test_schema_drift_is_reported_without_failing_quality_gate(
    spark, small_dir, tmp_path
):
    drifted_df = read_table(spark, small_dir, "raw_events").withColumnRenamed(
        "category", "department"
    )
    drifted_df.write.parquet(table_path(str(tmp_path), "raw_events"))
    metrics = quality.quality_report(spark, str(tmp_path), str(tmp_path)).first()
    assert metrics["drift_detected"] and metrics["passed"]
    drift = json.loads((tmp_path / batch_etl.QUALITY_REPORT).read_text())[
        "schema_drift"
    ]
    assert (drift["missing_columns"], drift["unexpected_columns"]) == (
        ["category"],
        ["department"],
    )
