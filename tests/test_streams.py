"""Test that streaming results match batch results regardless of micro-batch boundaries and restarts."""

import shutil
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shoptrail.queries import streams
from shoptrail.sources.tables import TABLE_SCHEMAS, read_table
from shoptrail.streaming import activity, feeds
from shoptrail.streaming.replay import replay
from tests.builders import BASE_TIME, time_at, fact, make_facts, partition
from tests.compare import as_tuples, assert_matches_sql

JOBS = {
    feeds.valid_event_stream: (
        "raw_events",
        "landed_at",
        streams.STREAM_VALID_EVENTS_SQL,
    ),
    feeds.daily_active_user_stream: (
        "raw_events",
        "landed_at",
        streams.STREAM_DAILY_ACTIVE_USERS_SQL,
    ),
    feeds.quality_monitor_stream: (
        "raw_events",
        None,
        streams.STREAM_QUALITY_MONITOR_SQL,
    ),
    feeds.run_queue_stream: (
        "landing_notices",
        "received_at",
        streams.STREAM_LANDING_JOBS_SQL,
    ),
    activity.session_stream: ("warehouse_events", None, streams.STREAM_SESSIONS_SQL),
    activity.funnel_stream: ("warehouse_events", None, streams.STREAM_FUNNEL_SQL),
    activity.category_window_stream: (
        "warehouse_events",
        None,
        streams.STREAM_CATEGORY_WINDOWS_SQL,
    ),
    activity.cart_timeout_stream: (
        "warehouse_events",
        None,
        streams.STREAM_CART_TIMEOUTS_SQL,
    ),
}


def remove_last_checkpoint_commit(folder):
    """Simulate a crash between the sink commit and Spark's checkpoint commit."""
    (commits_dir,) = folder.rglob("checkpoint/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink()


@pytest.mark.parametrize("job", JOBS)
def test_stream_recovers_from_crashes_before_and_after_sink_commit(
    spark, awkward_dir, tmp_path, crash_on_commit, job
):
    source_table, arrival_column, expected_sql = JOBS[job]
    root = str(tmp_path / "result")
    crash_points = iter([None, "before", "after"])

    def run_with_crashes(stream_df):
        crash_point = next(crash_points)
        if crash_point == "before":
            with crash_on_commit(root):
                job(stream_df, root).catch_up()
        elif crash_point == "after":
            job(stream_df, root).catch_up()
            remove_last_checkpoint_commit(tmp_path)
        return job(stream_df, root).catch_up()

    table = replay(
        read_table(spark, awkward_dir, source_table),
        run_with_crashes,
        F.col(arrival_column) if arrival_column else None,
        deliveries=3,
    )
    assert_matches_sql(
        table.read().drop(*table.partition_by), awkward_dir, expected_sql
    )


@pytest.fixture
def deliver(spark, tmp_path):
    def process_batch(job, *rows, read=True):
        input_dir = str(tmp_path / "inbox")
        make_facts(spark, *rows).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(TABLE_SCHEMAS["warehouse_events"]).parquet(
            input_dir
        )
        table = job(stream_df, str(tmp_path / "result")).catch_up()
        return (
            sorted(as_tuples(table.read().drop(*table.partition_by))) if read else table
        )

    return process_batch


def test_late_event_merges_sessions_across_midnight_despite_future_timestamp(deliver):
    before_midnight = time_at(hours=13, minutes=30)
    after_midnight = time_at(hours=14, minutes=30)
    far_future = time_at(days=3650)
    assert (
        len(
            deliver(
                activity.session_stream,
                *[
                    fact(time=time)
                    for time in (before_midnight, after_midnight, far_future)
                ],
            )
        )
        == 3
    )
    assert deliver(
        activity.session_stream, fact(time=time_at(hours=14), event_type="purchase")
    ) == [
        ("ann", before_midnight, after_midnight, 3, 1, 20.0),
        ("ann", far_future, far_future, 1, 0, 0.0),
    ]


def test_late_purchase_updates_previous_day_cart_timeout(deliver):
    added_at = time_at(hours=13, minutes=45)
    purchased_at = time_at(hours=14, minutes=15)
    cart_adds = [
        fact(time=time, event_type="add_to_cart") for time in (BASE_TIME, added_at)
    ]
    assert [
        timed_out for *_, timed_out in deliver(activity.cart_timeout_stream, *cart_adds)
    ] == [True, True]
    assert deliver(
        activity.cart_timeout_stream, fact(time=purchased_at, event_type="purchase")
    ) == [
        ("ann", "kettle", BASE_TIME, None, True),
        ("ann", "kettle", added_at, purchased_at, False),
    ]


def test_session_stream_reads_no_extra_partitions_for_epoch_timestamp(
    deliver, tmp_path, folders_read
):
    deliver(
        activity.session_stream, *[fact(time=time_at(days=days)) for days in (0, 5, 10)]
    )
    folders_read(tmp_path / "result")
    deliver(
        activity.session_stream,
        fact(time=datetime(1970, 1, 1)),
        fact(time=time_at(days=5, minutes=1)),
        read=False,
    )
    assert folders_read(tmp_path / "result") == {
        f"{partition(time_at(days=5))}/midnights=0"
    }


def test_batch_of_unrelated_carts_does_not_rewrite_existing_rows(deliver):
    before = deliver(
        activity.cart_timeout_stream, fact(event_type="add_to_cart"), read=False
    )
    after = deliver(
        activity.cart_timeout_stream,
        fact(event_type="add_to_cart", user_id="bob"),
        read=False,
    )
    added_df, removed_df = after.rewritten_since(before)
    assert (as_tuples(added_df.select("user_id")), removed_df.count()) == (
        [("bob",)],
        0,
    )


def test_funnel_totals_do_not_depend_on_processing_time(deliver, monkeypatch):
    def deliver_at(processing_time: datetime, *event_types: str):
        monkeypatch.setattr(F, "current_timestamp", lambda: F.lit(processing_time))
        return deliver(
            activity.funnel_stream,
            *[fact(event_type=event_type) for event_type in event_types],
        )

    assert deliver_at(BASE_TIME, "view", "view") == [(1, 1, 0, 0)]
    assert deliver_at(time_at(hours=-1), "view", "purchase") == [(1, 1, 0, 1)]


def test_table_restored_without_checkpoint_raises_instead_of_skipping_rows(
    spark, deliver, tmp_path
):
    deliver(activity.funnel_stream, fact())
    shutil.copytree(
        tmp_path / "result",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    stream_df = spark.readStream.schema(TABLE_SCHEMAS["warehouse_events"]).parquet(
        str(tmp_path / "inbox")
    )
    with pytest.raises(FileNotFoundError, match="lost its checkpoint"):
        activity.funnel_stream(stream_df, str(tmp_path / "restored")).start()
