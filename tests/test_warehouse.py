from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shoptrail.functions.times import utc_date_parts
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.loading import SchemaMismatchError
from shoptrail.operators.metrics import daily_category_figures
from shoptrail.operators.sessions import (
    summarize_reconstructed_sessions,
    session_summary,
)
from shoptrail.plans.maintenance import backfill, compact, partition_file_stats
from shoptrail.plans.refresh import (
    refresh_by_date,
    refresh_rebuilt_sessions,
    refresh_session_summary,
)
from shoptrail.plans.warehouse import create_table, load_table, read_quarantined_rows
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.catalog import create_unique_database, register_version
from shoptrail.sources.versioned import ConcurrentWriteError, VersionedTable
from shoptrail.workspace import new_folder, shared_folder
from tests.builders import (
    time_at,
    data_file_mtimes,
    fact,
    make_facts,
    collect_ids_and_prices,
    partition,
    raw_event,
    raw_events,
)
from tests.compare import as_tuples, assert_same_rows, plan_of

EXISTING_ROWS = [
    fact("a"),
    fact("a"),
    fact(None),
    fact("b", time_at(days=1)),
    fact("c", time_at(days=2)),
]


@pytest.fixture
def table(spark, tmp_path):
    return create_table(
        str(tmp_path / "facts"), make_facts(spark, *EXISTING_ROWS), DATE_PARTITIONS
    )


def write_batch(df) -> str:
    path = new_folder(df.sparkSession, "batch")
    df.drop(*DATE_PARTITIONS).write.parquet(path)
    return path


def reopen_table(table):
    return VersionedTable.open(table.spark, table.root)


def test_load_upserts_by_key_and_is_idempotent(spark, table):
    batch_df = make_facts(
        spark,
        fact("a", time_at(days=2), price=1.0),
        fact("a", time_at(days=5), price=2.0),
        fact(None, price=3.0),
    )
    batch_path = write_batch(batch_df.select(*reversed(batch_df.columns)))
    for _ in range(2):
        loaded = load_table(spark, batch_path, table.root)
        assert collect_ids_and_prices(loaded.read()) == [
            ("a", 1.0),
            ("a", 2.0),
            ("b", 20.0),
            ("c", 20.0),
            (None, 20.0),
        ]
        assert collect_ids_and_prices(read_quarantined_rows(loaded)) == [(None, 3.0)]
    assert not list(Path(shared_folder(spark)).glob("staging-*"))


def test_load_quarantines_null_keys_once_per_batch_when_path_is_reused(
    spark, table, tmp_path
):
    for price in (1.0, 2.0, 1.0):
        pq.write_table(
            make_facts(spark, fact(None, price=price), fact("d")).toArrow(),
            tmp_path / "batch.parquet",
        )
        loaded = load_table(spark, str(tmp_path / "batch.parquet"), table.root)
    assert collect_ids_and_prices(read_quarantined_rows(loaded)) == [
        (None, 1.0),
        (None, 2.0),
    ]


def test_single_session_load_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_sessions(*rows):
        return session_summary(make_facts(spark, *rows)).withColumns(
            utc_date_parts("session_start")
        )

    existing_df = make_sessions(
        *[fact(time=time_at(days=day), session_id=f"s{day}") for day in range(3)]
    )
    table = create_table(str(tmp_path / "sessions"), existing_df, DATE_PARTITIONS)
    make_sessions(fact(time=time_at(days=1, hours=1), session_id="s1")).write.parquet(
        str(tmp_path / "batch")
    )
    loaded = load_table(spark, str(tmp_path / "batch"), table.root, "session_id")
    assert loaded.changed_since(table) == [partition(time_at(days=1))]


def test_view_uses_single_file_scan_after_multiple_writes(spark, table):
    updated = table.append(make_facts(spark, fact("d"))).upsert(
        make_facts(spark, fact("b", price=1.0)), ["event_id"]
    )
    view_df = spark.table(
        register_version(updated, create_unique_database(spark), "events")
    )
    assert plan_of(view_df).count("FileScan") == 1
    assert_same_rows(view_df, updated.read())


def test_load_rewrites_only_folders_with_deleted_rows(spark, table):
    loaded = load_table(
        spark, write_batch(make_facts(spark, fact("b", time_at(days=2)))), table.root
    )
    assert loaded.unused_folders() == table.folders(["year=2026/month=3/day=3"])
    assert loaded.unused_folders(keep_versions=2) == []
    assert_same_rows(table.read(), make_facts(spark, *EXISTING_ROWS))


def test_load_supports_composite_key(spark, table):
    batch_path = write_batch(
        make_facts(spark, fact("a", user_id="bob", price=1.0), fact("b", price=2.0))
    )
    loaded = load_table(spark, batch_path, table.root, key=["event_id", "user_id"])
    assert collect_ids_and_prices(loaded.read().filter("event_id < 'c'")) == [
        ("a", 1.0),
        ("a", 20.0),
        ("a", 20.0),
        ("b", 2.0),
    ]


def test_load_rejects_schema_mismatch_without_modifying_files(spark, table, tmp_path):
    valid_df = make_facts(spark, fact("a"))
    mtimes_before = data_file_mtimes(tmp_path)
    for invalid_df in (
        valid_df.drop("category"),
        valid_df.withColumn("extra", F.lit(1)),
        valid_df.withColumn("price", F.lit("9")),
    ):
        with pytest.raises(SchemaMismatchError):
            load_table(spark, write_batch(invalid_df), table.root)
    with pytest.raises(SchemaMismatchError):
        load_table(spark, write_batch(valid_df), table.root, key="order_id")
    assert data_file_mtimes(tmp_path) == mtimes_before


def test_partitioning_accepts_nullable_date_and_rejects_string_column(spark, tmp_path):
    events_df = make_facts(
        spark, fact("a", event_date=None), fact("b", event_date=None), fact("c")
    )
    with pytest.raises(SchemaMismatchError):
        create_table(str(tmp_path), events_df, ["category"])
    table = create_table(str(tmp_path), events_df, ["event_date"]).upsert(
        make_facts(spark, fact("a", price=1.0)), ["event_id"]
    )
    view_name = register_version(table, create_unique_database(spark), "events")
    assert collect_ids_and_prices(spark.table(view_name)) == [
        ("a", 1.0),
        ("b", 20.0),
        ("c", 20.0),
    ]


def test_failed_commit_preserves_previous_version_and_retry_applies_once(
    spark, table, crash_on_commit
):
    batch_path = write_batch(make_facts(spark, fact("a", price=1.0)))
    with crash_on_commit(table.root):
        load_table(spark, batch_path, table.root)
    assert reopen_table(table).unused_folders()
    assert_same_rows(reopen_table(table).read(), make_facts(spark, *EXISTING_ROWS))
    assert_same_rows(
        load_table(spark, batch_path, table.root).read(),
        make_facts(spark, fact("a", price=1.0), *EXISTING_ROWS[2:]),
    )


def test_second_concurrent_write_is_rejected(spark, table):
    table.append(make_facts(spark, fact("first")))
    with pytest.raises(ConcurrentWriteError):
        table.overwrite(make_facts(spark, fact("second")))
    assert_same_rows(
        reopen_table(table).read(), make_facts(spark, *EXISTING_ROWS, fact("first"))
    )


def test_backfill_overwrites_only_partitions_in_date_range(spark, table):
    raw_df = raw_events(
        spark,
        raw_event("outside", price=7.0),
        raw_event("a", price=None, event_timestamp="2026-03-03"),
    )
    backfilled = table
    for _ in range(2):
        backfilled = backfill(
            backfilled, raw_df, time_at(days=1).date(), time_at(days=2).date()
        )
        assert collect_ids_and_prices(backfilled.read()) == [
            ("a", 20.0),
            ("a", 20.0),
            ("a", 7.0),
            (None, 20.0),
        ]
    assert backfilled.changed_since(table) == [
        "year=2026/month=3/day=3",
        "year=2026/month=3/day=4",
    ]
    with pytest.raises(ValueError, match="after its end"):
        backfill(backfilled, raw_df, time_at(days=2).date(), time_at(days=1).date())


def test_backfill_and_refresh_handle_extreme_timestamps(spark, table, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+02:00",
        "1582-10-10",
        "9999-12-31T23:00:00-05:00",
    ]
    raw_df = raw_events(
        spark,
        *[raw_event(timestamp, event_timestamp=timestamp) for timestamp in timestamps],
    )
    table = backfill(
        table.overwrite(clean_events(raw_df)),
        raw_df,
        time_at().date(),
        time_at().date(),
    )
    sessions = refresh_rebuilt_sessions(table, str(tmp_path / "sessions"))
    assert_same_rows(
        sessions.read().select(*DATE_PARTITIONS),
        [(0, 12, 31), (1582, 10, 10), (10_000, 1, 1)],
    )


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failed_commit(
    spark, table, crash_on_commit
):
    fragmented = table.append(make_facts(spark, fact("a"))).append(
        make_facts(spark, fact("d"))
    )
    with crash_on_commit(table.root):
        compact(fragmented)

    compacted = compact(reopen_table(table))
    assert_same_rows(compacted.read(), fragmented.read())
    assert compacted.changed_since(fragmented) == ["year=2026/month=3/day=2"]
    assert as_tuples(partition_file_stats(compacted).select("files")) == [(1,)] * 3
    assert compact(compacted).version == compacted.version


def test_compaction_splits_large_partition_of_identical_rows_across_tasks(spark, table):
    duplicates_df = make_facts(spark, *[fact()] * 600).repartition(12)
    fragmented = table.replace_partitions(
        table.partitions, duplicates_df, regroup=False
    )
    compacted = compact(
        fragmented,
        target_file_bytes=partition_file_stats(fragmented).first()["bytes"] // 3 + 1,
    )
    assert partition_file_stats(compacted).first()["files"] == 3
    assert_same_rows(compacted.read(), duplicates_df)


def test_daily_refresh_reads_only_changed_partitions_and_drops_empty_ones(
    spark, table, tmp_path
):
    rows_read = []

    def summarize(events_df):
        rows_read[:] = collect_ids_and_prices(events_df)
        return daily_category_figures(events_df)

    root = str(tmp_path / "daily")
    refresh_by_date(table, root, summarize)
    updated = table.upsert(
        make_facts(spark, fact("b", time_at(days=7))), ["event_id"]
    ).append(make_facts(spark, fact("d", time_at(days=7))))
    daily = refresh_by_date(updated, root, summarize)
    assert rows_read == [("b", 20.0), ("d", 20.0)]
    assert_same_rows(daily.read(), daily_category_figures(updated.read()))
    assert refresh_by_date(updated, root, summarize).version == daily.version


def test_late_and_corrected_events_merge_split_and_renumber_sessions(spark, tmp_path):
    event_times = {
        "old": time_at(days=-9),
        "eve": time_at(hours=13, minutes=40),
        "morn": time_at(hours=14, minutes=30),
        "new": time_at(days=9),
    }
    events_df = make_facts(
        spark,
        *[fact(event_id, timestamp) for event_id, timestamp in event_times.items()],
        fact("other", user_id="bob"),
    )
    table = create_table(str(tmp_path / "facts"), events_df, DATE_PARTITIONS)
    root = str(tmp_path / "sessions")
    refresh_rebuilt_sessions(table, root)

    for user_id, session_count in (("ann", 4), ("cy", 6)):
        table = table.upsert(
            make_facts(
                spark, fact("bridge", time_at(hours=14, minutes=5), user_id=user_id)
            ),
            ["event_id"],
        )
        sessions = refresh_rebuilt_sessions(table, root)
        sessions_df = sessions.read().drop(*DATE_PARTITIONS)
        assert sessions_df.count() == session_count
        assert_same_rows(
            sessions_df,
            summarize_reconstructed_sessions(table.read()).select(*sessions_df.columns),
        )
    assert refresh_rebuilt_sessions(table, root).version == sessions.version


@pytest.mark.parametrize("refresh", [refresh_rebuilt_sessions, refresh_session_summary])
def test_epoch_event_from_new_user_refreshes_single_partition(
    spark, table, tmp_path, folders_read, refresh
):
    root = str(tmp_path / "sessions")
    epoch = datetime(1970, 1, 1)
    sessions_before = refresh(table, root)
    updated = table.append(
        make_facts(spark, fact("z", epoch, user_id="zoe", session_id="s9"))
    )
    folders_read(table.root)
    assert refresh(updated, root).changed_since(sessions_before) == [partition(epoch)]
    assert folders_read(table.root) == {partition(epoch)}
