from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.plans.batch_etl import (
    CATEGORY_PERFORMANCE,
    DAILY_ACTIVE_USERS,
    FACT_EVENTS,
    SESSION_SUMMARY,
)
from shoptrail.plans.erasure import erase_users
from shoptrail.plans.publishing import publish_warehouse
from shoptrail.plans.warehouse import create_table, load_table
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.catalog import create_unique_database
from shoptrail.sources.releases import open_release
from tests.builders import (
    BASE_TIME,
    time_at,
    data_file_mtimes,
    fact,
    make_facts,
    make_df,
    partition,
)
from tests.compare import assert_same_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    """Warehouse where bob shares a session with ann, is a category's only user, and has a quarantined row."""
    folder = tmp_path / "warehouse"
    database = create_unique_database(spark)
    events_df = make_facts(
        spark,
        fact("a"),
        fact("b", time_at(minutes=5), user_id="bob", category="garden"),
        fact("c", time_at(days=1), user_id="Bob", session_id="s2"),
    )
    table = create_table(f"{folder}/{FACT_EVENTS}", events_df, DATE_PARTITIONS)
    make_facts(spark, fact(None, user_id="bob")).write.parquet(str(tmp_path / "batch"))
    publish_warehouse(
        load_table(spark, str(tmp_path / "batch"), table.root), str(folder), database
    )
    return folder, database


def find_dirs_containing_user(user_id: str, folder: Path) -> set[str]:
    columns_by_file = {
        path: pq.ParquetFile(path).read().to_pydict()
        for path in data_file_mtimes(folder)
    }
    return {
        str(path.parent)
        for path, columns in columns_by_file.items()
        if user_id in columns.get("user_id", ())
    }


def test_erasure_is_atomic_across_tables_and_completes_on_retry(
    spark, warehouse, crash_on_commit
):
    folder, database = warehouse
    accounts_df = make_df(
        spark, "user_id string", [("bob",), ("bob",), (None,), ("nobody",)]
    )
    release_before = open_release(spark, str(folder))
    with crash_on_commit(folder / SESSION_SUMMARY):
        erase_users(accounts_df, str(folder), database)
    assert open_release(spark, str(folder)) == release_before

    superseded_dirs = erase_users(accounts_df, str(folder), database)
    release_after = open_release(spark, str(folder))
    assert_same_rows(
        release_after[FACT_EVENTS].read().select("event_id"), [("a",), ("c",)]
    )
    session_ends_df = (
        release_after[SESSION_SUMMARY].read().select("user_id", "session_end")
    )
    assert_same_rows(session_ends_df, [("ann", BASE_TIME), ("Bob", time_at(days=1))])
    assert_same_rows(
        release_after[DAILY_ACTIVE_USERS].read().select("dau"), [(1,), (1,)]
    )
    assert_same_rows(
        release_after[CATEGORY_PERFORMANCE].read().select("category", "total_events"),
        [("kitchen", 2)],
    )
    for name in (FACT_EVENTS, SESSION_SUMMARY):
        assert release_after[name].changed_since(release_before[name]) == [
            partition(BASE_TIME)
        ]
    assert set() < find_dirs_containing_user("bob", folder) <= set(superseded_dirs)
    assert all(
        set(superseded_dirs).isdisjoint(table.folders())
        for table in release_after.values()
    )
