"""Delete user events to fulfil right-to-be-forgotten requests."""

from pyspark.sql import DataFrame

from shoptrail.plans.batch_etl import FACT_EVENTS, SESSION_SUMMARY
from shoptrail.plans.file_runs import FILE_EVENTS, KEYLESS_EVENTS
from shoptrail.plans.publishing import publish_warehouse
from shoptrail.plans.refresh import BY_DATE
from shoptrail.plans.warehouse import QUARANTINE
from shoptrail.sources.catalog import DEFAULT_DATABASE
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import ScratchFolder

# Auxiliary tables that store full event records, and summary tables that contain user IDs.
_SIDE_TABLES = (f"{FACT_EVENTS}/{QUARANTINE}", KEYLESS_EVENTS, FILE_EVENTS)
_SUMMARIES_WITH_USERS = (SESSION_SUMMARY, f"{SESSION_SUMMARY}/{BY_DATE}")


def erase_users(
    accounts: DataFrame, folder: str, database: str = DEFAULT_DATABASE
) -> list[str]:
    """Delete every row whose ``user_id`` is in ``accounts`` from the warehouse in ``folder``.

    The fact table and its summaries are updated in a single release. Only partitions containing these users'
    rows, or sessions they shared, are rewritten. Null, duplicate and unknown IDs have no effect, and an
    interrupted run is completed by the next one.

    Returns the superseded directories that may still contain the users' rows. Erasure is only complete once the
    table owner removes them; this library never deletes files from a caller-supplied table.
    """
    spark = accounts.sparkSession

    def open_existing_tables(*names: str) -> list[VersionedTable]:
        table_paths = (f"{folder}/{name}" for name in names)
        return [
            VersionedTable.open(spark, table_path)
            for table_path in table_paths
            if VersionedTable.exists(spark, table_path)
        ]

    with ScratchFolder(spark, "erasure") as scratch:
        user_ids_to_delete = scratch.keep(
            accounts.select("user_id").dropna().distinct()
        )
        tables = [
            VersionedTable.open(spark, f"{folder}/{FACT_EVENTS}"),
            *open_existing_tables(*_SIDE_TABLES),
        ]
        facts, *_ = [
            table.upsert(table.read([]), ["user_id"], user_ids_to_delete)
            for table in tables
        ]
    publish_warehouse(facts, folder, database)
    tables_with_user_ids = open_existing_tables(
        FACT_EVENTS, *_SIDE_TABLES, *_SUMMARIES_WITH_USERS
    )
    return [path for table in tables_with_user_ids for path in table.unused_folders()]
