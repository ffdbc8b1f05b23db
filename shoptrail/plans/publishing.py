"""Publish a consistent snapshot of the warehouse: the fact table, three summaries and the funnel report."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.times import utc_date
from shoptrail.operators.funnels import count_stages
from shoptrail.operators.metrics import (
    category_totals,
    daily_active_users,
    merge_category_totals,
)
from shoptrail.plans.batch_etl import (
    CATEGORY_PERFORMANCE,
    DAILY_ACTIVE_USERS,
    FACT_EVENTS,
    FUNNEL_REPORT,
    SESSION_SUMMARY,
)
from shoptrail.plans.refresh import (
    BY_DATE,
    refresh_by_date,
    refresh_session_summary,
    refresh_full,
)
from shoptrail.schema import DATE_PARTITIONS, FUNNEL_STAGES, ORIGIN_COLUMNS
from shoptrail.sources.catalog import (
    DEFAULT_DATABASE,
    create_database,
    register_version,
)
from shoptrail.sources.files import FileStore
from shoptrail.sources.releases import publish_release
from shoptrail.sources.sinks import write_report
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import run_concurrently

# Internal columns that are stored only for table maintenance.
_HIDDEN_COLUMNS = {
    FACT_EVENTS: ORIGIN_COLUMNS,
    SESSION_SUMMARY: ("reached", *DATE_PARTITIONS),
}


def publish_warehouse(
    facts: VersionedTable, folder: str, database: str = DEFAULT_DATABASE
) -> dict[str, str]:
    """Refresh the summaries in ``folder`` from its fact table, and publish all four tables as one release.

    The funnel report and catalog views are updated after the release. Every step is idempotent, so the next
    run completes an interrupted one. Returns the catalog name of each table.
    """
    (sessions, funnel), dau, categories = run_concurrently(
        facts.spark,
        partial(_refresh_sessions_and_funnel, facts, folder),
        partial(
            refresh_by_date, facts, f"{folder}/{DAILY_ACTIVE_USERS}", daily_active_users
        ),
        partial(_refresh_categories, facts, f"{folder}/{CATEGORY_PERFORMANCE}"),
    )
    tables = {
        FACT_EVENTS: facts,
        SESSION_SUMMARY: sessions,
        DAILY_ACTIVE_USERS: dau,
        CATEGORY_PERFORMANCE: categories,
    }
    publish_release(facts.spark, folder, tables)
    write_report(funnel, FileStore(facts.spark, folder), FUNNEL_REPORT)
    create_database(facts.spark, database)
    return {
        name: register_version(table, database, name, _HIDDEN_COLUMNS.get(name, ()))
        for name, table in tables.items()
    }


def _refresh_sessions_and_funnel(
    facts: VersionedTable, folder: str
) -> tuple[VersionedTable, Mapping[str, int]]:
    """Refresh the session summary and funnel. Each session has one start date, so daily funnel counts are additive."""

    def count_stages_by_date(sessions: DataFrame) -> DataFrame:
        return count_stages(
            sessions.withColumn("event_date", utc_date("session_start")),
            per=["event_date"],
        )

    sessions = refresh_session_summary(facts, f"{folder}/{SESSION_SUMMARY}")
    by_date = refresh_by_date(
        sessions, f"{folder}/funnel_{BY_DATE}", count_stages_by_date
    ).read()
    return (
        sessions,
        by_date.agg(*[F.sum(stage).alias(stage) for stage in FUNNEL_STAGES])
        .first()
        .asDict(),
    )


def _refresh_categories(facts: VersionedTable, root: str) -> VersionedTable:
    by_date = refresh_by_date(
        facts, f"{root}/{BY_DATE}", partial(category_totals, per=["event_date"])
    )
    return refresh_full(by_date, root, merge_category_totals)
