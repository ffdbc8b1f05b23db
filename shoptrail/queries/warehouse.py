"""Queries that load, refresh and audit the warehouse. Those that modify it work on a copy."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.measures import control_totals, revenue, total
from shoptrail.functions.partitions import partition_name
from shoptrail.functions.times import utc_date, utc_date_parts
from shoptrail.operators import audits, loading
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.metrics import daily_active_users, daily_category_figures
from shoptrail.operators.sessions import session_summary
from shoptrail.plans import erasure
from shoptrail.plans.batch_etl import (
    CATEGORY_PERFORMANCE,
    DAILY_ACTIVE_USERS,
    FACT_EVENTS,
    SESSION_SUMMARY,
    publish_datasets,
)
from shoptrail.plans.maintenance import backfill
from shoptrail.plans.publishing import publish_warehouse
from shoptrail.plans.refresh import (
    Summarizer,
    refresh_by_date,
    refresh_rebuilt_sessions,
)
from shoptrail.plans.star_schema import join_dimensions, update_star_schema
from shoptrail.plans.warehouse import create_table, export_loads, load_table, stage_load
from shoptrail.queries import sql_parts as sql
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.catalog import CrawledTable, crawl, create_unique_database
from shoptrail.sources.files import FileStore
from shoptrail.sources.releases import open_release
from shoptrail.sources.sinks import write_dataset
from shoptrail.sources.tables import read_table
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import run_concurrently, new_folder


def _copy_warehouse(spark: SparkSession, data_dir: str) -> VersionedTable:
    events_df = read_table(spark, data_dir, "warehouse_events")
    return create_table(new_folder(spark, FACT_EVENTS), events_df, DATE_PARTITIONS)


def _prepare_warehouse_and_loads(
    spark: SparkSession, data_dir: str
) -> tuple[VersionedTable, list[str]]:
    fact_table, load_paths = run_concurrently(
        spark,
        lambda: _copy_warehouse(spark, data_dir),
        lambda: export_loads(
            read_table(spark, data_dir, "staged_events"), new_folder(spark, "loads")
        ),
    )
    return fact_table, load_paths


def warehouse_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and upsert each pending load into the fact table in order, and return the table."""
    fact_table, load_paths = _prepare_warehouse_and_loads(spark, data_dir)
    for load_path in load_paths:
        fact_table = load_table(spark, load_path, fact_table.root, key="event_id")
    return fact_table.read()


WAREHOUSE_LOAD_EVENTS_SQL = f"SELECT * FROM {sql.apply_loads()}"


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the fact table after all pending loads, using a single upsert that writes nothing."""
    target_df = read_table(spark, data_dir, "warehouse_events")
    batch_df = loading.conform_to_schema(
        loading.merge_loads(read_table(spark, data_dir, "staged_events")),
        target_df.schema,
    )
    return loading.upsert_by_key(target_df, batch_df, ["event_id"])


UPSERT_BY_KEY_SQL = WAREHOUSE_LOAD_EVENTS_SQL


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after staging the last load, then retry and replay it. Return control totals per phase and date."""
    fact_table, load_paths = _prepare_warehouse_and_loads(spark, data_dir)

    def read_snapshot(phase: str) -> DataFrame:
        return (
            VersionedTable.open(spark, fact_table.root)
            .read()
            .withColumn("phase", F.lit(phase))
        )

    for load_path in load_paths[:-1]:
        load_table(spark, load_path, fact_table.root)
    snapshots = [read_snapshot("before")]
    if load_paths:
        # This load is never committed, and its staged data remains during the retry, as it would after a crash.
        with stage_load(spark, load_paths[-1], fact_table.root):
            snapshots.append(read_snapshot("failed"))
            for phase in ("retried", "replayed"):
                load_table(spark, load_paths[-1], fact_table.root)
                snapshots.append(read_snapshot(phase))
    else:
        snapshots += map(read_snapshot, ("failed", "retried", "replayed"))
    return (
        reduce(DataFrame.unionByName, snapshots)
        .groupBy("phase", "event_date")
        .agg(*control_totals())
    )


_EARLIER_LOADS = (
    "(FROM staged_events WHERE load_id < (SELECT max(load_id) FROM staged_events))"
)
WAREHOUSE_LOAD_RESTART_SQL = f"""
SELECT phase, event_date, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
    coalesce(sum(price), 0) AS price_sum
FROM (SELECT unnest(['before', 'failed']) AS phase, * FROM {sql.apply_loads(_EARLIER_LOADS)}
    UNION ALL SELECT unnest(['retried', 'replayed']), * FROM {sql.apply_loads()})
GROUP BY 1, 2"""


def _load_summary(
    spark: SparkSession,
    data_dir: str,
    summarize: Summarizer,
    key: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Create a summary table from the warehouse events, then upsert the summary of the cleaned raw events."""
    target_path = new_folder(spark, "summary")
    source_path = new_folder(spark, "load")
    run_concurrently(
        spark,
        lambda: create_table(
            target_path,
            summarize(read_table(spark, data_dir, "warehouse_events")),
            partition_by,
        ),
        lambda: write_dataset(
            summarize(clean_events(read_table(spark, data_dir, "raw_events"))),
            source_path,
        ),
    )
    return load_table(spark, source_path, target_path, key).read().drop(*partition_by)


def warehouse_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's session summaries into the session table, replacing whole sessions.

    The table is partitioned by session start date, so partitions with no replaced sessions keep their files.
    """

    def summarize_with_date_parts(events_df: DataFrame) -> DataFrame:
        return session_summary(events_df).withColumns(utc_date_parts("session_start"))

    return _load_summary(
        spark,
        data_dir,
        summarize_with_date_parts,
        key="session_id",
        partition_by=DATE_PARTITIONS,
    )


WAREHOUSE_LOAD_SESSIONS_SQL = f"""
WITH batch AS (FROM {sql.session_summary(sql.clean())} WHERE session_id IS NOT NULL)
SELECT * FROM {sql.session_summary("warehouse_events")} ANTI JOIN batch USING (session_id) UNION ALL FROM batch"""


def warehouse_load_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's daily metrics into the daily table, keyed by date."""
    return _load_summary(spark, data_dir, daily_active_users, key="event_date")


WAREHOUSE_LOAD_DAILY_USERS_SQL = f"""
WITH batch AS {sql.daily_users(sql.clean())}
SELECT * FROM {sql.daily_users("warehouse_events")} ANTI JOIN batch USING (event_date) UNION ALL FROM batch"""


def _refresh_after_each_load[Summary](
    spark: SparkSession,
    data_dir: str,
    refresh: Callable[[VersionedTable, str], Summary],
) -> Summary:
    """Refresh a summary for each fact table version. Versions are immutable, so the next load runs concurrently."""
    fact_table, load_paths = _prepare_warehouse_and_loads(spark, data_dir)
    root = new_folder(spark, "summary")
    for load_path in load_paths:
        _, fact_table = run_concurrently(
            spark,
            partial(refresh, fact_table, root),
            partial(load_table, spark, load_path, fact_table.root),
        )
    return refresh(fact_table, root)


def incremental_session_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the reconstructed sessions after each load, recomputing only the affected users."""
    return (
        _refresh_after_each_load(spark, data_dir, refresh_rebuilt_sessions)
        .read()
        .drop(*DATE_PARTITIONS)
    )


INCREMENTAL_SESSION_REFRESH_SQL = f"""
SELECT reconstructed_session_id, user_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
    count(*) AS event_count, {sql.PURCHASES} AS purchase_count, {sql.REVENUE} AS session_revenue
FROM {sql.rebuilt(sql.apply_loads())} GROUP BY 1, 2"""


def incremental_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily category metrics after each load, recomputing only the dates that changed."""
    return _refresh_after_each_load(
        spark, data_dir, partial(refresh_by_date, summarize=daily_category_figures)
    ).read()


INCREMENTAL_DAILY_REFRESH_SQL = f"""
SELECT event_date, category, count(DISTINCT user_id) AS users, count(*) AS event_count,
    {sql.PURCHASES} AS purchases, {sql.REVENUE} AS revenue
FROM {sql.apply_loads()} GROUP BY 1, 2"""


def warehouse_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a star schema after each load, and return its facts joined to the user and product dimensions."""
    catalog_df = read_table(spark, data_dir, "product_catalog")
    return join_dimensions(
        _refresh_after_each_load(
            spark,
            data_dir,
            lambda fact_table, root: update_star_schema(fact_table, catalog_df, root),
        )
    )


# The joined star schema rows without the two surrogate keys, whose values are arbitrary.
STAR_VALUES_SQL = f"""
SELECT event_id, event_type, e.price, event_timestamp, user_id, min(event_date) OVER own AS user_first_date,
    max(event_date) OVER own AS user_last_date, e.product_id, c.product_id IS NOT NULL AS in_catalog,
    c.category AS catalog_category, c.price AS list_price
FROM {sql.apply_loads()} e LEFT JOIN product_catalog c ON e.product_id = c.product_id WINDOW own AS (PARTITION BY user_id)"""


def erase_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply user erasure requests to a copy of the warehouse, and summarize its four tables."""
    folder = new_folder(spark, "warehouse")
    database = create_unique_database(spark)
    store = FileStore(spark, folder)
    store.make_own_folder()
    events_df = read_table(spark, data_dir, "warehouse_events")
    publish_warehouse(
        create_table(f"{folder}/{FACT_EVENTS}", events_df, DATE_PARTITIONS),
        folder,
        database,
    )
    for superseded_path in erasure.erase_users(
        read_table(spark, data_dir, "erasure_requests"), folder, database
    ):
        store.remove_inside_own_folder(superseded_path)
    tables = open_release(spark, folder)

    def summarize_table(name: str, group_key: Column, *aggregates: Column) -> DataFrame:
        aliased_aggs = [
            agg.alias(alias)
            for agg, alias in zip(
                aggregates, ("event_count", "revenue", "users", "duration_sec")
            )
        ]
        grouped = (
            tables[name]
            .read()
            .groupBy(
                F.lit(name).alias("table_name"),
                group_key.cast("string").alias("group_key"),
            )
        )
        return grouped.agg(F.count("*").alias("row_count"), *aliased_aggs)

    event_date = F.col("event_date")
    user_count = F.count_distinct("user_id")
    event_count = F.sum("event_count")
    duration = F.sum("session_duration_sec")
    summaries = [
        summarize_table(FACT_EVENTS, event_date, F.count("*"), revenue(), user_count),
        summarize_table(
            SESSION_SUMMARY,
            utc_date("session_start"),
            event_count,
            total("session_revenue"),
            user_count,
            duration,
        ),
        summarize_table(
            DAILY_ACTIVE_USERS, event_date, event_count, total("revenue"), F.sum("dau")
        ),
        summarize_table(
            CATEGORY_PERFORMANCE,
            F.col("category"),
            F.sum("total_events"),
            total("revenue"),
        ),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), summaries)


ERASE_USERS_SQL = f"""
WITH facts AS (FROM warehouse_events ANTI JOIN erasure_requests USING (user_id)),
days AS (SELECT event_date::VARCHAR AS group_key, count(*) AS event_count, {sql.REVENUE} AS revenue,
    count(DISTINCT user_id) AS users FROM facts GROUP BY 1)
SELECT 'fact_events' AS table_name, group_key, event_count AS row_count, event_count, revenue, users,
    NULL::BIGINT AS duration_sec FROM days
UNION ALL SELECT 'daily_active_users', group_key, 1, event_count, revenue, users, NULL FROM days
UNION ALL SELECT 'category_performance', category, 1, count(*), {sql.REVENUE}, NULL, NULL FROM facts GROUP BY 2
UNION ALL SELECT 'session_summary', {sql.utc_date("session_start")}::VARCHAR, count(*), sum(event_count)::BIGINT,
    coalesce(sum(session_revenue), 0), count(DISTINCT user_id), sum(session_duration_sec)::BIGINT
FROM {sql.session_summary("facts")} GROUP BY 2"""


def backfill_date_range(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2026, 1, 10),
    last: date = date(2026, 1, 13),
) -> DataFrame:
    """Overwrite a date range in the fact table from the raw events, and return the table."""
    return backfill(
        _copy_warehouse(spark, data_dir),
        read_table(spark, data_dir, "raw_events"),
        first,
        last,
    ).read()


BACKFILL_DATE_RANGE_SQL = f"""
SELECT {sql.FACT_COLUMNS} FROM warehouse_events WHERE event_date NOT BETWEEN '2026-01-10' AND '2026-01-13'
UNION ALL SELECT {sql.FACT_COLUMNS} FROM {sql.clean()} WHERE event_date BETWEEN '2026-01-10' AND '2026-01-13'"""


def load_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each pending load would insert, replace and quarantine."""
    staged_df = read_table(spark, data_dir, "staged_events")
    return audits.load_change_audit(
        read_table(spark, data_dir, "warehouse_events"), staged_df
    )


LOAD_CHANGE_AUDIT_SQL = """
WITH delivered AS (SELECT event_id, event_date, NULL AS delivery FROM warehouse_events
    UNION ALL SELECT event_id, event_date, load_id FROM staged_events),
removed AS (SELECT load_id, event_id, event_date
    FROM (SELECT DISTINCT load_id, event_id FROM staged_events) JOIN delivered USING (event_id)
    WHERE delivery IS NULL OR delivery < load_id
    QUALIFY delivery IS NOT DISTINCT FROM max(delivery) OVER (PARTITION BY load_id, event_id)),
loads AS (SELECT load_id, count(*) FILTER (staged) AS staged_rows, count(*) - count(event_id) AS set_aside_rows,
        count(DISTINCT event_id) - count(DISTINCT event_id) FILTER (NOT staged) AS new_ids,
        count(DISTINCT event_id) FILTER (NOT staged) AS replaced_ids, count(*) FILTER (NOT staged) AS removed_rows,
        count(DISTINCT event_date) FILTER (event_id IS NOT NULL) AS dates_touched
    FROM (SELECT *, false AS staged FROM removed
        UNION ALL SELECT load_id, event_id, event_date, true FROM staged_events)
    GROUP BY 1)
SELECT *, ((SELECT count(*) FROM warehouse_events)
    + sum(staged_rows - set_aside_rows - removed_rows) OVER (ORDER BY load_id))::BIGINT AS rows_after
FROM loads"""


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse events against freshly cleaned raw events, per date."""
    source_df = clean_events(read_table(spark, data_dir, "raw_events"))
    return audits.warehouse_reconciliation(
        source_df, read_table(spark, data_dir, "warehouse_events")
    )


WAREHOUSE_RECONCILIATION_SQL = f"""
SELECT coalesce(s.event_date, w.event_date) AS event_date,
    CASE WHEN w.event_id IS NULL THEN 'only_source' WHEN copies > 1 THEN 'repeated'
        WHEN s.event_id IS NULL THEN 'only_warehouse'
        WHEN s.content IS NOT DISTINCT FROM w.content THEN 'same' ELSE 'different' END AS status,
    count(*) AS event_ids
FROM (SELECT event_id, event_date, ({sql.EVENT_COLUMNS}) AS content FROM {sql.clean()} WHERE event_id IS NOT NULL) s
FULL JOIN (SELECT event_id, min(event_date) AS event_date, count(*) AS copies, any_value(({sql.EVENT_COLUMNS})) AS content
    FROM warehouse_events WHERE event_id IS NOT NULL GROUP BY 1) w ON s.event_id = w.event_id
GROUP BY 1, 2"""


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and crawl the four warehouse datasets, then count rows and columns per partition via the catalog."""
    folder = new_folder(spark, "processed")
    publish_datasets(read_table(spark, data_dir, "warehouse_events"), folder)

    def summarize_partitions(table: CrawledTable) -> DataFrame:
        df = spark.table(table.qualified_name)
        return (
            df.groupBy(*table.partition_by)
            .count()
            .select(
                F.lit(table.name).alias("table_name"),
                partition_name(
                    {name: F.col(name) for name in table.partition_by}
                ).alias("partition_name"),
                F.col("count").alias("row_count"),
                F.lit(len(df.columns)).alias("column_count"),
            )
        )

    return reduce(
        DataFrame.unionByName,
        map(summarize_partitions, crawl(spark, folder, create_unique_database(spark))),
    )


CATALOG_REGISTER_SQL = f"""
SELECT 'fact_events' AS table_name, 'year=' || year || '/month=' || month || '/day=' || day AS partition_name,
    count(*) AS row_count, 12 AS column_count FROM warehouse_events GROUP BY 2
UNION ALL SELECT 'session_summary', '', count(*), 9 FROM {sql.session_summary("warehouse_events")}
UNION ALL SELECT 'daily_active_users', '', count(*), 4 FROM {sql.daily_users("warehouse_events")}
UNION ALL SELECT 'category_performance', '', count(*), 5 FROM {sql.categories("warehouse_events")}"""
