"""Ingestion queries that process notifications and load landed files into published tables."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.measures import total
from shoptrail.functions.times import utc_date
from shoptrail.operators import landing
from shoptrail.plans import batch_etl, file_runs
from shoptrail.plans.warehouse import create_table
from shoptrail.queries import sql_parts as sql
from shoptrail.schema import DATE_PARTITIONS, FUNNEL_STAGES
from shoptrail.sources.catalog import create_unique_database
from shoptrail.sources.files import FileStore
from shoptrail.sources.json_lines import read_events, write_lines
from shoptrail.sources.sinks import report_to_dataframe
from shoptrail.sources.tables import TABLE_SCHEMAS, read_table
from shoptrail.sources.versioned import VersionedTable
from shoptrail.streaming.ingest import start_ingest
from shoptrail.streaming.replay import replay
from shoptrail.workspace import (
    run_concurrently,
    new_folder,
    output_folder,
    new_temp_folder,
)

# Maps alternative field names used by some producers to their canonical names.
SENDER_ALIASES = {"userId": "user_id", "unit_price": "price"}

_RUN_SUMMARY = (
    "passed boolean, raw_row_count bigint, clean_row_count bigint, fact_rows bigint, fact_days bigint, "
    "fact_price_sum double, session_rows bigint, converted_rows bigint, view_sessions bigint, "
    "cart_sessions bigint, purchase_sessions bigint, user_days bigint, category_rows bigint, revenue double"
)


def _export_landing_lines(spark: SparkSession, data_dir: str) -> str:
    folder = new_temp_folder(spark, "raw")
    write_lines(read_table(spark, data_dir, "landing_lines"), folder)
    return folder


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read landed events from JSON Lines files using the fixed schema, preserving corrupt records."""
    return read_events(spark, _export_landing_lines(spark, data_dir))


JSON_INGEST_SQL = f"SELECT {sql.EVENT_COLUMNS}, corrupt_line FROM {sql.PARSED_LINES}"


def batch_etl_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ETL job on all landed lines as one batch and return a single-row summary of its outputs."""
    output_dir = output_folder(spark, output_dir)
    try:
        metrics = batch_etl.run_batch_etl(
            spark, _export_landing_lines(spark, data_dir), output_dir
        )
        metrics |= _measure_outputs(spark, output_dir)
    except batch_etl.QualityGateError as error:
        metrics = error.report
    return report_to_dataframe(spark, metrics, StructType.fromDDL(_RUN_SUMMARY))


def _measure_outputs(spark: SparkSession, output_dir: str) -> dict:
    facts = spark.read.schema(TABLE_SCHEMAS["warehouse_events"]).parquet(
        f"{output_dir}/{batch_etl.FACT_EVENTS}"
    )

    def make_agg_task(dataset: str, *agg_exprs: Column) -> Callable[[], Row]:
        return (
            lambda: spark.read.parquet(f"{output_dir}/{dataset}")
            .agg(*agg_exprs)
            .first()
        )

    row_count = F.count("*")
    fact_days = F.count_distinct(*DATE_PARTITIONS).alias("fact_days")
    metric_rows = run_concurrently(
        spark,
        facts.agg(
            row_count.alias("fact_rows"),
            fact_days,
            F.sum("price").alias("fact_price_sum"),
        ).first,
        make_agg_task(
            batch_etl.SESSION_SUMMARY,
            row_count.alias("session_rows"),
            F.count_if("converted").alias("converted_rows"),
        ),
        make_agg_task(batch_etl.DAILY_ACTIVE_USERS, F.sum("dau").alias("user_days")),
        make_agg_task(
            batch_etl.CATEGORY_PERFORMANCE,
            row_count.alias("category_rows"),
            F.sum("revenue").alias("revenue"),
        ),
    )
    funnel = json.loads(FileStore(spark, output_dir).read_text(batch_etl.FUNNEL_REPORT))
    return funnel | {
        name: value for row in metric_rows for name, value in row.asDict().items()
    }


BATCH_ETL_RUN_SQL = f"""
WITH raw AS (SELECT *, 1 AS batch FROM {sql.PARSED_LINES}), clean AS {sql.clean("raw")}
SELECT passed, raw_row_count, clean_row_count, written.*
FROM {sql.verdicts("raw", "clean", "(SELECT 1 AS batch)", "batch")} LEFT JOIN (
    FROM (SELECT count(*) AS fact_rows, count(DISTINCT event_date) AS fact_days, sum(price) AS fact_price_sum
        FROM clean)
    POSITIONAL JOIN (SELECT count(*) AS session_rows, count(*) FILTER (converted) AS converted_rows
        FROM {sql.session_summary("clean")})
    POSITIONAL JOIN {sql.funnel("clean")}
    POSITIONAL JOIN (SELECT sum(dau)::BIGINT AS user_days FROM {sql.daily_users("clean")})
    POSITIONAL JOIN (SELECT count(*) AS category_rows, sum(revenue) AS revenue FROM {sql.categories("clean")})
) written ON passed"""


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse notifications into a manifest of runs with their input and output paths."""
    return landing.parse_notifications(
        read_table(spark, data_dir, "landing_notices").drop("received_at")
    )


LANDING_MANIFEST_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.PARSED_NOTIFICATIONS}"


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile event files with notifications, flagging missing files and missing or duplicate notifications."""
    listing = read_table(spark, data_dir, "landing_files")
    return landing.reconcile_landing_files(
        listing, read_table(spark, data_dir, "landing_notices")
    )


LANDING_RECONCILIATION_SQL = f"""
SELECT bucket, object_key, file_id, count(notice_id) AS announcements, min(received_at) AS first_received_at,
    CASE WHEN file_id IS NULL THEN 'missing_file' WHEN count(notice_id) = 0 THEN 'unannounced'
        WHEN count(notice_id) = 1 THEN 'ok' ELSE 'repeated' END AS status
FROM (FROM landing_files WHERE {sql.IS_EVENT_FILE}) FULL JOIN {sql.PARSED_NOTIFICATIONS} USING (bucket, object_key)
GROUP BY 1, 2, 3"""


_EVENT_FILES_SQL = f"FROM landing_files WHERE {sql.IS_EVENT_FILE}"


def _make_line_reader(spark: SparkSession, data_dir: str) -> file_runs.LineReader:
    return lambda files: landing.get_landed_lines(
        files, read_table(spark, data_dir, "landing_lines")
    )


def _read_event_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _make_line_reader(spark, data_dir)(
        landing.filter_event_files(read_table(spark, data_dir, "landing_files"))
    )


def _file_runs_sql(files_sql: str, lines_sql: str = sql.PARSED_LINES) -> str:
    return f"""WITH files AS ({files_sql}), raw AS (FROM {lines_sql} SEMI JOIN files USING (file_id)),
clean AS {sql.clean("raw", "file_id")}, verdicts AS {sql.verdicts("raw", "clean", "files", "file_id")},
accepted AS (FROM clean SEMI JOIN (FROM verdicts WHERE passed) USING (file_id)),
latest AS (FROM accepted JOIN files USING (file_id) WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, file_id DESC) = 1)"""


def per_file_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process each event file as a separate batch and return its quality gate result and published totals."""
    quality_results, events = file_runs.process_each_file(
        _read_event_file_lines(spark, data_dir), output_folder(spark, output_dir)
    )
    published_totals = (
        events.read()
        .groupBy("file_id")
        .agg(
            F.count("*").alias("published_rows"),
            total("price").alias("published_price_sum"),
        )
    )
    return (
        quality_results.read()
        .select(
            "file_id",
            "raw_row_count",
            "clean_row_count",
            "rows_dropped_pct",
            "duplicate_rate_raw",
            "passed",
        )
        .join(published_totals, "file_id", "left")
        .fillna(0)
    )


PER_FILE_RUNS_SQL = f"""{_file_runs_sql(_EVENT_FILES_SQL)}
SELECT file_id, raw_row_count, clean_row_count, rows_dropped_pct, duplicate_rate_raw, passed,
    count(user_id) AS published_rows, coalesce(sum(price), 0) AS published_price_sum
FROM verdicts LEFT JOIN accepted USING (file_id) GROUP BY ALL"""


def file_quality_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the full quality report for each event file, including empty files."""
    report_table = file_runs.report_files(
        _read_event_file_lines(spark, data_dir), output_folder(spark, output_dir)
    )
    reports = report_table.read().drop(
        "landed_at", "repaired_lines", "run_timestamp", *DATE_PARTITIONS
    )
    clean_null_rate_columns = [
        name for name in reports.columns if name.startswith("null_rate_clean_")
    ]
    trailing_columns = [
        "missing_columns",
        "unexpected_columns",
        "drift_detected",
        *clean_null_rate_columns,
        "passed",
    ]
    return reports.select(*reports.drop(*trailing_columns).columns, *trailing_columns)


def _null_rates_sql(side: str, columns: str) -> str:
    rate_template = sql.rounded_ratio(
        f"count({side}.file_id) - count({{name}})", f"count({side}.file_id)"
    )
    return ", ".join(
        f"{rate_template.format(name=name)} AS null_rate_{side}_{name}"
        for name in columns.split()
    )


FILE_QUALITY_REPORTS_SQL = f"""{_file_runs_sql(_EVENT_FILES_SQL)}
SELECT file_id, raw_row_count, clean_row_count, raw_row_count - clean_row_count AS rows_dropped, rows_dropped_pct,
    of_raw.* EXCLUDE (file_id, unknown_types), duplicate_rate_raw,
    {sql.rounded_ratio("unknown_types", "raw_row_count")} AS invalid_event_type_rate_raw,
    coalesce(missing_columns, []) AS missing_columns, coalesce(unexpected_columns, []) AS unexpected_columns,
    coalesce(drift_detected, false) AS drift_detected, of_clean.* EXCLUDE (file_id), passed
FROM verdicts LEFT JOIN {sql.FILE_DRIFT} USING (file_id)
JOIN (SELECT file_id, {_null_rates_sql("raw", "user_id event_timestamp price product_id")},
        count(*) FILTER (NOT {sql.IS_KNOWN_EVENT_TYPE}) AS unknown_types
    FROM files LEFT JOIN raw USING (file_id) GROUP BY 1) of_raw USING (file_id)
JOIN (SELECT file_id, {_null_rates_sql("clean", "user_id event_timestamp price")}
    FROM files LEFT JOIN clean USING (file_id) GROUP BY 1) of_clean USING (file_id)"""


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event files into a new fact table in arrival order, restarting the query partway through."""
    folder = new_folder(spark, "warehouse")
    replay(
        _read_event_file_lines(spark, data_dir),
        lambda stream: start_ingest(stream, folder).awaitTermination(),
        arrival=F.col("landed_at"),
    )
    return (
        VersionedTable.open(spark, f"{folder}/{batch_etl.FACT_EVENTS}")
        .read()
        .drop("landed_at")
    )


INCREMENTAL_INGEST_SQL = f"""{_file_runs_sql(_EVENT_FILES_SQL)}
SELECT {sql.FACT_COLUMNS}, file_id FROM latest"""


def replay_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all event files, replay failed files with field aliases applied, and return each replay's result."""
    folder = new_folder(spark, "warehouse")
    file_runs.ingest_files(_read_event_file_lines(spark, data_dir), folder)
    failed_reports = file_runs.read_file_reports(spark, folder).filter("NOT passed")
    listing = read_table(spark, data_dir, "landing_files")
    facts = file_runs.replay_failed_files(
        listing, _make_line_reader(spark, data_dir), folder, SENDER_ALIASES
    ).read()

    fact_totals = facts.groupBy("file_id").agg(
        F.count("*").alias("live_rows"), total("price").alias("live_price_sum")
    )
    return (
        file_runs.read_file_reports(spark, folder)
        .select(
            "file_id",
            "repaired_lines",
            "raw_row_count",
            "clean_row_count",
            "rows_dropped_pct",
            "passed",
        )
        .join(failed_reports, "file_id", "left_semi")
        .join(fact_totals, "file_id", "left")
        .fillna(0)
        .withColumn("table_rows", facts.agg(F.count("*")).scalar())
    )


def _aliased_sql(alias: str, field: str) -> tuple[str, str]:
    """Return a SQL predicate for failed-file lines that need the alias, and a JSON patch copying it to ``field``."""
    predicate = f"file_id IN (FROM failed) AND json_exists(document, '{alias}') AND NOT json_exists(document, '{field}')"
    return (
        predicate,
        f"CASE WHEN {predicate} THEN json_object('{field}', document -> '{alias}') ELSE '{{}}' END",
    )


_NEEDS_ALIAS, _PATCHES = zip(
    *[_aliased_sql(alias, field) for alias, field in SENDER_ALIASES.items()]
)
_REPAIRED_DOCUMENTS = f"""(SELECT * REPLACE (CASE WHEN {" OR ".join(_NEEDS_ALIAS)}
    THEN json_merge_patch(document, {", ".join(_PATCHES)})::VARCHAR ELSE document END AS document)
    FROM {sql.JSON_DOCUMENTS})"""
REPLAY_FAILED_FILES_SQL = f"""
WITH failed AS MATERIALIZED ({_file_runs_sql(_EVENT_FILES_SQL)} SELECT file_id FROM verdicts WHERE NOT passed),
repairs AS (SELECT file_id, count(*) FILTER ({" OR ".join(_NEEDS_ALIAS)}) AS repaired_lines
    FROM {sql.JSON_DOCUMENTS} SEMI JOIN failed USING (file_id) GROUP BY 1)
FROM ({_file_runs_sql(_EVENT_FILES_SQL, sql.parsed_lines(_REPAIRED_DOCUMENTS))}
    SELECT file_id, repaired_lines, raw_row_count, clean_row_count, rows_dropped_pct, passed,
        count(event_id) AS live_rows, coalesce(sum(price), 0) AS live_price_sum,
        (SELECT count(*) FROM latest) AS table_rows
    FROM verdicts JOIN repairs USING (file_id) LEFT JOIN latest USING (file_id) GROUP BY 1, 2, 3, 4, 5, 6)"""


def _load_notified_files(
    spark: SparkSession, data_dir: str, folder: str
) -> dict[str, str]:
    create_table(
        f"{folder}/{batch_etl.FACT_EVENTS}",
        read_table(spark, data_dir, "warehouse_events"),
        DATE_PARTITIONS,
    )
    notifications = read_table(spark, data_dir, "landing_notices")
    listing = read_table(spark, data_dir, "landing_files")
    return file_runs.landing_to_warehouse(
        notifications,
        listing,
        _make_line_reader(spark, data_dir),
        folder,
        create_unique_database(spark),
    )


def landing_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load notified files into a copy of the warehouse and query the refreshed tables through the catalog."""
    tables = _load_notified_files(spark, data_dir, new_folder(spark, "warehouse"))
    sessions = spark.table(tables[batch_etl.SESSION_SUMMARY]).withColumn(
        "event_date", utc_date("session_start")
    )
    daily_sessions = sessions.groupBy("event_date").agg(
        F.count("*").alias("sessions_started")
    )
    daily_users = spark.table(tables[batch_etl.DAILY_ACTIVE_USERS])
    return daily_users.join(daily_sessions, "event_date", "left").fillna(
        {"sessions_started": 0}
    )


_LOADED_FACTS_SQL = f"""
{_file_runs_sql(f"FROM landing_files SEMI JOIN {sql.PARSED_NOTIFICATIONS} USING (bucket, object_key)")},
facts AS (SELECT {sql.FACT_COLUMNS} FROM warehouse_events ANTI JOIN latest USING (event_id)
    UNION ALL SELECT {sql.FACT_COLUMNS} FROM latest)"""
LANDING_TO_WAREHOUSE_SQL = f"""{_LOADED_FACTS_SQL}
SELECT event_date, dau, days.event_count, revenue, count(session_start) AS sessions_started
FROM {sql.daily_users("facts")} days
LEFT JOIN {sql.session_summary("facts")} ON event_date = {sql.utc_date("session_start")} GROUP BY ALL"""


def landing_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load notified files into a copy of the warehouse and return category performance with funnel counts."""
    folder = new_folder(spark, "warehouse")
    categories = spark.table(
        _load_notified_files(spark, data_dir, folder)[batch_etl.CATEGORY_PERFORMANCE]
    )
    funnel = json.loads(FileStore(spark, folder).read_text(batch_etl.FUNNEL_REPORT))
    return categories.withColumns(
        {stage: F.lit(funnel[stage]).cast("long") for stage in FUNNEL_STAGES}
    )


LANDING_TO_REPORTS_SQL = f"""{_LOADED_FACTS_SQL}
SELECT * FROM {sql.categories("facts")}, {sql.funnel("facts")}"""
