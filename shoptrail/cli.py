"""Command-line interface with one subcommand per job. Paths may be on any file system that Spark can access."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.cleaning import rejected_rows
from shoptrail.operators.faults import inject_quality_issues
from shoptrail.operators.feed_health import feed_outages
from shoptrail.operators.loading import SchemaMismatchError
from shoptrail.operators.metrics import top_categories
from shoptrail.operators.quality import MAX_DROP_RATE
from shoptrail.plans import batch_etl, file_runs, maintenance, warehouse
from shoptrail.plans.erasure import erase_users
from shoptrail.plans.publishing import publish_warehouse
from shoptrail.plans.star_schema import StarSchemaIntegrityError, update_star_schema
from shoptrail.queries.registry import all_queries
from shoptrail.session import get_spark
from shoptrail.sources import catalog, json_lines
from shoptrail.sources.sinks import write_dataset
from shoptrail.sources.tables import TABLE_SCHEMAS
from shoptrail.sources.versioned import ConcurrentWriteError, VersionedTable
from shoptrail.streaming import activity, feeds
from shoptrail.streaming.ingest import follow_landing_folder

PREVIEW_ROWS = 10

# Maps each stream name to its job and the input table that defines its source schema.
STREAMS = {
    "valid-events": (feeds.valid_event_stream, "raw_events"),
    "daily-active-users": (feeds.daily_active_user_stream, "raw_events"),
    "quality-monitor": (feeds.quality_monitor_stream, "raw_events"),
    "run-queue": (feeds.run_queue_stream, "landing_notices"),
    "sessions": (activity.session_stream, "warehouse_events"),
    "funnel": (activity.funnel_stream, "warehouse_events"),
    "category-windows": (activity.category_window_stream, "warehouse_events"),
    "cart-timeouts": (activity.cart_timeout_stream, "warehouse_events"),
}

_Job = Callable[[SparkSession, argparse.Namespace], None]


def _run_batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean event files as one batch and, if it passes the quality gate, publish facts, aggregates and reports."""
    print(
        json.dumps(
            batch_etl.run_batch_etl(
                spark, args.input, args.output, args.max_dropped_share
            ),
            indent=2,
        )
    )
    daily_users_df = spark.read.parquet(f"{args.output}/{batch_etl.DAILY_ACTIVE_USERS}")
    daily_users_df.orderBy("event_date").show(PREVIEW_ROWS, truncate=False)
    categories_df = spark.read.parquet(
        f"{args.output}/{batch_etl.CATEGORY_PERFORMANCE}"
    )
    top_categories(categories_df, PREVIEW_ROWS).show(truncate=60)


def _run_per_file(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and validate each event file independently, and publish rows from the files that pass."""
    results_table, _ = file_runs.process_each_file(
        json_lines.read_landed_lines(spark, args.input), args.output
    )
    results_table.read().groupBy("passed").agg(F.count("*").alias("files")).show()


def _quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the event rows rejected during cleaning, along with their rejection reasons."""
    rejected_df = write_dataset(
        rejected_rows(json_lines.read_events(spark, args.input)),
        args.output,
        mode="error",
    )
    rejected_df.groupBy("reason").count().show()


def _inject_faults(spark: SparkSession, args: argparse.Namespace) -> None:
    """Inject known data quality issues into clean Parquet events and write JSON-lines files for testing."""
    dirty_df = inject_quality_issues(
        spark.read.parquet(args.source), args.dirty_rate, args.seed
    )
    dirty_df.drop("fault").write.json(args.output, ignoreNullFields=False)


def _report_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a data quality and schema drift report for each event file, without publishing any events."""
    reports_table = file_runs.report_files(
        json_lines.read_landed_lines(spark, args.input), args.output
    )
    reports_table.read().groupBy("passed", "drift_detected").agg(
        F.count("*").alias("files")
    ).show()


def _show_outages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the most recent feed outages: consecutive hours with row counts far below normal."""
    raw_df = spark.read.schema(TABLE_SCHEMAS["raw_events"]).parquet(args.source)
    feed_outages(raw_df, args.as_of or datetime.now(UTC)).orderBy(
        F.desc("outage_start")
    ).show(PREVIEW_ROWS)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert event files into the warehouse's fact table as they land, resuming where the last run stopped."""
    follow_landing_folder(
        spark, args.input, args.warehouse, args.every
    ).awaitTermination()


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess files that failed the quality gate using aliases for renamed fields, and load those that now pass."""
    listing = json_lines.list_event_files(spark, args.input)
    _print_table_version(
        file_runs.replay_failed_files(
            listing, json_lines.read_listed_lines, args.warehouse, dict(args.alias)
        )
    )


def _trigger(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the files referenced by object-created notifications, and refresh the warehouse's tables and reports."""
    tables = file_runs.landing_to_warehouse(
        json_lines.read_lines(spark, args.notices).toDF("body"),
        json_lines.list_bucket(
            spark, args.bucket, args.bucket_url or f"s3://{args.bucket}"
        ),
        json_lines.read_listed_lines,
        args.warehouse,
        args.database,
    )
    print(*tables.values(), sep="\n")


def _create_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a warehouse table from the schema and rows of a Parquet dataset."""
    if VersionedTable.exists(spark, args.table):
        raise FileExistsError(f"There is a table at {args.table} already.")
    _print_table_version(
        warehouse.create_table(
            args.table, spark.read.parquet(args.source), args.partition_by
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a Parquet batch and upsert it into a warehouse table by key in a single commit."""
    _print_table_version(warehouse.load_table(spark, args.source, args.table, args.key))


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the warehouse's summaries and funnel report after loads, and register its tables in the catalog."""
    fact_table = VersionedTable.open(spark, f"{args.warehouse}/{batch_etl.FACT_EVENTS}")
    print(
        *publish_warehouse(fact_table, args.warehouse, args.database).values(), sep="\n"
    )


def _erase_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove the listed accounts from the warehouse, and list the superseded folders that you must then delete."""
    for folder in erase_users(
        spark.read.parquet(args.accounts), args.warehouse, args.database
    ):
        print(folder)


def _update_star_schema(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a star schema from a fact table, keeping user and product keys stable."""
    star_tables = update_star_schema(
        VersionedTable.open(spark, args.table),
        spark.read.parquet(args.catalog),
        args.output,
    )
    for table in star_tables.values():
        _print_table_version(table)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite a date range in a fact table with cleaned rows from the event files."""
    raw_df = json_lines.read_events(spark, args.input)
    _print_table_version(
        maintenance.backfill(
            VersionedTable.open(spark, args.table), raw_df, args.first, args.last
        )
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files of a warehouse table."""
    _print_table_version(maintenance.compact(VersionedTable.open(spark, args.table)))


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the data folders no longer referenced by the latest versions of a warehouse table."""
    for folder in VersionedTable.open(spark, args.table).unused_folders(
        args.keep_versions
    ):
        print(folder)


def _crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create or update catalog tables for the Parquet datasets in a folder."""
    for table in catalog.crawl(spark, args.folder, args.database):
        print(
            f"{table.qualified_name}: added {list(table.added)}, vanished {list(table.vanished)}"
        )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as Parquet files arrive in a folder."""
    job, source_table = STREAMS[args.name]
    stream_df = spark.readStream.schema(TABLE_SCHEMAS[source_table]).parquet(
        args.source
    )
    job(stream_df, args.table).start(args.every).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a registered query over a folder of input tables, show the result and optionally save it."""
    result_df = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df = write_dataset(result_df, args.output, mode="error")
    result_df.show(PREVIEW_ROWS, truncate=60)


def _print_table_version(table: VersionedTable) -> None:
    print(f"{table.root} is at version {table.version}.")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoptrail", description=__doc__)
    parser.add_argument(
        "--shuffle-partitions",
        type=int,
        help="at least one per core; a stream keeps its first value",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: _Job, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option, help_text in required_options.items():
            subparser.add_argument(
                f"--{option.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    events_help = "a JSON-lines file, or a folder of them"
    landing_help = "the folder in which event files land"
    source_help = "a folder of Parquet files"
    output_help = "the folder to write to"
    new_output_help = "a new folder to write to"
    table_help = "the table's folder"
    warehouse_help = "the folder that holds the warehouse's tables"

    run_parser = add_command("run", _run_batch, input=events_help, output=output_help)
    run_parser.add_argument(
        "--max-dropped-share",
        type=float,
        default=MAX_DROP_RATE,
        help="the quality gate's limit",
    )
    add_command("run-files", _run_per_file, input=landing_help, output=output_help)
    add_command("report-files", _report_files, input=landing_help, output=output_help)
    outages_parser = add_command(
        "outages",
        _show_outages,
        source="a folder of Parquet files with a landed_at column",
    )
    outages_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="the time to judge up to, UTC unless it says",
    )
    add_command("quarantine", _quarantine, input=events_help, output=new_output_help)
    inject_parser = add_command(
        "spoil", _inject_faults, source=source_help, output=new_output_help
    )
    inject_parser.add_argument(
        "--dirty-rate",
        type=float,
        default=0.05,
        help="the share of rows that get a fault",
    )
    inject_parser.add_argument("--seed", type=int, default=42)

    ingest_parser = add_command(
        "ingest", _ingest, input=landing_help, warehouse=warehouse_help
    )
    replay_parser = add_command(
        "replay", _replay, input=landing_help, warehouse=warehouse_help
    )
    replay_parser.add_argument(
        "--alias",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "FIELD"),
        help="may repeat",
    )
    notices_help = "files with one notification per line"
    trigger_parser = add_command(
        "trigger",
        _trigger,
        notices=notices_help,
        bucket="the landing bucket's name",
        warehouse=warehouse_help,
    )
    trigger_parser.add_argument(
        "--bucket-url", help="where Spark reaches the bucket, if not at s3://BUCKET"
    )

    create_table_parser = add_command(
        "create-table", _create_table, source=source_help, table=table_help
    )
    create_table_parser.add_argument(
        "--partition-by", nargs="+", default=[], help="such as: year month day"
    )
    load_parser = add_command("load", _load, source=source_help, table=table_help)
    load_parser.add_argument(
        "--key",
        nargs="+",
        default=["event_id"],
        help="the key columns; event_id by default",
    )
    publish_parser = add_command("publish", _publish, warehouse=warehouse_help)
    erase_parser = add_command(
        "erase",
        _erase_accounts,
        accounts="a folder of Parquet files with a user_id column",
        warehouse=warehouse_help,
    )
    add_command(
        "star",
        _update_star_schema,
        table=table_help,
        catalog="the product catalog, as Parquet",
        output=output_help,
    )
    backfill_parser = add_command(
        "backfill", _backfill, input=events_help, table=table_help
    )
    for bound in ("first", "last"):
        backfill_parser.add_argument(
            f"--{bound}",
            type=date.fromisoformat,
            required=True,
            help=f"the {bound} date to replace",
        )
    add_command("compact", _compact, table=table_help)
    add_command("unused", _list_unused_folders, table=table_help).add_argument(
        "--keep-versions", type=int, default=1
    )
    crawl_parser = add_command(
        "crawl", _crawl, folder="the folder that holds the data sets"
    )

    stream_parser = add_command("stream", _stream, source=source_help, table=table_help)
    stream_parser.add_argument("name", choices=STREAMS)
    query_parser = add_command(
        "query", _query, data_dir="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help=", ".join(all_queries())
    )
    query_parser.add_argument(
        "--output", help="a new folder to store the whole result in, as Parquet"
    )

    for subparser in (ingest_parser, stream_parser):
        subparser.add_argument(
            "--every",
            help="keep running, with a batch at this interval, such as '5 minutes'",
        )
    for subparser in (trigger_parser, publish_parser, erase_parser, crawl_parser):
        subparser.add_argument(
            "--database",
            default=catalog.DEFAULT_DATABASE,
            help="the catalog database to register in",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 if the job rejected its input without modifying any table."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_spark(
        shuffle_partitions=args.shuffle_partitions
    )
    if "database" in args and not catalog.is_catalog_persistent(spark):
        print(
            "Warning: without a metastore, the names registered here end with this process.",
            file=sys.stderr,
        )
    try:
        args.job(spark, args)
    except (
        batch_etl.QualityGateError,
        StarSchemaIntegrityError,
        SchemaMismatchError,
        ConcurrentWriteError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
