"""Process each landed file as an independent batch, with its own deduplication, medians and quality verdict.

All files are cleaned and validated together, by jobs that group by file. Functions take the files'
``lines`` (``file_id``, ``landed_at``, ``line``) and store their tables in one folder.

Verdicts are committed last, so an interrupted run can simply be retried. Every step upserts by key, so
nothing is counted twice.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.event_lines import is_blank, normalize_line_layout
from shoptrail.functions.times import utc_date_parts
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.drift import line_drift
from shoptrail.operators.landing import get_notified_files, parse_event_lines
from shoptrail.operators.quality import quality_report
from shoptrail.operators.skew import first_per_key, lookup
from shoptrail.plans.batch_etl import FACT_EVENTS
from shoptrail.plans.publishing import publish_warehouse
from shoptrail.schema import DATE_PARTITIONS, FACT_COLUMNS, ORIGIN_COLUMNS
from shoptrail.sources.catalog import DEFAULT_DATABASE
from shoptrail.sources.key_index import KeyIndex
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import ScratchFolder, run_concurrently

# Tables that file runs maintain alongside the warehouse tables.
FILE_VERDICTS = "file_verdicts"
FILE_REPORTS = "file_reports"
FILE_EVENTS = "file_events"
KEYLESS_EVENTS = "keyless_events"

# A backlog is processed in batches of about this many files, since the reader needs an explicit list of paths.
FILES_PER_RUN = 100_000

# Takes rows of a file listing and returns the lines of those files.
LineReader = Callable[[DataFrame], DataFrame]
Aliases = Mapping[str, str] | None

_FILE = ["file_id"]
_LANDING = ["file_id", "landed_at"]


@dataclass(frozen=True)
class _ValidatedFiles:
    verdicts: DataFrame
    accepted: DataFrame

    def store(self, df: DataFrame, root: str) -> VersionedTable:
        """Replace all rows for these files, passed or failed, with ``df`` in the table at ``root``."""
        table = VersionedTable.open_or_create(
            df.sparkSession, root, df.schema, DATE_PARTITIONS
        )
        return table.upsert(df, _FILE, outgoing=self.verdicts)

    def store_verdicts(self, root: str) -> VersionedTable:
        return self.store(self.verdicts.withColumns(utc_date_parts("landed_at")), root)


def _validate_files(
    lines: DataFrame, scratch: ScratchFolder, aliases: Aliases = None
) -> _ValidatedFiles:
    """Return a quality report on each file's clean rows, and the rows of the passing files. Lines are read once."""
    # Blank lines are not events, but are retained so that a file with only blank lines still gets a report.
    line = F.col("line")
    blank = is_blank(F.col("line"))
    line_columns = {
        "blank": blank,
        "layout": normalize_line_layout(line),
        "line": F.when(blank, "{}").otherwise(line),
    }
    parsed = scratch.keep(
        parse_event_lines(lines.withColumns(line_columns), aliases).drop("corrupt_line")
    )
    raw = parsed.filter("NOT blank")
    clean = clean_events(raw, _LANDING, scratch.keep)

    report = quality_report(raw, clean, _LANDING, expected=parsed.filter("blank"))
    repairs = (
        raw.filter("repaired" if aliases else "false")
        .groupBy(*_LANDING)
        .agg(F.count("*").alias("repaired_lines"))
    )
    verdicts = scratch.keep(
        report.join(
            line_drift(raw.withColumnRenamed("layout", "line"), _LANDING),
            _LANDING,
            "left",
        )
        .join(repairs, _LANDING, "left")
        .fillna({"drift_detected": False, "repaired_lines": 0})
        .withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("missing_columns", "unexpected_columns")
            }
        )
        .withColumn("run_timestamp", F.current_timestamp())
    )
    return _ValidatedFiles(
        verdicts, lookup(clean, verdicts.filter("passed"), _FILE, "left_semi")
    )


def report_files(lines: DataFrame, folder: str) -> VersionedTable:
    """Upsert each file's quality report, including schema drift and the run timestamp. Nothing is published."""
    with ScratchFolder(lines.sparkSession, "file-reports") as scratch:
        return _validate_files(lines, scratch).store_verdicts(
            f"{folder}/{FILE_REPORTS}"
        )


def process_each_file(
    lines: DataFrame, folder: str
) -> tuple[VersionedTable, VersionedTable]:
    """Publish each passing file's clean rows without cross-file deduplication. Returns the verdict and event tables."""
    with ScratchFolder(lines.sparkSession, "file-runs") as scratch:
        validated = _validate_files(lines, scratch)
        events = validated.store(
            validated.accepted.select(*FACT_COLUMNS, *_FILE), f"{folder}/{FILE_EVENTS}"
        )
        return validated.store_verdicts(f"{folder}/{FILE_VERDICTS}"), events


def ingest_files(
    lines: DataFrame, folder: str, aliases: Aliases = None
) -> VersionedTable:
    """Upsert the passing files into the fact table, as if one by one in landing order, and return it.

    Clean rows without an ``event_id`` go to a separate table. ``ORIGIN_COLUMNS`` are added to the fact table
    if missing, so a file processed out of order never overwrites a later correction.
    """
    spark = lines.sparkSession
    has_null_key = F.isnull("event_id")
    with ScratchFolder(spark, "ingest") as scratch:
        validated = _validate_files(lines, scratch, aliases)
        accepted = validated.accepted.select(*FACT_COLUMNS, *_LANDING)
        target = VersionedTable.open_or_create(
            spark, f"{folder}/{FACT_EVENTS}", accepted.schema, DATE_PARTITIONS
        )
        target = target.with_columns(accepted.select(*_LANDING).schema)
        latest = first_per_key(
            accepted.filter(~has_null_key),
            ["event_id"],
            [F.desc(name) for name in ORIGIN_COLUMNS],
        )
        latest, index, _ = run_concurrently(
            spark,
            partial(scratch.keep, latest),
            partial(KeyIndex.of, target, "event_id"),
            partial(
                validated.store,
                accepted.filter(has_null_key),
                f"{folder}/{KEYLESS_EVENTS}",
            ),
        )
        partitions = index.partitions_holding(latest)
        updates = (
            scratch.keep(_drop_superseded_rows(latest, target.read(partitions)))
            if partitions
            else latest
        )
        facts = target.upsert(updates, ["event_id"], within=partitions)
        run_concurrently(
            spark,
            partial(index.add, updates, facts),
            partial(validated.store_verdicts, f"{folder}/{FILE_VERDICTS}"),
        )
    return facts


def _drop_superseded_rows(df: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop rows whose id is already stored from a later file. Batch-loaded rows have no origin and supersede none."""
    origin = F.struct(*ORIGIN_COLUMNS)
    existing = stored.filter(F.isnotnull("landed_at")).select(
        F.col("event_id").alias("_id"), origin.alias("_origin")
    )
    return df.join(
        existing,
        (F.col("event_id") == F.col("_id")) & (F.col("_origin") > origin),
        "left_anti",
    )


def read_file_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest report for each file processed into ``folder``."""
    return (
        VersionedTable.open(spark, f"{folder}/{FILE_VERDICTS}")
        .read()
        .drop(*DATE_PARTITIONS)
    )


def filter_unprocessed_files(files: DataFrame, folder: str) -> DataFrame:
    """Return the ``files`` that have not been processed into ``folder`` since they last landed."""
    if not VersionedTable.exists(files.sparkSession, f"{folder}/{FILE_VERDICTS}"):
        return files
    return files.join(
        read_file_reports(files.sparkSession, folder), _LANDING, "left_anti"
    )


def landing_to_warehouse(
    notices: DataFrame,
    listing: DataFrame,
    read_lines: LineReader,
    folder: str,
    database: str = DEFAULT_DATABASE,
) -> dict[str, str]:
    """Ingest the files in ``listing`` that have a notification but no verdict yet, then publish the warehouse."""
    pending = filter_unprocessed_files(get_notified_files(listing, notices), folder)
    return publish_warehouse(
        _ingest_listed_files(pending, read_lines, folder), folder, database
    )


def replay_failed_files(
    listing: DataFrame, read_lines: LineReader, folder: str, aliases: Aliases
) -> VersionedTable:
    """Reprocess the listed files that failed the quality gate, mapping ``aliases`` to their canonical field names.

    Each file gets a new verdict. Files that now pass are applied in landing order: they overwrite events from
    earlier files, but not from later ones. Returns the fact table.
    """
    failed = read_file_reports(listing.sparkSession, folder).filter("NOT passed")
    return _ingest_listed_files(
        listing.join(failed, _LANDING, "left_semi"), read_lines, folder, aliases
    )


def _ingest_listed_files(
    files: DataFrame, read_lines: LineReader, folder: str, aliases: Aliases = None
) -> VersionedTable:
    with ScratchFolder(files.sparkSession, "backlog") as scratch:
        *_, facts = (
            ingest_files(read_lines(batch), folder, aliases)
            for batch in _split_into_batches(scratch.keep(files))
        )
    return facts


def _split_into_batches(files: DataFrame) -> Iterator[DataFrame]:
    num_batches = files.count() // FILES_PER_RUN + 1
    return (
        files.filter(F.pmod(F.xxhash64("file_id"), F.lit(num_batches)) == index)
        for index in range(num_batches)
    )
