"""Maintenance of date-partitioned tables: date range backfills and small file compaction."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import control_totals
from shoptrail.functions.partitions import to_epoch_day, partition_day
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.skew import lookup
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import ScratchFolder

TARGET_FILE_BYTES = 128 * 1024 * 1024


def backfill(
    facts: VersionedTable, raw: DataFrame, start: date, end: date
) -> VersionedTable:
    """Overwrite the partitions from ``start`` to ``end`` inclusive with their cleaned ``raw`` rows, in one commit.

    All of ``raw`` is cleaned, since deduplication and medians span dates. A date without clean rows ends
    up empty, and files outside the range are left untouched.
    """
    if start > end:
        raise ValueError(f"The range starts on {start}, after its end on {end}.")
    partitions = [
        name
        for name in facts.partitions
        if to_epoch_day(start) <= partition_day(name) <= to_epoch_day(end)
    ]
    return facts.replace_partitions(
        partitions, clean_events(raw).filter(F.col("event_date").between(start, end))
    )


def partition_file_stats(table: VersionedTable) -> DataFrame:
    """Return the number of ``files`` and ``bytes`` per partition, using only the file listing."""
    listing = table.list_files()
    return listing.groupBy(*table.partition_by).agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )


def compact(
    table: VersionedTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> VersionedTable:
    """Compact the partitions that have more files than their size requires, in one job and one commit.

    Each output file gets its own task. Rows are distributed by a hash of their source file and row index, which
    also spreads identical rows and is deterministic across task retries.
    """
    target_files = F.col("_needed")
    fragmented = (
        partition_file_stats(table)
        .withColumn("_needed", F.ceil(F.col("bytes") / target_file_bytes))
        .filter(F.col("files") > target_files)
        .select(table.partition_of_row().alias("_partition"), target_files)
        .withColumn(
            "_first_task",
            F.sum(target_files).over(Window.orderBy("_partition")) - target_files,
        )
    )
    with ScratchFolder(table.spark, "compaction") as scratch:
        fragmented = scratch.keep(fragmented)
        file_counts = dict(fragmented.select("_partition", target_files).collect())
        if not file_counts:
            return table
        position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
        df = table.read(file_counts).withColumns(
            {"_partition": table.partition_of_row(), "_origin": position_hash}
        )
        task_id = (F.col("_first_task") + F.pmod("_origin", target_files)).cast("int")
        repartitioned = lookup(df, fragmented, ["_partition"]).repartitionById(
            sum(file_counts.values()), task_id
        )
        return table.replace_partitions(file_counts, repartitioned, regroup=False)


def compaction_report(before: VersionedTable, after: VersionedTable) -> DataFrame:
    """Return each event date's control totals after compaction, and its file counts before and after."""
    keys = list(after.partition_by)
    report = after.read().groupBy(*keys, "event_date").agg(*control_totals())
    for name, table in (("files_before", before), ("files_after", after)):
        report = report.join(
            partition_file_stats(table).select(*keys, F.col("files").alias(name)), keys
        )
    return report.drop(*keys)
