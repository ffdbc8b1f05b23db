"""Streaming ingestion of event files as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.plans.file_runs import ingest_files, filter_unprocessed_files
from shoptrail.sources.json_lines import empty_file_lines, stream_landed_lines
from shoptrail.streaming.runner import start_stream


def start_ingest(
    lines: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean, validate and upsert each new file from a stream of ``file_id``, ``landed_at`` and ``line``.

    All lines of a file must arrive in the same micro-batch. The checkpoint tracks processed files; a batch
    replayed after a restart replaces its own rows.
    """
    return start_stream(
        lines,
        f"{folder}/checkpoint",
        lambda batch, _: ingest_files(batch, folder),
        trigger_interval,
    )


def follow_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_ingest`, for event files arriving under ``landing_dir``, including zero-byte files."""

    def ingest_batch(batch: DataFrame, _: int) -> None:
        empty_files = filter_unprocessed_files(
            empty_file_lines(batch.sparkSession, landing_dir), folder
        )
        ingest_files(batch.unionByName(empty_files), folder)

    return start_stream(
        stream_landed_lines(spark, landing_dir),
        f"{folder}/checkpoint",
        ingest_batch,
        trigger_interval,
    )
