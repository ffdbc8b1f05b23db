"""Read and write JSON Lines event files and list the contents of landing buckets."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.object_keys import EVENT_FILE_SUFFIX
from shoptrail.operators.landing import parse_event_lines
from shoptrail.sources.files import FileStore, list_input_files, escape_glob

_EVENT_FILES = {
    "pathGlobFilter": f"*{EVENT_FILE_SUFFIX}",
    "recursiveFileLookup": "true",
}


def read_events(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read raw events with the fixed schema, plus ``corrupt_line``. Malformed lines never fail the read."""
    return parse_event_lines(read_lines(spark, paths))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read files or directories as text, one ``line`` per row. Large files are split across tasks."""
    reader = spark.read.option("recursiveFileLookup", "true")
    return reader.text(paths if isinstance(paths, str) else list(paths)).toDF("line")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column as text files to a new directory."""
    lines.select("line").write.text(path)


def read_landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all event files under ``folder``, with each file's ``file_id`` and ``landed_at``.

    A zero-byte file yields one blank line.
    """
    return _with_file_metadata(
        spark.read.options(**_EVENT_FILES).text(folder)
    ).unionByName(empty_file_lines(spark, folder))


def stream_landed_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int = 100_000
) -> DataFrame:
    """Stream event file lines, oldest file first. Each new file is delivered once, in a single micro-batch.

    A zero-byte file triggers a micro-batch but produces no rows; see :func:`empty_file_lines`.
    """
    reader = spark.readStream.options(
        **_EVENT_FILES, maxFilesPerTrigger=max_files_per_batch
    )
    return _with_file_metadata(reader.text(folder))


def empty_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return one blank line per zero-byte event file. Spark lists these files, but its readers skip them."""
    files = spark.read.format("binaryFile").options(**_EVENT_FILES).load(folder)
    skipped = (
        list_input_files(files)
        .toDF("file_id")
        .join(files.select(*_file_metadata_columns()), "file_id", "left_anti")
    )
    store = FileStore(spark, folder)
    file_stats = [
        (uri, *store.size_and_time(uri)) for (uri,) in skipped.toLocalIterator()
    ]
    empty_files = spark.createDataFrame(
        file_stats, "file_id string, size long, millis long"
    ).filter(F.col("size") == 0)
    lines = empty_files.select(
        "file_id",
        F.timestamp_millis("millis").alias("landed_at"),
        F.lit("").alias("line"),
    )
    return lines if file_stats else lines.limit(0)


def list_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_id`` and ``landed_at`` of every event file under ``folder`` without opening any files."""
    non_empty_files = (
        spark.read.format("binaryFile")
        .options(**_EVENT_FILES)
        .load(folder)
        .select(*_file_metadata_columns())
    )
    return non_empty_files.unionByName(empty_file_lines(spark, folder).drop("line"))


def list_bucket(spark: SparkSession, bucket: str, url: str) -> DataFrame:
    """Run :func:`list_event_files` on the bucket at ``url``, adding ``bucket`` and ``object_key`` columns."""
    path = F.url_decode(F.replace("file_id", F.lit("+"), F.lit("%2B")))
    key = F.substr(path, F.lit(len(FileStore(spark, url).qualified_folder()) + 2))
    return list_event_files(spark, url).withColumns(
        {"bucket": F.lit(bucket), "object_key": key}
    )


def read_listed_lines(files: DataFrame) -> DataFrame:
    """Like :func:`read_landed_lines`, for the files listed for one run. Collects their paths to the driver."""
    paths = [escape_glob(unquote(uri)) for (uri,) in files.select("file_id").collect()]
    blank_lines = files.select("file_id", "landed_at", F.lit("").alias("line"))
    return _with_file_metadata(files.sparkSession.read.text(paths)).unionByName(
        blank_lines
    )


def _file_metadata_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    ]


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(*_file_metadata_columns(), F.col("value").alias("line"))
