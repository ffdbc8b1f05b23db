"""Register stored data as tables and views in the session catalog. No data is copied or modified."""

import hashlib
import json
import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.partitions import NULL_PARTITION_VALUE
from shoptrail.operators.loading import SchemaMismatchError
from shoptrail.operators.skew import coalesce_to_cores
from shoptrail.sources.files import FileStore, escape_glob
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import ScratchFolder, run_concurrently, new_folder

DEFAULT_DATABASE = "clickstream"

log = logging.getLogger(__name__)

_CRAWL_PROPERTY = "shoptrail.crawl"
_PARQUET_FILES = {"pathGlobFilter": "*.parquet", "mergeSchema": "true"}
# The columns that identify a file across crawls, and the number of new files read per batch.
_FILE_IDENTITY_COLUMNS = ["path", "length", "modificationTime"]
_FILES_PER_READ = 10_000


@dataclass(frozen=True)
class CrawledTable:
    """A registered table and the schema drift found in files added since the previous crawl."""

    name: str
    qualified_name: str
    partition_by: Sequence[str]
    added: Sequence[str] = ()
    vanished: Sequence[str] = ()


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} {location_clause}"
    )


def is_catalog_persistent(spark: SparkSession) -> bool:
    """Return whether other processes can see registered tables; False for Spark's default in-memory catalog."""
    has_custom_catalog = (
        spark.conf.get("spark.sql.catalog.spark_catalog", "builtin") != "builtin"
    )
    return (
        has_custom_catalog
        or spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
    )


def create_unique_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the shared folder and return its name."""
    database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}"
    create_database(spark, database, new_folder(spark, "database"))
    return database


def crawl(
    spark: SparkSession, folder: str, database: str = DEFAULT_DATABASE
) -> list[CrawledTable]:
    """Register each subfolder of ``folder`` that holds Parquet files as a table of the same name."""
    create_database(spark, database)
    subfolders = FileStore(spark, folder).children(folders=True)
    crawl_tasks = [
        partial(register_dataset, spark, f"{folder.rstrip('/')}/{name}", database, name)
        for name in subfolders
    ]
    return [table for table in run_concurrently(spark, *crawl_tasks) if table]


def register_dataset(
    spark: SparkSession, path: str, database: str, name: str
) -> CrawledTable | None:
    """Create or update the table for the Parquet dataset at ``path``. Return None if it has no files.

    New columns and partitions are added. Columns missing from new files are logged and kept, because
    older files still contain them. Only files not seen by an earlier crawl are opened, however old their
    modification times are. The list of seen files is stored under the database location.
    """
    files_df = spark.read.format("binaryFile").options(**_PARQUET_FILES).load(path)
    listing_df = files_df.select(*_FILE_IDENTITY_COLUMNS)
    partition_by = files_df.drop(*_FILE_IDENTITY_COLUMNS, "content").columns
    if listing_df.isEmpty():
        return None

    name = re.sub(r"[^0-9A-Za-z_]", "_", name)
    table = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    added_columns, missing_columns = [], []
    if spark.catalog.tableExists(table):
        added_columns, missing_columns = _crawl_new_files(
            listing_df, table, _seen_files_folder(spark, table, path)
        )
    else:
        schema = spark.read.options(**_PARQUET_FILES).parquet(path).schema
        seen_files_path = f"{spark.catalog.getDatabase(_quote_identifier(database)).locationUri}/_crawled/{name}-{uuid.uuid4().hex}"
        coalesce_to_cores(listing_df).write.parquet(seen_files_path)
        partitioned_by_clause = (
            f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
            if partition_by
            else ""
        )
        properties_clause = f"TBLPROPERTIES ({_quote_literal(_CRAWL_PROPERTY)} = {_quote_literal(json.dumps({'path': path, 'seen': seen_files_path}))})"
        spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet {partitioned_by_clause} LOCATION {_quote_literal(path)} {properties_clause}"
        )

    if partition_by:
        spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)
    return CrawledTable(name, table, partition_by, added_columns, missing_columns)


def _crawl_new_files(
    listing_df: DataFrame, table: str, seen_files_path: str
) -> tuple[list[str], list[str]]:
    """Apply :func:`_evolve_schema` for new files. They are marked as seen last, so an interrupted crawl is safe to retry."""
    spark = listing_df.sparkSession
    with ScratchFolder(spark, "crawl") as scratch:
        seen_files_df = spark.read.schema(listing_df.schema).parquet(seen_files_path)
        new_files_df = scratch.keep(
            listing_df.join(seen_files_df, _FILE_IDENTITY_COLUMNS, "left_anti")
        )
        fields = {}
        for paths in batched(
            (escape_glob(row.path) for row in new_files_df.toLocalIterator()),
            _FILES_PER_READ,
        ):
            for field in (
                spark.read.options(**_PARQUET_FILES, recursiveFileLookup=True)
                .parquet(*paths)
                .schema
            ):
                if fields.setdefault(field.name, field).dataType != field.dataType:
                    raise SchemaMismatchError(
                        f"New files of {table} disagree on the type of {field.name}."
                    )
        if not fields:
            return [], []
        schema_changes = _evolve_schema(spark, table, StructType(list(fields.values())))
        new_files_df.write.mode("append").parquet(seen_files_path)
    return schema_changes


def _evolve_schema(
    spark: SparkSession, table: str, file_schema: StructType
) -> tuple[list[str], list[str]]:
    """Add new columns from ``file_schema`` to the table. Return the added columns and those missing from the files."""
    table_types = {
        column.name: column.dataType
        for column in spark.catalog.listColumns(table)
        if not column.isPartition
    }
    file_types = {field.name: field.dataType.simpleString() for field in file_schema}
    if mismatched_columns := [
        column
        for column in table_types
        if file_types.get(column, table_types[column]) != table_types[column]
    ]:
        raise SchemaMismatchError(
            f"New files of {table} hold other types in the columns {mismatched_columns}."
        )
    if added_columns := [column for column in file_types if column not in table_types]:
        spark.sql(
            f"ALTER TABLE {table} ADD COLUMNS ({StructType([file_schema[column] for column in added_columns]).toDDL()})"
        )
    if missing_columns := [
        column for column in table_types if column not in file_types
    ]:
        log.warning(
            "New files of %s lack the columns %s, which stay in the table.",
            table,
            missing_columns,
        )
    return added_columns, missing_columns


def column_report(spark: SparkSession, table: CrawledTable) -> DataFrame:
    """Report the status (``added``, ``vanished`` or ``kept``) and non-null count of each column in a crawled table."""
    df = spark.table(table.qualified_name)
    change_kinds = dict.fromkeys(table.added, "added") | dict.fromkeys(
        table.vanished, "vanished"
    )
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(change_kinds.get(column, "kept")).alias("change_kind"),
            F.count("*").alias("table_rows"),
            F.count(_quote_identifier(column)).alias("non_null_rows"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("entries")).select(F.inline("entries"))


def register_version(
    table: VersionedTable,
    database: str,
    name: str,
    excluded_columns: Sequence[str] = (),
) -> str:
    """Point a view at this table version, switching its readers in one step. Return the view's name.

    The view is a single scan of an external table with one partition per data folder, pruned to the active ones.
    """
    spark = table.spark
    data_path = f"{FileStore(table.spark, table.root).qualified_folder()}/data"
    partition_columns = ["write_id", *table.partition_by]
    active_partitions = [
        folder.removeprefix(f"{table.root}/data/") for folder in table.folders()
    ]

    layout_hash = hashlib.blake2b(
        f"{data_path} {table.schema.json()}".encode(), digest_size=6
    ).hexdigest()
    external_table = f"{_quote_identifier(database)}.{_quote_identifier(f'{name}_folders_{layout_hash}')}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({table.schema.toDDL()}, write_id STRING) USING parquet "
        f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_columns))}) LOCATION {_quote_literal(data_path)}"
    )
    if active_partitions:
        spark.sql(
            f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(map(_partition_clause, active_partitions))}"
        )

    select_list = ", ".join(
        _quote_identifier(column)
        for column in table.schema.names
        if column not in excluded_columns
    )
    path_segments = ", ".join(
        f"{_quote_literal(column + '=')} || nvl(string({_quote_identifier(column)}), '{NULL_PARTITION_VALUE}')"
        for column in partition_columns
    )
    partition_filter = (
        f"concat_ws('/', {path_segments}) IN ({', '.join(map(_quote_literal, active_partitions))})"
        if active_partitions
        else "false"
    )
    view = f"{_quote_identifier(database)}.{_quote_identifier(name)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS SELECT {select_list} FROM {external_table} WHERE {partition_filter}"
    )
    return view


def _partition_clause(folder: str) -> str:
    partition_spec = (segment.split("=") for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{_quote_identifier(column)} = {_quote_literal(value)}' for column, value in partition_spec)})"


def _seen_files_folder(spark: SparkSession, table: str, path: str) -> str:
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect())
    crawl_metadata = json.loads(properties.get(_CRAWL_PROPERTY, "{}"))
    if crawl_metadata.get("path") != path:
        raise ValueError(f"{table} exists, but was not registered from {path}.")
    return crawl_metadata["seen"]


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
