"""Stage Parquet batches and upsert them into warehouse tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shoptrail.functions.measures import fingerprint
from shoptrail.operators.loading import SchemaMismatchError, conform_to_schema
from shoptrail.schema import ORIGIN_COLUMNS
from shoptrail.sources.files import FileStore
from shoptrail.sources.sinks import write_dataset
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import ScratchFolder, run_concurrently

QUARANTINE = "set_aside"


def create_table(
    root: str, df: DataFrame, partition_by: Sequence[str] = ()
) -> VersionedTable:
    """Create or overwrite the table at ``root`` with ``df``."""
    return VersionedTable.open_or_create(
        df.sparkSession, root, df.schema, partition_by
    ).overwrite(df)


@dataclass(frozen=True)
class StagedLoad:
    """A batch that has been fully read and conformed to the target schema, but not yet committed."""

    target: VersionedTable
    rows: DataFrame
    keys: Sequence[str]

    def commit(self) -> VersionedTable:
        """Quarantine rows with a null in any key column, and upsert the rest into the target."""
        has_null_key = F.array_contains(
            F.array(*[F.col(key).isNull() for key in self.keys]), True
        )
        upsert = partial(self.target.upsert, self.rows.filter(~has_null_key), self.keys)
        return run_concurrently(
            self.target.spark, upsert, partial(self._set_aside, has_null_key)
        )[0]

    def _set_aside(self, has_null_key: Column) -> None:
        """Quarantine null-key rows under the batch's content hash, so a rerun overwrites only its own partition."""
        checksums = [
            F.sum(F.shiftrightunsigned(hash_part, 40))
            for hash_part in fingerprint(*self.rows.columns)
        ]
        content_hash = F.shiftrightunsigned(F.xxhash64(F.count("*"), *checksums), 1)
        load_no, null_key_count = self.rows.agg(
            content_hash, F.count_if(has_null_key)
        ).first()
        if null_key_count:
            quarantined = self.rows.filter(has_null_key).withColumn(
                "load_no", F.lit(load_no)
            )
            _open_quarantine_table(self.target).replace_partitions(
                [f"load_no={load_no}"], quarantined
            )


@contextmanager
def stage_load(
    spark: SparkSession,
    source_path: str,
    target_root: str,
    key: str | Sequence[str] = "event_id",
) -> Iterator[StagedLoad]:
    """Copy the batch at ``source_path`` to staging, which is dropped when the ``with`` block ends.

    A batch that is unreadable or incompatible with the target schema fails here, before anything has changed.
    """
    target = VersionedTable.open(spark, target_root)
    keys = [key] if isinstance(key, str) else list(key)
    if not keys or not set(keys) <= set(target.schema.names):
        raise SchemaMismatchError(
            f"The key {keys} must be made of the table's columns {target.schema.names}."
        )
    batch = spark.read.option("mergeSchema", True).parquet(source_path)
    # Batch-loaded rows do not come from a landed file, so missing origin columns are set to null.
    missing_columns = (
        set(ORIGIN_COLUMNS).intersection(target.schema.names).difference(batch.columns)
    )
    batch = batch.withColumns(
        {
            name: F.lit(None).cast(target.schema[name].dataType)
            for name in missing_columns
        }
    )
    with ScratchFolder(spark, "staging") as staging:
        yield StagedLoad(
            target, staging.keep(conform_to_schema(batch, target.schema)), keys
        )


def load_table(
    spark: SparkSession,
    source_path: str,
    target_root: str,
    key: str | Sequence[str] = "event_id",
) -> VersionedTable:
    """Stage a Parquet batch and commit it. The load is idempotent."""
    with stage_load(spark, source_path, target_root, key) as load:
        return load.commit()


def read_quarantined_rows(table: VersionedTable) -> DataFrame:
    """Return the rows that loads into ``table`` quarantined for having a null key."""
    return _open_quarantine_table(table).read().drop("load_no")


def _open_quarantine_table(table: VersionedTable) -> VersionedTable:
    schema = StructType([*table.schema, StructField("load_no", LongType())])
    return VersionedTable.open_or_create(
        table.spark, f"{table.root}/{QUARANTINE}", schema, ["load_no"]
    )


def export_loads(staged: DataFrame, folder: str) -> list[str]:
    """Write each ``load_id`` of ``staged`` as a separate batch, and return their paths in load order."""
    write_dataset(staged, folder, ["load_id"])
    names = FileStore(staged.sparkSession, folder).children(folders=True)
    return [
        f"{folder}/{name}"
        for name in sorted(names, key=lambda name: int(name.removeprefix("load_id=")))
    ]
