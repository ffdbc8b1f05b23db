"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions: an overwrite deletes before it writes. Here every write goes to a new
directory, and a small JSON manifest, written last, lists the directories in the next version::

    <root>/data/write_id=<id>/year=2026/month=1/day=5/part-*.parquet
    <root>/versions/00000007.json

An interrupted write leaves only orphan files. Files are never deleted or modified, so
readers of an earlier version are unaffected. A table supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegralType, StructField, StructType

from shoptrail.functions.partitions import partition_name
from shoptrail.operators.loading import SchemaMismatchError, upsert_by_key
from shoptrail.operators.skew import lookup
from shoptrail.sources.files import FileStore
from shoptrail.sources.sinks import rebalance_for_write


class ConcurrentWriteError(RuntimeError):
    """Another writer committed a newer version while this write was in progress; the write was not applied."""


class _PartitionSegment(NamedTuple):
    """The directory that a single write added to a single partition."""

    write: str
    partition: str


@dataclass(frozen=True)
class VersionedTable:
    """An immutable snapshot of a table. Write methods return the next version.

    ``partitions`` maps each partition to the IDs of the writes that contain its rows. ``progress`` is an
    offset that the writer commits along with the data to record how much of its input has been processed.
    """

    spark: SparkSession
    root: str
    schema: StructType
    partition_by: Sequence[str]
    partitions: Mapping[str, Sequence[str]]
    version: int = 0
    progress: int = 0

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        return FileStore(spark, root).exists(version_file(0))

    @classmethod
    def open(cls, spark: SparkSession, root: str, version: int | None = None) -> Self:
        """Open the given version of the table at ``root``, defaulting to the latest."""
        store = FileStore(spark, root)
        if not cls.exists(spark, root):
            raise FileNotFoundError(f"There is no table at {root}.")
        version = latest_version(store) if version is None else version
        manifest = json.loads(store.read_text(version_file(version)))
        return cls(
            spark,
            root,
            StructType.fromJson(manifest.pop("schema")),
            version=version,
            **manifest,
        )

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> Self:
        """Open the table, or create an empty one at version 0. Partition columns must be integers or dates."""
        if cls.exists(spark, root):
            return cls.open(spark, root)
        partitionable = [
            field.name
            for field in schema
            if isinstance(field.dataType, IntegralType | DateType)
        ]
        if not set(partition_by) <= set(partitionable):
            raise SchemaMismatchError(
                f"Only the columns {partitionable} can partition this table, not {partition_by}."
            )
        return cls(
            spark, root, schema.toNullable(), list(partition_by), partitions={}
        )._commit()

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """List this version's data directories, optionally limited to the given partitions."""
        return [self._folder(*segment) for segment in self._pieces(partitions)]

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read this version, optionally limited to the given partitions."""
        return self._scan(self._pieces(partitions)).select(*self.schema.names)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List the data directories not referenced by any of the last ``keep_versions`` versions.

        They are safe to expire once no write is in progress and no reader is using an older version.
        """
        retained = range(
            self.version, max(self.version - max(keep_versions, 1), -1), -1
        )
        referenced = {
            folder
            for version in retained
            for folder in self.open(self.spark, self.root, version).folders()
        }
        existing = FileStore(self.spark, self.root).folders_at_depth(
            "data", 1 + len(self.partition_by)
        )
        return sorted({f"{self.root}/data/{name}" for name in existing} - referenced)

    def list_files(self) -> DataFrame:
        """Return the ``path``, ``length`` and partition columns of each data file."""
        if not self.partitions:
            return self.read().select(
                F.lit("").alias("path"), F.lit(0).alias("length"), *self.partition_by
            )
        reader = self.spark.read.format("binaryFile").option(
            "basePath", f"{self.root}/data"
        )
        return reader.load(self.folders()).select("path", "length", *self.partition_by)

    def partition_of_row(self) -> Column:
        return partition_name({name: F.col(name) for name in self.partition_by})

    def changed_since(self, earlier: Self) -> list[str]:
        """List the partitions written or dropped since the ``earlier`` version."""
        names = self.partitions.keys() | earlier.partitions.keys()
        return sorted(
            name
            for name in names
            if self.partitions.get(name) != earlier.partitions.get(name)
        )

    def written_since(self, earlier: Self) -> DataFrame:
        """Read the segments that are in this version but not in the ``earlier`` one."""
        return self._scan(
            sorted(set(self._pieces(None)).difference(earlier._pieces(None)))
        )

    def rewritten_since(self, earlier: Self) -> tuple[DataFrame, DataFrame]:
        """Read the segments changed since the ``earlier`` version, as an ``(added, removed)`` pair."""
        return self.written_since(earlier), earlier.written_since(self)

    def append(self, df: DataFrame, progress: int | None = None) -> Self:
        return self.replace_partitions((), df, progress)

    def overwrite(self, df: DataFrame, progress: int | None = None) -> Self:
        return self.replace_partitions(self.partitions, df, progress)

    def replace_partitions(
        self,
        partitions_to_drop: Collection[str],
        df: DataFrame,
        progress: int | None = None,
        regroup: bool = True,
    ) -> Self:
        """Drop the given partitions and append ``df``, whose rows may belong to any partition, in one commit.

        With ``regroup=False``, rows are not rebalanced before writing, so the caller controls the file layout.
        """
        return self._replace(self._pieces(partitions_to_drop), df, progress, regroup)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str],
        outgoing: DataFrame | None = None,
        progress: int | None = None,
        within: Iterable[str] | None = None,
    ) -> Self:
        """Delete the rows whose key appears in ``outgoing`` (``df`` by default) and insert ``df``.

        Only segments with rows to delete are rewritten, so new keys cost no more than an append. Segments are
        matched on the key columns alone, with no table scan if the key includes the partition columns.
        Pass ``within`` to limit the scan to certain partitions when no others can contain these keys.
        The inputs are evaluated twice, so they should be materialized or cheap to recompute.
        """
        outgoing = df if outgoing is None else outgoing
        matched_segments = self._pieces_holding(
            outgoing.select(*keys), self._pieces(within)
        )
        if matched_segments:
            df = upsert_by_key(
                self._scan(matched_segments).select(*self.schema.names),
                df.to(self.schema),
                keys,
                outgoing,
            )
        return self._replace(matched_segments, df, progress)

    def with_columns(self, fields: Iterable[StructField]) -> Self:
        """Add any missing ``fields`` to the schema. No data is rewritten; existing rows read them as null."""
        if not (
            added := [field for field in fields if field.name not in self.schema.names]
        ):
            return self
        return replace(
            self,
            schema=StructType([*self.schema, *added]).toNullable(),
            version=self.version + 1,
        )._commit()

    def _pieces(self, partitions: Iterable[str] | None) -> list[_PartitionSegment]:
        selected = self.partitions if partitions is None else partitions
        return [
            _PartitionSegment(write_id, name)
            for name in selected
            for write_id in self.partitions.get(name, ())
        ]

    def _pieces_holding(
        self, keys: DataFrame, candidates: Sequence[_PartitionSegment]
    ) -> list[_PartitionSegment]:
        if not candidates:
            return []
        if self.partition_by and set(self.partition_by) <= set(keys.columns):
            return self._pieces(
                name
                for (name,) in keys.select(self.partition_of_row()).distinct().collect()
            )
        # Hashes are cheaper to transfer than keys, and a collision only causes a segment to be rewritten unchanged.
        key_hash = F.xxhash64(
            *[F.col(name).cast(self.schema[name].dataType) for name in keys.columns]
        ).alias("_probe")
        existing = self._scan(candidates).select("*", key_hash)
        matches = lookup(
            existing, keys.select(key_hash).distinct(), ["_probe"], "left_semi"
        )
        return [
            _PartitionSegment(*row)
            for row in matches.select("write_id", self.partition_of_row())
            .distinct()
            .collect()
        ]

    def _scan(self, segments: Sequence[_PartitionSegment]) -> DataFrame:
        reader = self.spark.read.schema(self.schema)
        if segments:
            reader = reader.option("basePath", f"{self.root}/data")
        return reader.parquet(*[self._folder(*segment) for segment in segments])

    def _replace(
        self,
        segments_to_drop: Iterable[_PartitionSegment],
        df: DataFrame,
        progress: int | None,
        regroup: bool = True,
    ) -> Self:
        write_id = f"w{uuid.uuid4().hex}"
        df = df.to(self.schema)
        output_df = rebalance_for_write(df, self.partition_by) if regroup else df
        output_df.write.partitionBy(*self.partition_by).parquet(self._folder(write_id))
        written = FileStore(self.spark, self._folder(write_id)).folders_at_depth(
            "", len(self.partition_by)
        )

        segments = (
            set(self._pieces(None))
            .difference(segments_to_drop)
            .union(_PartitionSegment(write_id, name) for name in written)
        )
        partitions: dict[str, list[str]] = {}
        for segment in sorted(segments):
            partitions.setdefault(segment.partition, []).append(segment.write)
        progress = self.progress if progress is None else progress
        return replace(
            self, partitions=partitions, version=self.version + 1, progress=progress
        )._commit()

    def _folder(self, write_id: str, partition: str = "") -> str:
        return f"{self.root}/data/write_id={write_id}/{partition}".rstrip("/")

    def _commit(self) -> Self:
        manifest = {
            "schema": self.schema.jsonValue(),
            "partition_by": self.partition_by,
            "partitions": self.partitions,
            "progress": self.progress,
        }
        try:
            FileStore(self.spark, self.root).create_atomically(
                version_file(self.version), json.dumps(manifest)
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"Version {self.version} of {self.root} already exists."
            ) from exc
        return self


def version_file(version: int) -> str:
    return f"versions/{version:08d}.json"


def latest_version(store: FileStore) -> int:
    """Find the latest version. Versions are contiguous, so exponential search needs only O(log n) file checks."""

    def is_missing(version: int) -> bool:
        return not store.exists(version_file(version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing) - 1
    )
