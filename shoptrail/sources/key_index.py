"""A key-to-partition index that lets frequent small upserts avoid a full scan of a versioned table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.sources.versioned import VersionedTable

_INDEX_SCHEMA = "key_hash long, partition string"


@dataclass(frozen=True)
class KeyIndex:
    """Maps the hash of every key ever written to a table to its partition, using about eight bytes per row.

    The index is append-only; a stale entry only causes an unnecessary partition scan.
    ``entries.progress`` is the last indexed version of the table.
    """

    entries: VersionedTable
    key: str

    @classmethod
    def of(cls, table: VersionedTable, key: str) -> Self:
        """Open or create the table's index, backfilling entries missed by other writers or interrupted runs."""
        entries = VersionedTable.open_or_create(
            table.spark, f"{table.root}/index_{key}", StructType.fromDDL(_INDEX_SCHEMA)
        )
        index = cls(entries, key)
        indexed_snapshot = VersionedTable.open(
            table.spark, table.root, entries.progress
        )
        return (
            index.add(table.written_since(indexed_snapshot), table)
            if table.changed_since(indexed_snapshot)
            else index
        )

    def add(self, df: DataFrame, table: VersionedTable) -> Self:
        """Index ``df``, which must contain all rows added to ``table`` since the last indexed version."""
        new_entries = df.select(
            F.xxhash64(self.key).alias("key_hash"),
            table.partition_of_row().alias("partition"),
        )
        return KeyIndex(self.entries.append(new_entries, table.version), self.key)

    def partitions_holding(self, df: DataFrame) -> list[str]:
        """Return the partitions that may contain the keys in ``df``."""
        if not self.entries.partitions:
            return []
        key_hashes = df.select(F.xxhash64(self.key).alias("key_hash"))
        matches = (
            self.entries.read()
            .join(key_hashes, "key_hash", "left_semi")
            .select("partition")
            .distinct()
        )
        return [name for (name,) in matches.collect()]
