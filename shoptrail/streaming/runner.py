"""Write streams to versioned tables with exactly-once semantics.

Events can arrive arbitrarily late and clocks can be off by years, so these jobs do not use watermarks: a
single event dated 2036 would cause all other events to be dropped as late. State that must be retained
indefinitely is stored in RocksDB or in the tables themselves.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources.files import FileStore
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import ScratchFolder

# State store defaults, applied at stream start unless the session already sets them.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

ApplyBatch = Callable[[VersionedTable, DataFrame, int], VersionedTable]


def start_stream(
    stream: DataFrame,
    checkpoint: str,
    on_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream, triggering every ``interval`` if given and using ``availableNow`` otherwise."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger)
    )
    with _temporary_conf_defaults(stream.sparkSession, STATE_SETTINGS):
        return writer.foreachBatch(on_batch).start()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies each micro-batch of ``changes`` to ``table``.

    ``apply(table, batch, progress)`` makes a single commit that records ``progress``, which is used to detect
    and skip batches that Spark replays after a restart. ``derive`` then updates a downstream table from this
    one and must be idempotent.
    """

    changes: DataFrame
    table: VersionedTable
    apply: ApplyBatch
    derive: Callable[[VersionedTable], VersionedTable] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job; see :func:`start_stream`."""
        # Store the checkpoint with the table, because its batch IDs are only valid for that table.
        if self._latest().progress and not FileStore(
            self.table.spark, self.table.root
        ).exists("checkpoint"):
            raise FileNotFoundError(
                f"{self.table.root} has lost its checkpoint. Rebuild it in a new folder."
            )
        return start_stream(
            self.changes, f"{self.table.root}/checkpoint", self._on_batch, interval
        )

    def catch_up(self) -> VersionedTable:
        """Process all available data, stop, and return the result table."""
        self.start().awaitTermination()
        return self._result(self._latest())

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        table = self._latest()
        if table.progress <= batch_id:
            table = self.apply(table, batch_df, batch_id + 1)
        else:
            # Force evaluation of the replayed batch; otherwise Spark does not commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        self._result(table)

    def _latest(self) -> VersionedTable:
        return VersionedTable.open(self.table.spark, self.table.root)

    def _result(self, table: VersionedTable) -> VersionedTable:
        return self.derive(table) if self.derive else table


def create_append_job(
    changes: DataFrame,
    root: str,
    transform: Callable[[DataFrame], DataFrame],
    partition_by: Sequence[str] = (),
    derive: Callable[[VersionedTable], VersionedTable] | None = None,
) -> StreamJob:
    """Create a job that applies ``transform`` to each micro-batch and appends the result to a table."""

    def append_batch(
        table: VersionedTable, batch_df: DataFrame, progress: int
    ) -> VersionedTable:
        if not partition_by:
            return table.append(transform(batch_df), progress)
        with ScratchFolder(table.spark, "micro-batch") as scratch:
            return table.append(scratch.keep(transform(batch_df)), progress)

    table = VersionedTable.open_or_create(
        changes.sparkSession, root, transform(changes).schema, partition_by
    )
    return StreamJob(changes, table, append_batch, derive)


def create_upsert_job(
    agg_df: DataFrame, root: str, keys: Sequence[str], partition_by: Sequence[str] = ()
) -> StreamJob:
    """Create a job that upserts the latest row for each group of a streaming aggregation into a table."""

    def upsert_batch(
        table: VersionedTable, batch_df: DataFrame, progress: int
    ) -> VersionedTable:
        with ScratchFolder(table.spark, "micro-batch") as scratch:
            return table.upsert(
                scratch.keep(batch_df), [*partition_by, *keys], progress=progress
            )

    table = VersionedTable.open_or_create(
        agg_df.sparkSession, root, agg_df.schema, partition_by
    )
    return StreamJob(agg_df, table, upsert_batch)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
