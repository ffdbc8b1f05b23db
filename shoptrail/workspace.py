"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import Any, Self
from weakref import WeakSet

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.files import FileStore

# How an operator materializes a DataFrame that it reuses, e.g. ``materialize`` or ``ScratchFolder.keep``.
Materializer = Callable[[DataFrame], DataFrame]

_contexts_with_library: WeakSet = WeakSet()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoptrail-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Return a path for files that back a returned DataFrame. They are deleted when the application exits."""
    folder = new_folder(spark, prefix)
    store = FileStore(spark, folder)
    store.make_own_folder()
    store.remove_own_folder_at_exit()
    return f"{folder}/files"


def output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, otherwise a new output path in the shared folder."""
    return path or new_folder(spark, "processed")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet folder and read them back.

    This truncates the lineage and gives the planner accurate size statistics for choosing broadcast joins.
    """
    return _materialize(
        rows.sparkSession, rows, new_temp_folder(rows.sparkSession, "step")
    )


def _materialize(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


class ScratchFolder:
    """Context manager that creates a folder for intermediate results and deletes it on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self.folder = new_folder(spark, prefix)

    def __enter__(self) -> Self:
        self._files = FileStore(self._spark, self.folder)
        self._files.make_own_folder()
        return self

    def __exit__(self, *_: object) -> None:
        self._files.remove_own_folder()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` until the ``with`` block exits.

        The result is bound to this folder's session. This matters for stateful streams, because Spark disables
        adaptive query execution, and therefore skewed partition splitting, in the micro-batch's session.
        """
        return _materialize(self._spark, rows, f"{self.folder}/{uuid.uuid4().hex}")


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to executors via the shared folder, so they can import it without installing it."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = new_temp_folder(spark, "library")
    zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    FileStore(spark, folder).write_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder}/{zip_name}")
    _contexts_with_library.add(spark.sparkContext)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
