"""Read and write small metadata files and list directories on any Hadoop-compatible file system."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def list_input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a column in ``_metadata.file_path`` format. The listing stays in the JVM."""
    spark = df.sparkSession
    paths = spark._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    paths_ds = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        F.regexp_replace("value", r"^(\w+):///", "$1:/").alias("path")
    )


class FileStore:
    """File system operations under a base directory. Names are relative to that directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._folder = folder.rstrip("/")
        self._system = self._path().getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made_here = False

    def _path(self, name: str = ""):
        return self._new_path(f"{self._folder}/{name}")

    def qualified_folder(self) -> str:
        """Return the base directory as Spark lists it: absolute, with a scheme and no trailing slash."""
        return self._system.makeQualified(self._path()).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._path(name))

    def size_and_time(self, uri: str) -> tuple[int, int]:
        """Return the size (bytes) and modification time (epoch milliseconds) of a file on this file system."""
        status = self._system.getFileStatus(self._new_path(unquote(uri)))
        return status.getLen(), status.getModificationTime()

    def children(self, name: str = "", *, folders: bool) -> list[str]:
        """List the subdirectories or files directly under ``name``, excluding those Spark treats as hidden."""
        if not self.exists(name):
            return []
        entries = self._system.listStatus(self._path(name))
        names = (
            entry.getPath().getName()
            for entry in entries
            if entry.isDirectory() == folders
        )
        return sorted(child for child in names if not child.startswith(("_", ".")))

    def folders_at_depth(self, name: str, depth: int) -> list[str]:
        """List the directories ``depth`` levels below ``name``, as paths relative to it."""
        paths = [()]
        for _ in range(depth):
            paths = [
                (*parent, child)
                for parent in paths
                for child in self.children("/".join((name, *parent)), folders=True)
            ]
        return ["/".join(parts) for parts in paths]

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a file, overwriting it if it exists."""
        stream = self._system.create(self._path(name), True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_atomically(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self.write_text(temp_name, text)
        self._system.mkdirs(self._path(name).getParent())
        if self.exists(name) or not self._system.rename(
            self._path(temp_name), self._path(name)
        ):
            self._system.delete(self._path(temp_name), False)
            raise FileExistsError(f"{self._folder}/{name}")

    def make_own_folder(self) -> None:
        """Create the base directory, which must not exist. An instance may only delete a directory it created."""
        if self.exists():
            raise FileExistsError(self._folder)
        self._made_here = self._system.mkdirs(self._path())

    def remove_own_folder(self) -> None:
        """Delete the base directory if this instance created it."""
        if self._made_here:
            self._system.delete(self._path(), True)
            self._made_here = False

    def remove_own_folder_at_exit(self) -> None:
        """Mark the base directory for deletion on application exit if this instance created it."""
        if self._made_here:
            self._system.deleteOnExit(self._path())

    def remove_inside_own_folder(self, path: str) -> None:
        """Delete a subdirectory of the directory this instance created. Other paths raise ``PermissionError``."""
        if (
            not self._made_here
            or not path.startswith(f"{self._folder}/")
            or ".." in path[len(self._folder) :]
        ):
            raise PermissionError(f"{path} was not made by this run.")
        self._system.delete(self._new_path(path), True)
