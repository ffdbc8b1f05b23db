import os
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameReader

from shoptrail.session import get_spark
from shoptrail.sources.files import FileStore
from shoptrail.sources.tables import read_table
from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a shared local session, with a time zone far from UTC to expose time-zone-dependent results."""
    session = get_spark(
        "shoptrail-tests",
        shuffle_partitions=8,
        settings={
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Tests run many small plans once each, so the JVM's optimizing JIT compiler only adds overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def crash_on_commit():
    """Return a context manager that injects and expects a crash between writing a table's files and committing."""

    @contextmanager
    def expect_crash(root):
        original_commit = FileStore.create_atomically

        def commit_or_crash(store, name, text):
            if store.qualified_folder().endswith(str(root)) and store.exists(
                "versions"
            ):
                raise OSError("simulated crash")
            original_commit(store, name, text)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="simulated crash"
        ):
            patch.setattr(FileStore, "create_atomically", commit_or_crash)
            yield

    return expect_crash


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def large_dir():
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.make_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_events(spark, awkward_dir):
    return read_table(spark, awkward_dir, "warehouse_events")


@pytest.fixture
def folders_read(monkeypatch):
    """Return a function that reports which partitions of a table were read since its last call."""
    read_paths = []
    original_read = DataFrameReader.parquet

    def record_read(reader, *paths, **options):
        read_paths.extend(paths)
        return original_read(reader, *paths, **options)

    def pop_read_partitions(root) -> set[str]:
        table_paths = [
            path.removeprefix(f"{root}/data/")
            for path in read_paths
            if path.startswith(f"{root}/data/")
        ]
        read_paths.clear()
        return {path.partition("/")[2] for path in table_paths}

    monkeypatch.setattr(DataFrameReader, "parquet", record_read)
    return pop_read_partitions


@pytest.fixture
def on_tables(spark, tmp_path):
    """Run a query on input tables with the given rows."""
    return lambda query, **tables: query(
        spark, awkward_data.write_tables(tmp_path, tables)
    )
