"""Publish changes atomically across the versioned tables in a directory.

A release pins one version of each table. Readers that open the latest release get a consistent snapshot,
regardless of later commits to individual tables.
"""

import json
from collections.abc import Mapping

from pyspark.sql import SparkSession

from shoptrail.sources.files import FileStore
from shoptrail.sources.versioned import VersionedTable, latest_version, version_file


def open_release(spark: SparkSession, folder: str) -> dict[str, VersionedTable]:
    """Return the tables of the latest release in ``folder`` by name, or an empty dict if there is no release."""
    _, versions = _latest_release(FileStore(spark, f"{folder}/releases"))
    return {
        name: VersionedTable.open(spark, f"{folder}/{name}", version)
        for name, version in versions.items()
    }


def publish_release(
    spark: SparkSession, folder: str, tables: Mapping[str, VersionedTable]
) -> None:
    """Publish the given table versions as a release in ``folder``, unless they match the latest release."""
    store = FileStore(spark, f"{folder}/releases")
    release_number, released_versions = _latest_release(store)
    if (
        versions := {name: table.version for name, table in tables.items()}
    ) != released_versions:
        store.create_atomically(version_file(release_number + 1), json.dumps(versions))


def _latest_release(store: FileStore) -> tuple[int, dict[str, int]]:
    release_number = latest_version(store)
    return release_number, (
        json.loads(store.read_text(version_file(release_number)))
        if release_number >= 0
        else {}
    )
