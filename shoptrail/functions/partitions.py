"""Helpers for Hive-style partition names, such as ``year=2026/month=1/day=5``."""

from collections.abc import Iterable, Mapping
from datetime import date

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.functions.times import date_parts

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_name(partition_columns: Mapping[str, Column]) -> Column:
    """Return a row's partition name, or an empty string if there are no partition columns."""
    string_values = {
        name: F.coalesce(column.cast("string"), F.lit(NULL_PARTITION_VALUE))
        for name, column in partition_columns.items()
    }
    return F.concat_ws(
        "/",
        *[F.concat(F.lit(f"{name}="), value) for name, value in string_values.items()],
    )


def in_date_partitions(date_col: Column | str, partitions: Iterable[str]) -> Column:
    """Return whether a date falls in one of the given year/month/day partitions."""
    return partition_name(date_parts(date_col)).isin(list(partitions))


def to_epoch_day(day: date | str) -> int:
    """Return days since the Unix epoch. Unlike Python dates, this supports years 0 and 10000 from faulty clocks."""
    return int(np.datetime64(day, "D").astype(int))


def partition_day(partition: str) -> int:
    """Return the epoch day (see :func:`to_epoch_day`) of a partition whose first levels are year, month and day."""
    year, month, day = (
        int(level.partition("=")[2]) for level in partition.split("/")[:3]
    )
    return to_epoch_day(f"{year:04}-{month:02}-{day:02}")
