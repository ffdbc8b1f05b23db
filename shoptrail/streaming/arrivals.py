"""Streaming deduplication and detection of first-seen keys.

``dropDuplicates`` keeps an arbitrary duplicate within a batch and sends all rows for a key to one task.
Here the state is a running count per key, which is partially aggregated before the shuffle. A key is new if
the current micro-batch accounts for its entire count, so no timestamps or watermarks are needed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RUNNING_COUNT_COLUMN = "_tally"


def with_running_counts(
    stream: DataFrame, key: str, conditions: Mapping[str, Column] | None = None
) -> DataFrame:
    """Union the stream with one row of running counts for each key in the micro-batch.

    Adds one count column per named condition, or a single row count by default. Input rows that match a
    condition get -1 in its column, so summing over a micro-batch gives the key's count before that batch.
    """
    conditions = conditions or {_RUNNING_COUNT_COLUMN: F.lit(True)}
    counts = stream.groupBy(key).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()]
    )
    flagged = stream.withColumns(
        {name: F.when(condition, -1) for name, condition in conditions.items()}
    )
    return flagged.unionByName(counts, allowMissingColumns=True)


def is_first_seen_in_batch(count_column: str = _RUNNING_COUNT_COLUMN) -> Column:
    """Return a per-key aggregate that is true if the key first matches the condition in this micro-batch."""
    return (F.max(count_column) > 0) & (F.sum(count_column) == 0)


def deduplicate_new_keys(
    batch_with_counts: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each new key in a :func:`with_running_counts` micro-batch.

    Rows are ordered by ``order_by``, with the remaining columns as tiebreakers.
    """
    columns = [
        name for name in batch_with_counts.columns if name != _RUNNING_COUNT_COLUMN
    ]
    nulls_last = [
        expr
        for name in columns
        if name != key
        for expr in (F.isnull(name), F.col(name))
    ]
    sort_key = F.when(
        F.col(_RUNNING_COUNT_COLUMN) < 0, F.struct(*order_by, *nulls_last)
    )
    first_rows = batch_with_counts.groupBy(key).agg(
        F.min_by(F.struct(*columns), sort_key).alias("_first"),
        is_first_seen_in_batch().alias("_new"),
    )
    return first_rows.filter("_new").select("_first.*")
