"""Skew-resistant window functions over a key's full event history.

A standard window partitioned by user or session sorts all rows of a hot key in a single task. Here, hot keys are
range-partitioned into slices of similar size, regardless of their time distribution. Each slice is sorted
independently, and only one or two rows per slice are shuffled by key again. Duplicate rows are collapsed first
so that they cannot skew a slice.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.skew import (
    count_row_copies,
    get_shuffle_partitions,
    split_hot_keys,
)
from shoptrail.workspace import Materializer, materialize


def with_adjacent_events(
    events: DataFrame, key: str, ties: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Add the previous and next event per key, ordered by ``event_timestamp``, then ``ties`` with nulls last.

    Returns the key and sort columns plus ``previous`` and ``next`` structs, which hold the ``carry`` columns of
    the adjacent rows, or null if there is no such row. ``copies`` is the number of identical events that a row
    represents. Events with a null key are dropped.

    Hot keys are detected eagerly, and only they incur the cost of slicing. Other keys use a standard window.
    """
    regular_df, hot_df = split_hot_keys(
        events.filter(F.col(key).isNotNull()).select(key, "event_timestamp", *ties),
        [key],
    )
    adjacent_df = _with_lag_and_lead(
        regular_df.withColumn("copies", F.lit(1)), [key], ties, carry
    )
    return (
        adjacent_df
        if hot_df is None
        else adjacent_df.unionByName(
            with_adjacent_events_sliced(hot_df, key, ties, carry)
        )
    )


def with_adjacent_events_sliced(
    events: DataFrame, key: str, ties: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Compute :func:`with_adjacent_events` for known hot keys. Only slice boundary rows share a per-key window."""
    distinct_events = count_row_copies(events, [key, "event_timestamp", *ties])
    sliced_df = _assign_range_slices(
        distinct_events,
        [key, "event_timestamp", *map(F.asc_nulls_last, ties)],
        materialize,
    )
    adjacent_df = _with_lag_and_lead(sliced_df, [key, "_slice"], ties, carry).drop(
        "_slice"
    )
    is_boundary = F.isnull("previous") | F.isnull("next")
    boundary_df = adjacent_df.filter(is_boundary).withColumnsRenamed(
        {"previous": "_previous", "next": "_next"}
    )
    adjacent_columns = {
        side: F.coalesce(f"_{side}", side) for side in ("previous", "next")
    }
    resolved_boundary_df = _with_lag_and_lead(
        boundary_df, [key], ties, carry
    ).withColumns(adjacent_columns)
    return adjacent_df.filter(~is_boundary).unionByName(
        resolved_boundary_df.select(*adjacent_df.columns)
    )


def _assign_range_slices(
    df: DataFrame, order_by: Sequence[Column | str], keep: Materializer
) -> DataFrame:
    """Range-partition and add the partition ID as ``_slice``. Materialized because range bounds are sampled."""
    return keep(
        df.repartitionByRange(get_shuffle_partitions(df), *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _with_lag_and_lead(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    ties: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(
        "event_timestamp", *map(F.asc_nulls_last, ties)
    )
    payload = F.struct(*carry)
    return df.withColumns(
        {"previous": F.lag(payload).over(window), "next": F.lead(payload).over(window)}
    )


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Callable[[str], Column]],
    backwards: bool = False,
    keep: Materializer = materialize,
) -> DataFrame:
    """Replace each measure with its inclusive running aggregate per key, in time order (reversed if ``backwards``).

    ``df`` must have one row per key and ``event_timestamp``. ``measures`` maps a column to ``F.sum``,
    ``F.min`` or ``F.max``. Hot keys are detected eagerly; each of their slices is seeded with an extra
    row holding the aggregate of all preceding slices.
    """
    time_order = (F.desc_nulls_first if backwards else F.asc_nulls_first)(
        "event_timestamp"
    )

    def accumulate(
        input_df: DataFrame,
        partition_by: Sequence[str],
        order_by: Column | str,
        frame_end: int = Window.currentRow,
    ) -> DataFrame:
        cumulative_window = (
            Window.partitionBy(*partition_by)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return input_df.withColumns(
            {
                name: agg_func(name).over(cumulative_window)
                for name, agg_func in measures.items()
            }
        )

    regular_df, hot_df = split_hot_keys(
        keep(df.filter(F.isnotnull("event_timestamp"))), keys
    )
    if hot_df is None:
        return accumulate(regular_df, keys, time_order)
    sliced_df = _assign_range_slices(hot_df, [*keys, time_order], keep)
    slice_totals = sliced_df.groupBy(*keys, "_slice").agg(
        *[agg_func(name).alias(name) for name, agg_func in measures.items()]
    )
    seeded_df = sliced_df.unionByName(
        accumulate(slice_totals, keys, "_slice", frame_end=-1), allowMissingColumns=True
    )
    hot_aggregates = (
        accumulate(seeded_df, [*keys, "_slice"], time_order)
        .filter(F.isnotnull("event_timestamp"))
        .drop("_slice")
    )
    return accumulate(regular_df, keys, time_order).unionByName(hot_aggregates)
