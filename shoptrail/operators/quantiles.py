"""Exact quantiles for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.skew import lookup

# Each log-scale bucket spans about 0.1% of its values' magnitude; all doubles fit in 1.5 million buckets.
BUCKETS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    num_quantiles: int = 2,
    magnitude: str | None = None,
) -> DataFrame:
    """Compute the cut points that split each group into ``num_quantiles`` equal parts (default: the lower median).

    Returns ``keys``, ``cut`` (1 to ``num_quantiles - 1``), ``value_count`` (n, excluding nulls) and
    ``value_column``: the value at rank ``ceil(cut * n / num_quantiles)`` in ascending order. Non-numeric values
    require ``magnitude``, a numeric field of the value that is non-decreasing in the value's sort order.

    Spark's exact percentiles hold all of a group's distinct values in one task's memory. This implementation
    counts each distinct value, sorts narrow buckets independently, and ranks only the bucket totals per
    group to locate each quantile's bucket and its rank within that bucket.
    """
    numeric_value = F.col(magnitude or value_column).cast("double")
    bucket = F.floor(
        F.signum(numeric_value) * F.log1p(F.abs(numeric_value)) * BUCKETS_PER_LOG_UNIT
    )
    value_counts = (
        df.filter(F.col(value_column).isNotNull())
        .groupBy(*keys, value_column)
        .agg(F.count("*").alias("_weight"))
        .withColumn("_band", bucket)
        .withColumn(
            "_last",
            F.sum("_weight").over(
                Window.partitionBy(*keys, "_band").orderBy(value_column)
            ),
        )
    )

    cumulative_window = Window.partitionBy(*keys).orderBy("_band")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quantile_positions = (
        value_counts.groupBy(*keys, "_band")
        .agg(F.max("_last").alias("_size"))
        .select(
            "*",
            (F.sum("_size").over(cumulative_window) - F.col("_size")).alias("_below"),
            F.sum("_size").over(group_window).alias("value_count"),
        )
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.lit(num_quantiles - 1))))
        .withColumn(
            "_wanted",
            F.expr(
                f"(cut * value_count + {num_quantiles - 1}) div {num_quantiles} - _below"
            ),
        )
        .filter(F.col("_wanted").between(1, F.col("_size")))
    )
    return (
        lookup(value_counts, quantile_positions, [*keys, "_band"], "inner")
        .filter(
            F.col("_wanted").between(
                F.col("_last") - F.col("_weight") + 1, F.col("_last")
            )
        )
        .select(*keys, "cut", "value_count", value_column)
    )
