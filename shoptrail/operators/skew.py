"""Skew-resistant DataFrame operations that stay parallel when one key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES_PER_CHUNK = 10_000
# Minimum row count for a key to be worth treating as hot, and the cap on the number of hot keys.
MIN_HOT_ROWS = 2_000
MAX_HOT_KEYS = 10_000


def evaluate_once(expression: Column) -> Column:
    """Wrap ``expression`` in a generator to block predicate pushdown without changing its value.

    Otherwise the optimizer inlines an expensive expression into every filter on the derived column.
    """
    return F.explode(F.array(expression))


def shuffle_once(rows: DataFrame) -> DataFrame:
    """Add an optimization barrier so that several branches of a plan can reuse the upstream shuffles.

    Spark only reuses a shuffle between identical subplans. The barrier leaves the data unchanged but blocks
    predicate pushdown and column pruning, which would make each branch's subplan different.
    """
    return rows.select(F.inline(F.array(F.struct("*"))))


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has one row per key, using null-safe equality.

    No join hint is used: Spark broadcasts ``table`` if it is small, and otherwise splits the skewed partitions
    of ``rows``. Skew join optimization requires both sides to come directly from a shuffle. A freshly
    aggregated table would not be reshuffled under plain equality; the null-safe comparison forces that shuffle.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def attach_totals(rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Add the columns of the single-row ``totals`` DataFrame to every row using a scalar subquery."""
    totals_subquery = totals.select(F.struct(*totals.columns)).scalar()
    return rows.withColumn("_totals", totals_subquery).select(
        *rows.columns, "_totals.*"
    )


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, then by the non-key columns with nulls last.

    Spark applies the row number limit within each task, which reduces duplicates before the shuffle.
    """
    sort_columns = [
        *order_by,
        *[F.asc_nulls_last(name) for name in rows.columns if name not in keys],
    ]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*sort_columns or keys))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def find_hot_keys(rows: DataFrame, column: str) -> list:
    """Return the most frequent non-null values of ``column``. Triggers a Spark job.

    Returns at most four per shuffle partition, so any other value is either below ``MIN_HOT_ROWS`` or
    accounts for less than a quarter of an average partition.
    """
    counts = (
        rows.filter(F.isnotnull(column))
        .groupBy(column)
        .count()
        .filter(F.col("count") >= MIN_HOT_ROWS)
    )
    return [
        value
        for value, _ in counts.orderBy(F.desc("count")).take(
            min(4 * get_shuffle_partitions(rows), MAX_HOT_KEYS)
        )
    ]


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into (regular rows, hot-key rows or ``None``) using :func:`find_hot_keys`. Null counts as a key."""
    key_hash = F.xxhash64(*keys)
    if hot_hashes := find_hot_keys(rows.select(key_hash.alias("key")), "key"):
        return rows.filter(~key_hash.isin(hot_hashes)), rows.filter(
            key_hash.isin(hot_hashes)
        )
    return rows, None


def coalesce_to_cores(rows: DataFrame) -> DataFrame:
    """Coalesce to about one partition per core, not per file, to limit the sketches a single task must merge."""
    return rows.coalesce(
        max(
            get_shuffle_partitions(rows),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
    )


def find_duplicate_candidates(rows: DataFrame, key: str) -> DataFrame:
    """All rows whose ``key`` occurs more than once, and very rarely another, as only hashes are counted."""
    hashed_df = rows.withColumn("_hash", F.xxhash64(key))
    duplicate_hashes = hashed_df.groupBy("_hash").count().filter(F.col("count") > 1)
    return lookup(hashed_df, duplicate_hashes, ["_hash"], "left_semi").drop("_hash")


def count_row_copies(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct combination of ``columns`` with its row count as ``copies``."""
    return rows.groupBy(*columns).agg(F.count("*").alias("copies"))


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row by the count in ``count_column``, replacing the count with a 1-based copy index.

    Rows with very large counts are split into chunks, which are repartitioned before being exploded.
    """
    count = F.col(count_column)
    single_chunk_df = rows.filter(count.between(1, COPIES_PER_CHUNK)).withColumn(
        "_from", F.lit(1).cast("long")
    )
    multi_chunk_df = (
        rows.filter(count > COPIES_PER_CHUNK)
        .withColumn(
            "_from", F.explode(F.sequence(F.lit(1), count, F.lit(COPIES_PER_CHUNK)))
        )
        .repartition(get_shuffle_partitions(rows), "_from", *rows.columns)
    )
    copy_indices = F.sequence(
        "_from", F.least(F.col("_from") + (COPIES_PER_CHUNK - 1), count)
    )
    return (
        single_chunk_df.unionByName(multi_chunk_df)
        .withColumn(count_column, F.explode(copy_indices))
        .drop("_from")
    )


def diff_row_counts(rows: DataFrame, minus: DataFrame) -> DataFrame:
    """Return each distinct row whose count differs between the two inputs, with the difference as ``balance``."""
    signed_df = rows.withColumn("balance", F.lit(1)).unionByName(
        minus.withColumn("balance", F.lit(-1))
    )
    return (
        signed_df.groupBy(*rows.columns)
        .agg(F.sum("balance").alias("balance"))
        .filter(F.col("balance") != 0)
    )


def top_rows(
    rows: DataFrame, limit: int, order_by: Sequence[Column], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``limit`` rows, overall or ``per`` group, with a 1-based ``position`` column.

    In both cases each task keeps only its local top rows before the shuffle.
    """
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    if not per:
        return (
            rows.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")
        )
    return rows.select(position.alias("position"), "*").filter(
        F.col("position") <= limit
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the Spark session's shuffle partition count, e.g. to repartition small inputs before an explode."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
