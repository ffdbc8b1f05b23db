"""Clean raw events into fact table rows.

Functions with a ``batch`` argument process each group of rows sharing those column values, such as a file id,
as an independent batch. This lets a single Spark job clean thousands of batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from shoptrail.functions.measures import is_valid_row, rejection_conditions
from shoptrail.functions.times import date_parts, parse_instant, utc_date
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.skew import (
    count_row_copies,
    evaluate_once,
    coalesce_to_cores,
    first_per_key,
    lookup,
    find_duplicate_candidates,
    repeat_rows,
    shuffle_once,
)
from shoptrail.schema import EVENT_FIELDS
from shoptrail.workspace import Materializer, materialize


def _has_parsed_times(events: DataFrame) -> bool:
    return (
        "event_timestamp" in events.columns
        and events.schema["event_timestamp"].dataType == TimestampType()
    )


def parse_timestamps(
    events: DataFrame, output_column: str = "event_timestamp", lenient: bool = False
) -> DataFrame:
    """Parse ``event_timestamp`` as a timestamp; strings that are not valid ISO 8601 become null.

    With ``lenient``, any format Spark can cast is accepted, using the session time zone. Already parsed
    timestamps pass through unchanged, so a leniently parsed feed can be cleaned like any other.
    """
    if _has_parsed_times(events):
        return events.withColumn(output_column, F.col("event_timestamp"))
    parse = F.try_to_timestamp if lenient else parse_instant
    return events.withColumn(output_column, evaluate_once(parse("event_timestamp")))


def drop_invalid_rows(events: DataFrame) -> DataFrame:
    """Keep events that have a user, a timestamp and a known event type. Timestamps must be parsed first."""
    return events.filter(is_valid_row(F.col("event_timestamp")))


def valid_events(raw: DataFrame) -> DataFrame:
    """Parse timestamps and return the valid rows."""
    return drop_invalid_rows(parse_timestamps(raw))


def dedupe_events(events: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Deduplicate deterministically by ``event_id``, treating all null ids as one key.

    The row with the latest parsed timestamp is kept. Ties are broken by the remaining columns, ascending.
    """
    order_by = (
        [F.desc_nulls_last("event_timestamp")] if _has_parsed_times(events) else []
    )
    return first_per_key(events, ["event_id", *batch], order_by)


def get_valid_unique_events(raw: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Return valid, deduplicated events without price imputation. Sufficient for reports that ignore prices."""
    return dedupe_events(valid_events(raw.select(*EVENT_FIELDS, *batch)), batch)


def _expand_price_groups(events: DataFrame, batch: Sequence[str]) -> DataFrame:
    """Emit each non-null price once for its product and once for a null ``product_id``, the global group."""
    group_keys = F.array_distinct(F.array("product_id", F.lit(None)))
    priced = events.filter(F.col("price").isNotNull())
    return priced.select(*batch, F.explode(group_keys).alias("product_id"), "price")


def median_prices(
    events: DataFrame, batch: Sequence[str] = (), accuracy: int | None = None
) -> DataFrame:
    """Compute the count and lower median of non-null prices, per product and globally (null ``product_id``).

    Medians are exact unless ``accuracy`` is given, in which case each is an observed price with a relative
    rank error of at most ``1 / accuracy``.
    """
    keys = ["product_id", *batch]
    prices = _expand_price_groups(events, batch)
    if accuracy is None:
        medians = exact_quantiles(prices, keys, "price").drop("cut")
    else:
        medians = (
            coalesce_to_cores(prices)
            .groupBy(*keys)
            .agg(F.count("*"), F.percentile_approx("price", 0.5, accuracy))
        )
    return medians.toDF(*keys, "price_count", "median_price")


def product_median_prices(events: DataFrame) -> DataFrame:
    """Return the price count, lower median and global lower median for each product with a non-null price."""
    medians = shuffle_once(median_prices(events))
    global_median = (
        medians.filter(F.isnull("product_id")).select("median_price").scalar()
    )
    return medians.filter(F.isnotnull("product_id")).withColumn(
        "global_median_price", global_median
    )


def fill_missing_price(
    events: DataFrame,
    batch: Sequence[str] = (),
    keep: Materializer = shuffle_once,
    accuracy: int | None = None,
) -> DataFrame:
    """Impute null prices with the product median, falling back to the batch median, and add ``price_source``.

    Only the few unpriced rows are joined to the medians; all others pass through without a shuffle.
    """
    keys = ["_basis", *batch]
    medians = shuffle_once(
        median_prices(events, batch, accuracy).withColumnRenamed("product_id", "_basis")
    )
    # The first join only checks whether the product has a median. The second reuses the same table.
    unpriced = events.filter(F.isnull("price")).withColumn(
        "_basis", F.col("product_id")
    )
    median_key = F.when(F.isnotnull("median_price"), F.col("_basis")).alias("_basis")
    matched = lookup(
        lookup(unpriced, medians, keys).select(*events.columns, median_key),
        medians,
        keys,
    )

    price_source = F.when(F.isnotnull("_basis"), "product_median").when(
        F.isnotnull("median_price"), "global_median"
    )
    imputed = matched.withColumns(
        {"price": F.col("median_price"), "price_source": price_source.otherwise("none")}
    )
    priced = events.filter(F.isnotnull("price")).withColumn(
        "price_source", F.lit("own")
    )
    return priced.union(keep(imputed.select(*priced.columns)))


def add_date_partitions(events: DataFrame) -> DataFrame:
    """Add the UTC ``event_date`` of each event, and its ``year``, ``month`` and ``day``."""
    return events.withColumn("event_date", utc_date("event_timestamp")).withColumns(
        date_parts("event_date")
    )


def clean_events(
    raw: DataFrame, batch: Sequence[str] = (), keep: Materializer | None = None
) -> DataFrame:
    """Parse timestamps, drop invalid rows, deduplicate, impute prices and add date partitions, in that order.

    The order matters: invalid rows and duplicates must not affect the medians. ``raw`` is read, shuffled and
    sorted once, eagerly. The deduplicated rows are materialized, so the medians read just two columns.
    Pass ``keep`` to also materialize the imputed prices when running several actions on the result.
    """
    deduplicated = (keep or materialize)(get_valid_unique_events(raw, batch))
    return add_date_partitions(
        fill_missing_price(deduplicated, batch, keep or shuffle_once).drop(
            "price_source"
        )
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return every raw row that cleaning drops, unchanged, with the first applicable ``reason``.

    Among duplicates that cleaning treats as identical, the retained row is the one that sorts first by any
    extra columns, such as the landing time, and then by the raw timestamp string.
    """
    conditions = rejection_conditions(F.col("_instant"))
    reason = F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
    invalid = (
        parse_timestamps(raw, "_instant")
        .filter(reason.isNotNull())
        .withColumn("reason", reason)
    )

    # Ranking would send all duplicates of an id to one task. Subtract the retained row from the counts instead.
    candidates = parse_timestamps(
        find_duplicate_candidates(raw, "event_id"), "_instant"
    )
    sort_columns = [
        name
        for name in dict.fromkeys([*EVENT_FIELDS, *raw.columns])
        if name != "event_timestamp"
    ]
    version_key = [*sort_columns, "event_timestamp", "_instant"]
    versions = shuffle_once(
        count_row_copies(candidates.filter(reason.isNull()), version_key)
    )
    retained = first_per_key(versions, ["event_id"], [F.desc("_instant")]).withColumn(
        "copies", F.lit(-1)
    )
    dropped = repeat_rows(
        versions.union(retained)
        .groupBy(*version_key)
        .agg(F.sum("copies").alias("copies")),
        "copies",
    )
    duplicates = dropped.select(*raw.columns, F.lit("duplicate").alias("reason"))
    return invalid.drop("_instant").unionByName(duplicates)
