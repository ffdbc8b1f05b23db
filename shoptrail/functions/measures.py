"""Event predicates and aggregate expressions shared across reports."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schema import EVENT_TYPES, PURCHASE

# Prices below this limit can be summed at any realistic row count without overflowing Spark's widest decimal.
MAX_EXACT_PRICE = 1e24


def is_event_type(*event_types: str) -> Column:
    """Return whether ``event_type`` is one of the given types, or null if it is null."""
    return F.col("event_type").isin(*event_types)


def rejection_conditions(parsed_timestamp: Column) -> dict[str, Column]:
    """Return the conditions for rejecting a raw row, keyed by reason in precedence order. None evaluates to null."""
    return {
        "missing_user": F.col("user_id").isNull(),
        "bad_timestamp": parsed_timestamp.isNull(),
        "bad_event_type": F.col("event_type").isNull() | ~is_event_type(*EVENT_TYPES),
    }


def is_valid_row(parsed_timestamp: Column) -> Column:
    """Return whether a raw row matches none of the :func:`rejection_conditions`."""
    return ~reduce(or_, rejection_conditions(parsed_timestamp).values())


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))


def purchase_count() -> Column:
    return F.count_if(is_event_type(PURCHASE))


def revenue() -> Column:
    """Sum the non-null purchase prices, returning 0 if there are none."""
    return total(F.when(is_event_type(PURCHASE), F.col("price")))


def reported_revenue() -> Column:
    """Like :func:`revenue`, but return null for a group that contains only purchases with null prices."""
    only_purchases = purchase_count() == F.count("*")
    return F.coalesce(
        F.sum(F.when(is_event_type(PURCHASE), F.col("price"))),
        F.when(~only_purchases, 0.0),
    )


def exact_revenue() -> Column:
    """Return revenue with each price rounded to cents, as a struct for rankings in which equal sums must tie.

    ``amount`` is the revenue as a double. ``exact`` is a decimal tiebreaker for sums that are equal at double
    precision. Prices too large for a decimal have no fractional part anyway, and are summed as doubles.
    """
    price = F.when(is_event_type(PURCHASE), F.col("price"))
    fits_decimal = F.abs(price) < MAX_EXACT_PRICE
    decimal_sum = total(F.when(fits_decimal, price).cast("decimal(38,2)"))
    return F.struct(
        (decimal_sum.cast("double") + total(F.when(~fits_decimal, price))).alias(
            "amount"
        ),
        decimal_sum.alias("exact"),
    )


def control_totals() -> list[Column]:
    """Return reconciliation aggregates for detecting lost, duplicated or modified events after a rewrite."""
    return [
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_ids"),
        total("price").alias("price_sum"),
    ]


def rounded_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` rounded half up to four decimals, or 0 if ``denominator`` is 0."""
    return F.coalesce(F.round(F.try_divide(numerator, denominator), 4), F.lit(0.0))


def fingerprint(*columns: str) -> list[Column]:
    """Return a 128-bit hash of the columns as two longs. Unlike a plain hash, it is sensitive to null positions."""
    null_flags = [F.isnull(name) for name in columns]
    return [F.xxhash64(F.lit(salt), *null_flags, *columns) for salt in (0, 1)]
