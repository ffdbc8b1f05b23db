"""Purchase funnel analysis: cart abandonment, view-to-purchase lag and cart conversion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type
from shoptrail.functions.times import MICROS_PER_SECOND, seconds_between
from shoptrail.operators.skew import lookup
from shoptrail.operators.timelines import compute_running_aggregates
from shoptrail.schema import ADD_TO_CART, PURCHASE, REMOVE_FROM_CART, VIEW
from shoptrail.workspace import Materializer, materialize

CART_TIMEOUT_MINUTES = 30

_CART_LINE_KEY = ["session_id", "product_id"]
_USER_PRODUCT_KEY = ["user_id", "product_id"]


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Return the products left in the cart at the end of each session, valued at the last add-to-cart price.

    Quantities never go below zero, so the final quantity is the net change minus the minimum of the
    running sum, if that minimum is negative.
    """
    is_cart_add = is_event_type(ADD_TO_CART)
    per_timestamp = (
        events.dropna(subset=_CART_LINE_KEY)
        .filter(is_event_type(ADD_TO_CART, REMOVE_FROM_CART, PURCHASE))
        .groupBy(*_CART_LINE_KEY, "event_timestamp")
        .agg(
            F.sum(F.when(is_cart_add, 1).otherwise(-1)).alias("net"),
            F.bool_or(is_cart_add).alias("added"),
            F.max(F.when(is_cart_add, F.col("price"))).alias("price"),
        )
    )
    addition = F.when(F.col("added"), F.struct("event_timestamp", "price"))
    return (
        compute_running_aggregates(
            per_timestamp.withColumn("level", F.col("net")),
            _CART_LINE_KEY,
            {"level": F.sum},
        )
        .groupBy(*_CART_LINE_KEY)
        .agg(
            F.sum("net").alias("net"),
            F.min("level").alias("low"),
            F.max(addition).alias("addition"),
        )
        .select(
            *_CART_LINE_KEY,
            (F.col("net") - F.least("low", F.lit(0))).alias("units_left"),
            F.col("addition.event_timestamp").alias("last_added_at"),
            F.col("addition.price").alias("unit_price"),
        )
        .filter(F.col("units_left") > 0)
        .withColumn("value_left", F.col("units_left") * F.col("unit_price"))
    )


def view_to_purchase_lag(events: DataFrame) -> DataFrame:
    """For each purchase, return the buyer's prior view count, first and last view times and lag for that product.

    Purchases are joined to running aggregates of the views, never to individual view events.
    """
    event_time = F.col("event_timestamp")
    purchases = events.filter(is_event_type(PURCHASE)).select(
        "event_id", *_USER_PRODUCT_KEY, event_time
    )
    funnel_events = events.filter(
        is_event_type(VIEW, PURCHASE) & F.col("product_id").isNotNull()
    )
    viewed_at = F.when(F.col("prior_views") > 0, event_time)
    per_timestamp = (
        lookup(
            funnel_events,
            purchases.select(*_USER_PRODUCT_KEY).distinct(),
            _USER_PRODUCT_KEY,
            "left_semi",
        )
        .groupBy(*_USER_PRODUCT_KEY, event_time)
        .agg(F.count_if(is_event_type(VIEW)).alias("prior_views"))
        .withColumns({"first_viewed_at": viewed_at, "last_viewed_at": viewed_at})
    )
    view_history = compute_running_aggregates(
        per_timestamp,
        _USER_PRODUCT_KEY,
        {"prior_views": F.sum, "first_viewed_at": F.min, "last_viewed_at": F.max},
    )
    return lookup(
        purchases, view_history, [*_USER_PRODUCT_KEY, "event_timestamp"]
    ).select(
        "event_id",
        *_USER_PRODUCT_KEY,
        event_time.alias("purchased_at"),
        F.coalesce("prior_views", F.lit(0)).alias("prior_views"),
        "first_viewed_at",
        "last_viewed_at",
        seconds_between("last_viewed_at", event_time).alias("lag_sec"),
    )


def select_cart_events(events: DataFrame) -> DataFrame:
    """Select distinct cart additions and purchases with a product id, the minimal input for :func:`cart_outcomes`."""
    cart_events = events.filter(
        is_event_type(ADD_TO_CART, PURCHASE) & F.col("product_id").isNotNull()
    )
    return cart_events.select(
        *_USER_PRODUCT_KEY, "event_type", "event_timestamp"
    ).distinct()


def cart_outcomes(
    events: DataFrame,
    timeout_minutes: int = CART_TIMEOUT_MINUTES,
    keep: Materializer = materialize,
) -> DataFrame:
    """Match each distinct cart addition with the user's next purchase of that product within the timeout."""
    event_time = F.col("event_timestamp")
    per_timestamp = (
        events.filter(
            is_event_type(ADD_TO_CART, PURCHASE) & F.col("product_id").isNotNull()
        )
        .groupBy(*_USER_PRODUCT_KEY, event_time)
        .agg(
            F.bool_or(is_event_type(ADD_TO_CART)).alias("added"),
            F.min(F.when(is_event_type(PURCHASE), event_time)).alias("bought"),
        )
    )
    lag_micros = F.unix_micros("bought") - F.unix_micros(event_time)
    purchased_at = F.when(
        lag_micros <= timeout_minutes * 60 * MICROS_PER_SECOND, F.col("bought")
    )
    return (
        compute_running_aggregates(
            per_timestamp,
            _USER_PRODUCT_KEY,
            {"bought": F.min},
            backwards=True,
            keep=keep,
        )
        .filter("added")
        .select(
            *_USER_PRODUCT_KEY,
            event_time.alias("added_at"),
            purchased_at.alias("purchased_at"),
            purchased_at.isNull().alias("timed_out"),
        )
    )
