"""Session conversion funnels from product view to purchase."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type
from shoptrail.functions.times import utc_date
from shoptrail.operators.skew import lookup
from shoptrail.schema import ADD_TO_CART, FUNNEL_STAGES, PURCHASE, VIEW


def funnel_dropoff(
    events: DataFrame,
    session_column: str = "session_id",
    per: Sequence[str] = (),
    stages: Mapping[str, str] = FUNNEL_STAGES,
) -> DataFrame:
    """Count the sessions that reach each funnel stage, optionally grouped by the ``per`` columns.

    Stages are counted independently, regardless of event order. Null session IDs are treated as one
    session. Totals are null for empty input.
    """
    return count_stages(
        events.withColumn("reached", stage_bit(stages)), session_column, per, stages
    )


def stage_bit(stages: Mapping[str, str] = FUNNEL_STAGES) -> Column:
    """Return the bit flag for an event's funnel stage, or 0 if it matches no stage."""
    return F.coalesce(
        *[
            F.when(is_event_type(event_type), 1 << i)
            for i, event_type in enumerate(stages.values())
        ],
        F.lit(0)
    )


def count_stages(
    partial_sessions: DataFrame,
    session_column: str = "session_id",
    per: Sequence[str] = (),
    stages: Mapping[str, str] = FUNNEL_STAGES,
) -> DataFrame:
    """Compute :func:`funnel_dropoff` from partial sessions, each with a stage bitmask in ``reached``."""
    sessions = partial_sessions.groupBy(*per, session_column).agg(
        F.bit_or("reached").alias("reached")
    )
    return sessions.groupBy(*per).agg(
        *[
            F.sum(F.getbit("reached", F.lit(i))).alias(stage)
            for i, stage in enumerate(stages)
        ]
    )


def category_daily_funnel(events: DataFrame) -> DataFrame:
    """Compute funnel counts and stage-to-stage conversion rates per date and category."""
    funnel = funnel_dropoff(
        events.filter(F.col("session_id").isNotNull()), per=["event_date", "category"]
    )
    return funnel.withColumns(
        {
            "cart_rate": F.try_divide("cart_sessions", "view_sessions"),
            "purchase_rate": F.try_divide("purchase_sessions", "cart_sessions"),
        }
    )


def ordered_funnel(events: DataFrame) -> DataFrame:
    """Count the sessions that viewed, added to cart and purchased in that order, per session start date.

    Avoids a sort by comparing the last purchase with the first add-to-cart at or after the first view.
    """
    event_time = F.col("event_timestamp")
    session_events = events.filter(F.col("session_id").isNotNull()).select(
        "session_id", "event_type", event_time
    )
    first_views = (
        session_events.filter(is_event_type(VIEW))
        .groupBy("session_id")
        .agg(F.min(event_time).alias("first_view"))
    )
    cart_adds_after_view = (
        lookup(
            session_events.filter(is_event_type(ADD_TO_CART)),
            first_views,
            ["session_id"],
            "inner",
        )
        .filter(event_time >= F.col("first_view"))
        .select("session_id", event_time.alias("added_in_order"))
    )
    sessions = (
        session_events.unionByName(cart_adds_after_view, allowMissingColumns=True)
        .groupBy("session_id")
        .agg(
            utc_date(F.min(event_time)).alias("session_date"),
            F.bool_or(is_event_type(VIEW)).alias("viewed"),
            F.min("added_in_order").alias("added_in_order"),
            F.max(F.when(is_event_type(PURCHASE), event_time)).alias("last_purchase"),
        )
    )
    return sessions.groupBy("session_date").agg(
        F.count("*").alias("sessions"),
        F.count_if("viewed").alias("viewed"),
        F.count("added_in_order").alias("carted_after_view"),
        F.count_if(F.col("last_purchase") >= F.col("added_in_order")).alias(
            "purchased_after_cart"
        ),
    )
