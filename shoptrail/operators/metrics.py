"""Dashboard metrics by date, category and product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import (
    exact_revenue,
    is_event_type,
    purchase_count,
    reported_revenue,
    revenue,
    rounded_ratio,
)
from shoptrail.operators.skew import top_rows
from shoptrail.schema import PURCHASE, VIEW


def daily_active_users(events: DataFrame) -> DataFrame:
    """Compute exact daily active users, event counts and revenue, sorted by date.

    Pre-aggregates by date and user to avoid skew from high-volume dates or users.
    """
    daily_user_totals = events.groupBy("event_date", "user_id").agg(
        F.count("*").alias("event_count"), reported_revenue().alias("revenue")
    )
    daily_totals = daily_user_totals.groupBy("event_date").agg(
        F.count("user_id").alias("dau"),
        *[F.sum(name).alias(name) for name in ("event_count", "revenue")]
    )
    return daily_totals.orderBy("event_date")


def category_performance(events: DataFrame) -> DataFrame:
    """Compute events, purchases, revenue and purchases per event for each category, highest revenue first."""
    return _add_conversion_rate_and_sort(category_totals(events))


def category_totals(events: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the additive metrics of :func:`category_performance`, grouped by category and any ``per`` columns."""
    return events.groupBy(*per, "category").agg(
        F.count("*").alias("total_events"),
        purchase_count().alias("purchases"),
        reported_revenue().alias("revenue"),
    )


def merge_category_totals(totals: DataFrame) -> DataFrame:
    """Compute :func:`category_performance` by merging partial aggregates from :func:`category_totals`."""
    sum_exprs = [
        F.sum(name).alias(name) for name in ("total_events", "purchases", "revenue")
    ]
    return _add_conversion_rate_and_sort(totals.groupBy("category").agg(*sum_exprs))


def _add_conversion_rate_and_sort(totals: DataFrame) -> DataFrame:
    performance = totals.withColumn(
        "conversion_rate", rounded_ratio("purchases", "total_events")
    )
    return performance.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("category")
    )


def top_categories(performance: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` rows of :func:`category_performance`, ranked by revenue rounded to the cent."""
    return top_rows(
        performance,
        limit,
        [F.round("revenue", 2).desc_nulls_last(), F.asc_nulls_last("category")],
    )


def daily_category_figures(events: DataFrame) -> DataFrame:
    """Compute exact distinct users, events, purchases and revenue per date and category."""
    return events.groupBy("event_date", "category").agg(
        F.count_distinct("user_id").alias("users"),
        F.count("*").alias("event_count"),
        purchase_count().alias("purchases"),
        revenue().alias("revenue"),
    )


def revenue_rollup(events: DataFrame) -> DataFrame:
    """Roll up users, events, purchases and revenue by day, month, year and all time, per category and overall.

    Each user is counted only on their first active date in a period. This makes distinct user counts additive,
    so longer periods can be summed from daily aggregates without shuffling user IDs again.
    """

    def build_period_keys(date: Column) -> Column:
        day = date.cast("string")
        return F.array(
            day,
            F.substring_index(day, "-", 2),
            F.substring_index(day, "-", 1),
            F.lit("all"),
        )

    category_keys = ["all_categories", "category"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("event_count", "purchases", "revenue")
    ]
    user_day_keys = ["event_date", "user_id"]
    daily_totals = (
        events.groupingSets(
            [[*user_day_keys, "category"], user_day_keys], *user_day_keys, "category"
        )
        .agg(
            (F.grouping("category") == 1).alias("all_categories"),
            F.count("*").alias("event_count"),
            purchase_count().alias("purchases"),
            revenue().alias("revenue"),
        )
        .withColumn(
            "last_seen",
            F.lag("event_date").over(
                Window.partitionBy("user_id", *category_keys).orderBy("event_date")
            ),
        )
        .groupBy(*category_keys, "event_date", "last_seen")
        .agg(F.count("user_id").alias("users"), *sum_exprs)
    )
    already_counted = F.isnotnull("last_seen") & F.array_contains(
        build_period_keys(F.col("last_seen")), F.col("period")
    )
    return (
        daily_totals.withColumn(
            "period", F.explode(build_period_keys(F.col("event_date")))
        )
        .groupBy("period", *category_keys)
        .agg(F.sum(F.when(~already_counted, F.col("users"))).alias("users"), *sum_exprs)
    )


def top_products_per_category(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return each category's top purchased products by revenue, breaking ties by ascending product ID."""
    products = (
        events.filter(F.col("product_id").isNotNull() & is_event_type(VIEW, PURCHASE))
        .groupBy("category", "product_id")
        .agg(
            F.count_if(is_event_type(VIEW)).alias("views"),
            purchase_count().alias("purchases"),
            exact_revenue().alias("revenue"),
        )
        .filter(F.col("purchases") > 0)
    )
    top_products = top_rows(
        products, limit, [F.desc("revenue"), F.asc("product_id")], per=["category"]
    )
    amount = F.col("revenue.amount").alias("revenue")
    return top_products.select(
        "category", "position", "product_id", "views", "purchases", amount
    )
