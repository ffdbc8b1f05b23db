"""Product price history and price outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, purchase_count
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.skew import lookup
from shoptrail.schema import PURCHASE, VIEW


def _filter_priced_events(events: DataFrame) -> DataFrame:
    return events.filter(F.isnotnull("product_id") & F.isnotnull("price"))


def price_outliers(events: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return purchases whose price is non-positive, or at least ``factor`` times above or below the product median.

    Cleaning does not change these prices. ``excess_revenue`` is each outlier's reported revenue minus the median.
    """
    medians = exact_quantiles(_filter_priced_events(events), ["product_id"], "price")
    purchases = events.filter(is_event_type(PURCHASE)).select(
        "event_id", "event_date", "product_id", "price"
    )
    price = F.col("price")
    median = F.col("median_price")
    outlier_reason = (
        F.when(price <= 0, "not_positive")
        .when((median > 0) & (price >= factor * median), "too_high")
        .when(factor * price <= median, "too_low")
    )
    return (
        lookup(
            purchases,
            medians.select("product_id", price.alias("median_price")),
            ["product_id"],
        )
        .withColumns({"fault": outlier_reason, "excess_revenue": price - median})
        .filter(F.isnotnull("fault"))
    )


def price_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per product, with views and purchases per period for promotion analysis.

    The daily price is the mode (the highest on a tie), so one-off coupons do not start a new period.
    ``valid_to`` is the day before the next period starts, or null for the current period.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("views", "purchases")]
    daily_prices = (
        _filter_priced_events(events)
        .groupBy("product_id", "event_date", "price")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_event_type(VIEW)).alias("views"),
            purchase_count().alias("purchases"),
        )
        .groupBy("product_id", "event_date")
        .agg(F.max(F.struct("rows", "price"))["price"].alias("price"), *sum_exprs)
    )
    product_window = Window.partitionBy("product_id").orderBy("event_date")
    next_valid_from = F.lead("valid_from").over(
        Window.partitionBy("product_id").orderBy("valid_from")
    )
    return (
        daily_prices.withColumn(
            "changed", F.col("price") != F.lag("price").over(product_window)
        )
        .withColumn("period", F.count_if("changed").over(product_window))
        .groupBy("product_id", "period", "price")
        .agg(F.min("event_date").alias("valid_from"), *sum_exprs)
        .select(
            "product_id",
            "valid_from",
            F.date_sub(next_valid_from, 1).alias("valid_to"),
            "price",
            "views",
            "purchases",
        )
    )
