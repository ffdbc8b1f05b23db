"""Forecasting daily revenue per category."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, total
from shoptrail.operators.skew import lookup
from shoptrail.schema import PURCHASE
from shoptrail.workspace import materialize

# Prices above this multiple of the category's geometric mean are treated as data errors and capped for training.
PRICE_CEILING = 8
# The shop's opening date is the day it reached this fraction of its weighted purchases. Earlier days without
# purchases, such as the gap after a bad 1970 timestamp, are ignored because they do not reflect demand.
OPENING_SHARE = 0.001


def category_revenue_forecast(
    events: DataFrame, start: date, days: int = 7, half_life_days: float = 14
) -> DataFrame:
    """Forecast category revenue for ``days`` days from ``start``, alongside actual and prior-week revenue.

    Per-category sales are too sparse to estimate seasonality. Instead, shop-wide purchases are forecast as a
    trend times weekday seasonality, then multiplied by each category's average revenue per shop-wide purchase.
    The model is fit on all purchases before ``start``, with weights that halve every ``half_life_days``.
    """
    purchases = events.filter(is_event_type(PURCHASE) & F.col("category").isNotNull())
    sales = materialize(purchases.groupBy("category", "event_date", "price").count())
    weight = F.pow(0.5, F.datediff(F.lit(start), "event_date") / half_life_days)
    history = sales.filter(F.col("event_date") < start)
    end = start + timedelta(days=days - 1)

    daily = sales.groupBy("category", "event_date").agg(
        total(F.col("price") * F.col("count")).alias("revenue")
    )
    actual = daily.withColumnRenamed("revenue", "actual_revenue")
    prior_week = daily.select(
        "category",
        F.date_add("event_date", 7).alias("event_date"),
        F.col("revenue").alias("last_week_revenue"),
    )
    forecast_dates = F.explode(F.sequence(F.lit(start), F.lit(end)))
    grid = (
        history.select("category").distinct().withColumn("event_date", forecast_dates)
    )

    forecast = F.round(
        F.greatest(F.col("usual_revenue") * F.col("demand"), F.lit(0.0)), 2
    )
    return (
        grid.join(actual, ["category", "event_date"], "left")
        .join(prior_week, ["category", "event_date"], "left")
        .join(_baseline_revenue(history, weight), "category", "left")
        .transform(
            lookup, _expected_demand(history, weight, start, end), ["event_date"]
        )
        .select(
            "category",
            "event_date",
            "actual_revenue",
            "last_week_revenue",
            forecast.alias("forecast_revenue"),
        )
        .fillna(0.0)
    )


def _baseline_revenue(history: DataFrame, weight: Column) -> DataFrame:
    """Return each category's weighted revenue over the full history, with outlier prices capped."""
    valid_sales = history.filter(F.col("price") > 0)
    geometric_mean = F.exp(F.sum(F.log("price") * F.col("count")) / F.sum("count"))
    caps = valid_sales.groupBy("category").agg(
        (PRICE_CEILING * geometric_mean).alias("ceiling")
    )
    capped_revenue = F.least("price", "ceiling") * F.col("count") * weight
    return (
        lookup(valid_sales, caps, ["category"])
        .groupBy("category")
        .agg(F.sum(capped_revenue).alias("usual_revenue"))
    )


def _expected_demand(
    history: DataFrame, weight: Column, start: date, end: date
) -> DataFrame:
    """Return expected purchases per date through ``end``, as a fraction of total weighted historical purchases."""
    calendar = history.agg(
        F.explode(F.sequence(F.min("event_date"), F.lit(end))).alias("event_date")
    )
    # The series has one row per day, so these windows are tiny.
    all_days = Window.partitionBy()
    same_weekday = Window.partitionBy(F.weekday("event_date"))
    purchases = F.col("purchases")
    level = F.col("level")
    day_index = F.datediff("event_date", F.lit(start))
    is_open = F.sum(weight * purchases).over(
        Window.orderBy("event_date")
    ) >= OPENING_SHARE * F.col("all_purchases")

    def mean(values: Column, window: WindowSpec = all_days) -> Column:
        return F.try_divide(
            F.sum(weight * values).over(window),
            F.sum(F.when(values.isNotNull(), weight)).over(window),
        )

    offset = F.col("offset")
    variance = F.col("spread")
    slope = F.when(variance > 1e-6, F.col("covariance") / variance).otherwise(0.0)
    expected = (F.col("mean_level") + slope * offset) * F.col("pattern")
    return (
        history.unionByName(calendar, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(F.when(F.col("event_date") < start, total("count")).alias("purchases"))
        .withColumn("all_purchases", F.sum(weight * purchases).over(all_days))
        .withColumn("purchases", F.when(is_open | (purchases > 0), purchases))
        .withColumn(
            "pattern",
            F.coalesce(
                F.try_divide(mean(purchases, same_weekday), mean(purchases)), F.lit(1.0)
            ),
        )
        .withColumn("level", F.try_divide(purchases, "pattern"))
        .withColumns(
            {
                "mean_level": mean(level),
                "offset": day_index - mean(F.when(level.isNotNull(), day_index)),
            }
        )
        .withColumns(
            {
                "covariance": mean(offset * level),
                "spread": mean(F.when(level.isNotNull(), offset**2)),
            }
        )
        .select("event_date", F.try_divide(expected, "all_purchases").alias("demand"))
    )
