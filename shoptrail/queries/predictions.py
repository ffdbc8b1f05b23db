"""Models trained on warehouse events. Cutoff dates hold out the most recent days for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.models import anomalies, forecast, propensity, recommendations, segments
from shoptrail.sources.tables import read_table

LAST_WEEK = date(2026, 1, 5)
LAST_FORTNIGHT = date(2025, 12, 29)


def session_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Predict each holdout session's conversion probability from its first two minutes."""
    return propensity.session_conversion_scores(
        read_table(spark, data_dir, "warehouse_events"), cutoff
    )


def user_return_model(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_FORTNIGHT
) -> DataFrame:
    """Predict each existing user's probability of returning within two weeks."""
    return propensity.user_return_scores(
        read_table(spark, data_dir, "warehouse_events"), cutoff
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Recommend ten products per user, excluding those the user interacted with before the cutoff."""
    events = read_table(spark, data_dir, "warehouse_events")
    return recommendations.recommend_products(
        events.filter(F.col("event_date") < cutoff)
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behavioural features for each user and assign the user to one of five segments."""
    return segments.user_segments(read_table(spark, data_dir, "warehouse_events"))


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Return forecast and actual revenue per category for the week starting at the cutoff."""
    return forecast.category_revenue_forecast(
        read_table(spark, data_dir, "warehouse_events"), cutoff
    )


def unusual_session_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's anomaly score and top contributing feature."""
    return anomalies.session_anomaly_scores(
        read_table(spark, data_dir, "warehouse_events")
    )
