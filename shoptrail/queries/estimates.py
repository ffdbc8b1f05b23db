"""Sketch-based approximate queries. Tests check error bounds, as there is no exact reference SQL."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import sketches
from shoptrail.operators.cleaning import median_prices
from shoptrail.sources.sinks import write_dataset
from shoptrail.sources.tables import read_table
from shoptrail.workspace import output_folder


def approx_median_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median prices per product and overall."""
    return median_prices(read_table(spark, data_dir, "raw_events"), accuracy=20_000)


def approx_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily user sketches, then merge the stored sketches to estimate active users over longer periods."""
    daily_sketches = sketches.daily_user_sketches(
        read_table(spark, data_dir, "warehouse_events")
    )
    stored_sketches = write_dataset(
        daily_sketches, f"{output_folder(spark, output_dir)}/daily_user_sketches"
    )
    return sketches.active_users_from_sketches(stored_sketches)


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of session length for each day."""
    return sketches.approx_session_quantiles(
        read_table(spark, data_dir, "warehouse_events")
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user, session and product IDs that account for at least 0.5% of raw events."""
    return sketches.hot_keys(
        read_table(spark, data_dir, "raw_events"),
        ["user_id", "session_id", "product_id"],
    )
