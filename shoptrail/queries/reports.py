"""The standard pipeline outputs, each computed from the raw events and published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.measures import total
from shoptrail.operators import funnels, metrics, sessions
from shoptrail.operators.cleaning import get_valid_unique_events
from shoptrail.plans import batch_etl
from shoptrail.queries import cleaning
from shoptrail.queries import sql_parts as sql
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.files import FileStore
from shoptrail.sources.sinks import report_to_dataframe, write_dataset, write_report
from shoptrail.sources.tables import read_table
from shoptrail.workspace import output_folder


def fact_events_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean events as a date-partitioned fact table and return statistics for each partition."""
    output_path = f"{output_folder(spark, output_dir)}/{batch_etl.FACT_EVENTS}"
    written_df = write_dataset(
        cleaning.clean_events(spark, data_dir), output_path, DATE_PARTITIONS
    )
    return written_df.groupBy(*DATE_PARTITIONS).agg(
        F.count("*").alias("row_count"),
        F.min("event_timestamp").alias("first_event"),
        F.max("event_timestamp").alias("last_event"),
        total("price").alias("price_sum"),
    )


FACT_EVENTS_WRITE_SQL = f"""
SELECT year, month, day, count(*) AS row_count, min(event_timestamp) AS first_event,
    max(event_timestamp) AS last_event, coalesce(sum(price), 0) AS price_sum
FROM {sql.clean()} GROUP BY 1, 2, 3"""


def session_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the time span, events, purchases, revenue and conversion per source session ID and user."""
    summary_df = sessions.session_summary(cleaning.clean_events(spark, data_dir))
    return write_dataset(
        summary_df, f"{output_folder(spark, output_dir)}/{batch_etl.SESSION_SUMMARY}"
    )


SESSION_SUMMARY_SQL = f"SELECT * FROM {sql.session_summary(sql.clean())}"


def rebuilt_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sessions reconstructed from inactivity gaps, for when the source session IDs are unreliable."""
    return sessions.summarize_reconstructed_sessions(
        cleaning.clean_events(spark, data_dir)
    )


REBUILT_SESSION_SUMMARY_SQL = f"""
SELECT * FROM {sql.session_summary(sql.rebuilt(sql.clean()), "reconstructed_session_id")}"""


def funnel_dropoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the number of sessions that reached each funnel stage, and write the counts as a JSON report."""
    funnel_df = funnels.funnel_dropoff(
        get_valid_unique_events(read_table(spark, data_dir, "raw_events"))
    )
    totals = funnel_df.first().asDict()
    write_report(
        totals,
        FileStore(spark, output_folder(spark, output_dir)),
        batch_etl.FUNNEL_REPORT,
    )
    return report_to_dataframe(spark, totals, funnel_df.schema)


FUNNEL_DROPOFF_SQL = f"SELECT * FROM {sql.funnel(sql.clean())}"


def daily_active_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return daily active users, event counts and revenue."""
    daily_df = metrics.daily_active_users(cleaning.clean_events(spark, data_dir))
    written_df = write_dataset(
        daily_df, f"{output_folder(spark, output_dir)}/{batch_etl.DAILY_ACTIVE_USERS}"
    )
    return written_df.orderBy("event_date")


DAILY_ACTIVE_USERS_SQL = (
    f"SELECT * FROM {sql.daily_users(sql.clean())} ORDER BY event_date"
)


def category_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write events, purchases, revenue and conversion rate per category, and return them by descending revenue."""
    categories_df = metrics.category_performance(cleaning.clean_events(spark, data_dir))
    written_df = write_dataset(
        categories_df,
        f"{output_folder(spark, output_dir)}/{batch_etl.CATEGORY_PERFORMANCE}",
    )
    return written_df.orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last("category")
    )


CATEGORY_PERFORMANCE_SQL = (
    f"SELECT * FROM {sql.categories(sql.clean())} ORDER BY revenue DESC, category"
)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return metrics.top_categories(
        metrics.category_performance(cleaning.clean_events(spark, data_dir))
    )


TOP_CATEGORIES_SQL = f"""
SELECT row_number() OVER (ORDER BY round(revenue, 2) DESC, category)::INT AS position, *
FROM {sql.categories(sql.clean())} ORDER BY position LIMIT 10"""
