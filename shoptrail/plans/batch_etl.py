"""Main batch ETL job: builds the fact table, three aggregates and two reports from JSON Lines event files."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.event_lines import normalize_line_layout
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.drift import ColumnDrift, line_drift
from shoptrail.operators.funnels import funnel_dropoff
from shoptrail.operators.landing import parse_event_lines
from shoptrail.operators.metrics import category_performance, daily_active_users
from shoptrail.operators.quality import MAX_DROP_RATE, quality_report, parse_error_rates
from shoptrail.operators.sessions import session_summary
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.files import FileStore
from shoptrail.sources.json_lines import read_lines
from shoptrail.sources.sinks import format_quality_report, write_dataset, write_report
from shoptrail.workspace import ScratchFolder, run_concurrently

# Datasets and reports written to the output directory.
FACT_EVENTS = "fact_events"
SESSION_SUMMARY = "session_summary"
DAILY_ACTIVE_USERS = "daily_active_users"
CATEGORY_PERFORMANCE = "category_performance"
QUALITY_REPORT = "data_quality_report.json"
FUNNEL_REPORT = "funnel_report.json"


class QualityGateError(RuntimeError):
    """A batch failed the quality gate. ``report`` holds the figures, which were also written."""

    def __init__(self, report: Mapping[str, Any]):
        super().__init__(
            f"The batch failed the quality gate: {report['rows_dropped_pct']:.2%} of its rows were dropped, "
            f"and the clean rows have the null rates {report['null_rates_clean']}."
        )
        self.report = report


def run_batch_etl(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    max_drop_rate: float = MAX_DROP_RATE,
) -> dict[str, Any]:
    """Process the event files at ``input_path`` as one batch, overwriting any previous outputs.

    The input is read once. The quality report is always written, and is returned on success. If the batch fails
    the quality gate, no other output is modified and :class:`QualityGateError` is raised.
    """
    output_store = FileStore(spark, output_dir)
    lines = read_lines(spark, input_path).withColumn(
        "layout", normalize_line_layout(F.col("line"))
    )
    with ScratchFolder(spark, "batch-etl") as scratch:
        # Materialize each line's layout with its event so the schema drift check does not reread the input.
        raw_df = scratch.keep(parse_event_lines(lines))

        def clean_and_check_quality() -> tuple[DataFrame, dict[str, Any]]:
            clean_df = clean_events(raw_df, keep=scratch.keep)
            return (
                clean_df,
                quality_report(raw_df, clean_df, max_dropped_share=max_drop_rate)
                .first()
                .asDict(),
            )

        (clean_df, quality_metrics), parse_errors, drift = run_concurrently(
            spark,
            clean_and_check_quality,
            lambda: parse_error_rates(raw_df).first(),
            lambda: line_drift(raw_df.withColumnRenamed("layout", "line")).first(),
        )
        report = format_quality_report(
            quality_metrics | parse_errors.asDict(), ColumnDrift(**drift.asDict())
        )
        write_report(report, output_store, QUALITY_REPORT)
        if not report["passed"]:
            raise QualityGateError(report)
        run_concurrently(
            spark,
            lambda: publish_datasets(clean_df, output_dir),
            lambda: write_report(
                funnel_dropoff(clean_df).first().asDict(), output_store, FUNNEL_REPORT
            ),
        )
    return report


def publish_datasets(clean_df: DataFrame, output_dir: str) -> None:
    """Write the fact table and its three aggregates. ``clean_df`` is read repeatedly, so materialize it first."""
    run_concurrently(
        clean_df.sparkSession,
        lambda: write_dataset(clean_df, f"{output_dir}/{FACT_EVENTS}", DATE_PARTITIONS),
        lambda: write_dataset(
            session_summary(clean_df), f"{output_dir}/{SESSION_SUMMARY}"
        ),
        lambda: write_dataset(
            daily_active_users(clean_df), f"{output_dir}/{DAILY_ACTIVE_USERS}"
        ),
        lambda: write_dataset(
            category_performance(clean_df), f"{output_dir}/{CATEGORY_PERFORMANCE}"
        ),
    )
