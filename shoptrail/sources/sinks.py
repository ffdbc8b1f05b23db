"""Writers for Parquet datasets and JSON reports."""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.operators.drift import ColumnDrift
from shoptrail.sources.files import FileStore


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits oversized partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_dataset(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite"
) -> DataFrame:
    """Write a Parquet dataset and read it back. By default, overwrites the entire existing dataset."""
    writer = rebalance_for_write(df, partition_by).write.partitionBy(*partition_by)
    writer.mode(mode).option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report(report: Mapping[str, Any], store: FileStore, name: str) -> None:
    """Write a small JSON report, overwriting any existing file."""
    store.write_text(name, json.dumps(report, indent=2) + "\n")


def format_quality_report(
    metrics: Mapping[str, Any], drift: ColumnDrift
) -> dict[str, Any]:
    """Format one row of quality metrics as a readable report with run timestamp, drift and nested null rates."""
    report: dict[str, Any] = {"run_timestamp": datetime.now(UTC).isoformat()}
    for name, value in metrics.items():
        if name.startswith("null_rate_"):
            stage, _, column = name.removeprefix("null_rate_").partition("_")
            report.setdefault(f"null_rates_{stage}", {})[column] = value
        else:
            report[name] = value
    return report | {"schema_drift": drift}


def report_to_dataframe(
    spark: SparkSession, metrics: Mapping[str, Any], schema: StructType
) -> DataFrame:
    """Convert report metrics to a single-row DataFrame, with nulls for missing metrics."""
    values = [
        F.lit(metrics.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return spark.range(1, numPartitions=1).select(*values)
