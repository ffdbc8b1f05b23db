"""Schema enforcement and key-based upserts for loading batches into a target table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.times import date_parts
from shoptrail.operators.drift import column_drift
from shoptrail.operators.skew import lookup

# Maps each type to the wider types it can be cast to without loss.
_TYPE_WIDENINGS = {
    "tinyint": ("smallint", "int", "bigint", "double"),
    "smallint": ("int", "bigint", "double"),
    "int": ("bigint", "double"),
    "float": ("double",),
}


class SchemaMismatchError(ValueError):
    """Raised when a batch's schema is incompatible with the target table."""


def conform_to_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``batch`` to ``schema`` by column name, raising on missing columns, extra columns or unsafe casts.

    Partition columns are not stored in Parquet files, so missing ones are derived from ``event_date``.
    """
    if "event_date" in batch.columns:
        missing = set(schema.names) - set(batch.columns)
        batch = batch.withColumns(
            {
                name: part
                for name, part in date_parts("event_date").items()
                if name in missing
            }
        )

    drift = column_drift(batch.columns, schema.names)
    if drift["drift_detected"]:
        raise SchemaMismatchError(
            f"Missing columns: {drift['missing_columns']}; extra: {drift['unexpected_columns']}."
        )
    for name, source_type in batch.dtypes:
        target_type = schema[name].dataType.simpleString()
        if target_type not in (source_type, *_TYPE_WIDENINGS.get(source_type, ())):
            raise SchemaMismatchError(
                f"Column {name} is {source_type}, but the table stores {target_type}."
            )
    return batch.select(*[F.col(field.name).cast(field.dataType) for field in schema])


def upsert_by_key(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    keys_to_delete: DataFrame | None = None,
) -> DataFrame:
    """Drop the ``target`` rows matching ``keys_to_delete`` (default: the keys in ``batch``) and append ``batch``.

    Key comparison is null-safe, so the upsert is idempotent even with null keys.
    """
    keys_to_delete = (
        (batch if keys_to_delete is None else keys_to_delete).select(*keys).distinct()
    )
    return lookup(target, keys_to_delete, keys, "left_anti").unionByName(batch)


def merge_loads(staged: DataFrame, key: str = "event_id") -> DataFrame:
    """Merge the ``staged`` loads into one batch, keeping each key's rows from its highest ``load_id``.

    This lets a backlog of loads be applied with a single rewrite of the target. Rows with a null key are dropped.
    """
    latest_loads = (
        staged.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(F.max("load_id").alias("load_id"))
    )
    return lookup(staged, latest_loads, [key, "load_id"], "left_semi").drop("load_id")
