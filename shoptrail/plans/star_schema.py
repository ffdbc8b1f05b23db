"""A star schema over the warehouse: facts reference the user and product dimensions by stable surrogate keys."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoptrail.functions.partitions import in_date_partitions
from shoptrail.operators.skew import lookup
from shoptrail.schema import DATE_PARTITIONS
from shoptrail.sources.releases import open_release, publish_release
from shoptrail.sources.versioned import VersionedTable
from shoptrail.workspace import run_concurrently

FACTS = "fact_events"
USERS = "dim_user"
PRODUCTS = "dim_product"

_STAR_TABLE_SCHEMAS = {
    FACTS: (
        "event_id string, event_type string, price double, event_timestamp timestamp_ltz, user_key bigint, "
        "product_key bigint, year int, month int, day int"
    ),
    USERS: "user_key bigint, user_id string, user_first_date date, user_last_date date, active_dates array<date>",
    PRODUCTS: "product_key bigint, product_id string, in_catalog boolean, catalog_category string, list_price double",
}


class StarSchemaIntegrityError(RuntimeError):
    """A dimension key is not unique or a fact has no matching dimension row. No release was published."""


def update_star_schema(
    events: VersionedTable, catalog: DataFrame, folder: str
) -> dict[str, VersionedTable]:
    """Update the star schema in ``folder`` to this version of ``events``, validate it and publish a release.

    Only partitions changed since the last release are read and rewritten. Dimension rows and their keys persist
    even if all their events are removed. The product dimension also covers products missing from ``catalog`` and
    the null product. This is a no-op if the events have not changed.
    """
    spark = events.spark
    released = open_release(spark, folder)
    tables = {
        name: VersionedTable.open_or_create(
            spark,
            f"{folder}/{name}",
            StructType.fromDDL(ddl),
            DATE_PARTITIONS if name == FACTS else (),
        )
        for name, ddl in _STAR_TABLE_SCHEMAS.items()
    }
    # An update that was interrupted or failed validation may have left some tables ahead of the release.
    processed_versions = {
        released[FACTS].progress if released else 0,
        *[table.progress for table in tables.values()],
    }
    snapshots = [
        VersionedTable.open(spark, events.root, version)
        for version in processed_versions
    ]
    changed = sorted(
        {name for snapshot in snapshots for name in events.changed_since(snapshot)}
    )
    if released and not changed:
        return released

    events_df = events.read(changed)
    users, products = run_concurrently(
        spark,
        lambda: tables[USERS].overwrite(
            _build_user_dimension(tables[USERS].read(), events_df, changed),
            events.version,
        ),
        lambda: tables[PRODUCTS].overwrite(
            _build_product_dimension(tables[PRODUCTS].read(), events_df, catalog),
            events.version,
        ),
    )
    keyed_events = lookup(
        lookup(events_df, users.read(), ["user_id"]), products.read(), ["product_id"]
    )
    facts, *_ = run_concurrently(
        spark,
        partial(
            tables[FACTS].replace_partitions, changed, keyed_events, events.version
        ),
        partial(_check_unique, users, "user_key", "user_id"),
        partial(_check_unique, products, "product_key", "product_id"),
    )
    if (
        not facts.read(changed)
        .filter(F.isnull("user_key") | F.isnull("product_key"))
        .isEmpty()
    ):
        raise StarSchemaIntegrityError(
            f"Some facts of {facts.root} have no user or no product."
        )
    star = {FACTS: facts, USERS: users, PRODUCTS: products}
    publish_release(spark, folder, star)
    return star


def join_dimensions(star: Mapping[str, VersionedTable]) -> DataFrame:
    """Join the fact table to the user and product dimensions."""
    users = star[USERS].read().drop("active_dates")
    products = star[PRODUCTS].read()
    facts = star[FACTS].read().drop(*DATE_PARTITIONS)
    joined = facts.join(users, "user_key").join(products, "product_key")
    return joined.select(
        *facts.drop("user_key", "product_key").columns,
        *users.columns,
        *products.columns,
    )


def _assign_surrogate_key(key: str, stored: DataFrame) -> Column:
    """Return the row's existing surrogate key, or generate one greater than all stored keys."""
    max_key = stored.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    return F.coalesce(key, max_key + 1 + F.monotonically_increasing_id())


def _build_user_dimension(
    stored: DataFrame, events_df: DataFrame, changed: Sequence[str]
) -> DataFrame:
    """Build the user dimension. Active dates are stored so that removing a user's first event needs no history scan."""
    unchanged_dates = F.filter(
        "active_dates", lambda day: ~in_date_partitions(day, changed)
    )
    new_activity = events_df.groupBy("user_id").agg(
        F.collect_set("event_date").alias("active_dates")
    )
    return (
        stored.withColumn("active_dates", unchanged_dates)
        .unionByName(new_activity, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.min("user_key").alias("user_key"),
            F.flatten(F.collect_list("active_dates")).alias("active_dates"),
        )
        .withColumn("user_key", _assign_surrogate_key("user_key", stored))
        .withColumns(
            {
                "user_first_date": F.array_min("active_dates"),
                "user_last_date": F.array_max("active_dates"),
            }
        )
    )


def _build_product_dimension(
    stored: DataFrame, events_df: DataFrame, catalog: DataFrame
) -> DataFrame:
    null_product = events_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(None).cast("string")
    )
    product_ids = (
        events_df.select("product_id")
        .union(catalog.select("product_id"))
        .union(null_product)
    )
    product_keys = (
        stored.unionByName(product_ids, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(F.min("product_key").alias("product_key"))
        .withColumn("product_key", _assign_surrogate_key("product_key", stored))
    )
    catalog_products = catalog.select("product_id", "category", "price", F.lit(True))
    attributes = catalog_products.toDF(
        "product_id", "catalog_category", "list_price", "in_catalog"
    )
    return product_keys.join(attributes, "product_id", "left").fillna(
        {"in_catalog": False}
    )


def _check_unique(dimension: VersionedTable, *columns: str) -> None:
    values = dimension.read().select(*[F.col(name).cast("string") for name in columns])
    value_counts = (
        values.unpivot([], list(columns), "column", "value")
        .groupBy("column", "value")
        .count()
    )
    if duplicate := value_counts.filter(F.col("count") > 1).first():
        raise StarSchemaIntegrityError(
            f"{dimension.root} has the {duplicate.column} {duplicate.value!r} more than once."
        )
