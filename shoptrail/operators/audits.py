"""Data quality audits for event feeds, and source-to-warehouse reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import fingerprint, is_event_type, total
from shoptrail.functions.times import seconds_between, utc_date
from shoptrail.operators.cleaning import (
    fill_missing_price,
    get_valid_unique_events,
    parse_timestamps,
)
from shoptrail.operators.skew import count_row_copies, lookup, find_duplicate_candidates
from shoptrail.operators.timelines import compute_running_aggregates
from shoptrail.schema import EVENT_FIELDS, PURCHASE
from shoptrail.workspace import materialize

_CONTENT_FIELDS = sorted(name for name in EVENT_FIELDS if name != "event_id")


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Report the row count, distinct version count and conflicting fields of each duplicated ``event_id``."""

    def name_if_conflicting(field: str) -> Column:
        partly_null = F.count(field).between(1, F.count("*") - 1)
        return F.when(partly_null | (F.min(field) != F.max(field)), field)

    versions = (
        find_duplicate_candidates(raw.filter(F.col("event_id").isNotNull()), "event_id")
        .groupBy(*EVENT_FIELDS)
        .agg(
            F.count("*").alias("copies"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
    )
    per_id = versions.groupBy("event_id").agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.array_compact(F.array(*map(name_if_conflicting, _CONTENT_FIELDS))).alias(
            "differing_fields"
        ),
        F.min("first").alias("first_landed_at"),
        F.max("last").alias("last_landed_at"),
    )
    return per_id.filter(F.col("copies") > 1)


def late_arrival_profile(events: DataFrame) -> DataFrame:
    """Report the row count, arrival delay and cumulative completeness of each event date by landing date."""
    running_window = Window.partitionBy("event_date").orderBy("landing_date")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        events.groupBy(
            utc_date("landed_at").alias("landing_date"),
            utc_date("event_timestamp").alias("event_date"),
        )
        .agg(
            F.count("*").alias("row_count"),
            F.max(seconds_between("event_timestamp", "landed_at")).alias(
                "max_delay_sec"
            ),
        )
        .select(
            "landing_date",
            "event_date",
            F.datediff("landing_date", "event_date").alias("days_late"),
            "row_count",
            "max_delay_sec",
            (
                F.sum("row_count").over(running_window)
                / F.sum("row_count").over(full_window)
            ).alias("completeness"),
        )
    )


def imputed_revenue_share(raw: DataFrame) -> DataFrame:
    """Compute the share of daily revenue that comes from prices imputed when cleaning ``raw``."""
    price_source = F.col("price_source")
    return (
        fill_missing_price(
            materialize(
                get_valid_unique_events(raw).select(
                    "event_type", "product_id", "price", "event_timestamp"
                )
            )
        )
        .filter(is_event_type(PURCHASE))
        .groupBy(utc_date("event_timestamp").alias("event_date"))
        .agg(
            F.count("*").alias("purchases"),
            F.count_if(price_source == "product_median").alias("product_filled"),
            F.count_if(price_source == "global_median").alias("global_filled"),
            total("price").alias("revenue"),
            total(F.when(price_source != "own", F.col("price"))).alias(
                "filled_revenue"
            ),
        )
        .withColumn("filled_share", F.try_divide("filled_revenue", "revenue"))
    )


def recover_anonymous_events(raw: DataFrame) -> DataFrame:
    """Infer a user for each anonymous event: the session's last known user at that time, or else its first."""
    events = parse_timestamps(raw).filter(F.col("event_timestamp").isNotNull())
    anonymous = events.filter(F.col("user_id").isNull()).select(
        "event_id", "session_id", "event_timestamp"
    )
    sessions = (
        raw.filter(F.col("user_id").isNull() & (F.col("session_id") != ""))
        .select("session_id")
        .distinct()
    )

    known_user = F.when(
        F.col("user_id").isNotNull(), F.struct("event_timestamp", "user_id")
    )
    per_timestamp = (
        lookup(
            events.filter(F.col("session_id") != ""),
            sessions,
            ["session_id"],
            "left_semi",
        )
        .groupBy("session_id", "event_timestamp")
        .agg(F.min(known_user).alias("earlier"))
    )
    last_known_users = compute_running_aggregates(
        per_timestamp, ["session_id"], {"earlier": F.max}
    )
    first_known_users = last_known_users.groupBy("session_id").agg(
        F.min("earlier").alias("later")
    )

    with_earlier = lookup(
        anonymous, last_known_users, ["session_id", "event_timestamp"]
    )
    match_direction = F.when(F.col("earlier").isNotNull(), "earlier").when(
        F.col("later").isNotNull(), "later"
    )
    return lookup(with_earlier, first_known_users, ["session_id"]).select(
        *anonymous.columns,
        F.coalesce("earlier.user_id", "later.user_id").alias("recovered_user_id"),
        match_direction.otherwise("none").alias("donor_side"),
    )


def product_catalog_check(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Check whether each product in ``events`` is in the catalog, and count the rows that conflict with it."""
    catalog_products = catalog.select(
        "product_id",
        F.col("category").alias("list_category"),
        F.col("price").alias("list_price"),
        F.lit(True).alias("listed"),
    )
    event_counts = (
        events.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "category", "price")
        .count()
    )
    return (
        lookup(event_counts, catalog_products, ["product_id"])
        .groupBy("product_id")
        .agg(
            (F.count("listed") > 0).alias("in_catalog"),
            F.sum("count").alias("event_count"),
            total(
                F.when(F.col("category") != F.col("list_category"), F.col("count"))
            ).alias("category_mismatches"),
            total(F.when(F.col("price") > F.col("list_price"), F.col("count"))).alias(
                "above_list_price"
            ),
        )
    )


def warehouse_reconciliation(source: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count the missing, extra, duplicated, mismatched and matching event ids per date.

    ``source`` must already be cleaned. A union and aggregation replaces the join, so that an id with many
    warehouse rows is partially aggregated before the shuffle. Rows are shuffled as 128-bit fingerprints.
    """
    hash_columns = dict(zip(("high", "low"), fingerprint(*_CONTENT_FIELDS)))

    def hash_rows(df: DataFrame, date_column: str) -> DataFrame:
        hashed = df.filter(F.col("event_id").isNotNull()).withColumns(hash_columns)
        return hashed.select(
            "event_id", F.col("event_date").alias(date_column), *hash_columns
        )

    per_id = (
        hash_rows(source, "source_date")
        .unionByName(hash_rows(warehouse, "stored_date"), allowMissingColumns=True)
        .groupBy("event_id")
    )
    status = (
        F.when(F.count("stored_date") == 0, "only_source")
        .when(F.count("stored_date") > 1, "repeated")
        .when(F.count("source_date") == 0, "only_warehouse")
        .when((F.bit_xor("high") == 0) & (F.bit_xor("low") == 0), "same")
        .otherwise("different")
    )
    event_date = F.coalesce(F.min("source_date"), F.min("stored_date"))
    statuses = per_id.agg(event_date.alias("event_date"), status.alias("status"))
    return statuses.groupBy("event_date", "status").agg(F.count("*").alias("event_ids"))


def load_change_audit(
    target: DataFrame, staged: DataFrame, key: str = "event_id"
) -> DataFrame:
    """Report the changes each ``load_id`` in ``staged`` would make to ``target``, without applying them.

    For each key, a load replaces exactly the rows from that key's previous load, with the target treated as the
    initial load (a null ``load_id``). All loads can therefore be audited at once, with one row per key and load.
    """
    target_counts = count_row_copies(
        target.filter(F.isnotnull(key)), [key, "event_date"]
    )
    replaced = lookup(target_counts, staged.select(key).distinct(), [key], "left_semi")
    incoming = staged.select(key, "event_date", "load_id", F.lit(1).alias("copies"))
    combined = replaced.unionByName(incoming, allowMissingColumns=True)
    has_key = F.col(key).isNotNull()
    key_window = Window.partitionBy(key).orderBy(F.asc_nulls_first("load_id"))
    changes = (
        combined.groupBy(key, "load_id")
        .agg(F.sum("copies").alias("rows"), F.collect_set("event_date").alias("dates"))
        .withColumns(
            {
                "removed": F.when(has_key, F.lag("rows").over(key_window)),
                "dates": F.when(
                    has_key,
                    F.array_union(
                        "dates", F.coalesce(F.lag("dates").over(key_window), "dates")
                    ),
                ),
            }
        )
    )
    # Each change is exploded to one row per date. Count only the first to avoid double counting.
    is_first_date = F.coalesce(F.col("nth") == 0, F.lit(True))
    per_load = (
        changes.filter(F.isnotnull("load_id"))
        .select("*", F.posexplode_outer("dates").alias("nth", "date"))
        .groupBy("load_id")
        .agg(
            total(F.when(is_first_date, F.col("rows"))).alias("staged_rows"),
            total(F.when(~has_key, F.col("rows"))).alias("set_aside_rows"),
            F.count_if(is_first_date & has_key & F.col("removed").isNull()).alias(
                "new_ids"
            ),
            F.count_if(is_first_date & F.col("removed").isNotNull()).alias(
                "replaced_ids"
            ),
            total(F.when(is_first_date, F.col("removed"))).alias("removed_rows"),
            F.count_distinct("date").alias("dates_touched"),
        )
    )
    row_delta = F.col("staged_rows") - F.col("set_aside_rows") - F.col("removed_rows")
    rows_before = target.agg(F.count("*")).scalar()
    return per_load.withColumn(
        "rows_after", rows_before + F.sum(row_delta).over(Window.orderBy("load_id"))
    )
