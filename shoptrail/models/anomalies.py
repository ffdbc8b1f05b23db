"""Session anomaly scoring to detect bots and faulty event producers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, purchase_count
from shoptrail.functions.times import seconds_between
from shoptrail.operators.skew import attach_totals
from shoptrail.schema import ADD_TO_CART
from shoptrail.workspace import materialize

# Features are binned on a log scale, so a few thousand bins cover the full range of doubles.
BINS_PER_LOG_UNIT = 8


def _session_features() -> dict[str, Column]:
    """Return the session feature expressions. All are non-negative, and higher values are more anomalous."""
    event_count = F.col("event_count")
    return {
        "many_events": event_count,
        "long_duration": F.col("duration_sec") / 60,
        "fast_pace": (event_count - 1) * 60 / (F.col("duration_sec") + 30),
        "many_products": F.col("products"),
        "several_users": F.col("shared").cast("int"),
        "missing_fields": 10 * F.col("incomplete") / (event_count + 2),
        "purchases_without_cart": F.greatest(
            F.col("purchases") - F.col("additions"), F.lit(0)
        ),
        "high_price": F.greatest("top_price", F.lit(0.0)),
        "impossible_price": F.col("impossible_prices"),
    }


def _aggregate_sessions(events: DataFrame) -> DataFrame:
    has_nulls = F.array_contains(
        F.array(*map(F.isnull, ["event_id", "product_id", "category", "price"])), True
    )
    user_hash = F.xxhash64("user_id")
    return (
        events.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min("event_timestamp").alias("session_start"),
            F.count("*").alias("event_count"),
            seconds_between(F.min("event_timestamp"), F.max("event_timestamp")).alias(
                "duration_sec"
            ),
            F.approx_count_distinct("product_id", rsd=1 / BINS_PER_LOG_UNIT).alias(
                "products"
            ),
            (F.min(user_hash) != F.max(user_hash)).alias("shared"),
            F.count_if(has_nulls).alias("incomplete"),
            F.count_if(is_event_type(ADD_TO_CART)).alias("additions"),
            purchase_count().alias("purchases"),
            F.max("price").alias("top_price"),
            F.count_if(F.col("price") <= 0).alias("impossible_prices"),
        )
    )


def session_anomaly_scores(events: DataFrame) -> DataFrame:
    """Return one row per session with a non-negative ``score`` and its top contributing feature, ``main_reason``.

    Each feature's distribution is estimated from all sessions. Its surprisal is the negative log of the
    fraction of sessions in the same bin or higher, following Li et al. (2022), "ECOD: Unsupervised Outlier
    Detection Using Empirical Cumulative Distribution Functions". The score is the L2 norm of the
    surprisals, so one extreme feature outweighs several mild ones.
    """
    bins = {
        name: F.floor(F.log1p(feature) * BINS_PER_LOG_UNIT)
        for name, feature in _session_features().items()
    }
    output_cols = ["session_id", "session_start", "event_count", "duration_sec"]
    sessions = materialize(
        _aggregate_sessions(events).withColumns(bins).select(*output_cols, *bins)
    )

    upper_tail = Window.partitionBy("trait").orderBy(F.desc("bin"))
    all_bins = upper_tail.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bin_scores = {
        name: F.collect_list(
            F.when(F.col("trait") == name, F.struct("bin", "surprise"))
        )
        for name in bins
    }
    model = (
        sessions.unpivot([], list(bins), "trait", "bin")
        .groupBy("trait", "bin")
        .count()
        .withColumn(
            "surprise",
            F.log(F.sum("count").over(all_bins) / F.sum("count").over(upper_tail)),
        )
        .agg(
            *[
                F.map_from_entries(entries).alias(f"{name}_scale")
                for name, entries in bin_scores.items()
            ]
        )
    )
    surprisals = F.array(*bins)
    main_reason = F.element_at(
        F.lit(list(bins)),
        F.array_position(surprisals, F.array_max(surprisals)).cast("int"),
    )
    return (
        attach_totals(sessions, model)
        .withColumns({name: F.col(f"{name}_scale")[F.col(name)] for name in bins})
        .withColumn("score", F.sqrt(sum(F.pow(name, 2) for name in bins)))
        .select(
            *output_cols,
            "score",
            F.when(F.col("score") > 0, main_reason).alias("main_reason"),
        )
    )
