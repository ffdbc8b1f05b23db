"""Recommend products that a user has not interacted with yet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.skew import (
    first_per_key,
    lookup,
    repeat_rows,
    get_shuffle_partitions,
    top_rows,
)
from shoptrail.workspace import materialize

# Weight of global popularity relative to a user's category affinity, as a pseudo-count of products.
GLOBAL_PRIOR_WEIGHT = 1.0
_TIE_BUCKETS = 64


def recommend_products(history: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` unseen products per user in ``history``, or fewer if not enough exist.

    The model is a mixture of popularity rankings (``shelf``): one per category and one global. Each ranking is
    weighted by the user's past interactions, and each product in it by its popularity across all users. Scores
    decrease with rank, so only the first ``limit`` unseen products of each ranking need to be considered.
    """
    product_events = history.filter(F.col("product_id").isNotNull())
    interactions = materialize(
        product_events.groupBy("user_id", "product_id").agg(
            F.min("category").alias("shelf")
        )
    )
    rankings = materialize(
        _rank_within_categories(_product_popularity_by_category(interactions))
    )
    affinities = (
        interactions.drop("shelf")
        .join(rankings, "product_id")
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("met"))
        .withColumn(
            "taste",
            F.when(F.col("shelf").isNull(), GLOBAL_PRIOR_WEIGHT).otherwise(
                F.col("met")
            ),
        )
    )
    repartitioned = affinities.repartition(
        get_shuffle_partitions(affinities), "user_id", "shelf"
    )
    candidate_ranks = repeat_rows(
        repartitioned.withColumn("place", F.col("met") + limit), "place"
    )
    candidates = (
        lookup(candidate_ranks, rankings, ["shelf", "place"], "inner")
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("taste") * F.col("share")).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    top_products = top_rows(
        candidates, limit, [F.desc("score"), F.asc("product_id")], per=["user_id"]
    )
    return top_products.select("user_id", "position", "product_id")


def _product_popularity_by_category(interactions: DataFrame) -> DataFrame:
    """Count ``users`` per product, listed under its most common category and under a null (global) ``shelf``."""
    counts = interactions.groupBy("product_id", "shelf").count()
    user_counts = counts.groupBy("product_id").agg(F.sum("count").alias("users"))
    categories = first_per_key(
        counts.filter(F.col("shelf").isNotNull()), ["product_id"], [F.desc("count")]
    ).drop("count")
    return user_counts.join(categories, "product_id").unionByName(
        user_counts, allowMissingColumns=True
    )


def _rank_within_categories(products: DataFrame) -> DataFrame:
    """Compute each product's popularity rank (``place``) and ``share`` without sorting a whole category."""
    tier_key = ["shelf", "users", "bucket"]
    bucketed = products.withColumn(
        "bucket", F.pmod(F.xxhash64("product_id"), F.lit(_TIE_BUCKETS))
    )
    running_window = Window.partitionBy("shelf").orderBy(F.desc("users"), "bucket")
    category_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tier_stats = (
        bucketed.groupBy(*tier_key)
        .count()
        .select(
            *tier_key,
            (F.sum("count").over(running_window) - F.col("count")).alias("ahead"),
            (
                F.col("users")
                / F.sum(F.col("users") * F.col("count")).over(category_window)
            ).alias("share"),
        )
    )
    ranked = bucketed.withColumn(
        "in_tier",
        F.row_number().over(Window.partitionBy(*tier_key).orderBy("product_id")),
    )
    rank = F.col("ahead") + F.col("in_tier")
    return lookup(ranked, tier_stats, tier_key).select(
        "shelf", "product_id", "share", rank.alias("place")
    )
