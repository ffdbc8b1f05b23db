"""Product co-occurrence and frequent itemsets within sessions. Both public functions run Spark jobs eagerly."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import fingerprint, is_event_type
from shoptrail.operators.overlaps import BLOCK_SIZE, session_overlaps
from shoptrail.operators.skew import lookup, get_shuffle_partitions, top_rows
from shoptrail.schema import ADD_TO_CART, VIEW
from shoptrail.workspace import ScratchFolder, materialize

MAX_ENUMERATED_WIDTH = 200
# Maximum number of products from one basket that a single task uses to extend an itemset.
PREFIXES_PER_CHUNK = 64

_SESSION_KEY = ["session_id"]
_PAIR_KEY = ["product_id", "other_product_id"]


def _session_products(events: DataFrame, event_type: str) -> DataFrame:
    return materialize(
        events.filter(is_event_type(event_type))
        .select("session_id", "product_id")
        .dropna()
        .distinct()
    )


def _wide_sessions(items: DataFrame, max_width: int) -> DataFrame:
    return (
        items.groupBy(*_SESSION_KEY)
        .agg(F.count("*").alias("width"))
        .filter(F.col("width") > max_width)
    )


def _collect_baskets(items: DataFrame) -> DataFrame:
    return items.groupBy(*_SESSION_KEY).agg(
        F.sort_array(F.collect_list("product_id")).alias("products")
    )


def _add_other_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"other_{name}" for name in df.columns])


def _join_product_stats(pairs: DataFrame, product_stats: DataFrame) -> DataFrame:
    return lookup(
        lookup(pairs, product_stats, ["product_id"]),
        _add_other_prefix(product_stats),
        ["other_product_id"],
    )


def co_viewed_products(
    events: DataFrame,
    limit: int = 10,
    max_width: int = MAX_ENUMERATED_WIDTH,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return each product's top ``limit`` co-viewed products by session count, with their Jaccard similarity.

    Pairs are enumerated only for sessions of up to ``max_width`` products, keeping the pair count linear in the
    input. Wider sessions, such as crawlers, are counted exactly by matrix multiplication without enumerating pairs.
    """
    views = _session_products(events, VIEW)
    wide_sessions = _wide_sessions(views, max_width)
    if wide_sessions.isEmpty():
        pairs = _count_pairs(views)
    else:
        pairs = materialize(
            _count_pairs(lookup(views, wide_sessions, _SESSION_KEY, "left_anti"))
        )
        pairs = _add_wide_sessions(
            pairs,
            materialize(lookup(views, wide_sessions, _SESSION_KEY, "left_semi")),
            limit,
            block_size,
        )

    top_pairs = top_rows(
        pairs,
        limit,
        [F.desc("shared_sessions"), F.asc("other_product_id")],
        per=["product_id"],
    )
    jaccard = F.col("shared_sessions") / (
        F.col("count") + F.col("other_count") - F.col("shared_sessions")
    )
    return _join_product_stats(top_pairs, views.groupBy("product_id").count()).select(
        "product_id",
        "position",
        "other_product_id",
        "shared_sessions",
        jaccard.alias("jaccard"),
    )


def _count_pairs(views: DataFrame) -> DataFrame:
    """Count sessions per product pair. Each pair is counted once, then emitted in both directions."""
    baskets = _collect_baskets(
        views.repartition(get_shuffle_partitions(views), *_SESSION_KEY)
    )
    suffix = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = baskets.select("*", F.posexplode("products").alias("at", "low")).withColumn(
        "high", F.explode(suffix)
    )
    counts = pairs.groupBy("low", "high").count()
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low")
    return counts.select(
        symmetric_pairs.alias(*_PAIR_KEY), F.col("count").alias("shared_sessions")
    )


def _add_wide_sessions(
    pairs: DataFrame, wide_views: DataFrame, limit: int, block_size: int
) -> DataFrame:
    """Add wide-session counts to ``pairs``, along with any new pairs that could rank in the top ``limit``.

    Products with the same set of wide sessions, compared by 128-bit fingerprint, form a group (``family``) keyed
    by its minimum product id. A pair found only in wide sessions can rank only if the other product is among the
    first ``limit + 1`` products of one of the top ``limit + 1`` groups. The extra slot allows for the self-pair.
    """
    hashes = wide_views.groupBy("product_id").agg(
        F.array(*map(F.bit_xor, fingerprint("session_id"))).alias("print")
    )
    group_ids = hashes.groupBy("print").agg(F.min("product_id").alias("family"))
    groups = materialize(lookup(hashes, group_ids, ["print"]).drop("print"))
    representatives = groups.filter(F.col("product_id") == F.col("family"))
    session_groups = lookup(
        wide_views, representatives, ["product_id"], "inner"
    ).select(*_SESSION_KEY, "family")

    group_pair_key = ["family", "other_family"]
    pairs_with_groups = _join_product_stats(pairs, groups)
    requested_pairs = pairs_with_groups.select(*group_pair_key).dropna().distinct()
    overlaps = materialize(
        session_overlaps(session_groups, requested_pairs, limit + 1, block_size)
    )

    top_members = top_rows(
        groups, limit + 1, [F.asc("product_id")], per=["family"]
    ).drop("position")
    candidates = overlaps.filter("is_best").join(
        _add_other_prefix(top_members), "other_family"
    )
    top_candidates = top_rows(
        candidates,
        limit + 1,
        [F.desc("overlap"), F.asc("other_product_id")],
        per=["family"],
    )
    extra_pairs = groups.join(top_candidates, "family").filter(
        F.col("product_id") != F.col("other_product_id")
    )

    existing_pairs = lookup(
        pairs_with_groups, overlaps.filter("NOT is_best"), group_pair_key
    )
    combined = existing_pairs.unionByName(extra_pairs, allowMissingColumns=True).fillna(
        0, ["shared_sessions", "overlap"]
    )
    return combined.groupBy(*_PAIR_KEY).agg(
        F.max(F.col("shared_sessions") + F.col("overlap")).alias("shared_sessions")
    )


def frequent_cart_sets(
    events: DataFrame, min_support: Fraction = Fraction(1, 2000), min_baskets: int = 2
) -> DataFrame:
    """Find all frequent itemsets of two or more products added to a session's cart, with exact counts.

    Itemsets grow one product per level. Each prefix carries the basket products that could still extend it, and
    infrequent extensions are pruned from that branch. Identical baskets are merged into one weighted row, each
    level is materialized, and wide baskets are split across tasks before being exploded.
    """
    items = _session_products(events, ADD_TO_CART)
    basket_count = items.select(*_SESSION_KEY).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * basket_count))
    frequent_items = (
        items.groupBy("product_id").count().filter(F.col("count") >= min_count)
    )
    projected = _collect_baskets(
        lookup(items, frequent_items, ["product_id"], "left_semi")
    )
    projected = projected.withColumns(
        {"product_ids": F.array().cast("array<string>"), "baskets": F.lit(1)}
    )

    levels = []
    weight = F.sum("baskets").alias("baskets")
    with ScratchFolder(events.sparkSession, "cart-sets") as scratch:
        while not levels or not levels[-1].isEmpty():
            distinct = (
                projected.filter(F.size("products") > 1)
                .groupBy("product_ids", "products")
                .agg(weight)
            )
            prefixes = _extend_prefixes(scratch.keep(distinct))
            counts = (
                prefixes.withColumn("added", F.explode("products"))
                .groupBy("product_ids", "added")
                .agg(weight)
            )
            levels.append(materialize(counts.filter(F.col("baskets") >= min_count)))
            extensions = (
                levels[-1]
                .groupBy("product_ids")
                .agg(F.collect_list("added").alias("alive"))
            )
            pruned_suffix = F.sort_array(F.array_intersect("alive", "products"))
            projected = lookup(
                prefixes, extensions, ["product_ids"], "inner"
            ).withColumn("products", pruned_suffix)

    return reduce(DataFrame.unionByName, levels).select(
        F.array_append("product_ids", F.col("added")).alias("product_ids"),
        (F.size("product_ids") + 1).alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Extend each ``product_ids`` prefix by each of its ``products`` except the last, keeping the remaining suffix."""
    last_index = F.size("products") - 2
    chunk_start = F.col("first")
    index = F.col("at")
    return (
        projected.withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), last_index, F.lit(PREFIXES_PER_CHUNK))),
        )
        .repartition(
            get_shuffle_partitions(projected), "product_ids", "products", "first"
        )
        .withColumn(
            "at",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + (PREFIXES_PER_CHUNK - 1), last_index),
                )
            ),
        )
        .select(
            F.array_append("product_ids", F.col("products")[index]).alias(
                "product_ids"
            ),
            F.slice("products", index + 2, F.size("products")).alias("products"),
            "baskets",
        )
    )
