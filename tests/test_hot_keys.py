"""Check that skew handling for very large users, sessions and groups gives the same results as the default path."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.operators import baskets, paths
from shoptrail.operators.carts import cart_outcomes
from shoptrail.operators.graphs import linked_user_groups
from shoptrail.operators.skew import (
    COPIES_PER_CHUNK,
    MIN_HOT_ROWS,
    find_hot_keys,
    repeat_rows,
)
from shoptrail.operators.timelines import compute_running_aggregates
from shoptrail.queries import behaviour, customers, products
from shoptrail.queries.registry import get_reference_sql
from shoptrail.sources.tables import read_table
from shoptrail.workspace import materialize
from tests import awkward_data
from tests.builders import time_at, fact, make_facts, make_df
from tests.compare import as_tuples, assert_matches_sql, assert_same_rows


@pytest.fixture(scope="module")
def lopsided_dir(spark, tmp_path_factory):
    """Write the edge-case events plus one huge bot session with many timestamp ties and duplicates."""
    rng = random.Random(11)
    bot_events = [
        fact(
            rng.choice([None, "a", "b"]),
            time_at(seconds=rng.randrange(400) * 75),
            user_id="robot",
            session_id="crawl",
            event_type=rng.choice(awkward_data.TYPES),
            product_id=rng.choice(awkward_data.PRODUCTS),
        )
        for _ in range(3 * MIN_HOT_ROWS)
    ]
    events = awkward_data.make_tables(seed=11)["warehouse_events"] + bot_events
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("lopsided"), {"warehouse_events": events}
    )


def test_only_high_frequency_keys_are_hot(spark, lopsided_dir, awkward_events):
    assert find_hot_keys(
        read_table(spark, lopsided_dir, "warehouse_events"), "session_id"
    ) == ["crawl"]
    assert find_hot_keys(awkward_events, "session_id") == []


@pytest.mark.parametrize(
    "query",
    [
        behaviour.event_transitions,
        behaviour.fitted_session_gap,
        behaviour.abandoned_carts,
        behaviour.view_to_purchase_lag,
        products.product_navigation_rank,
        products.purchase_reach_probability,
    ],
)
def test_query_matches_reference_sql_for_skewed_session(spark, lopsided_dir, query):
    assert_matches_sql(
        query(spark, lopsided_dir), lopsided_dir, get_reference_sql(query)
    )


@pytest.mark.parametrize(
    "query",
    [behaviour.abandoned_carts, behaviour.view_to_purchase_lag, customers.burst_users],
)
def test_query_matches_reference_sql_for_single_product_burst(spark, tmp_path, query):
    rng = random.Random(13)
    event_types = [*awkward_data.TYPES, "add_to_cart"]
    bot_fields = {"user_id": "robot", "session_id": "crawl", "product_id": "P1"}
    burst_events = [
        fact(
            f"burst {n}",
            time_at(seconds=rng.randrange(4800) / 32),
            event_type=rng.choice(event_types),
            **bot_fields,
        )
        for n in range(4 * MIN_HOT_ROWS)
    ]
    events = awkward_data.make_tables(seed=13)["warehouse_events"] + burst_events
    data_dir = awkward_data.write_tables(tmp_path, {"warehouse_events": events})
    assert_matches_sql(query(spark, data_dir), data_dir, get_reference_sql(query))


@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_split_subsecond_burst_into_balanced_slices(
    spark, backwards
):
    num_rows, materialized_dfs = 8 * MIN_HOT_ROWS, []
    events_df = spark.range(num_rows).withColumns(
        {
            "key": F.lit(None).cast("string"),
            "event_timestamp": F.timestamp_micros("id"),
            "seen": F.lit(1),
        }
    )

    def materialize_and_capture(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    totals_df = compute_running_aggregates(
        events_df, ["key"], {"seen": F.sum}, backwards, materialize_and_capture
    )
    assert_same_rows(
        totals_df.select("id", "seen"),
        [(n, num_rows - n if backwards else n + 1) for n in range(num_rows)],
    )
    assert (
        max(
            count
            for _, count in materialized_dfs[-1].groupBy("_slice").count().collect()
        )
        < num_rows / 4
    )


def test_hot_key_cart_additions_match_purchase_in_later_slice(spark):
    num_rows = 2 * MIN_HOT_ROWS
    cart_events = [
        fact(f"add {n}", time_at(seconds=n), event_type="add_to_cart")
        for n in range(num_rows)
    ]
    outcomes_df = cart_outcomes(
        make_facts(
            spark,
            *cart_events,
            fact("buy", time_at(seconds=3000), event_type="purchase"),
        )
    )
    expected = [
        (time_at(seconds=n), time_at(seconds=3000) if 1200 <= n <= 3000 else None)
        for n in range(num_rows)
    ]
    assert_same_rows(outcomes_df.select("added_at", "purchased_at"), expected)


@pytest.mark.parametrize(
    ("max_width", "limit", "block_size"), [(1, 10, 1024), (5, 2, 3)]
)
def test_co_views_do_not_truncate_wide_sessions(
    awkward_dir, awkward_events, max_width, limit, block_size
):
    reference_sql = (
        f"FROM ({products.CO_VIEWED_PRODUCTS_SQL}) WHERE position <= {limit}"
    )
    assert_matches_sql(
        baskets.co_viewed_products(awkward_events, limit, max_width, block_size),
        awkward_dir,
        reference_sql,
    )


def session_rows(spark, event_type, sessions):
    rows = [
        (f"s{index}", f"p{product:04}", event_type)
        for index, session in enumerate(sessions)
        for product in session
    ]
    return make_df(
        spark, "session_id string, product_id string, event_type string", rows
    )


def test_co_views_match_brute_force_for_overlapping_crawler_sessions(spark):
    rng = random.Random(2)
    sessions = [rng.sample(range(3200), width) for width in [1600] * 20 + [40] * 30]
    view_matrix = np.array(
        [np.isin(np.arange(3200), session) for session in sessions], np.float32
    )
    co_view_counts = (view_matrix.T @ view_matrix).astype(int)
    np.fill_diagonal(co_view_counts, 0)
    expected = [
        (
            f"p{product:04}",
            position,
            f"p{other:04}",
            int(co_view_counts[product, other]),
        )
        for product, top_products in enumerate(
            np.argsort(-co_view_counts, kind="stable")[:, :10]
        )
        for position, other in enumerate(top_products, 1)
    ]
    assert_same_rows(
        baskets.co_viewed_products(session_rows(spark, "view", sessions)).drop(
            "jaccard"
        ),
        expected,
    )


def test_full_catalog_crawl_avoids_pair_explosion(spark):
    crawl_df = spark.range(50_000).select(
        F.lit("crawl").alias("session_id"),
        F.format_string("p%05d", "id").alias("product_id"),
        F.explode(F.lit(["view", "add_to_cart"])).alias("event_type"),
    )
    assert baskets.co_viewed_products(crawl_df).count() == 500_000
    assert baskets.frequent_cart_sets(crawl_df).isEmpty()


def test_frequent_itemsets_are_exact_when_wide_basket_count_exceeds_min_support(spark):
    rng, min_support = random.Random(3), 12
    carts = [rng.sample(range(700), width) for width in [210] * 40 + [3] * 50 + [1]] + [
        [1, 2, 3, 4]
    ] * min_support
    carts_by_product = {
        product: {cart_id for cart_id, cart in enumerate(carts) if product in cart}
        for product in range(700)
    }
    expected, level = [], [
        ((product,), cart_ids) for product, cart_ids in carts_by_product.items()
    ]
    while level := [
        ((*itemset, next_product), common_cart_ids)
        for itemset, cart_ids in level
        for next_product in range(itemset[-1] + 1, 700)
        if len(common_cart_ids := cart_ids & carts_by_product[next_product])
        >= min_support
    ]:
        expected += [
            (tuple(f"p{product:04}" for product in itemset), len(cart_ids))
            for itemset, cart_ids in level
        ]

    itemsets_df = baskets.frequent_cart_sets(
        session_rows(spark, "add_to_cart", carts), min_baskets=min_support
    )
    assert len(expected) > 11
    assert_same_rows(
        itemsets_df,
        [
            (itemset, len(itemset), count, count / len(carts))
            for itemset, count in expected
        ],
    )


@pytest.mark.parametrize(("max_gathered", "limit"), [(12, 100), (1, 3)])
def test_long_paths_are_not_truncated(awkward_dir, awkward_events, max_gathered, limit):
    reference_sql = (
        f"FROM ({behaviour.TOP_SESSION_PATHS_SQL}) WHERE position <= {limit}"
    )
    assert_matches_sql(
        paths.top_session_paths(awkward_events, limit, max_gathered),
        awkward_dir,
        reference_sql,
    )


def test_chain_and_star_graphs_each_form_one_connected_component(spark):
    chain_users = [f"chain {n:03}" for n in range(200)]
    random.Random(5).shuffle(chain_users)
    rows = [
        fact(user_id=user, session_id=f"link {n + offset}")
        for n, user in enumerate(chain_users)
        for offset in (0, 1)
    ]
    rows += [fact(user_id=f"star {n:03}", session_id="kiosk") for n in range(500)]
    groups_df = (
        linked_user_groups(make_facts(spark, *rows))
        .groupBy("group_id", "group_size")
        .count()
    )
    assert_same_rows(groups_df, [("chain 000", 200, 200), ("star 000", 500, 500)])


def test_rows_are_repeated_and_numbered_across_chunks(spark):
    counts = [1, COPIES_PER_CHUNK, 2 * COPIES_PER_CHUNK + 1]
    repeated_df = repeat_rows(
        make_df(spark, "wanted long, n long", [(n, n) for n in [0, *counts]]), "n"
    )
    result_df = repeated_df.groupBy("wanted").agg(
        F.count("*"), F.count_distinct("n"), F.max("n")
    )
    assert sorted(as_tuples(result_df)) == [(n, n, n, n) for n in counts]
