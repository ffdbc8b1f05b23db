"""Tests for user, session and product analyses against hand-computed results, covering ties, nulls and boundaries."""

import pytest

from shoptrail.queries import behaviour, customers, products
from tests.builders import BASE_TIME, time_at, day, fact
from tests.compare import assert_same_rows


@pytest.fixture
def analyse(on_tables):
    return lambda query, *events: on_tables(query, warehouse_events=list(events))


def view(time=BASE_TIME, **fields) -> dict:
    return fact(time=time, **fields)


def add(time=BASE_TIME, **fields) -> dict:
    return fact(time=time, event_type="add_to_cart", **fields)


def purchase(time=BASE_TIME, **fields) -> dict:
    return fact(time=time, event_type="purchase", **fields)


def test_active_users_expire_from_rolling_windows_after_7_and_30_days(analyse):
    visits = [
        view(),
        view(),
        *[view(time_at(days=days), user_id="bob") for days in (6, 7, 29, 30)],
    ]
    assert_same_rows(
        analyse(customers.rolling_active_users, *visits),
        [
            (day(0), 1, 1, 1, 1, 1.0),
            (day(6), 1, 2, 2, 1, 0.5),
            (day(7), 1, 1, 2, 0, 0.5),
            (day(29), 1, 1, 2, 0, 0.5),
            (day(30), 1, 1, 1, 0, 1.0),
        ],
    )


def test_cohort_weeks_start_on_monday_and_inactive_weeks_are_omitted(analyse):
    events = [
        view(),
        view(time_at(days=6), user_id="bob"),
        view(time_at(days=7), user_id="cy"),
    ]
    assert_same_rows(
        analyse(
            customers.cohort_retention,
            *events,
            *[purchase(time_at(days=14))] * 2,
            purchase(time_at(days=20), price=None)
        ),
        [
            (day(0), 0, 2, 2, 1.0, 0.0),
            (day(0), 2, 2, 1, 0.5, 40.0),
            (day(7), 0, 1, 1, 1.0, 0.0),
        ],
    )


def test_user_value_scores_tie_at_cent_precision_and_handle_extreme_prices(analyse):
    prices = {
        "ann": [0.1, 0.2],
        "bob": [0.295],
        "cy": [None],
        "di": [1e40],
        "ed": [1e40, 0.01],
    }
    purchases = [
        purchase(user_id=user, price=price)
        for user, user_prices in prices.items()
        for price in user_prices
    ]
    assert_same_rows(
        analyse(
            customers.user_value_scores,
            *purchases,
            purchase(time_at(days=1), user_id="cy", price=None),
            view(time_at(days=3))
        ),
        [
            ("ann", 3, 2, 0.3, 1, 3, 2),
            ("bob", 3, 1, 0.3, 1, 1, 2),
            ("cy", 2, 2, 0.0, 5, 3, 1),
            ("di", 3, 1, 1e40, 1, 1, 4),
            ("ed", 3, 2, 1e40, 1, 3, 5),
        ],
    )


def test_top_products_tie_at_cent_precision_and_handle_extreme_prices(analyse):
    prices = {
        "b": [0.1, 0.2],
        "a": [0.295],
        "huge": [1e40],
        "c": [None],
        "d": [-1.0],
        "e": [-2.0],
        None: [99.0],
    }
    sales = [
        purchase(category=None, product_id=product, price=price)
        for product, product_prices in prices.items()
        for price in product_prices
    ]
    assert_same_rows(
        analyse(
            products.top_products_per_category,
            *sales,
            view(category=None, product_id="a"),
            view()
        ),
        [
            (None, 1, "huge", 0, 1, 1e40),
            (None, 2, "a", 1, 1, 0.3),
            (None, 3, "b", 0, 2, 0.3),
            (None, 4, "c", 0, 1, 0.0),
            (None, 5, "d", 0, 1, -1.0),
        ],
    )


def test_rollup_counts_distinct_users_and_separates_null_category_from_total(analyse):
    rollup_df = analyse(
        products.revenue_rollup,
        purchase(time_at(days=-2)),
        purchase(category=None, price=None),
    )
    kitchen = (1, 1, 1, 20.0)
    uncategorised = (1, 1, 1, 0.0)
    total = (1, 2, 2, 20.0)
    february = ["2026-02-28", "2026-02"]
    march = ["2026-03-02", "2026-03"]
    shared_periods = ["2026", "all"]
    assert_same_rows(
        rollup_df,
        [(period, False, "kitchen", *kitchen) for period in february + shared_periods]
        + [(period, False, None, *uncategorised) for period in march + shared_periods]
        + [(period, True, None, *kitchen) for period in february]
        + [(period, True, None, *uncategorised) for period in march]
        + [(period, True, None, *total) for period in shared_periods],
    )


def test_gap_equal_to_threshold_in_whole_seconds_does_not_split_session(analyse):
    assert_same_rows(
        analyse(
            behaviour.session_gap_sweep,
            view(),
            add(time_at(seconds=300.9)),
            purchase(time_at(seconds=2101)),
        ).select(
            "gap_minutes",
            "sessions",
            "single_event_sessions",
            "purchase_sessions",
            "total_duration_sec",
        ),
        [
            (5, 2, 1, 1, 300),
            (15, 2, 1, 1, 300),
            (30, 2, 1, 1, 300),
            (60, 1, 0, 1, 2101),
            (360, 1, 0, 1, 2101),
        ],
    )


def test_null_session_ids_bridge_gaps_without_counting_as_merges(analyse):
    minutes_by_session = {
        "same": [0, 60],
        None: [30],
        "split": [200, 300],
        "merged": [400],
        "both": [401, 500],
    }
    events = [
        view(time_at(minutes=minute), session_id=session)
        for session, minutes in minutes_by_session.items()
        for minute in minutes
    ]
    assert_same_rows(
        analyse(behaviour.session_id_agreement, *events),
        [
            ("same", "ann", 2, 1, "same"),
            ("split", "ann", 2, 2, "split"),
            ("merged", "ann", 1, 1, "merged"),
            ("both", "ann", 2, 2, "split_and_merged"),
        ],
    )


def test_fitted_gap_is_smallest_that_minimizes_errors(analyse):
    minutes_by_session = {"a": [0, 10], "b": [30, 30], None: [20], "c": [31]}
    events = [
        view(time_at(minutes=minute), session_id=session)
        for session, minutes in minutes_by_session.items()
        for minute in minutes
    ]
    actual = analyse(behaviour.fitted_session_gap, *events).first().asDict()
    assert actual == {
        "examples": 4,
        "boundaries": 2,
        "gap_minutes": 10,
        "errors": 1,
        "errors_at_30": 2,
    }


def test_daily_session_metrics_use_start_date_and_lower_median_duration(analyse):
    events = [
        view(session_id="bounce"),
        view(),
        purchase(time_at(days=1), user_id="bob"),
        purchase(session_id=None),
    ]
    assert_same_rows(
        analyse(behaviour.daily_session_metrics, *events),
        [(day(0), 2, 0.5, 0.5, 0, 10.0)],
    )


def test_funnel_rates_may_exceed_one_and_are_null_for_zero_denominator(analyse):
    events = [
        view(),
        view(),
        add(),
        add(session_id="s2"),
        purchase(session_id=None),
        purchase(category=None),
    ]
    assert_same_rows(
        analyse(behaviour.category_daily_funnel, *events),
        [(day(0), "kitchen", 1, 2, 0, 2.0, 0.0), (day(0), None, 0, 0, 1, None, None)],
    )


SESSION_WITH_TIED_TIMESTAMPS = [
    purchase(time_at(seconds=10), event_id=None),
    add(time_at(seconds=10), event_id="z"),
    *[view(time_at(seconds=0.9))] * 2,
]


def test_transitions_break_ties_by_id_nulls_last_and_count_duplicates(analyse):
    assert_same_rows(
        analyse(
            behaviour.event_transitions,
            *SESSION_WITH_TIED_TIMESTAMPS,
            view(session_id=None)
        ),
        [
            ("start", "view", 1, 1.0, None),
            ("view", "view", 1, 0.5, 0.0),
            ("view", "add_to_cart", 1, 0.5, 10.0),
            ("add_to_cart", "purchase", 1, 1.0, 0.0),
            ("purchase", "end", 1, 1.0, None),
        ],
    )


def test_paths_collapse_consecutive_repeats_and_break_ties_alphabetically(analyse):
    other_events = [
        view(session_id="a"),
        view(session_id="b"),
        add(session_id="c"),
        add(session_id=None),
    ]
    assert_same_rows(
        analyse(
            behaviour.top_session_paths, *SESSION_WITH_TIED_TIMESTAMPS, *other_events
        ),
        [
            (1, "view", 2, 0.0),
            (2, "add_to_cart", 1, 0.0),
            (3, "view>add_to_cart>purchase", 1, 20.0),
        ],
    )


def test_purchase_lag_uses_buyer_views_at_or_before_purchase_time(analyse):
    views = [
        *[view(time_at(days=-9), session_id="old")] * 2,
        view(),
        view(time_at(seconds=1)),
        view(product_id=None),
    ]
    assert_same_rows(
        analyse(
            behaviour.view_to_purchase_lag,
            *views,
            purchase(),
            purchase(product_id=None),
            purchase(user_id="bob")
        ),
        [
            ("e1", "ann", "kettle", BASE_TIME, 3, time_at(days=-9), BASE_TIME, 0),
            ("e1", "ann", None, BASE_TIME, 0, None, None, None),
            ("e1", "bob", "kettle", BASE_TIME, 0, None, None, None),
        ],
    )


def test_burst_window_excludes_60_second_boundary(analyse):
    def make_burst(user: str, duration_sec: float) -> list[dict]:
        return [
            *[view(time_at(seconds=-30), user_id=user)] * 29,
            purchase(time_at(seconds=duration_sec - 30), user_id=user),
        ]

    events = [
        *make_burst("robot", 59.999999),
        *make_burst("quick", 60),
        view(time_at(days=1), user_id="robot"),
    ]
    assert_same_rows(
        analyse(customers.burst_users, *events),
        [("robot", 30, time_at(seconds=-30), 31, 1)],
    )


def test_pagerank_follows_view_transitions_and_redistributes_dangling_rank(analyse):
    views = [
        view(product_id="b"),
        *[view(product_id="a")] * 2,
        view(product_id="c", session_id=None),
    ]
    # With a single edge from a to b, the fixed point satisfies a = 0.075 + 0.425 * (1 - a).
    ranks = dict(analyse(products.product_navigation_rank, *views).collect())
    assert ranks == pytest.approx({"a": 0.5 / 1.425, "b": 0.925 / 1.425}, abs=1e-7)


def test_purchase_probability_follows_cycles_for_exactly_20_steps(analyse):
    assert_same_rows(
        analyse(
            products.purchase_reach_probability,
            *SESSION_WITH_TIED_TIMESTAMPS,
            add(session_id="left")
        ),
        [("kettle", "add_to_cart", 2, 0.5), ("kettle", "view", 2, 0.5 - 0.5**20)],
    )
