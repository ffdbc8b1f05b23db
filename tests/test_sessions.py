from datetime import date

import pytest

from shoptrail.operators import metrics, sessions
from shoptrail.operators.carts import abandoned_carts
from shoptrail.operators.funnels import funnel_dropoff, ordered_funnel
from shoptrail.queries import sql_parts as sql
from tests.builders import BASE_TIME, time_at, fact, make_facts
from tests.compare import as_tuples, assert_matches_sql, assert_same_rows


def test_session_ends_only_when_gap_in_whole_seconds_exceeds_thirty_minutes(spark):
    offset_seconds = {
        "first": 0,
        "tied": 0,
        "at the limit": 1800.9,
        "past it": 3601,
        "soon after": 3900,
    }
    events_df = make_facts(
        spark,
        *[fact(event_id, time_at(seconds=n)) for event_id, n in offset_seconds.items()],
        fact("other", user_id="bob"),
    )
    sessionized_df = sessions.reconstruct_sessions(events_df).select(
        "event_id", "reconstructed_session_id"
    )
    assert dict(as_tuples(sessionized_df)) == {
        "first": "ann_1",
        "tied": "ann_1",
        "at the limit": "ann_1",
        "past it": "ann_2",
        "soon after": "ann_2",
        "other": "bob_1",
    }


@pytest.mark.parametrize("gap_minutes", [0, 1, 360])
def test_custom_session_gaps_match_reference_window_sql(
    awkward_dir, awkward_events, gap_minutes
):
    expected_sql = f"SELECT * FROM {sql.rebuilt('warehouse_events', gap_minutes)}"
    assert_matches_sql(
        sessions.reconstruct_sessions(awkward_events, gap_minutes),
        awkward_dir,
        expected_sql,
    )


def test_session_summary_accepts_reconstructed_session_ids(awkward_events):
    sessionized_df = sessions.reconstruct_sessions(awkward_events)
    summary_df = sessions.session_summary(
        sessionized_df, session_column="reconstructed_session_id"
    )
    assert_same_rows(
        summary_df, sessions.summarize_reconstructed_sessions(awkward_events)
    )


@pytest.mark.parametrize("session", ["shared", None])
def test_shared_session_has_common_time_range_and_per_user_totals(spark, session):
    events_df = make_facts(
        spark,
        fact("a", session_id=session),
        fact(
            "b",
            time_at(minutes=2),
            session_id=session,
            event_type="purchase",
            price=49.5,
        ),
        fact("c", time_at(minutes=5), session_id=session, user_id="bob"),
    )
    end = time_at(minutes=5)
    assert_same_rows(
        sessions.session_summary(events_df),
        [
            (session, "ann", BASE_TIME, end, 2, 1, 49.5, 300, True),
            (session, "bob", BASE_TIME, end, 1, 0, 0.0, 300, False),
        ],
    )


def test_only_ordered_funnel_enforces_event_order(spark):
    steps = ["purchase", "add_to_cart", "view", "view"]
    events_df = make_facts(
        spark,
        *[
            fact(f"e{n}", time_at(minutes=n), event_type=event_type)
            for n, event_type in enumerate(steps)
        ],
    )
    assert as_tuples(funnel_dropoff(events_df)) == [(1, 1, 1)]
    assert as_tuples(
        funnel_dropoff(events_df, stages={"regrets": "remove_from_cart"})
    ) == [(0,)]
    assert as_tuples(ordered_funnel(events_df)) == [(BASE_TIME.date(), 1, 1, 0, 0)]


def test_daily_active_users_sorts_by_date_and_counts_distinct_users(spark):
    events_df = make_facts(
        spark,
        fact("a", time_at(days=1), event_type="purchase", price=None),
        fact("b"),
        fact("c", event_type="purchase"),
        fact("d", user_id="Ann"),
    )
    assert as_tuples(metrics.daily_active_users(events_df)) == [
        (date(2026, 3, 2), 2, 3, 20.0),
        (date(2026, 3, 3), 1, 1, None),
    ]


def test_category_performance_sorts_by_revenue_descending(spark):
    events_df = make_facts(
        spark,
        fact("a", category="unpriced", event_type="purchase", price=None),
        fact("b", category="unsold"),
        *[
            fact(event_type, category=None, event_type=event_type)
            for event_type in ("view", "add_to_cart", "purchase")
        ],
    )
    assert as_tuples(metrics.category_performance(events_df)) == [
        (None, 3, 1, 20.0, 0.3333),
        ("unsold", 1, 0, 0.0, 0.0),
        ("unpriced", 1, 1, None, 1.0),
    ]


def test_removal_from_empty_cart_does_not_offset_later_additions(spark):
    steps = [
        "remove_from_cart",
        "purchase",
        "add_to_cart",
        "add_to_cart",
        "add_to_cart",
        "remove_from_cart",
    ]
    events_df = make_facts(
        spark,
        *[
            fact(f"e{n}", time_at(minutes=10 * n), event_type=event_type)
            for n, event_type in enumerate(steps)
        ],
    )
    assert as_tuples(abandoned_carts(events_df)) == [
        ("s1", "kettle", 2, time_at(minutes=40), 20.0, 40.0)
    ]
