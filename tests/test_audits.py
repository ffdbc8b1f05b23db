"""Tests for feed and load audits against hand-computed results. The notifications are synthetic."""

from shoptrail.queries import landing, quality, warehouse
from tests.builders import (
    BASE_TIME,
    time_at,
    day,
    fact,
    make_notification_body,
    raw_event,
)
from tests.compare import assert_same_rows


def landed(event_id="e1", time=BASE_TIME, landed_at=time_at(hours=1), **fields) -> dict:
    return {
        **raw_event(event_id, event_timestamp=time.isoformat(), landed_at=landed_at),
        **fields,
    }


def test_late_arrival_profile_tracks_completeness_and_allows_clock_skew(on_tables):
    raw_rows = [
        landed(time=time_at(seconds=0.9), landed_at=time_at(seconds=5.1)),
        *[landed(landed_at=time_at(days=2))] * 3,
        landed(time=time_at(days=1), landed_at=BASE_TIME),
        landed(user_id=None),
    ]
    assert_same_rows(
        on_tables(quality.late_arrival_profile, raw_events=raw_rows),
        [
            (day(0), day(0), 0, 1, 5, 0.25),
            (day(2), day(0), 2, 3, 172_800, 1.0),
            (day(0), day(1), -1, 1, -86_400, 1.0),
        ],
    )


def test_duplicate_conflicts_are_null_safe_and_ignore_landing_time(on_tables):
    raw_rows = [
        landed("same", price=None),
        landed("same", price=None, landed_at=time_at(hours=2)),
        landed("alone"),
    ]
    raw_rows += [
        *[landed("torn")] * 2,
        landed("torn", price=None, category="Kitchen"),
        *[landed(None)] * 2,
    ]
    assert_same_rows(
        on_tables(quality.duplicate_conflicts, raw_events=raw_rows),
        [
            ("same", 2, 1, (), time_at(hours=1), time_at(hours=2)),
            ("torn", 3, 2, ("category", "price"), time_at(hours=1), time_at(hours=1)),
        ],
    )


def test_imputations_are_counted_by_source_and_share_is_null_for_zero_revenue(
    on_tables,
):
    sales = {
        "a": ("kettle", 10.0),
        "b": ("kettle", 30.0),
        "c": ("mug", 20.0),
        "d": ("kettle", None),
        "e": (None, None),
    }
    raw_rows = [
        landed(event_id, event_type="purchase", product_id=product_id, price=price)
        for event_id, (product_id, price) in sales.items()
    ]
    raw_rows += [
        landed(
            str(price),
            time_at(days=1),
            event_type="purchase",
            product_id="pan",
            price=price,
        )
        for price in (-50, 50)
    ]
    assert_same_rows(
        on_tables(quality.imputed_revenue_share, raw_events=raw_rows),
        [(day(0), 5, 1, 1, 90.0, 30.0, 1 / 3), (day(1), 2, 0, 0, 0.0, 0.0, None)],
    )


def test_missing_user_id_is_forward_filled_then_backfilled_within_session(on_tables):
    identified_events = [
        landed(user_id="bob"),
        landed(user_id="ann"),
        landed(time=time_at(minutes=2), user_id="cy"),
    ]
    identified_events += [landed(session_id="")]
    event_times = {
        "before": time_at(minutes=-1),
        "tied": BASE_TIME,
        "after": time_at(minutes=3),
    }
    anonymous_events = [
        landed(event_id, time, user_id=None) for event_id, time in event_times.items()
    ]
    anonymous_events += [
        landed("no session", user_id=None, session_id=""),
        landed(user_id=None, event_timestamp="never"),
    ]
    assert_same_rows(
        on_tables(
            quality.recover_anonymous_events,
            raw_events=identified_events + anonymous_events,
        ),
        [
            ("before", "s1", time_at(minutes=-1), "ann", "later"),
            ("tied", "s1", BASE_TIME, "ann", "earlier"),
            ("after", "s1", time_at(minutes=3), "cy", "earlier"),
            ("no session", "", BASE_TIME, None, "none"),
        ],
    )


def test_catalog_check_compares_only_non_null_values(on_tables):
    raw_rows = [
        landed(),
        landed(price=20.01, category="Kitchen"),
        landed(price=None, category=None),
    ]
    raw_rows += [
        landed(product_id=product_id) for product_id in ("mug", "Kettle", None)
    ]
    catalog = [
        ("kettle", "kitchen", 20.0),
        ("mug", None, None),
        ("unsold", "garden", 1.0),
    ]
    assert_same_rows(
        on_tables(
            quality.product_catalog_check, raw_events=raw_rows, product_catalog=catalog
        ),
        [("kettle", True, 3, 1, 1), ("mug", True, 1, 0, 0), ("Kettle", False, 1, 0, 0)],
    )


def test_alerts_when_drop_rate_exceeds_twice_the_trailing_7_day_baseline(on_tables):
    dropped_by_day = {0: 1, 1: 2, 8: 5, 16: 6}
    raw_rows = [
        landed(
            f"e{n}",
            landed_at=time_at(days=days),
            user_id=None if n < dropped_count else "ann",
        )
        for days, dropped_count in dropped_by_day.items()
        for n in range(20)
    ]
    trend_df = on_tables(quality.quality_trend_alerts, raw_events=raw_rows)
    assert_same_rows(
        trend_df.select(
            "landing_date",
            "rows_dropped_pct",
            "passed",
            "baseline_dropped_pct",
            "alert",
        ),
        [
            (day(0), 0.05, True, None, False),
            (day(1), 0.1, True, 0.05, False),
            (day(8), 0.25, True, 0.1, True),
            (day(16), 0.3, False, None, True),
        ],
    )


def test_reconciliation_assigns_first_matching_status_per_id(on_tables):
    raw_rows = [
        landed("new"),
        landed("same", category=None),
        landed("moved"),
        landed("twice"),
        landed(None),
    ]
    warehouse_rows = [
        fact("same", category=None),
        fact("moved", time_at(days=1)),
        *[fact("twice")] * 2,
        fact(None),
    ]
    warehouse_rows += [
        fact("old", time_at(days=2)),
        fact("old twice", time_at(days=3)),
        fact("old twice", time_at(days=2)),
    ]
    assert_same_rows(
        on_tables(
            warehouse.warehouse_reconciliation,
            raw_events=raw_rows,
            warehouse_events=warehouse_rows,
        ),
        [
            (day(0), status, 1)
            for status in ("only_source", "same", "different", "repeated")
        ]
        + [(day(2), "only_warehouse", 1), (day(2), "repeated", 1)],
    )


LOADS = {
    "warehouse_events": [fact("a"), fact("a", time_at(days=1)), fact(None), fact("z")],
    "staged_events": [
        *[
            fact(event_id, time_at(days=2), price=1.0, load_id=9)
            for event_id in ("a", "b", "b", None)
        ],
        fact("b", time_at(days=-1), price=2.0, load_id=10),
    ],
}


def test_audits_each_load_against_table_state_after_previous_loads(on_tables):
    audit_df = on_tables(warehouse.load_change_audit, **LOADS)
    assert_same_rows(audit_df, [(9, 4, 1, 1, 1, 2, 3, 5), (10, 1, 0, 0, 1, 2, 2, 4)])


def test_upsert_prefers_highest_load_id_over_event_time_and_never_matches_null_keys(
    on_tables,
):
    merged_df = on_tables(warehouse.upsert_by_key, **LOADS).select(
        "event_id", "price", "day"
    )
    assert_same_rows(
        merged_df, [("a", 1.0, 4), ("b", 2.0, 1), (None, 20.0, 2), ("z", 20.0, 2)]
    )


def test_matches_files_to_notifications_by_bucket_and_decoded_key(on_tables):
    keys = ["raw/a b.json", "raw/twice.json", "raw/quiet.json", "raw/notes.txt"]
    notifications = [
        (
            1,
            time_at(minutes=2),
            make_notification_body(
                "shop", "raw/a+b.json", "raw/twice.json", "raw/notes.txt"
            ),
        ),
        (2, time_at(minutes=1), make_notification_body("shop", "raw/twice.json")),
        (3, BASE_TIME, make_notification_body("other", "raw/quiet.json")),
    ]
    files = [(file_id, "shop", key, 1, BASE_TIME) for file_id, key in enumerate(keys)]
    assert_same_rows(
        on_tables(
            landing.landing_reconciliation,
            landing_files=files,
            landing_notices=notifications,
        ),
        [
            ("shop", "raw/a b.json", 0, 1, time_at(minutes=2), "ok"),
            ("shop", "raw/twice.json", 1, 2, time_at(minutes=1), "repeated"),
            ("shop", "raw/quiet.json", 2, 0, None, "unannounced"),
            ("other", "raw/quiet.json", None, 1, BASE_TIME, "missing_file"),
        ],
    )
