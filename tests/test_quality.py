import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from shoptrail.operators import quality
from shoptrail.operators.cleaning import clean_events
from shoptrail.operators.faults import (
    FAULT_SHARES,
    INVALID_TIMESTAMP,
    inject_quality_issues,
)
from shoptrail.operators.rules import KnownValueRule, RowRule, UniqueRule, check_rules
from shoptrail.schema import EVENT_FIELDS
from tests.builders import time_at, fact, make_facts, make_df, raw_event, raw_events
from tests.compare import as_tuples, assert_same_rows


def test_rates_distinguish_null_from_empty_and_unknown_values(spark):
    raw_df = raw_events(
        spark,
        raw_event(None, user_id=None, event_type=None),
        raw_event(None, user_id=None, event_type="click"),
        raw_event("", user_id="", price=None),
    )
    null_rates_df = quality.null_rate_report(raw_df, ["user_id", "price"])
    assert as_tuples(null_rates_df) == [("user_id", 2, 0.6667), ("price", 1, 0.3333)]
    assert as_tuples(quality.duplicate_rate(raw_df)) == [(3, 2, 0.3333)]
    assert as_tuples(quality.invalid_event_type_rate(raw_df)) == [(3, 1, 0.3333)]


def test_quality_gate_allows_up_to_25_percent_dropped_and_no_null_prices(spark):
    def make_batch(name, valid_count, invalid_count, **fields):
        users = ["ann"] * valid_count + [None] * invalid_count
        return [
            raw_event(f"e{n}", user_id=user, category=name, **fields)
            for n, user in enumerate(users)
        ]

    rows = [
        *make_batch("quarter", 75, 25),
        *make_batch("more", 74, 26),
        *make_batch("unpriced", 3, 0, price=None),
    ]
    rows += [
        *make_batch("all bad", 0, 2),
        *make_batch("one price", 3, 0, price=None),
        raw_event("priced", category="one price"),
    ]
    raw_df = raw_events(spark, *rows).withColumn("name", F.col("category"))
    report_df = quality.quality_report(
        raw_df, clean_events(raw_df, ["name"]), ["name"]
    ).select("name", "passed")
    assert dict(as_tuples(report_df)) == {
        "quarter": True,
        "more": False,
        "unpriced": False,
        "all bad": False,
        "one price": True,
    }


@pytest.mark.parametrize("column", quality.REQUIRED_CLEAN_COLUMNS)
def test_quality_gate_fails_on_null_in_required_clean_column(spark, column):
    raw_df = raw_events(spark, *map(raw_event, "abcd"))
    report = quality.quality_report(
        raw_df, make_facts(spark, *map(fact, "abc"), fact("d") | {column: None})
    ).first()
    assert (report[f"null_rate_clean_{column}"], report["passed"]) == (0.25, False)


@pytest.mark.parametrize(("earlier_price", "later_price"), [(5.0, None), (None, 5.0)])
def test_quality_gate_result_depends_on_retained_duplicate(
    spark, earlier_price, later_price
):
    later_event = raw_event(
        price=later_price, event_timestamp=time_at(seconds=1).isoformat()
    )
    raw_df = raw_events(
        spark,
        raw_event(price=earlier_price),
        later_event,
        *[raw_event(event_id, price=None) for event_id in "abc"],
    )
    assert quality.quality_report(raw_df, clean_events(raw_df)).first()["passed"] is (
        later_price is not None
    )


def test_check_rules_supports_custom_rules(spark):
    df = make_df(
        spark, "code string, amount int", [("a", 1), ("a", 200), ("b", None), (None, 3)]
    )
    rules = [
        RowRule("small", fails=F.col("amount") > 100, applies=F.isnotnull("amount")),
        UniqueRule("unique", "code"),
        KnownValueRule(
            "known", "code", make_df(spark, "code string", [("a",), ("a",)])
        ),
    ]
    results_df = check_rules(df, rules, tolerance=Fraction(1, 3))
    assert_same_rows(
        results_df,
        [("small", 3, 1, True), ("unique", 3, 2, False), ("known", 3, 1, True)],
    )


@pytest.fixture(scope="module")
def good_rows():
    """Return event rows for fault injection, a third of which are duplicates of a single row."""
    distinct_rows = [
        fact(f"e{n}", time_at(seconds=n / 8), product_id=None if n < 50 else "kettle")
        for n in range(8_000)
    ]
    return distinct_rows + [fact(None)] * 4_000


def test_faults_match_expected_rates_and_preserve_other_fields(spark, good_rows):
    originals = {
        row["event_id"]: {name: row[name] for name in EVENT_FIELDS} for row in good_rows
    }
    fault_overrides = {
        "null_user": {"user_id": None},
        "bad_timestamp": {"event_timestamp": INVALID_TIMESTAMP},
        "null_price": {"price": None},
    }
    fault_counts, id_counts = Counter(), Counter()
    for row in (
        inject_quality_issues(make_facts(spark, *good_rows)).toArrow().to_pylist()
    ):
        fault = row.pop("fault")
        original = originals[row["event_id"]]
        timestamp_override = {
            "event_timestamp": original["event_timestamp"].isoformat(
                timespec="microseconds"
            )
        }
        assert row == original | timestamp_override | fault_overrides.get(fault, {})
        weight = 0.5 if fault == "duplicate" else 1
        fault_counts[fault] += weight
        id_counts[row["event_id"]] += weight

    assert id_counts == Counter(row["event_id"] for row in good_rows)
    for fault, share in FAULT_SHARES.items():
        expected = 0.05 * share * len(good_rows)
        assert abs(fault_counts[fault] - expected) <= 5 * math.sqrt(expected)


def test_fault_injection_depends_on_seed_not_row_order(awkward_events):
    row_counts = Counter(as_tuples(inject_quality_issues(awkward_events, 0.5)))
    assert (
        Counter(as_tuples(inject_quality_issues(awkward_events.repartition(7), 0.5)))
        == row_counts
    )
    assert (
        Counter(as_tuples(inject_quality_issues(awkward_events, 0.5, seed=1)))
        != row_counts
    )


def test_adding_duplicates_preserves_existing_faults(spark):
    rows = [fact(f"e{n}") for n in range(60)]
    counts_1x, counts_2x, counts_3x = (
        Counter(as_tuples(inject_quality_issues(make_facts(spark, *rows * n), 0.9)))
        for n in (1, 2, 3)
    )
    assert counts_1x < counts_2x < counts_3x


@pytest.mark.parametrize(("dirty_rate", "passed"), [(0.05, True), (0.5, False)])
def test_quality_gate_rejects_batch_with_high_fault_rate(
    spark, good_rows, dirty_rate, passed
):
    dirty_df = inject_quality_issues(
        make_facts(spark, *good_rows).distinct(), dirty_rate
    )
    assert (
        quality.quality_report(dirty_df, clean_events(dirty_df)).first()["passed"]
        is passed
    )
