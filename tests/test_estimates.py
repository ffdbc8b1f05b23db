"""Check that sketch estimates are within their error bounds of exact values computed in plain Python."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from shoptrail.queries import estimates
from tests.awkward_data import make_tables, write_tables
from tests.builders import time_at, fact, raw_event
from tests.compare import as_tuples


@pytest.fixture(scope="module")
def tables():
    """Return the edge-case rows plus enough random rows to exceed the capacity of every sketch."""
    rng = random.Random(2)
    edge_cases = make_tables(seed=2)
    raw_rows = [
        raw_event(
            user_id=f"u{int(rng.paretovariate(0.15))}",
            session_id=f"s{n}",
            product_id=rng.choice(["mug", "mug", "pan", None]),
            price=rng.lognormvariate(3, 1),
            landed_at=time_at(),
        )
        for n in range(60_000)
    ]
    fact_rows = [
        fact(
            time=time_at(days=(n // 2) % 5 * 9, seconds=int(rng.expovariate(1 / 900))),
            user_id=f"u{rng.randrange(40_000)}",
            session_id=f"s{n // 2}",
        )
        for n in range(60_000)
    ]
    return {
        "raw_events": edge_cases["raw_events"] + raw_rows,
        "warehouse_events": edge_cases["warehouse_events"] + fact_rows,
    }


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, tables):
    return write_tables(tmp_path_factory.mktemp("sketched"), tables)


def assert_near_rank(value, values, percentile, tolerance):
    sorted_values = sorted(values)
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank, f"{value} was never observed"
    assert (
        min_rank - tolerance
        <= math.ceil(percentile * len(sorted_values) / 100)
        <= max_rank + tolerance
    )


def test_median_prices(spark, tables, data_dir):
    prices = defaultdict(list)
    for row in tables["raw_events"]:
        if row["price"] is not None:
            for group in {row["product_id"], None}:
                prices[group].append(row["price"])

    actual = as_tuples(estimates.approx_median_prices(spark, data_dir))
    assert {product: count for product, count, _ in actual} == {
        name: len(values) for name, values in prices.items()
    }
    for product, count, median in actual:
        assert_near_rank(median, prices[product], 50, math.ceil(count / 10_000))


def test_session_quantiles(spark, tables, data_dir):
    timestamps_by_session = defaultdict(list)
    durations = defaultdict(list)
    for row in tables["warehouse_events"]:
        if row["session_id"] is not None:
            timestamps_by_session[row["session_id"]].append(
                row["event_timestamp"].replace(microsecond=0)
            )
    for timestamps in timestamps_by_session.values():
        durations[min(timestamps).date()].append(
            (max(timestamps) - min(timestamps)).total_seconds()
        )

    actual = as_tuples(estimates.approx_session_quantiles(spark, data_dir))
    assert {day: count for day, count, *_ in actual} == {
        day: len(values) for day, values in durations.items()
    }
    for day, count, *quantiles in actual:
        for percentile, quantile in zip((50, 90, 99), quantiles, strict=True):
            assert_near_rank(
                quantile, durations[day], percentile, math.ceil(count / 500)
            )


def test_active_users(spark, tables, data_dir):
    first_day = min(row["event_date"] for row in tables["warehouse_events"])
    users = defaultdict(list)
    for row in tables["warehouse_events"]:
        day = row["event_date"]
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": first_day,
        }
        for period in period_starts.items():
            users[period].append(row["user_id"])

    actual = as_tuples(estimates.approx_active_users(spark, data_dir))
    assert {(grain, start): count for grain, start, count, _ in actual} == {
        key: len(ids) for key, ids in users.items()
    }
    for grain, start, _, estimate in actual:
        assert estimate == pytest.approx(len(set(users[grain, start])), rel=0.05)


def test_hot_keys(spark, tables, data_dir):
    rows = tables["raw_events"]
    columns = ("user_id", "session_id", "product_id")
    counts = Counter(
        (column, row[column])
        for row in rows
        for column in columns
        if row[column] is not None
    )

    actual = as_tuples(estimates.approx_hot_keys(spark, data_dir))
    assert {key for key, count in counts.items() if count >= 0.005 * len(rows)} <= {
        row[:2] for row in actual
    }
    for column, value, estimate, total_rows in actual:
        assert total_rows == len(rows)
        assert counts[column, value] >= 0.004 * total_rows
        assert abs(estimate - counts[column, value]) <= 0.001 * total_rows
