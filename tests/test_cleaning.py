import math
import random
from datetime import date

import pytest

from shoptrail.operators import cleaning
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.schema import FACT_COLUMNS
from shoptrail.sources.tables import read_table
from shoptrail.workspace import ScratchFolder
from tests.builders import BASE_TIME, time_at, make_df, raw_event, raw_events
from tests.compare import as_tuples, assert_same_rows


def test_valid_events_require_user_id_timestamp_and_known_event_type(spark):
    raw_df = raw_events(
        spark,
        raw_event("good"),
        raw_event(
            "sparse",
            user_id="",
            session_id=None,
            product_id=None,
            category=None,
            price=None,
        ),
        raw_event("no user", user_id=None),
        raw_event("no time", event_timestamp="yesterday"),
        raw_event("no type", event_type=None),
        raw_event("other type", event_type="View"),
    )
    valid_df = cleaning.valid_events(raw_df).select("event_id", "event_timestamp")
    assert_same_rows(valid_df, [("good", BASE_TIME), ("sparse", BASE_TIME)])


def test_lenient_parsing_accepts_nonstandard_timestamps(spark):
    raw_df = raw_events(
        spark,
        raw_event("a", event_timestamp="2026-3-2 10:00:00 UTC"),
        raw_event(event_timestamp="?"),
    )
    assert cleaning.get_valid_unique_events(raw_df).isEmpty()
    valid_df = cleaning.get_valid_unique_events(
        cleaning.parse_timestamps(raw_df, lenient=True)
    )
    assert as_tuples(valid_df.select("event_id", "event_timestamp")) == [
        ("a", BASE_TIME)
    ]


def test_deduplication_keeps_latest_valid_row_and_treats_null_ids_as_equal(spark):
    later_timestamp = time_at(seconds=1).isoformat()
    raw_df = raw_events(
        spark,
        raw_event("a", user_id="amy", price=1.0),
        raw_event("a", user_id="zoe", price=2.0, event_timestamp=later_timestamp),
        raw_event(
            "a", user_id=None, price=3.0, event_timestamp=time_at(hours=1).isoformat()
        ),
        raw_event(None, session_id=None, price=4.0),
        raw_event(None, price=5.0),
    )
    deduplicated_df = cleaning.get_valid_unique_events(raw_df).select(
        "event_id", "user_id", "price"
    )
    assert_same_rows(deduplicated_df, [("a", "zoe", 2.0), (None, "ann", 5.0)])


@pytest.mark.parametrize("accuracy", [None, 10_000])
def test_missing_price_is_imputed_with_lower_median_of_product_or_batch(
    spark, accuracy
):
    priced_rows = [
        ("mug", 10.0),
        ("mug", 20.0),
        ("pan", 50.0),
        (None, 60.0),
        (None, 70.0),
    ]
    events_df = make_df(
        spark,
        "product_id string, price double",
        [*priced_rows, ("mug", None), ("new", None), (None, None)],
    )
    assert_same_rows(
        cleaning.fill_missing_price(events_df, accuracy=accuracy),
        [
            *[(*row, "own") for row in priced_rows],
            ("mug", 10.0, "product_median"),
            ("new", 50.0, "global_median"),
            (None, 50.0, "global_median"),
        ],
    )


def test_price_imputation_is_scoped_to_each_batch(spark):
    events_df = make_df(
        spark,
        "file int, product_id string, price double",
        [(1, "mug", 8.0), (2, "mug", None)],
    )
    assert_same_rows(
        cleaning.fill_missing_price(events_df, ["file"]),
        [(1, "mug", 8.0, "own"), (2, "mug", None, "none")],
    )


def test_dropped_rows_are_excluded_from_medians(spark):
    raw_df = raw_events(
        spark,
        *[raw_event("copied", price=1.0)] * 5,
        *[raw_event(f"anonymous {n}", user_id=None, price=1.0) for n in range(5)],
        raw_event("b", price=7.0),
        raw_event("c", price=9.0),
        raw_event("unpriced", price=None, event_timestamp="2026-01-01T00:30:00+01:00"),
    )
    clean_df = cleaning.clean_events(raw_df)
    assert tuple(clean_df.columns) == FACT_COLUMNS
    imputed_df = clean_df.filter("event_id = 'unpriced'").select(
        "price", "event_date", "year", "month", "day"
    )
    assert as_tuples(imputed_df) == [(7.0, date(2025, 12, 31), 2025, 12, 31)]


def test_cleaning_is_invariant_to_row_order_duplicates_and_materialization(
    spark, awkward_dir
):
    raw_df = read_table(spark, awkward_dir, "raw_events")
    expected = cleaning.clean_events(raw_df).toArrow()
    assert_same_rows(
        cleaning.clean_events(raw_df.union(raw_df).repartition(17)), expected
    )
    assert_same_rows(cleaning.clean_events(spark.createDataFrame(expected)), expected)
    with ScratchFolder(spark, "test") as scratch:
        assert_same_rows(cleaning.clean_events(raw_df, keep=scratch.keep), expected)


def test_every_raw_row_is_either_valid_or_rejected(spark, awkward_dir):
    raw_df = read_table(spark, awkward_dir, "raw_events")
    assert (
        cleaning.get_valid_unique_events(raw_df).count()
        + cleaning.rejected_rows(raw_df).count()
        == raw_df.count()
    )


def test_large_duplicate_group_rejects_all_but_one_row(spark):
    rejected_df = cleaning.rejected_rows(raw_events(spark, *[raw_event()] * 25_000))
    assert as_tuples(rejected_df.groupBy("reason").count()) == [("duplicate", 24_999)]


@pytest.mark.parametrize("parts", [2, 5])
def test_quantiles_are_exact_for_any_distribution(spark, parts):
    rng = random.Random(parts)
    groups = {
        None: [3.0],
        "equal": [2.5] * 40,
        "close": [100 + rng.random() * 1e-9 for _ in range(301)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(300)
        ],
        "around zero": [rng.choice([-0.01, 0.0, 0.0, 0.01]) for _ in range(100)],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles_df = exact_quantiles(
        make_df(spark, "name string, value double", rows), ["name"], "value", parts
    )
    assert set(as_tuples(quantiles_df)) == {
        (
            name,
            cut,
            len(values),
            sorted(values)[math.ceil(cut * len(values) / parts) - 1],
        )
        for name, values in groups.items()
        for cut in range(1, parts)
    }
