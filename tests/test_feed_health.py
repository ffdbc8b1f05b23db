from datetime import date

from shoptrail.operators import feed_health, prices
from tests.builders import time_at, fact, make_facts, make_df
from tests.compare import assert_same_rows


def test_outage_detection_merges_consecutive_hours_and_ignores_off_peak(spark):
    rows_per_hour = {hour: 20 if hour % 24 < 12 else 1 for hour in range(4 * 24)} | {
        50: 0,
        51: 4,
        52: 0,
        53: 5,
        65: 0,
    }
    arrivals = [
        (time_at(hours=hour),)
        for hour, count in rows_per_hour.items()
        for _ in range(count)
    ]
    outages_df = feed_health.feed_outages(
        make_df(spark, "landed_at timestamp", arrivals)
    )
    assert_same_rows(outages_df, [(time_at(hours=50), time_at(hours=53), 4, 60.0)])


def test_week_long_and_ongoing_outages_are_reported_in_full(spark):
    hours = [hour for day in (0, 1, 2, 10) for hour in range(24 * day, 24 * day + 24)]
    arrivals_df = make_df(
        spark, "landed_at timestamp", [(time_at(hours=hour),) for hour in hours] * 10
    )
    week_outage = (time_at(days=3), time_at(days=10), 0, 1680.0)
    assert_same_rows(feed_health.feed_outages(arrivals_df), [week_outage])
    ongoing_outage = (time_at(days=11), time_at(days=11, hours=5), 0, 50.0)
    assert_same_rows(
        feed_health.feed_outages(
            arrivals_df, as_of=time_at(days=11, hours=5, minutes=59)
        ),
        [week_outage, ongoing_outage],
    )


def test_reupload_detection_requires_identical_lines_in_same_order(spark):
    contents = {1: "aab", 2: "aab", 3: "aab", 4: "aba", 5: "b", 6: "", 7: ""}
    arrival_minutes = {1: 5, 2: 0, 3: 0, 4: 9, 5: 9, 6: 9, 7: 9}
    files_df = make_df(
        spark,
        "file_id long, landed_at timestamp",
        [(n, time_at(minutes=m)) for n, m in arrival_minutes.items()],
    )
    rows = [
        (file_id, *line)
        for file_id, lines in contents.items()
        for line in enumerate(lines, 1)
    ]
    duplicates_df = feed_health.reuploaded_files(
        files_df, make_df(spark, "file_id long, line_no long, line string", rows)
    )
    assert_same_rows(duplicates_df, [(1, 2, 3, 300), (3, 2, 3, 0)])


def test_spelling_variants_map_to_most_frequent_spelling(spark):
    composed = "d\N{LATIN SMALL LETTER E WITH ACUTE}cor"
    decomposed = "de\N{COMBINING ACUTE ACCENT}cor"
    names = [
        *[composed] * 3,
        decomposed,
        " DECOR ",
        " DECOR ",
        "decors",
        "",
        " ",
        None,
        "x" * 3000,
    ]
    variants_df = feed_health.spelling_variants(
        make_df(spark, "category string", [(name,) for name in names]), "category"
    )
    assert_same_rows(
        variants_df,
        [(decomposed, 1, composed, 3), (" DECOR ", 2, composed, 3), (" ", 1, "", 1)],
    )


def test_price_in_cents_is_flagged_as_outlier_but_discount_is_not(spark):
    purchase_prices = {"slip": 2000.0, "discount": 10.0, "free": 0.0, "unknown": None}
    purchases = [
        fact(event_id, event_type="purchase", price=price)
        for event_id, price in purchase_prices.items()
    ]
    outliers_df = prices.price_outliers(make_facts(spark, fact(), fact(), *purchases))
    assert_same_rows(
        outliers_df.select("event_id", "fault", "excess_revenue"),
        [("slip", "too_high", 1980.0), ("free", "not_positive", -20.0)],
    )


def test_promotion_starts_new_price_period_but_coupon_does_not(spark):
    prices_by_day = {0: [20.0], 1: [20.0, 18.0], 3: [15.0, 15.0, 20.0], 5: [20.0, None]}
    events_df = make_facts(
        spark,
        *[
            fact(time=time_at(days=day), price=price)
            for day, values in prices_by_day.items()
            for price in values
        ]
    )
    assert_same_rows(
        prices.price_history(events_df).select(
            "valid_from", "valid_to", "price", "views"
        ),
        [
            (date(2026, 3, 2), date(2026, 3, 4), 20.0, 3),
            (date(2026, 3, 5), date(2026, 3, 6), 15.0, 3),
            (date(2026, 3, 7), None, 20.0, 1),
        ],
    )
