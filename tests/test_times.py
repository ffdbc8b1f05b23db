from datetime import date, datetime

from shoptrail.functions.times import (
    format_timestamp,
    parse_instant,
    seconds_between,
    utc_date,
    week_start,
)
from tests.builders import make_df
from tests.compare import as_tuples

VALID_TIMESTAMPS = {
    "2026-01-05": datetime(2026, 1, 5),
    "  2026-01-05 ": datetime(2026, 1, 5),
    "2026-01-05T09:30:00": datetime(2026, 1, 5, 9, 30),
    "2026-01-05 09:30:00Z": datetime(2026, 1, 5, 9, 30),
    "2026-01-05T09:30:00.5": datetime(2026, 1, 5, 9, 30, 0, 500_000),
    "2026-01-05T09:30:00.999999999": datetime(2026, 1, 5, 9, 30, 0, 999_999),
    "2026-01-05T00:30:00+02:00": datetime(2026, 1, 4, 22, 30),
    "2026-01-05T09:30:00.25-18:00": datetime(2026, 1, 6, 3, 30, 0, 250_000),
    # This local time falls in the daylight saving time gap of the test session's time zone.
    "2026-09-27T03:00:00": datetime(2026, 9, 27, 3),
    "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    "1969-12-31T23:59:59.9": datetime(1969, 12, 31, 23, 59, 59, 900_000),
}
# Synthetic inputs that a lenient parser would either accept as timestamps or fail on.
INVALID_TIMESTAMPS = [
    None,
    "",
    "not-a-timestamp",
    "now",
    "10:00",
    "2026",
    "2026-01",
    "1768000000",
    "2026-1-5",
    "2026-02-30",
    "2025-02-29T00:00:00",
    "2026-01-05Z",
    "2026-01-05T09:30",
    "2026-01-05t09:30:00",
    "2026-01-05T09:30:00z",
    "2026-01-05  09:30:00",
    "2026-01-05T24:00:00",
    "2026-01-05T23:59:60",
    "2026-01-05T09:30:00.",
    "2026-01-05T09:30:00.1234567890",
    "2026-01-05T09:30:00+18:01",
    "2026-01-05T09:30:00+0200",
    "2026-01-05T09:30:00 UTC",
    "\t2026-01-05",
    "2026-01-05\n",
    "２０２６-01-05",
]


def test_parse_instant_accepts_only_iso_strings(spark):
    expected = VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)
    strings_df = make_df(spark, "text string", [(text,) for text in expected])
    assert dict(as_tuples(strings_df.select("text", parse_instant("text")))) == expected


def test_formatting_and_dates_are_in_utc(spark):
    timestamps_df = make_df(
        spark, "time timestamp", [(time,) for time in VALID_TIMESTAMPS.values()]
    )
    result_df = timestamps_df.select(
        format_timestamp("time"),
        parse_instant(format_timestamp("time")),
        utc_date("time"),
    )
    assert as_tuples(result_df) == [
        (time.isoformat(timespec="microseconds"), time, time.date())
        for time in VALID_TIMESTAMPS.values()
    ]


def test_seconds_between_floors_both_timestamps_even_before_epoch(spark):
    intervals = [
        (
            datetime(1969, 12, 31, 23, 59, 59, 900_000),
            datetime(1970, 1, 1, 0, 0, 0, 100_000),
        )
    ]
    assert as_tuples(
        make_df(spark, "a timestamp, b timestamp", intervals).select(
            seconds_between("a", "b")
        )
    ) == [(1,)]


def test_weeks_run_from_monday_to_sunday(spark):
    dates_df = make_df(spark, "day date", [(date(2026, 1, 4),), (date(2026, 1, 5),)])
    assert as_tuples(dates_df.select(week_start("day"))) == [
        (date(2025, 12, 29),),
        (date(2026, 1, 5),),
    ]
