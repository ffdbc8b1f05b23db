"""Test JSON Lines parsing and profiling against Python's JSON parser. Malformed lines are synthetic."""

import json
import random
from collections import Counter

import pytest

from shoptrail.operators.drift import column_drift, profile_json_keys, line_drift
from shoptrail.operators.landing import parse_event_lines
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources.json_lines import read_events
from tests.builders import make_df, raw_event, write_event_file
from tests.compare import assert_same_rows

VALID_LINE = json.dumps(raw_event())
EDGE_CASE_LINES = [
    VALID_LINE,
    json.dumps(raw_event(), separators=(",", ":")),
    json.dumps(raw_event(category="茶器 \U0001f6d2"), ensure_ascii=False),
    json.dumps(raw_event(category='a "price": "20.0" \\ b\n', product_id="20.0")),
    json.dumps(raw_event(category="x" * 200_000)),
    json.dumps(raw_event(category='"' * 20_000, price="1")),
    f" \t{VALID_LINE} ",
    f"{VALID_LINE} trailing",
    f"{VALID_LINE}{VALID_LINE}",
    f"{VALID_LINE},{VALID_LINE}",
    f"{VALID_LINE},",
    f"{VALID_LINE}]",
    f"[{VALID_LINE}]",
    VALID_LINE[:-1],
    VALID_LINE.replace("kitchen", "kit\tchen"),
    VALID_LINE.replace('"', "'"),
    *[
        VALID_LINE.replace("20.0", price)
        for price in [
            "020",
            "20.",
            ".5",
            "+1",
            "NaN",
            "-Infinity",
            "2e3",
            "-0.5",
            "1" * 25,
        ]
    ],
    *[
        json.dumps(raw_event(price=price))
        for price in [None, "9.5", "", "NaN", "\t9", True, [1], {"amount": 3}]
    ],
    r'{"price": "9.5"}',
    r'{"price": "9"}',
    r'{"event_id": "escaped key"}',
    '{"price": "first", "price": 2}',
    '{"price": 2, "price": "2"}',
    '{"user_id": "ann", "user_id": null}',
    '{"product_id": 123, "category": true, "user_id": {"id":[1,"a"]}, "session_id": 1.5}',
    '{"Price": 3, "context": {"price": "4", "user_id": "nested"}, "": 0, "_seal": "1"}',
    "{}",
    "[]",
    "null",
    "12",
    '""',
    '"text"',
    "",
    " \t ",
]
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
}


@pytest.fixture(scope="module")
def lines():
    """Return the edge cases plus valid lines fuzzed by deleting, replacing or inserting one character."""
    rng = random.Random(3)
    positions = [rng.randrange(len(VALID_LINE)) for _ in range(600)]
    return EDGE_CASE_LINES + [
        VALID_LINE[:pos]
        + rng.choice(["", *'"\\{}[],: 1'])
        + VALID_LINE[pos + rng.randrange(2) :]
        for pos in positions
    ]


def document_of(line: str) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        value = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_expected_event(line: str) -> tuple:
    document = document_of(line)
    if document is None:
        return (*[None] * len(EVENT_FIELDS), line)

    def to_string(value):
        return (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )

    raw_price = document.get("price")
    price = float(raw_price) if JSON_TYPES.get(type(raw_price)) == "number" else None
    fields = [
        price if name == "price" else to_string(document.get(name))
        for name in EVENT_FIELDS
    ]
    return (*fields, line if price is None and raw_price is not None else None)


def test_read_events_matches_strict_json_parser(spark, tmp_path, lines):
    write_event_file(tmp_path / "events.json", *lines)
    expected = [parse_expected_event(line) for line in lines if line.strip(" \t")]
    assert_same_rows(read_events(spark, str(tmp_path)), expected)


def test_corrupt_line_detection_is_unaffected_by_column_pruning(spark, tmp_path):
    write_event_file(
        tmp_path / "events.json", raw_event(), raw_event(price="9.5"), "{torn"
    )
    assert (
        read_events(spark, str(tmp_path)).select("corrupt_line").dropna().count() == 2
    )


def test_numeric_literals_are_preserved_and_profiled_as_numbers(spark):
    numbers = [
        "1.50",
        "1e3",
        "-0",
        "1768000000.123",
        "12345678901234567.1",
        "12345678901234567.2",
        "1e999",
    ]
    nested = '{"#a":[1.50,"#2","\\"3"],"b":-1E+2}'
    json_lines = [
        f'{{"event_id": {value}, "price": 2.50}}' for value in (*numbers, nested)
    ] + ['{"price": 1e999}']
    lines_df = make_df(
        spark,
        "file_id long, line string",
        enumerate([*json_lines, '{"event_id": 1.0, 2: 3}']),
    )
    events_df = parse_event_lines(lines_df).select("event_id", "price", "corrupt_line")
    corrupt_rows = [
        (None, None, '{"price": 1e999}'),
        (None, None, '{"event_id": 1.0, 2: 3}'),
    ]
    assert_same_rows(
        events_df, [(value, 2.5, None) for value in (*numbers, nested)] + corrupt_rows
    )
    profile_df = profile_json_keys(lines_df).select(
        "json_key", "json_type", "line_count"
    )
    assert_same_rows(
        profile_df,
        [("event_id", "number", 7), ("event_id", "object", 1), ("price", "number", 9)],
    )


def test_alias_applies_only_when_canonical_key_is_absent(spark):
    cases = {
        '{"userId": "ann", "unit_price": 2.5}': ("ann", 2.5, False, True),
        '{"userId": "ann", "user_id": null, "price": 1}': (None, 1.0, False, False),
        '{"userId": null}': (None, None, False, True),
        '{"userid": "ann", "more": {"userId": "bob"}}': (None, None, False, False),
        '{"unit_price": "2.5"}': (None, None, True, True),
        '{"userId": "torn"': (None, None, True, False),
    }
    lines_df = make_df(spark, "line string", zip(cases))
    events_df = parse_event_lines(
        lines_df, {"userId": "user_id", "unit_price": "price"}
    )
    assert_same_rows(
        events_df.selectExpr(
            "user_id", "price", "corrupt_line IS NOT NULL", "repaired"
        ),
        cases.values(),
    )
    with pytest.raises(ValueError, match="Aliases must map"):
        parse_event_lines(lines_df, {"userId": "customer"})


def test_drift_lists_missing_and_unexpected_keys_per_file(spark, lines):
    documents = {file_id: document_of(line) for file_id, line in enumerate(lines)}
    expected = [
        {"file_id": file_id, **column_drift(keys)}
        for file_id, keys in documents.items()
        if keys is not None
    ]
    drift_df = line_drift(
        make_df(spark, "file_id long, line string", enumerate(lines)), ["file_id"]
    )
    assert drift_df.orderBy("file_id").toArrow().to_pylist() == expected


def test_key_profile_counts_last_value_of_each_top_level_key(spark, lines):
    documents = filter(None, map(document_of, lines))
    counts = Counter(
        (key, JSON_TYPES.get(type(value), "null"))
        for doc in documents
        for key, value in doc.items()
    )
    profile_df = profile_json_keys(
        make_df(spark, "file_id long, line string", [(1, line) for line in lines])
    )
    assert_same_rows(
        profile_df.select("json_key", "json_type", "line_count"),
        [(*pair, n) for pair, n in counts.items()],
    )


def test_column_drift_ignores_order():
    assert not column_drift(EVENT_FIELDS[::-1])["drift_detected"]
    assert column_drift(["b", "c"], expected=["a", "b"]) == {
        "missing_columns": ["a"],
        "unexpected_columns": ["c"],
        "drift_detected": True,
    }
