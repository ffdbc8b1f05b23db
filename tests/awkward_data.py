"""Small input tables covering edge cases: ties, duplicates, nulls, boundary timestamps and confusable strings.

All data is synthetic, including the malformed lines and notifications.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote, quote_plus

import pyarrow.parquet as pq

from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources.tables import TABLE_SCHEMAS, table_path
from tests.builders import make_arrow_table, fact, make_notification_body

# The last two sort differently by code point than by UTF-16 code unit.
CONFUSABLE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "a_1",
    "café",
    "café",
    "～",
    "\U0001f6d2",
]
USERS = [*CONFUSABLE_STRINGS, *["guest"] * 5]
SESSIONS = [None, None, *CONFUSABLE_STRINGS, *"bcdefghijklmnop"]
PRODUCTS = [None, *CONFUSABLE_STRINGS, "never priced", *["bestseller"] * 4]
CATEGORIES = [None, *CONFUSABLE_STRINGS, "x" * 3000]
TYPES = [
    *["view"] * 4,
    *["add_to_cart"] * 3,
    "remove_from_cart",
    "purchase",
    "purchase",
]
PRICES = [None, None, 0.0, -4.5, 0.1, 0.2, 0.3, 1.005, 19.99, 19.991, 20.0, 2000.0]
MIDNIGHTS = [
    datetime(1970, 1, 1),
    datetime(2025, 12, 1),
    datetime(2025, 12, 29),
    datetime(2026, 1, 1),
    datetime(2026, 1, 5),
    datetime(2026, 1, 10),
    datetime(2026, 1, 11),
]
OFFSETS = [
    -1800,
    -900,
    -59.999999,
    -0.5,
    0,
    0,
    0.9,
    1,
    60,
    120,
    899.9,
    900,
    1800,
    1800.9,
    1801,
    3602,
    9000,
    43200,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "10:00",
    "2026",
    "2026-02-30T10:00:00",
    "1768000000000",
    "2026-01-05t10:00:00",
]
MALFORMED_LINES = [
    "",
    " \t",
    "{}",
    "[]",
    "null",
    '{"event_id": "torn',
    "gateway timeout",
    '{"price": {"amount": 3}}',
]


def make_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    sessions = [
        (session_id, rng.choice(USERS), rng.choice(MIDNIGHTS))
        for session_id in SESSIONS
    ]

    def make_event() -> dict:
        session_id, user_id, midnight = rng.choice(sessions)
        product_id = rng.choice(PRODUCTS)
        return fact(
            (
                rng.choice([None, "", "hot"])
                if rng.random() < 0.05
                else f"e{rng.randrange(1200)}"
            ),
            midnight + timedelta(seconds=rng.choice(OFFSETS)),
            user_id=user_id if rng.random() < 0.98 else rng.choice(USERS),
            session_id=session_id,
            event_type=rng.choice(TYPES),
            product_id=product_id,
            category=rng.choice(CATEGORIES),
            price=None if product_id == "never priced" else rng.choice(PRICES),
        )

    def to_raw(row: dict, error_rate: float) -> dict:
        ts = row["event_timestamp"]
        ts_variants = [
            ts.isoformat(),
            f" {ts}Z ",
            f"{(ts - timedelta(hours=5, minutes=30)).isoformat()}-05:30",
        ]
        raw = {name: row[name] for name in EVENT_FIELDS} | {
            "event_timestamp": rng.choice(ts_variants)
        }
        invalid = {
            "user_id": [None],
            "event_timestamp": INVALID_TIMESTAMPS,
            "event_type": [None, "", "VIEW", " view"],
        }
        return raw | {
            name: rng.choice(values)
            for name, values in invalid.items()
            if rng.random() < error_rate
        }

    def add_duplicates(rows: list) -> list:
        return rows + rng.choices(rows, k=len(rows) // 20)

    def sample_landing_time() -> datetime:
        return datetime(2026, 1, rng.choice([9, 10, 16, 17, 28]), rng.choice([0, 23]))

    bot_events = [
        fact(f"b{n}", MIDNIGHTS[-1] + timedelta(seconds=2 * n - 31), user_id="robot")
        for n in range(33)
    ]
    warehouse_rows = add_duplicates([make_event() for _ in range(400)] + bot_events)
    raw_rows = [
        to_raw(row, 0.04)
        for row in [*warehouse_rows[:60], *[make_event() for _ in range(400)]]
    ]
    staged_rows = [
        make_event() | {"load_id": rng.choice([9, 10, 200])} for _ in range(200)
    ]

    keys = [
        f"raw/{name}.json"
        for name in ["a", "b c", "d+e", "50%", "café", "f/g", "bad", "empty", "h", "i"]
    ]
    keys += ["raw/j.JSON", "tmp/raw/k.json"]
    files = [
        (50 - 3 * i, "bucket", key, 1, sample_landing_time())
        for i, key in enumerate(keys)
    ]
    lines = []
    for file_id, key in [
        *[(file[0], file[2]) for file in files if "empty" not in file[2]],
        (99, "unlisted"),
    ]:
        texts = [
            json.dumps(to_raw(make_event(), 0.4 if "bad" in key else 0.01))
            for _ in range(30)
        ]
        texts += [
            rng.choice(MALFORMED_LINES),
            json.dumps(
                to_raw(make_event(), 0) | {rng.choice(["price", "Price"]): "9.5"}
            ),
        ]
        lines += [
            (file_id, line_number, text) for line_number, text in enumerate(texts, 1)
        ]

    bodies = [
        make_notification_body(
            "bucket", *map(rng.choice([quote, quote_plus]), rng.choices(keys, k=2))
        )
        for _ in range(9)
    ]
    bodies += [
        None,
        "{}",
        '{"Records": [',
        make_notification_body("bucket", None, "raw/50%.json"),
        make_notification_body("other", keys[0]),
    ]
    return {
        "warehouse_events": warehouse_rows,
        "raw_events": add_duplicates(
            [
                row | {"landed_at": sample_landing_time()}
                for row in add_duplicates(raw_rows)
            ]
        ),
        "staged_events": add_duplicates(staged_rows),
        "landing_files": files,
        "landing_lines": lines,
        "landing_notices": [
            (i, sample_landing_time(), body) for i, body in enumerate(bodies)
        ],
        "product_catalog": [
            (name, rng.choice(CATEGORIES), rng.choice(PRICES))
            for name in CONFUSABLE_STRINGS[1:]
        ],
        "erasure_requests": [
            (n, user, MIDNIGHTS[-1])
            for n, user in enumerate([None, "a", "a", "", "guest", "gone"])
        ],
    }


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(folder), name),
        )
    return str(folder)
