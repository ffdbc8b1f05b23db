"""DuckDB SQL fragments shared by the queries' ``_SQL`` constants.

This reference SQL favors simplicity, using windows over entire keys and self-joins. It validates the
Spark jobs' results and is not meant to replace them.
"""

EVENT_ATTRIBUTE_COLUMNS = (
    "event_id, user_id, session_id, event_type, product_id, category, price"
)
EVENT_COLUMNS = f"{EVENT_ATTRIBUTE_COLUMNS}, event_timestamp"
FACT_COLUMNS = f"{EVENT_COLUMNS}, event_date, year, month, day"
DATE_PARTS = "year(event_date)::INT AS year, month(event_date)::INT AS month, day(event_date)::INT AS day"
FIELD_NAMES = "[" + ", ".join(f"'{name}'" for name in EVENT_COLUMNS.split(", ")) + "]"

IS_KNOWN_EVENT_TYPE = (
    "event_type IN ('view', 'add_to_cart', 'remove_from_cart', 'purchase')"
)
PURCHASES = "count(*) FILTER (event_type = 'purchase')"
REVENUE = "coalesce(sum(price) FILTER (event_type = 'purchase'), 0)"
REPORTED_REVENUE = "sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END)"
EXACT_REVENUE = (
    "coalesce(sum(price::VARCHAR::DECIMAL(38, 2)) FILTER (event_type = 'purchase'), 0)"
)


def epoch_seconds(timestamp: str) -> str:
    return f"floor(epoch_us({timestamp}) / 1e6)::BIGINT"


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a ratio rounded half up to four decimals with integer arithmetic; 0 if the denominator is 0."""
    return f"coalesce((20000 * ({numerator}) + ({denominator})) // nullif(2 * ({denominator}), 0), 0)::DOUBLE / 10000"


def parse_timestamp(column: str = "event_timestamp") -> str:
    """Build SQL that parses an ISO 8601 string into a timestamp, or null if it is invalid."""
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?)?"
    trimmed = f"trim({column}, ' ')"
    local_time = (
        rf"regexp_extract({trimmed}, '^.{{10}}(.\d\d:\d\d:\d\d(\.\d{{1,6}})?)?')"
    )
    offset = (
        rf"coalesce(nullif(regexp_extract({trimmed}, '[+-]\d\d:\d\d$'), ''), '+00:00')"
    )
    offset_minutes = f"(({offset})[2:3]::BIGINT * 60 + ({offset})[5:6]::BIGINT)"
    utc_adjustment = f"to_minutes(CASE WHEN starts_with({offset}, '-') THEN {offset_minutes} ELSE -{offset_minutes} END)"
    return f"""CASE WHEN regexp_full_match({trimmed}, '{iso_pattern}') AND {trimmed} >= '0001' AND {offset_minutes} <= 1080
        THEN timezone('UTC', try_cast({local_time} AS TIMESTAMP) + {utc_adjustment}) END"""


def filter_valid_events(raw_relation: str = "raw_events") -> str:
    return f"""(SELECT * FROM (SELECT * REPLACE ({parse_timestamp()} AS event_timestamp) FROM {raw_relation})
        WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL AND {IS_KNOWN_EVENT_TYPE})"""


def impute_prices(relation: str, batch_key: str = "0") -> str:
    return f"""(SELECT * EXCLUDE (of_product, of_batch) REPLACE (coalesce(price, of_product, of_batch) AS price),
            CASE WHEN price IS NOT NULL THEN 'own' WHEN of_product IS NOT NULL THEN 'product_median'
                WHEN of_batch IS NOT NULL THEN 'global_median' ELSE 'none' END AS price_source
        FROM (SELECT *, quantile_disc(price, 0.5) OVER (PARTITION BY {batch_key}) AS of_batch,
                CASE WHEN product_id IS NOT NULL
                    THEN quantile_disc(price, 0.5) OVER (PARTITION BY {batch_key}, product_id) END AS of_product
            FROM {relation}))"""


def add_date_columns(relation: str) -> str:
    return f"(SELECT *, {DATE_PARTS} FROM (SELECT *, {utc_date('event_timestamp')} AS event_date FROM {relation}))"


def clean(raw_relation: str = "raw_events", batch_key: str = "0") -> str:
    deduplicated = f"""(SELECT * FROM {filter_valid_events(raw_relation)}
        QUALIFY row_number() OVER (PARTITION BY {batch_key}, event_id ORDER BY event_timestamp DESC, {EVENT_ATTRIBUTE_COLUMNS}) = 1)"""
    return add_date_columns(impute_prices(deduplicated, batch_key))


def verdicts(
    raw_relation: str, clean_relation: str, batches: str, batch_key: str
) -> str:
    """Build SQL for the main data quality metrics of each row in ``batches``."""
    dropped_count = "raw_row_count - clean_row_count"
    return f"""(SELECT {batch_key}, raw_row_count, clean_row_count, {rounded_ratio(dropped_count, "raw_row_count")} AS rows_dropped_pct,
            {rounded_ratio("raw_row_count - ids", "raw_row_count")} AS duplicate_rate_raw,
            {rounded_ratio("unpriced", "raw_row_count")} AS null_rate_raw_price,
            rows_dropped_pct <= 0.25 AND coalesce(still_unpriced, 0) = 0 AS passed
        FROM (SELECT *, coalesce(raws, 0) AS raw_row_count, coalesce(cleans, 0) AS clean_row_count FROM {batches}
            LEFT JOIN (SELECT {batch_key}, count(*) AS raws, count(DISTINCT [event_id]) AS ids,
                count(*) - count(price) AS unpriced FROM {raw_relation} GROUP BY 1) USING ({batch_key})
            LEFT JOIN (SELECT {batch_key}, count(*) AS cleans, count(*) - count(price) AS still_unpriced
                FROM {clean_relation} GROUP BY 1) USING ({batch_key})))"""


def session_summary(relation: str, session_key: str = "session_id") -> str:
    return f"""(SELECT {session_key}, user_id, session_start, session_end, count(*) AS event_count,
            {PURCHASES} AS purchase_count, {REPORTED_REVENUE} AS session_revenue,
            {epoch_seconds("session_end")} - {epoch_seconds("session_start")} AS session_duration_sec, {PURCHASES} > 0 AS converted
        FROM (SELECT *, min(event_timestamp) OVER own AS session_start, max(event_timestamp) OVER own AS session_end
            FROM {relation} WINDOW own AS (PARTITION BY {session_key}))
        GROUP BY 1, 2, 3, 4)"""


def rebuilt(relation: str, gap_minutes: int = 30) -> str:
    """Build SQL that sessionizes events by inactivity gap, adding ``reconstructed_session_id``."""
    event_seconds = epoch_seconds("event_timestamp")
    user_window = "(PARTITION BY user_id ORDER BY event_timestamp)"
    return f"""(SELECT * EXCLUDE (pause), user_id || '_' || (1 + count(*) FILTER (pause > {gap_minutes * 60})
            OVER {user_window}) AS reconstructed_session_id
        FROM (SELECT *, {event_seconds} - lag({event_seconds}) OVER {user_window} AS pause FROM {relation}))"""


def funnel(relation: str) -> str:
    return f"""(SELECT sum(viewed::INT)::BIGINT AS view_sessions, sum(added::INT)::BIGINT AS cart_sessions,
            sum(bought::INT)::BIGINT AS purchase_sessions
        FROM (SELECT bool_or(event_type = 'view') AS viewed, bool_or(event_type = 'add_to_cart') AS added,
            bool_or(event_type = 'purchase') AS bought FROM {relation} GROUP BY session_id))"""


def daily_users(relation: str) -> str:
    return f"""(SELECT event_date, count(DISTINCT user_id) AS dau, count(*) AS event_count,
        {REPORTED_REVENUE} AS revenue FROM {relation} GROUP BY 1)"""


def categories(relation: str) -> str:
    return f"""(SELECT category, count(*) AS total_events, {PURCHASES} AS purchases, {REPORTED_REVENUE} AS revenue,
        {rounded_ratio(PURCHASES, "count(*)")} AS conversion_rate FROM {relation} GROUP BY 1)"""


def apply_loads(staged_relation: str = "staged_events") -> str:
    """Build SQL for the warehouse rows after upserting all loads in ``staged_relation``."""
    return f"""(SELECT {FACT_COLUMNS} FROM warehouse_events ANTI JOIN {staged_relation} USING (event_id)
        UNION ALL SELECT {EVENT_COLUMNS}, event_date, {DATE_PARTS} FROM {staged_relation} WHERE event_id IS NOT NULL
        QUALIFY load_id = max(load_id) OVER (PARTITION BY event_id))"""


# Non-blank lines. ``document`` holds the line if it is a valid JSON object, and null otherwise.
JSON_DOCUMENTS = """(SELECT *, CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END
    AS document FROM landing_lines WHERE trim(line, ' ' || chr(9)) <> '')"""


def parsed_lines(documents: str) -> str:
    price_type = "json_type(document, '$.price')"
    return f"""(SELECT file_id, document ->> 'event_id' AS event_id, document ->> 'user_id' AS user_id,
        document ->> 'session_id' AS session_id, document ->> 'event_type' AS event_type,
        document ->> 'product_id' AS product_id, document ->> 'category' AS category,
        CASE WHEN {price_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN (document ->> 'price')::DOUBLE END AS price,
        document ->> 'event_timestamp' AS event_timestamp,
        CASE WHEN document IS NULL OR {price_type} IN ('VARCHAR', 'BOOLEAN', 'OBJECT', 'ARRAY') THEN line END
            AS corrupt_line
    FROM {documents})"""


PARSED_LINES = parsed_lines(JSON_DOCUMENTS)

FILE_DRIFT = f"""(SELECT file_id,
        list_sort([name FOR name IN {FIELD_NAMES} IF NOT list_contains(keys, name)]) AS missing_columns,
        list_sort([name FOR name IN keys IF NOT list_contains({FIELD_NAMES}, name)]) AS unexpected_columns,
        list_sort(keys) <> list_sort({FIELD_NAMES}) AS drift_detected
    FROM (SELECT file_id, list_distinct(flatten(list(json_keys(document)))) AS keys
        FROM {JSON_DOCUMENTS} WHERE document IS NOT NULL GROUP BY 1))"""

IS_EVENT_FILE = "starts_with(object_key, 'raw/') AND ends_with(object_key, '.json')"

PARSED_NOTIFICATIONS = rf"""(SELECT notice_id, received_at, record_no, bucket, object_key,
        's3://' || bucket || '/' || object_key AS input_path, 's3://' || bucket || '/processed/' AS output_path,
        split_part(object_key, '/', -1) AS file_name
    FROM (SELECT *, record ->> '$.s3.bucket.name' AS bucket, url_decode(regexp_replace(
                replace(replace(record ->> '$.s3.object.key', '+', ' '), '%', '%25'),
                '%25([0-9A-Fa-f]{{2}})', '%\1', 'g')) AS object_key
        FROM (SELECT notice_id, received_at, unnest(records) AS record,
                generate_subscripts(records, 1)::INT AS record_no
            FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.Records[*]') AS records
                FROM landing_notices))
        WHERE json_type(record, '$.s3.bucket.name') = 'VARCHAR')
    WHERE {IS_EVENT_FILE})"""
