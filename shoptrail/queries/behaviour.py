"""Session behaviour queries over the warehouse: sessionization, funnels, paths and carts."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import carts, funnels, paths, sessions
from shoptrail.queries import sql_parts as sql
from shoptrail.schema import EVENT_FIELDS
from shoptrail.sources.tables import read_table

_TIME = sql.epoch_seconds("event_timestamp")
_IN_SESSIONS = "(FROM warehouse_events WHERE session_id IS NOT NULL)"
_STEPS = f"""(SELECT *, row_number() OVER steps AS step, lag(event_type) OVER steps AS previous_type,
        lead(event_type) OVER steps AS next_type, {_TIME} - lag({_TIME}) OVER steps AS pause
    FROM {_IN_SESSIONS} WINDOW steps AS (PARTITION BY session_id ORDER BY event_timestamp, event_id, event_type))"""


def _read_warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_events")


def reconstruct_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a session using a 30-minute inactivity gap."""
    return sessions.reconstruct_sessions(
        _read_warehouse_events(spark, data_dir).select(*EVENT_FIELDS)
    )


RECONSTRUCT_SESSIONS_SQL = f"SELECT {sql.EVENT_COLUMNS}, reconstructed_session_id FROM {sql.rebuilt('warehouse_events')}"


def session_gap_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts, durations and funnel counts across inactivity gaps."""
    return sessions.session_gap_sweep(_read_warehouse_events(spark, data_dir))


SESSION_GAP_SWEEP_SQL = " UNION ALL ".join(
    f"""SELECT {gap} AS gap_minutes, count(*) AS sessions, count(*) FILTER (len(types) = 1) AS single_event_sessions,
    count(*) FILTER ('view' IN types) AS view_sessions, count(*) FILTER ('add_to_cart' IN types) AS cart_sessions,
    count(*) FILTER ('purchase' IN types) AS purchase_sessions, coalesce(sum(span), 0)::BIGINT AS total_duration_sec
FROM (SELECT list(event_type) AS types, max({_TIME}) - min({_TIME}) AS span
    FROM {sql.rebuilt("warehouse_events", gap)} GROUP BY reconstructed_session_id)"""
    for gap in (5, 15, 30, 60, 360)
)


def session_id_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether gap-based sessionization splits or merges each source-provided session."""
    return sessions.session_id_agreement(_read_warehouse_events(spark, data_dir))


SESSION_ID_AGREEMENT_SQL = f"""
SELECT session_id, user_id, count(*) AS event_count, count(DISTINCT reconstructed_session_id) AS rebuilt_sessions,
    CASE WHEN rebuilt_sessions > 1 AND max(ids) > 1 THEN 'split_and_merged' WHEN rebuilt_sessions > 1 THEN 'split'
        WHEN max(ids) > 1 THEN 'merged' ELSE 'same' END AS verdict
FROM (SELECT *, count(DISTINCT session_id) OVER (PARTITION BY reconstructed_session_id) AS ids
    FROM {sql.rebuilt("warehouse_events")})
WHERE session_id IS NOT NULL GROUP BY 1, 2"""


def fitted_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the inactivity gap that best reproduces the source-provided sessions."""
    return sessions.fit_session_gap(_read_warehouse_events(spark, data_dir))


FITTED_SESSION_GAP_SQL = f"""
WITH pairs AS (SELECT {_TIME} - lag({_TIME}) OVER own AS pause, session_id <> lag(session_id) OVER own AS boundary
    FROM {_IN_SESSIONS} WINDOW own AS (PARTITION BY user_id ORDER BY event_timestamp, session_id)),
gaps AS (SELECT gap, count(pause) AS errors
    FROM range(1, 1441) minutes(gap) LEFT JOIN pairs ON (pause > gap * 60) <> boundary GROUP BY 1)
SELECT (SELECT count(pause) FROM pairs) AS examples, (SELECT count(*) FROM pairs WHERE boundary) AS boundaries,
    gap::INT AS gap_minutes, errors, (SELECT errors FROM gaps WHERE gap = 30) AS errors_at_30
FROM gaps ORDER BY errors, gap LIMIT 1"""


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session count, bounce rate, conversion rate, median duration and revenue per session."""
    return sessions.daily_session_metrics(_read_warehouse_events(spark, data_dir))


DAILY_SESSION_METRICS_SQL = f"""
SELECT session_date, count(*) AS sessions, avg((events = 1)::INT) AS bounce_rate,
    avg((purchases > 0)::INT) AS conversion_rate, quantile_disc(span, 0.5) AS median_duration_sec,
    avg(revenue) AS revenue_per_session
FROM (SELECT min(event_date) AS session_date, count(*) AS events, {sql.PURCHASES} AS purchases,
    max({_TIME}) - min({_TIME}) AS span, {sql.REVENUE} AS revenue FROM {_IN_SESSIONS} GROUP BY session_id)
GROUP BY 1"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per day that viewed, then added to the cart, then purchased."""
    return funnels.ordered_funnel(_read_warehouse_events(spark, data_dir))


ORDERED_FUNNEL_SQL = f"""
SELECT session_date, count(DISTINCT s.session_id) AS sessions, count(DISTINCT v.session_id) AS viewed,
    count(DISTINCT a.session_id) AS carted_after_view, count(DISTINCT p.session_id) AS purchased_after_cart
FROM (SELECT session_id, min(event_date) AS session_date FROM {_IN_SESSIONS} GROUP BY 1) s
LEFT JOIN (FROM warehouse_events WHERE event_type = 'view') v ON v.session_id = s.session_id
LEFT JOIN (FROM warehouse_events WHERE event_type = 'add_to_cart') a
    ON a.session_id = v.session_id AND a.event_timestamp >= v.event_timestamp
LEFT JOIN (FROM warehouse_events WHERE event_type = 'purchase') p
    ON p.session_id = a.session_id AND p.event_timestamp >= a.event_timestamp
GROUP BY 1"""


def category_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and stage-to-stage conversion rates per category and day."""
    return funnels.category_daily_funnel(_read_warehouse_events(spark, data_dir))


CATEGORY_DAILY_FUNNEL_SQL = f"""
SELECT event_date, category, count(DISTINCT session_id) FILTER (event_type = 'view') AS view_sessions,
    count(DISTINCT session_id) FILTER (event_type = 'add_to_cart') AS cart_sessions,
    count(DISTINCT session_id) FILTER (event_type = 'purchase') AS purchase_sessions,
    cart_sessions / nullif(view_sessions, 0) AS cart_rate, purchase_sessions / nullif(cart_sessions, 0) AS purchase_rate
FROM {_IN_SESSIONS} GROUP BY 1, 2"""


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transitions between consecutive event types within sessions."""
    return paths.event_transitions(_read_warehouse_events(spark, data_dir))


EVENT_TRANSITIONS_SQL = f"""
SELECT from_type, to_type, count(*) AS transitions, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share,
    avg(pause) AS mean_gap_sec
FROM (SELECT coalesce(previous_type, 'start') AS from_type, event_type AS to_type, pause FROM {_STEPS}
    UNION ALL SELECT event_type, 'end', NULL FROM {_STEPS} WHERE next_type IS NULL)
GROUP BY 1, 2"""


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common sequences of event types, with their revenue."""
    return paths.top_session_paths(_read_warehouse_events(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INT AS position, path, count(*) AS sessions,
    sum(revenue) AS revenue
FROM (SELECT string_agg(event_type, '>' ORDER BY step) FILTER (event_type IS DISTINCT FROM previous_type) AS path,
    {sql.REVENUE} AS revenue FROM {_STEPS} GROUP BY session_id)
GROUP BY path ORDER BY position LIMIT 100"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products left in each session's cart, with their value."""
    return carts.abandoned_carts(_read_warehouse_events(spark, data_dir))


ABANDONED_CARTS_SQL = f"""
SELECT *, units_left * unit_price AS value_left
FROM (SELECT session_id, product_id,
        list_reduce(list_prepend(0, list(change ORDER BY event_timestamp, change DESC)),
            lambda units, step: greatest(units + step, 0))::BIGINT AS units_left,
        max(event_timestamp) FILTER (change = 1) AS last_added_at,
        first(price ORDER BY event_timestamp DESC, price DESC) FILTER (change = 1) AS unit_price
    FROM (SELECT *, CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE -1 END AS change FROM {_IN_SESSIONS}
        WHERE product_id IS NOT NULL AND event_type <> 'view')
    GROUP BY 1, 2)
WHERE units_left > 0"""


def view_to_purchase_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase with the user's prior views of that product and the time since the last one."""
    return carts.view_to_purchase_lag(_read_warehouse_events(spark, data_dir))


VIEW_TO_PURCHASE_LAG_SQL = f"""
SELECT event_id, user_id, product_id, event_timestamp AS purchased_at, prior_views, first_viewed_at, last_viewed_at,
    {_TIME} - {sql.epoch_seconds("last_viewed_at")} AS lag_sec
FROM (FROM warehouse_events WHERE event_type = 'purchase') p, LATERAL (
    SELECT count(*) AS prior_views, min(v.event_timestamp) AS first_viewed_at, max(v.event_timestamp) AS last_viewed_at
    FROM warehouse_events v WHERE v.event_type = 'view' AND v.user_id = p.user_id AND v.product_id = p.product_id
        AND v.event_timestamp <= p.event_timestamp)"""
