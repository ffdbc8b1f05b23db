"""User analytics queries: activity, retention, RFM scores, burst detection and linked accounts."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import graphs, users
from shoptrail.queries import sql_parts as sql
from shoptrail.sources.tables import read_table


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute DAU, rolling WAU and MAU, new users and stickiness for each day."""
    return users.rolling_active_users(read_table(spark, data_dir, "warehouse_events"))


ROLLING_ACTIVE_USERS_SQL = """
WITH visits AS (SELECT DISTINCT user_id, event_date AS visited, min(event_date) OVER (PARTITION BY user_id) AS joined
    FROM warehouse_events)
SELECT event_date, count(*) FILTER (visited = event_date) AS dau,
    count(DISTINCT user_id) FILTER (visited > event_date - 7) AS wau, count(DISTINCT user_id) AS mau,
    count(*) FILTER (joined = event_date) AS new_users, dau / mau AS stickiness
FROM (SELECT DISTINCT event_date FROM warehouse_events) JOIN visits ON visited BETWEEN event_date - 29 AND event_date
GROUP BY 1"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and revenue per cohort, grouping users by the week of their first event."""
    return users.cohort_retention(read_table(spark, data_dir, "warehouse_events"))


COHORT_RETENTION_SQL = f"""
WITH members AS (SELECT user_id, date_trunc('week', min(event_date))::DATE AS cohort_week
    FROM warehouse_events GROUP BY 1)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention, {sql.REVENUE} AS revenue
FROM warehouse_events
JOIN (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM members) USING (user_id)
GROUP BY 1, 2, 3"""


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer."""
    return users.user_value_scores(read_table(spark, data_dir, "warehouse_events"))


USER_VALUE_SCORES_SQL = f"""
SELECT * REPLACE (revenue::DOUBLE AS revenue),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS revenue_score
FROM (SELECT user_id, ((SELECT max(event_date) FROM warehouse_events) - max(event_date))::INT AS recency_days,
        count(*) AS purchases, {sql.EXACT_REVENUE} AS revenue
    FROM warehouse_events WHERE event_type = 'purchase' GROUP BY 1)"""


def burst_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users with at least 30 events in a one-minute sliding window."""
    return users.burst_users(read_table(spark, data_dir, "warehouse_events"))


BURST_USERS_SQL = f"""
WITH windows AS (SELECT s.user_id, count(*) AS peak_events, s.event_timestamp AS peak_start
    FROM (SELECT DISTINCT user_id, event_timestamp FROM warehouse_events) s JOIN warehouse_events e
        ON e.user_id = s.user_id AND epoch_us(e.event_timestamp) - epoch_us(s.event_timestamp) BETWEEN 0 AND 59999999
    GROUP BY 1, 3 HAVING count(*) >= 30)
SELECT * FROM windows
JOIN (SELECT user_id, count(*) AS event_count, {sql.PURCHASES} AS purchases FROM warehouse_events GROUP BY 1)
    USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY peak_events DESC, peak_start) = 1"""


def linked_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components based on shared sessions."""
    return graphs.linked_user_groups(read_table(spark, data_dir, "warehouse_events"))


LINKED_USER_GROUPS_SQL = """
WITH RECURSIVE visits AS (SELECT DISTINCT session_id, user_id FROM warehouse_events WHERE session_id <> ''),
links AS (SELECT DISTINCT a.user_id AS here, b.user_id AS there FROM visits a JOIN visits b USING (session_id)),
reach(user_id, other) AS (SELECT user_id, user_id FROM warehouse_events
    UNION SELECT user_id, there FROM reach JOIN links ON other = here)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY 1"""
