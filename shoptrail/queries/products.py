"""Product analytics queries: revenue, pricing, market basket analysis and navigation graphs."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators import baskets, graphs, metrics, prices
from shoptrail.queries import sql_parts as sql
from shoptrail.sources.tables import read_table

_WITH_PRODUCTS = (
    "(FROM warehouse_events WHERE session_id IS NOT NULL AND product_id IS NOT NULL)"
)


def _chained_ctes_sql(step_template: str, iterations: int = 20) -> str:
    """Build chained CTEs ``step_1`` to ``step_N``, replacing ``{before}`` with the previous CTE's name."""
    return ",\n".join(
        f"step_{n + 1} AS MATERIALIZED ({step_template.format(before=f'step_{n}')})"
        for n in range(iterations)
    )


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up users, events and revenue by day, month, year and all time, per category and in total."""
    return metrics.revenue_rollup(read_table(spark, data_dir, "warehouse_events"))


REVENUE_ROLLUP_SQL = f"""
SELECT period, grouping(category) = 1 AS all_categories, category, count(DISTINCT user_id) AS users,
    count(*) AS event_count, {sql.PURCHASES} AS purchases, {sql.REVENUE} AS revenue
FROM (SELECT *, unnest([event_date::VARCHAR, strftime(event_date, '%Y-%m'), strftime(event_date, '%Y'), 'all'])
    AS period FROM warehouse_events)
GROUP BY GROUPING SETS ((period, category), (period))"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each category."""
    return metrics.top_products_per_category(
        read_table(spark, data_dir, "warehouse_events")
    )


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY cents DESC, product_id)::INT AS position,
    product_id, views, purchases, cents::DOUBLE AS revenue
FROM (SELECT category, product_id, count(*) FILTER (event_type = 'view') AS views, {sql.PURCHASES} AS purchases,
    {sql.EXACT_REVENUE} AS cents FROM warehouse_events WHERE product_id IS NOT NULL GROUP BY 1, 2)
WHERE purchases > 0 QUALIFY position <= 5"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases with outlier prices and compute the revenue impact of each."""
    return prices.price_outliers(read_table(spark, data_dir, "warehouse_events"))


PRICE_OUTLIERS_SQL = """
SELECT event_id, event_date, product_id, price, median_price,
    CASE WHEN price <= 0 THEN 'not_positive' WHEN median_price > 0 AND price >= 10 * median_price THEN 'too_high'
        WHEN 10 * price <= median_price THEN 'too_low' END AS fault, price - median_price AS excess_revenue
FROM warehouse_events
LEFT JOIN (SELECT product_id, quantile_disc(price, 0.5) AS median_price FROM warehouse_events GROUP BY 1)
    USING (product_id)
WHERE event_type = 'purchase' AND fault IS NOT NULL"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 price history per product, with views and purchases for each validity period."""
    return prices.price_history(read_table(spark, data_dir, "warehouse_events"))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH priced AS (FROM warehouse_events WHERE product_id IS NOT NULL AND price IS NOT NULL),
days AS (SELECT product_id, event_date AS valid_from, price FROM priced GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY product_id, event_date ORDER BY count(*) DESC, price DESC) = 1),
periods AS (SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) - 1 AS valid_to
    FROM (FROM days QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY valid_from)))
SELECT product_id, valid_from, valid_to, periods.price, count(*) FILTER (event_type = 'view') AS views,
    {sql.PURCHASES} AS purchases
FROM periods JOIN priced USING (product_id)
WHERE event_date BETWEEN valid_from AND coalesce(valid_to, event_date) GROUP BY 1, 2, 3, 4"""


def co_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the ten products most often viewed in the same session."""
    return baskets.co_viewed_products(read_table(spark, data_dir, "warehouse_events"))


CO_VIEWED_PRODUCTS_SQL = f"""
WITH views AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS audience
    FROM (SELECT DISTINCT session_id, product_id FROM {_WITH_PRODUCTS} WHERE event_type = 'view'))
SELECT a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INT AS position,
    b.product_id AS other_product_id, count(*) AS shared_sessions,
    count(*) / (a.audience + b.audience - count(*)) AS jaccard
FROM views a JOIN views b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.audience, b.audience QUALIFY position <= 10"""


def frequent_cart_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products added to the same cart."""
    return baskets.frequent_cart_sets(read_table(spark, data_dir, "warehouse_events"))


FREQUENT_CART_SETS_SQL = f"""
WITH RECURSIVE items AS (SELECT DISTINCT session_id, product_id FROM {_WITH_PRODUCTS} WHERE event_type = 'add_to_cart'),
sets(session_id, product_ids, baskets, total) AS (
    SELECT session_id, [product_id], count(*) OVER (PARTITION BY product_id), count(DISTINCT session_id) OVER ()
    FROM items
    UNION ALL
    SELECT session_id, list_append(product_ids, product_id), count(*) OVER (PARTITION BY product_ids, product_id), total
    FROM sets JOIN items USING (session_id) WHERE product_id > product_ids[-1] AND baskets >= greatest(2, total / 2000))
SELECT DISTINCT product_ids, len(product_ids)::INT AS set_size, baskets, baskets / total AS support
FROM sets WHERE len(product_ids) > 1 AND baskets >= greatest(2, total / 2000)"""


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weighted PageRank over transitions between consecutive product views."""
    return graphs.product_navigation_rank(
        read_table(spark, data_dir, "warehouse_events")
    )


_RANK_STEP = """SELECT product_id, n, 0.15 / n + 0.85 * (coalesce(received, 0)
        + (SELECT coalesce(sum(score), 0) FROM {before} ANTI JOIN links ON product_id = source) / n) AS score
    FROM {before} LEFT JOIN (SELECT target, sum(score * share) AS received
        FROM links JOIN {before} ON product_id = source GROUP BY 1) ON product_id = target"""
PRODUCT_NAVIGATION_RANK_SQL = f"""
WITH views AS MATERIALIZED (SELECT product_id AS source,
        lead(product_id) OVER (PARTITION BY session_id ORDER BY event_timestamp, product_id) AS target
    FROM {_WITH_PRODUCTS} WHERE event_type = 'view'),
links AS MATERIALIZED (SELECT source, target, count(*) / sum(count(*)) OVER (PARTITION BY source) AS share
    FROM views WHERE source <> target GROUP BY 1, 2),
step_0 AS MATERIALIZED (SELECT source AS product_id, count(*) OVER () AS n, 1 / n AS score FROM views GROUP BY 1),
{_chained_ctes_sql(_RANK_STEP)}
SELECT product_id, score FROM step_20"""


def purchase_reach_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of reaching a purchase from each (product, funnel step) state of a Markov chain."""
    return graphs.purchase_reach_probability(
        read_table(spark, data_dir, "warehouse_events")
    )


_REACH_STEP = """SELECT m.product_id, m.event_type, count(*) AS visits,
        avg(CASE WHEN next_type = 'purchase' THEN 1 ELSE coalesce(probability, 0) END) AS probability
    FROM moves m LEFT JOIN {before} b ON b.product_id = next_product AND b.event_type = next_type GROUP BY 1, 2"""
PURCHASE_REACH_PROBABILITY_SQL = f"""
WITH moves AS MATERIALIZED (
    SELECT product_id, event_type, lead(product_id) OVER steps AS next_product, lead(event_type) OVER steps AS next_type
    FROM {_WITH_PRODUCTS}
    WINDOW steps AS (PARTITION BY session_id ORDER BY event_timestamp, event_id, event_type, product_id)
    QUALIFY event_type <> 'purchase'),
step_0 AS (SELECT DISTINCT product_id, event_type, 0::DOUBLE AS probability FROM moves),
{_chained_ctes_sql(_REACH_STEP)}
SELECT * FROM step_20"""
