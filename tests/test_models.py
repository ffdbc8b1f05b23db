"""Test that models outperform naive baselines on a holdout period without data leakage."""

from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.models import anomalies, forecast, propensity, recommendations, segments
from shoptrail.queries import predictions
from shoptrail.queries.predictions import LAST_FORTNIGHT, LAST_WEEK
from shoptrail.sources.tables import read_table
from tests.builders import time_at, fact, make_facts
from tests.compare import as_tuples, assert_matches_sql, run_sql


def area_under_roc(scores, labels) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def products_per_user(interactions) -> dict[str, set]:
    products = defaultdict(set)
    for user, product in as_tuples(interactions):
        if product is not None:
            products[user].add(product)
    return dict(products)


@pytest.fixture(scope="module")
def events(spark, small_dir, awkward_events):
    return read_table(spark, small_dir, "warehouse_events").union(awkward_events)


def test_conversion_scores_meet_auc_and_calibration_thresholds(spark, large_dir):
    scores_pdf = (
        predictions.session_conversion_model(spark, large_dir).toArrow().to_pandas()
    )
    assert area_under_roc(scores_pdf["score"], scores_pdf["converted"]) >= 0.62
    assert abs(scores_pdf["score"].mean() - scores_pdf["converted"].mean()) <= 0.05


def test_conversion_scores_cover_recent_sessions_without_early_purchase(
    spark, awkward_dir
):
    scores_df = predictions.session_conversion_model(spark, awkward_dir).where(
        "score BETWEEN 0 AND 1"
    )
    expected_sql = f"""SELECT session_id, min(event_timestamp) AS session_start,
            bool_or(event_type = 'purchase') AS converted
        FROM warehouse_events WHERE session_id IS NOT NULL GROUP BY 1
        HAVING min(event_date) >= '{LAST_WEEK}' AND (NOT converted
            OR min(event_timestamp) FILTER (event_type = 'purchase') > session_start + INTERVAL 120 SECOND)"""
    assert_matches_sql(scores_df.drop("score"), awkward_dir, expected_sql)


def test_conversion_scores_ignore_events_after_observation_window(events):
    def collect_scores(df):
        return set(
            as_tuples(
                propensity.session_conversion_scores(df, LAST_WEEK).select(
                    "session_id", "score"
                )
            )
        )

    later_purchases_df = events.where(F.col("event_date") >= LAST_WEEK).withColumns(
        {
            "event_type": F.lit("purchase"),
            "event_timestamp": F.expr("event_timestamp + INTERVAL 121 SECONDS"),
        }
    )
    assert collect_scores(
        events.union(later_purchases_df).repartition(5)
    ) == collect_scores(events)


def test_return_scores_meet_auc_threshold(spark, large_dir):
    scores_pdf = predictions.user_return_model(spark, large_dir).toArrow().to_pandas()
    assert area_under_roc(scores_pdf["score"], scores_pdf["returned"]) >= 0.72


def test_every_known_user_gets_a_return_score(spark, awkward_dir):
    scores_df = predictions.user_return_model(spark, awkward_dir).where(
        "score BETWEEN 0 AND 1"
    )
    expected_sql = f"""SELECT user_id, max(event_date) FILTER (event_date < '{LAST_FORTNIGHT}') AS last_active_date,
            bool_or(event_date - DATE '{LAST_FORTNIGHT}' BETWEEN 0 AND 13) AS returned
        FROM warehouse_events GROUP BY 1 HAVING last_active_date IS NOT NULL"""
    assert_matches_sql(scores_df.drop("score"), awkward_dir, expected_sql)


def test_return_scores_ignore_holdout_events(events):
    def collect_scores(df):
        return set(
            as_tuples(
                propensity.user_return_scores(df, LAST_FORTNIGHT).select(
                    "user_id", "score"
                )
            )
        )

    assert collect_scores(
        events.where(F.col("event_date") < LAST_FORTNIGHT).repartition(5)
    ) == collect_scores(events)


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    sql_template = (
        "SELECT user_id, product_id FROM warehouse_events WHERE event_date {} '{}'"
    )
    train, holdout = (
        products_per_user(run_sql(large_dir, sql_template.format(op, LAST_WEEK)))
        for op in ("<", ">=")
    )
    user_counts = Counter(product for seen in train.values() for product in seen)
    popular_products = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    baseline = {
        user: set(
            islice((product for product in popular_products if product not in seen), 10)
        )
        for user, seen in train.items()
    }
    predicted = products_per_user(
        predictions.product_recommendations(spark, large_dir).drop("position")
    )

    def count_hits(recommended):
        return sum(
            bool(products & holdout.get(user, set()))
            for user, products in recommended.items()
        )

    assert count_hits(predicted) >= 1.25 * count_hits(baseline)


@pytest.mark.parametrize("limit", [2, 10])
def test_recommends_unseen_products_up_to_limit_per_user(awkward_events, limit):
    seen_by_user = products_per_user(awkward_events.select("user_id", "product_id"))
    all_products = set().union(*seen_by_user.values())
    recommended = as_tuples(recommendations.recommend_products(awkward_events, limit))
    for user, seen in seen_by_user.items():
        positions = {
            product: position
            for user_id, position, product in recommended
            if user_id == user
        }
        assert positions.keys() <= all_products - seen
        assert sorted(positions.values()) == list(
            range(1, min(limit, len(all_products - seen)) + 1)
        )


def test_segments_have_low_within_cluster_variance(spark, large_dir):
    users_pdf = predictions.user_segments(spark, large_dir).toArrow().to_pandas()
    log_features = np.log1p(users_pdf[segments.ACTIVITY_FEATURES].to_numpy(float))
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    labels = users_pdf["segment"].to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [scaled_features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((scaled_features - centroids[labels]) ** 2).sum() <= 0.3 * (
        scaled_features**2
    ).sum()


def test_segments_cover_every_user_and_ignore_row_order(awkward_dir, awkward_events):
    users_df = segments.user_segments(awkward_events)
    expected_sql = """SELECT user_id, count(*) FILTER (event_type = 'view') AS views,
        count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
        count(*) FILTER (event_type = 'purchase') AS purchases, count(DISTINCT event_date) AS active_days
        FROM warehouse_events GROUP BY 1"""
    assert_matches_sql(users_df.drop("segment"), awkward_dir, expected_sql)
    assert set(as_tuples(segments.user_segments(awkward_events.repartition(5)))) == set(
        as_tuples(users_df)
    )


def test_users_with_identical_activity_share_a_segment(spark):
    similar_rows = [fact(user_id="ann"), fact(user_id="bob")]
    assert [
        row["segment"]
        for row in segments.user_segments(make_facts(spark, *similar_rows)).collect()
    ] == [0, 0]
    segments_df = segments.user_segments(
        make_facts(spark, *similar_rows, *[fact(user_id="cy")] * 9)
    )
    assert dict(as_tuples(segments_df.select("user_id", "segment"))) == {
        "ann": 0,
        "bob": 0,
        "cy": 1,
    }


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    forecast_pdf = (
        predictions.category_revenue_forecast(spark, large_dir).toArrow().to_pandas()
    )
    errors = (
        forecast_pdf[["forecast_revenue", "last_week_revenue"]]
        .sub(forecast_pdf["actual_revenue"], axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_revenue"] < errors["last_week_revenue"]


def test_forecast_is_exact_for_constant_weekly_seasonality(spark):
    start = datetime.combine(LAST_WEEK, time())
    days = [start + timedelta(days=offset) for offset in range(-28, 7)]
    sales = [
        fact(time=day, event_type="purchase")
        for day in days
        for _ in range(1 + day.weekday())
    ]
    for row in forecast.category_revenue_forecast(
        make_facts(spark, *sales), LAST_WEEK
    ).collect():
        assert (
            row["forecast_revenue"] == row["actual_revenue"] == row["last_week_revenue"]
        )


def test_forecast_downweights_old_purchases_and_ignores_near_epoch_timestamps(spark):
    def make_sale(days_ago: int, category: str, price: float = 100.0) -> dict:
        event_time = datetime.combine(LAST_WEEK, time()) - timedelta(days=days_ago)
        return fact(
            time=event_time, event_type="purchase", category=category, price=price
        )

    sales = [make_sale(days, "steady") for days in range(1, 201) for _ in range(7)]
    sales += [
        make_sale(100, "old", 1e5),
        make_sale(30, "newer", 1e5),
        make_sale(20_000, "ancient"),
    ]
    rows = forecast.category_revenue_forecast(
        make_facts(spark, *sales), LAST_WEEK, days=1
    ).collect()
    forecasts = {row["category"]: row["forecast_revenue"] for row in rows}
    assert forecasts["steady"] == pytest.approx(700, rel=0.02)
    assert forecasts["ancient"] == 0 < forecasts["old"] < forecasts["newer"] / 10


def test_forecasts_ignore_holdout_events(events):
    def collect_forecasts(df):
        return set(
            as_tuples(
                forecast.category_revenue_forecast(df, LAST_WEEK).drop("actual_revenue")
            )
        )

    forecasts = collect_forecasts(events)
    assert forecasts == collect_forecasts(
        events.where(F.col("event_date") < LAST_WEEK).repartition(5)
    )
    assert all(0 <= amount < float("inf") for *_, amount in forecasts)


def test_injected_bot_and_malformed_sessions_have_highest_anomaly_scores(
    spark, small_dir
):
    bot_rows = [
        fact(f"r{n}", time_at(seconds=n / 4), session_id="robot", product_id=f"p{n}")
        for n in range(900)
    ]
    malformed_rows = [
        fact(
            None,
            time_at(minutes=n),
            session_id="broken",
            event_type="purchase",
            price=-1.0,
        )
        for n in range(12)
    ]
    normal_df = read_table(spark, small_dir, "warehouse_events")
    scores_df = anomalies.session_anomaly_scores(
        normal_df.union(make_facts(spark, *bot_rows, *malformed_rows))
    )
    assert {
        row["session_id"] for row in scores_df.orderBy(F.desc("score")).take(2)
    } == {"robot", "broken"}


def test_every_session_gets_an_anomaly_score(spark, awkward_dir):
    scores_df = predictions.unusual_session_scores(spark, awkward_dir).where(
        "score >= 0"
    )
    expected_sql = (
        "SELECT DISTINCT session_id FROM warehouse_events WHERE session_id IS NOT NULL"
    )
    assert_matches_sql(scores_df.select("session_id"), awkward_dir, expected_sql)
