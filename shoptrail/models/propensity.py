"""Propensity models for session conversion and user retention.

Both models are logistic regressions that train only on events before a cutoff date and score the period
after it, so their predictions can be backtested against actual outcomes.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.measures import is_event_type, purchase_count, total
from shoptrail.functions.times import MICROS_PER_SECOND, utc_date
from shoptrail.operators.skew import lookup
from shoptrail.schema import ADD_TO_CART, EVENT_TYPES, PURCHASE, REMOVE_FROM_CART, VIEW
from shoptrail.workspace import materialize

REGULARIZATION = 1e-3
# Round weights to this many decimals so that scores do not depend on task completion order.
WEIGHT_DECIMALS = 6


def fit_logistic_regression(
    examples: DataFrame, features: Mapping[str, Column], label: str
) -> Column:
    """Fit a logistic regression and return it as an expression over the columns that ``features`` use.

    Iteratively reweighted least squares takes a few passes over the data. Constant features are dropped.
    If no features remain or the examples contain only one class, the smoothed base rate is returned.
    """
    variation_checks = [
        F.min(feature) < F.max(feature) for feature in features.values()
    ]
    n_examples, n_positives, *varying = examples.agg(
        F.count("*"), F.count_if(label), *variation_checks
    ).first()
    inputs = [
        feature.cast("double")
        for feature, varies in zip(features.values(), varying)
        if varies
    ]
    if not inputs or n_positives in (0, n_examples):
        return F.lit((n_positives + 1) / (n_examples + 2))

    training = examples.select(
        array_to_vector(F.array(*inputs)), F.col(label).cast("double")
    ).toDF("features", "label")
    model = GeneralizedLinearRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-4
    ).fit(training)
    terms = (
        round(float(weight), WEIGHT_DECIMALS) * feature
        for weight, feature in zip(model.coefficients, inputs)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(round(model.intercept, WEIGHT_DECIMALS)))))


def session_conversion_scores(
    events: DataFrame, cutoff: date, observation_seconds: int = 120
) -> DataFrame:
    """Predict conversion for sessions starting on or after ``cutoff`` from their first ``observation_seconds``.

    Sessions with a purchase in that window are excluded. The model is trained on earlier sessions, using
    only their events before the cutoff.
    """
    event_time = F.col("event_timestamp")
    session_events = events.filter(F.col("session_id").isNotNull())
    session_starts = session_events.groupBy("session_id").agg(
        F.min(event_time).alias("session_start")
    )
    is_scored = utc_date("session_start") >= cutoff
    elapsed = (F.unix_micros(event_time) - F.unix_micros("session_start")) / (
        observation_seconds * MICROS_PER_SECOND
    )
    in_window = elapsed <= 1
    sessions = materialize(
        lookup(session_events, session_starts, ["session_id"], "inner")
        .filter(is_scored | (utc_date(event_time) < cutoff))
        .groupBy("session_id", "session_start")
        .agg(
            *[
                F.count_if(in_window & is_event_type(event_type)).alias(event_type)
                for event_type in EVENT_TYPES
            ],
            F.max(F.when(in_window, elapsed)).alias("active_share"),
            F.max(F.when(in_window, F.col("price"))).alias("top_price"),
            (purchase_count() > 0).alias("converted"),
        )
        .filter(F.col(PURCHASE) == 0)
    )
    features = {
        "views": F.log1p(VIEW),
        "hurried views": F.pow(F.log1p(VIEW), 2),
        "additions": F.log1p(ADD_TO_CART),
        "filled cart": F.col(ADD_TO_CART) > F.col(REMOVE_FROM_CART),
        "removals": F.log1p(REMOVE_FROM_CART),
        "still active": F.col("active_share"),
        "price level": F.log1p(F.greatest("top_price", F.lit(0.0))),
    }
    score = fit_logistic_regression(sessions.filter(~is_scored), features, "converted")
    return sessions.filter(is_scored).select(
        "session_id", "session_start", "converted", score.alias("score")
    )


def user_return_scores(
    events: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict the probability that each user seen before ``cutoff`` is active in the following ``horizon_days``.

    Training examples are built as of one horizon earlier, so their labels are known by the cutoff.
    """
    as_of_dates = F.array(F.lit(cutoff - timedelta(days=horizon_days)), F.lit(cutoff))
    days_ago = F.datediff("viewpoint", "event_date")
    in_history = days_ago > 0
    users = materialize(
        events.groupBy("user_id", "event_date")
        .agg(F.count("*").alias("events"), purchase_count().alias("purchases"))
        .withColumn("viewpoint", F.explode(as_of_dates))
        .groupBy("user_id", "viewpoint")
        .agg(
            F.max(F.when(in_history, F.col("event_date"))).alias("last_active_date"),
            F.max(days_ago).alias("tenure"),
            F.count_if(in_history).alias("active_days"),
            F.count_if(days_ago.between(1, horizon_days)).alias("recent_days"),
            total(F.when(in_history, F.col("events"))).alias("events"),
            total(F.when(in_history, F.col("purchases"))).alias("purchases"),
            F.bool_or(days_ago.between(1 - horizon_days, 0)).alias("returned"),
        )
        .filter(F.col("active_days") > 0)
    )
    days_inactive = F.datediff("viewpoint", "last_active_date")
    mean_visit_interval = (F.col("tenure") - days_inactive + horizon_days) / F.col(
        "active_days"
    )
    features = {
        "absence": F.log(days_inactive),
        "missed visits": F.log1p(days_inactive / mean_visit_interval),
        "visit rate": F.log(F.col("active_days") / (F.col("tenure") + horizon_days)),
        "recent visits": F.log1p("recent_days"),
        "came back before": F.col("active_days") > 1,
        "depth": F.log(F.col("events") / F.col("active_days")),
        "bought": F.col("purchases") > 0,
    }
    score = fit_logistic_regression(
        users.filter(F.col("viewpoint") < cutoff), features, "returned"
    )
    users_to_score = users.filter(F.col("viewpoint") == cutoff)
    return users_to_score.select(
        "user_id", "last_active_date", "returned", score.alias("score")
    )
