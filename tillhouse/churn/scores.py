"""Churn risk scores (0 to 100) and risk bands (low, medium, high)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.dataset import encode_segment
from tillhouse.churn.features import (
    aggregate_features,
    order_contributions,
    ticket_contributions,
)
from tillhouse.churn.model import ChurnModel
from tillhouse.functions.numbers import round_even
from tillhouse.schemas import (
    CUSTOMER_FEATURES,
    CUSTOMER_IDENTITY,
    DOUBLE,
    TEXT,
    build_schema,
)

HIGH_RISK, MEDIUM_RISK, LOW_RISK = RISK_LEVELS = (
    "High Risk",
    "Medium Risk",
    "Low Risk",
)

# Inclusive lower bounds of the high and medium risk bands.
HIGH_RISK_THRESHOLD = 75
MEDIUM_RISK_THRESHOLD = 50

# Risk columns published after the customer identity columns.
RISK_METRIC_COLUMNS = (
    "churn_risk_score",
    "risk_level",
    "total_orders",
    "total_spent",
    "ticket_count",
    "avg_satisfaction",
    "days_since_last_order",
)
SCORE_COLUMNS = (*CUSTOMER_IDENTITY, *RISK_METRIC_COLUMNS)

_SCORED_FEATURES_SCHEMA = build_schema(
    CUSTOMER_FEATURES, churn_risk_score=DOUBLE, risk_level=TEXT
)
SCORES_SCHEMA = build_schema(
    **{name: _SCORED_FEATURES_SCHEMA[name].dataType for name in SCORE_COLUMNS}
)

_INACTIVE_DAYS_PER_POINT = 10


def risk_level(score: Column) -> Column:
    level = F.when(score >= HIGH_RISK_THRESHOLD, HIGH_RISK).when(
        score >= MEDIUM_RISK_THRESHOLD, MEDIUM_RISK
    )
    return level.otherwise(LOW_RISK)


def score_with_model(model: ChurnModel, features: DataFrame) -> DataFrame:
    """Add `segment_code`, the model's `churn_risk_score` to one decimal, and its `risk_level`."""
    predictions = model.predict(encode_segment(features), "_probability")
    return _with_score(predictions, round_even(F.col("_probability") * 100, 1)).drop(
        "_probability"
    )


def score_by_recency(
    customers: DataFrame,
    orders: DataFrame,
    as_of: date,
    tickets: DataFrame | None = None,
) -> DataFrame:
    """Score customers by recency alone: one point per ten days since the last order, capped at 100.

    No model is required, so risk reports can run before one has been trained. The result includes
    order features, plus support features if `tickets` is provided.
    """
    support_contributions = [] if tickets is None else [ticket_contributions(tickets)]
    features = aggregate_features(
        customers, [order_contributions(orders), *support_contributions], as_of
    )
    raw_score = F.col("days_since_last_order") / _INACTIVE_DAYS_PER_POINT
    return _with_score(
        features, F.least(F.greatest(raw_score, F.lit(0.0)), F.lit(100.0))
    )


def _with_score(df: DataFrame, score: Column) -> DataFrame:
    scored_df = df.withColumn("churn_risk_score", score)
    return scored_df.withColumn("risk_level", risk_level(F.col("churn_risk_score")))
