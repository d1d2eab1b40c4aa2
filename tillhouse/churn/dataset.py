"""Build training datasets for the churn model."""

import math
from datetime import date, timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.features import (
    aggregate_features,
    session_contributions,
    ticket_contributions,
)
from tillhouse.churn.labels import CHURN_DAYS, label_churn
from tillhouse.functions.numbers import indicator
from tillhouse.operators.joins import skew_join
from tillhouse.operators.sampling import with_random_row_number
from tillhouse.schemas import CUSTOMER_IDENTITY

# Model features, in input order. Order metrics define the label, so using them would leak it.
MODEL_INPUTS = (
    "segment_code",
    "ticket_count",
    "avg_satisfaction",
    "avg_resolution_hours",
    "resolved_tickets",
    "escalated_tickets",
    "total_sessions",
    "online_purchases",
    "cart_additions",
    "checkouts",
)

# A fixed encoding keeps new data consistent with saved models. Unknown segments map to 0.
SEGMENT_CODES = {"Standard": 0, "Premium": 1, "Basic": 2}

TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(1, 5)


def encode_segment(features_df: DataFrame) -> DataFrame:
    codes = (
        F.when(F.col("segment") == name, code) for name, code in SEGMENT_CODES.items()
    )
    return features_df.withColumn("segment_code", F.coalesce(*codes, F.lit(0)))


def build_training_set(
    features_df: DataFrame, seed: int, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Return each customer's features, `churned` and `split`, holding out exactly `test_fraction`.

    The test row count is rounded up. `draw_no` is the customer's position in the random ordering
    used for the split, which depends only on the seed and the set of customers.
    """
    labelled_df = label_churn(encode_segment(features_df))
    dataset_df = labelled_df.select(*CUSTOMER_IDENTITY, *MODEL_INPUTS, "churned")
    numbered_df = with_random_row_number(dataset_df, CUSTOMER_IDENTITY, seed, "draw_no")
    test_count = math.ceil(numbered_df.count() * test_fraction)
    return numbered_df.withColumn(
        "split", F.when(F.col("draw_no") <= test_count, TEST).otherwise(TRAIN)
    )


def part(df: DataFrame, split: str) -> DataFrame:
    """Filter a training set to its `TRAIN` or `TEST` split."""
    return df.filter(F.col("split") == split)


def build_snapshot(
    customers_df: DataFrame,
    orders_df: DataFrame,
    tickets_df: DataFrame,
    activity_df: DataFrame,
    cutoff_date: date,
) -> DataFrame:
    """Build point-in-time features for customers who ordered before `cutoff_date`.

    Features use only events before the cutoff. The `churned` label is forward-looking: it is 1 for
    a customer with no orders in the year starting on `cutoff_date`.
    """
    cutoff = F.lit(cutoff_date)
    horizon = F.lit(cutoff_date + timedelta(CHURN_DAYS))
    historical_facts = [
        ticket_contributions(tickets_df.filter(F.col("created_at") < cutoff)),
        session_contributions(activity_df.filter(F.col("activity_timestamp") < cutoff)),
    ]
    features_df = encode_segment(aggregate_features(customers_df, historical_facts))
    labels_df = (
        orders_df.filter(F.col("order_date") < horizon)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        .filter(F.col("first_order") < cutoff)
        .select("customer_id", indicator(F.col("last_order") < cutoff).alias("churned"))
    )
    return skew_join(
        features_df, labels_df, "customer_id", how="inner", keys_from=customers_df
    )
