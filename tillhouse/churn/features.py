"""Per-customer order, support and web activity features.

Features are built in three steps. Each fact row is mapped to a *contribution* of counts and
amounts, `add_up` aggregates contributions into per-customer *totals*, and `finish` derives averages
and recency. Totals can be re-aggregated, so incremental and streaming jobs share these definitions.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import days_since
from tillhouse.functions.numbers import indicator, is_set, nan_to_null, safe_ratio
from tillhouse.operators.frames import alias_columns, stack
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.jobs import log, report
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import (
    CUSTOMER_FEATURES,
    CUSTOMER_IDENTITY,
    DATE,
    LONG,
    MONEY_TOTAL,
    TEXT,
    build_schema,
)
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.incremental import KeyedTable

# Default average satisfaction for customers who have tickets but no ratings.
NEUTRAL_SATISFACTION = 3.0

_ORDER_TOTALS_SCHEMA = build_schema(
    customer_id=TEXT,
    total_orders=LONG,
    priced_orders=LONG,
    total_spent=MONEY_TOTAL,
    last_order_date=DATE,
)


def order_contributions(orders: DataFrame) -> DataFrame:
    """`price` is the revenue of the whole order, so it is never multiplied by the quantity."""
    return _select_contributions(
        orders,
        total_orders=_not_null_indicator(F.col("order_id")),
        priced_orders=_not_null_indicator(F.col("price")),
        total_spent=F.col("price"),
        last_order_date=F.col("order_date"),
    )


def ticket_contributions(tickets: DataFrame) -> DataFrame:
    satisfaction = nan_to_null(F.col("satisfaction_score"))
    hours = nan_to_null(F.col("resolution_hours"))
    return _select_contributions(
        tickets,
        ticket_count=_not_null_indicator(F.col("ticket_id")),
        rated_tickets=_not_null_indicator(satisfaction),
        satisfaction_points=satisfaction,
        timed_tickets=_not_null_indicator(hours),
        hours_to_resolve=hours,
        resolved_tickets=indicator(F.col("resolution_status") == "Resolved"),
        escalated_tickets=indicator(F.col("resolution_status") == "Escalated"),
    )


def session_contributions(activity: DataFrame) -> DataFrame:
    return _select_contributions(
        activity,
        total_sessions=_not_null_indicator(F.col("session_id")),
        online_purchases=indicator(is_set(F.col("purchase"))),
        cart_additions=indicator(is_set(F.col("add_to_cart"))),
        checkouts=indicator(is_set(F.col("checkout"))),
    )


def add_up(parts: Iterable[DataFrame]) -> DataFrame:
    """Aggregate contributions or existing totals into one row per customer ID.

    All fact tables share one aggregation, which takes a single shuffle and no joins.
    """
    combined_df = stack(parts)
    metric_cols = [name for name in combined_df.columns if name != "customer_id"]
    return combined_df.groupBy("customer_id").agg(
        *(
            (F.max if name == "last_order_date" else F.sum)(name).alias(name)
            for name in metric_cols
        )
    )


def finish(totals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Derive the features available from the given totals. Recency requires `as_of`.

    Null numeric values are filled with 0, so `days_since_last_order` is 0 for customers without
    orders and `avg_satisfaction` is 0 for customers without tickets.
    """
    features = {name: F.col(name) for name in totals.columns}
    if "total_spent" in features:
        features["avg_order_value"] = safe_ratio(
            F.col("total_spent"), F.col("priced_orders")
        )
        if as_of is not None:
            features["days_since_last_order"] = days_since(
                F.col("last_order_date"), as_of
            )
    if "ticket_count" in features:
        avg_rating = safe_ratio(F.col("satisfaction_points"), F.col("rated_tickets"))
        default_rating = F.when(F.col("ticket_count").isNotNull(), NEUTRAL_SATISFACTION)
        avg_hours = safe_ratio(F.col("hours_to_resolve"), F.col("timed_tickets"))
        features |= {
            "avg_satisfaction": F.coalesce(avg_rating, default_rating),
            "avg_resolution_hours": avg_hours,
        }

    def fill_and_cast(name: str) -> Column:
        data_type = CUSTOMER_FEATURES[name].dataType
        value = (
            features[name]
            if data_type in (TEXT, DATE)
            else F.zeroifnull(features[name])
        )
        return value.cast(data_type).alias(name)

    return totals.select(
        *(fill_and_cast(name) for name in CUSTOMER_FEATURES.names if name in features)
    )


def distinct_customers(customers: DataFrame) -> DataFrame:
    return customers.select(*CUSTOMER_IDENTITY).distinct()


def aggregate_features(
    customers: DataFrame, contributions: Iterable[DataFrame], as_of: date | None = None
) -> DataFrame:
    """Aggregate the given contributions into one feature row per distinct customer."""
    totals = add_up(contributions)
    joined_df = skew_join(
        distinct_customers(customers), totals, "customer_id", keys_from=customers
    )
    return finish(joined_df, as_of)


def customer_features(
    customers: DataFrame,
    orders: DataFrame,
    tickets: DataFrame,
    activity: DataFrame,
    as_of: date,
) -> DataFrame:
    """Build the full 18-column feature table, with one row per distinct customer."""
    contributions = [
        order_contributions(orders),
        ticket_contributions(tickets),
        session_contributions(activity),
    ]
    return aggregate_features(customers, contributions, as_of)


@dataclass(frozen=True)
class PublishedFeatures:
    """Features read back from CSV, with the row count and the first three rows by key."""

    rows: DataFrame
    row_count: int
    preview: list[Row]


def publish_features(features: DataFrame, output_dir: str) -> PublishedFeatures:
    """Write the features to CSV, overwriting existing output, and log their shape and a preview."""
    write_csv(features, output_dir)
    published_df = read_features(features.sparkSession, output_dir)
    row_count = published_df.count()
    log.info(
        "features: %d rows of %d columns %s",
        row_count,
        len(published_df.columns),
        published_df.columns,
    )
    preview = report(
        "first features", published_df.orderBy(*CUSTOMER_IDENTITY).limit(3)
    )
    return PublishedFeatures(published_df, row_count, preview)


def read_features(spark: SparkSession, features_dir: str) -> DataFrame:
    return read_csv(spark, features_dir, CUSTOMER_FEATURES)


def order_totals_table(table_dir: SharedPath) -> KeyedTable:
    """Return the per-customer order totals table that `apply_order_batch` updates for `finish`."""
    return KeyedTable(table_dir, _ORDER_TOTALS_SCHEMA, add_up)


def apply_order_batch(totals: KeyedTable, batch_id: str, orders: DataFrame) -> bool:
    """Merge a batch of orders into the stored totals, skipping it if already applied.

    Previous batches are not reread, and batches can arrive in any order.
    """
    return totals.merge(add_up([order_contributions(orders)]), source=batch_id)


def _select_contributions(fact_df: DataFrame, **metrics: Column) -> DataFrame:
    return fact_df.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", *alias_columns(**metrics)
    )


def _not_null_indicator(value: Column) -> Column:
    return indicator(value.isNotNull())
