"""Churn labels and aggregate churn metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, month_starts
from tillhouse.functions.numbers import indicator, safe_ratio
from tillhouse.operators.frames import explode_records, alias_columns, stack
from tillhouse.runtime.jobs import create_local_df
from tillhouse.schemas import DATE, build_schema

# A customer has churned once the last order is this many days old.
CHURN_DAYS = 365


def label_churn(features: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Add the binary `churned` label. Customers with no orders cannot churn and are labelled 0."""
    return features.withColumn(
        "churned", indicator(F.col("days_since_last_order") >= churn_days)
    )


def count_churn(labelled_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return `churned` and `active` customer counts and `churn_pct`, overall or per group."""
    churned = F.count_if(F.col("churned") == 1)
    return labelled_df.groupBy(*group_cols).agg(
        *_counts(churned, F.count("*") - churned)
    )


def churn_by_segment(labelled_df: DataFrame) -> DataFrame:
    """Return `count_churn` per segment, plus a grand total row even if the input is empty."""
    segments = count_churn(labelled_df, "segment")
    total = segments.agg(
        *_counts(F.zeroifnull(F.sum("churned")), F.zeroifnull(F.sum("active")))
    )
    return stack(
        df.select(F.lit(df is total).alias("is_total"), "*") for df in (segments, total)
    )


def compute_churn_history(
    customers: DataFrame,
    orders: DataFrame,
    start_date: date,
    end_date: date,
    churn_days: int = CHURN_DAYS,
) -> DataFrame:
    """Compute point-in-time counts of buyers and churned customers at the start of each month.

    To avoid evaluating every customer on every date, orders are converted into a few state-change
    events per customer: first purchase, churn and win-back. Cumulative sums of these events give
    the counts.
    """
    order_months = (
        orders.filter(F.col("order_date") < F.lit(end_date))
        .groupBy(
            "customer_id", _next_month_start(F.col("order_date")).alias("known_from")
        )
        .agg(F.max("order_date").alias("latest_order"))
        .join(customers.select("customer_id").distinct(), "customer_id")
    )

    # Each window partition has at most one row per month, regardless of order volume.
    customer_window = Window.partitionBy("customer_id").orderBy("known_from")
    next_known_from = F.lead("known_from").over(customer_window)
    churn_month = _next_month_start(F.date_add("latest_order", churn_days - 1))
    event_dates = order_months.select(
        *alias_columns(
            new_buyers=F.when(
                F.lag("known_from").over(customer_window).isNull(), F.col("known_from")
            ),
            newly_churned=F.when(
                next_known_from.isNull() | (churn_month < next_known_from), churn_month
            ),
            won_back=F.when(churn_month < next_known_from, next_known_from),
        )
    )
    unpivot_expr = explode_records(
        alias_columns(kind=F.lit(event_type), as_of=F.col(event_type))
        for event_type in event_dates.columns
    )
    events = event_dates.select(unpivot_expr).filter(F.col("as_of") <= F.lit(end_date))

    date_range = create_local_df(
        orders.sparkSession,
        [(start_date, end_date)],
        build_schema(first=DATE, last=DATE),
    )
    months = date_range.select(
        F.explode(month_starts(date_range["first"], date_range["last"])).alias("as_of")
    )
    monthly_counts = (
        stack([events, months])
        .groupBy("as_of")
        .agg(
            *(
                F.count_if(F.col("kind") == event_type).alias(event_type)
                for event_type in event_dates.columns
            )
        )
    )
    cumulative_window = Window.orderBy("as_of")
    return monthly_counts.select(
        "as_of",
        F.sum("new_buyers").over(cumulative_window).alias("buyers"),
        F.sum(F.col("newly_churned") - F.col("won_back"))
        .over(cumulative_window)
        .alias("churned"),
        "newly_churned",
        "won_back",
    ).filter(F.col("as_of") >= F.lit(start_date))


def _next_month_start(date_col: Column) -> Column:
    return F.add_months(month_start(date_col), 1)


def _counts(churned: Column, active: Column) -> list[Column]:
    rate = safe_ratio(100 * churned, churned + active)
    return alias_columns(churned=churned, active=active, churn_pct=rate)
