"""Customer support reports. Means and quantiles ignore null and NaN values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import round_half_up, safe_ratio
from tillhouse.operators.frames import clear_nan, alias_columns, stack
from tillhouse.operators.ordering import rank_rows
from tillhouse.operators.statistics import exact_median

PERCENTILES = (50, 90, 99)


def issue_summary(tickets: DataFrame) -> DataFrame:
    """Compute volume, mean resolution hours and mean satisfaction per issue type, slowest first."""
    metrics = alias_columns(
        ticket_count=F.count("*"),
        avg_hours=round_half_up(F.avg("resolution_hours"), 1),
        avg_satisfaction=round_half_up(F.avg("satisfaction_score"), 2),
    )
    per_issue = clear_nan(tickets).groupBy("issue_type").agg(*metrics)
    return rank_rows(per_issue, [F.desc_nulls_first("avg_hours"), "issue_type"])


def agent_summary(tickets: DataFrame) -> DataFrame:
    """Compute volume, outcomes, distinct customers, exact median hours and satisfaction by agent."""
    tickets = clear_nan(tickets)
    status = F.col("resolution_status")
    counts = alias_columns(
        tickets=F.count("*"),
        resolved_tickets=F.count_if(status == "Resolved"),
        escalated_tickets=F.count_if(status == "Escalated"),
        customers=F.count_distinct("customer_id"),
    )
    per_agent = tickets.groupBy("agent_id").agg(
        *counts, F.avg("satisfaction_score").alias("rating")
    )
    medians = exact_median(tickets, "agent_id", "resolution_hours", "median_hours")
    medians = medians.withColumnRenamed("agent_id", "timed_agent")
    return (
        per_agent.join(
            medians, F.col("agent_id").eqNullSafe(F.col("timed_agent")), "left"
        )
        .withColumn("avg_satisfaction", F.col("rating"))
        .drop("timed_agent", "rating")
    )


def resolution_percentiles(tickets: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate p50, p90 and p99 resolution hours per issue type and channel.

    Each estimate is an observed value with a relative rank error of at most about `1 / accuracy`.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    metrics = alias_columns(
        timed_tickets=F.count("resolution_hours"),
        hours=F.percentile_approx("resolution_hours", quantiles, accuracy),
    )
    estimates = {
        f"p{p}_hours": F.col("hours")[index] for index, p in enumerate(PERCENTILES)
    }
    per_group = clear_nan(tickets).groupBy("issue_type", "channel").agg(*metrics)
    return per_group.withColumns(estimates).drop("hours")


def reorder_rates(
    tickets: DataFrame, orders: DataFrame, within_days: int = 365
) -> DataFrame:
    """Count tickets followed by an order within `within_days`, per issue type and status.

    Also reports the mean days to that order. Each ticket's next order is found by unioning tickets
    and orders and applying a per-customer window in descending date order. Both inputs are
    pre-aggregated to daily grain, so even a hot key such as a house account has a partition bounded
    by the date range, and tickets are never joined to all of their customer's orders.
    """
    group_cols = ["issue_type", "resolution_status"]
    ticket_days = (
        tickets.dropna(subset=["customer_id", "created_at"])
        .groupBy(
            "customer_id", F.col("created_at").cast("date").alias("day"), *group_cols
        )
        .agg(F.count("*").alias("tickets"))
    )
    order_days = (
        orders.select("customer_id", F.col("order_date").alias("day"))
        .dropna()
        .distinct()
    )

    # Tickets sort before orders within a day, so their window frame excludes same-day orders.
    is_order = F.col("tickets").isNull()
    window = Window.partitionBy("customer_id").orderBy(F.desc("day"), is_order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days_to_order = F.datediff(
        F.min(F.when(is_order, F.col("day"))).over(window), "day"
    )
    reorder_gaps = (
        stack([ticket_days, order_days])
        .withColumn("wait", days_to_order)
        .filter(~is_order)
    )

    reorders = F.when(F.col("wait") <= within_days, F.col("tickets")).otherwise(0)
    return reorder_gaps.groupBy(*group_cols).agg(
        *alias_columns(
            tickets=F.sum("tickets"),
            followed=F.sum(reorders),
            avg_days_to_order=safe_ratio(
                F.sum(reorders * F.col("wait")), F.sum(reorders)
            ),
        )
    )
