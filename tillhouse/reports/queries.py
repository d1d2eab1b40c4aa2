"""Predefined report queries that run against an input directory.

The risk reports here use recency scores. To report on the published model scores, pass them to
the functions in `tillhouse.reports.risk`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.churn.scores import score_by_recency
from tillhouse.defaults import AS_OF, SEED
from tillhouse.reports import audience, marketing, revenue, risk, support
from tillhouse.sources.inputs import read_inputs
from tillhouse.warehouse.load import make_source_reader


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts per product category, highest revenue first."""
    inputs = read_inputs(spark, data_dir)
    return revenue.category_ranking(inputs.orders, inputs.products)


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cities by revenue, with buyer counts."""
    inputs = read_inputs(spark, data_dir)
    return revenue.top_cities(inputs.orders, inputs.customers)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile total revenue across the final fact table, two reports and the headline KPI."""
    inputs = read_inputs(spark, data_dir)
    return revenue.reconcile_revenue(inputs.orders, inputs.products, inputs.customers)


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, orders and buyers by month, quarter and year, with prior-year revenue."""
    return revenue.calendar_rollup(read_inputs(spark, data_dir).orders)


def marketing_roas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend, revenue and ROAS (return on ad spend) per marketing source."""
    read_table = make_source_reader(read_inputs(spark, data_dir))
    return marketing.return_on_ad_spend(
        read_table("fact_marketing_perf"), read_table("dim_campaign")
    )


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return click-through rate, conversion rate and cost per conversion by source and goal."""
    return marketing.funnel_rates(read_inputs(spark, data_dir).campaigns)


def support_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume, mean resolution time and mean satisfaction per issue type."""
    return support.issue_summary(read_inputs(spark, data_dir).tickets)


def agent_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume, outcomes, median resolution time and satisfaction per agent."""
    return support.agent_summary(read_inputs(spark, data_dir).tickets)


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times per issue type and channel."""
    return support.resolution_percentiles(read_inputs(spark, data_dir).tickets)


def reorder_after_ticket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder counts and mean days to reorder after a ticket, by issue type and status."""
    inputs = read_inputs(spark, data_dir)
    return support.reorder_rates(inputs.tickets, inputs.orders)


def device_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session funnel from page view to purchase, per device and customer segment."""
    inputs = read_inputs(spark, data_dir)
    return audience.session_funnel(inputs.activity, inputs.customers)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly signup cohort that ordered, by months since signup."""
    inputs = read_inputs(spark, data_dir)
    return audience.cohort_activity(inputs.customers, inputs.orders)


def approx_city_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers and web visitors per city."""
    inputs = read_inputs(spark, data_dir)
    return audience.city_reach(inputs.customers, inputs.orders, inputs.activity)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers with an order, session or ticket, per month and trailing year."""
    inputs = read_inputs(spark, data_dir)
    return audience.monthly_active_customers(
        [
            inputs.orders.select("customer_id", "order_date"),
            inputs.activity.select("customer_id", "activity_timestamp"),
            inputs.tickets.select("customer_id", "created_at"),
        ]
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: shared or automated accounts with at least 0.1% of all sessions."""
    return audience.find_heavy_hitters(read_inputs(spark, data_dir).activity)


def overview_kpis(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return headline KPIs: total and at-risk customers, score statistics and total revenue."""
    inputs = read_inputs(spark, data_dir)
    return risk.headline_metrics(
        score_by_recency(inputs.customers, inputs.orders, as_of)
    )


def risk_distribution(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count customers per risk band, largest band first."""
    inputs = read_inputs(spark, data_dir)
    return risk.band_counts(score_by_recency(inputs.customers, inputs.orders, as_of))


def risk_scatter_sample(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return a reproducible sample of 2,000 customers for plotting risk against inactivity."""
    inputs = read_inputs(spark, data_dir)
    return risk.sample_scatter_points(
        score_by_recency(inputs.customers, inputs.orders, as_of), SEED
    )


def ranked_risk_table(
    spark: SparkSession,
    data_dir: str,
    level: str = risk.ALL_LEVELS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank customers by descending churn risk, optionally filtered to one risk band."""
    inputs = read_inputs(spark, data_dir)
    scores = score_by_recency(inputs.customers, inputs.orders, as_of, inputs.tickets)
    return risk.risk_ranking(scores, level)


def top_risk_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top 10 customers by churn risk, with their support metrics."""
    inputs = read_inputs(spark, data_dir)
    scores = score_by_recency(inputs.customers, inputs.orders, as_of, inputs.tickets)
    return risk.riskiest_customers(scores)
