"""Audience reports: session funnels, cohort retention and active customer counts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, month_starts, parse_date
from tillhouse.functions.numbers import is_set, safe_ratio
from tillhouse.operators.frames import alias_columns, stack, union_with_label
from tillhouse.operators.joins import skew_join
from tillhouse.operators.statistics import frequent_values

# Maps each funnel flag to the name of its session count column in reports.
FUNNEL_COUNTS = {
    "page_view": "page_views",
    "add_to_cart": "cart_additions",
    "checkout": "checkouts",
    "purchase": "purchases",
}

# Log2 of the HyperLogLog register count. Each sketch takes 16 KB, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14


def funnel_counts() -> list[Column]:
    """Return aggregate expressions counting total `sessions` and sessions at each funnel stage."""
    stages = (
        F.count_if(is_set(F.col(flag))).alias(name)
        for flag, name in FUNNEL_COUNTS.items()
    )
    return [F.count("*").alias("sessions"), *stages]


def session_funnel(activity: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute funnel metrics per device and segment, using the max segment for each customer ID."""
    abandoned_carts = F.count_if(
        is_set(F.col("add_to_cart")) & ~is_set(F.col("purchase"))
    )
    per_visitor = activity.groupBy("customer_id", "device_type").agg(
        *funnel_counts(), abandoned_carts.alias("abandoned_carts")
    )
    segments = customers.groupBy("customer_id").agg(F.max("segment").alias("segment"))
    return (
        per_visitor.join(segments, "customer_id", "left")
        .groupBy("device_type", "segment")
        .agg(*(F.sum(column).alias(column) for column in per_visitor.columns[2:]))
        .withColumn(
            "conversion_rate", safe_ratio(F.col("purchases"), F.col("sessions"))
        )
    )


def cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute retention: the share of each signup cohort that ordered, by months since signup."""
    customer_cohorts = (
        customers.filter(F.col("customer_id").isNotNull())
        .select("customer_id", parse_date(F.col("signup_date")).alias("signed_up"))
        .groupBy("customer_id")
        .agg(month_start(F.min("signed_up")).alias("cohort_month"))
        .dropna()
    )
    order_months = (
        orders.select(
            "customer_id", month_start(F.col("order_date")).alias("order_month")
        )
        .dropna()
        .distinct()
    )
    months_since_signup = F.months_between("order_month", "cohort_month").cast("int")
    active_counts = (
        order_months.join(customer_cohorts, "customer_id")
        .filter(F.col("order_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", "order_month")
        .agg(F.count("*").alias("active_customers"))
    )
    cohort_sizes = customer_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month",
        months_since_signup.alias("months_since_signup"),
        "cohort_size",
        "active_customers",
        safe_ratio(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def city_reach(
    customers: DataFrame, orders: DataFrame, activity: DataFrame
) -> DataFrame:
    """Estimate distinct `buyers` and `visitors` per city, counted by customer ID."""
    roles = {
        "buyers": orders.select("customer_id"),
        "visitors": activity.select("customer_id"),
    }
    role_flags = (
        union_with_label(roles, "role")
        .groupBy("customer_id")
        .agg(*(F.bool_or(F.col("role") == role).alias(role) for role in roles))
    )
    city_customers = skew_join(
        customers.select("customer_id", "city"), role_flags, "customer_id"
    )
    sketches = {
        role: _hll_sketch(F.when(F.col(role), F.col("customer_id"))) for role in roles
    }
    return city_customers.groupBy("city").agg(
        *(
            F.hll_sketch_estimate(sketch).alias(role)
            for role, sketch in sketches.items()
        )
    )


def monthly_active_customers(event_dfs: Iterable[DataFrame]) -> DataFrame:
    """Estimate distinct customers per month and over the trailing 12 months.

    Each DataFrame in `event_dfs` holds a customer ID followed by a date or timestamp. IDs are never
    shuffled: each task builds one HLL sketch per month, and a trailing year merges 12 sketches.
    """
    monthly_sketches = (
        stack(
            df.select(df[0].alias("id"), month_start(df[1]).alias("month"))
            for df in event_dfs
        )
        .dropna()
        .groupBy("month")
        .agg(*alias_columns(rows=F.count("*"), sketch=_hll_sketch(F.col("id"))))
    )
    month = F.col("month")
    window_end_month = F.explode(month_starts(month, F.add_months(month, 11)))
    is_end_month = month == F.col("month_start")
    metrics = alias_columns(
        event_rows=F.max(F.when(is_end_month, F.col("rows"))),
        active_customers=F.max(F.when(is_end_month, F.hll_sketch_estimate("sketch"))),
        active_12_months=F.hll_sketch_estimate(F.hll_union_agg("sketch")),
    )
    windows = monthly_sketches.withColumn("month_start", window_end_month).groupBy(
        "month_start"
    )
    return windows.agg(*metrics).dropna(subset="event_rows")


def find_heavy_hitters(activity: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return accounts with at least `min_share` of identified sessions, with estimated counts."""
    heavy_hitters = frequent_values(activity, "customer_id", min_share)
    return heavy_hitters.withColumnsRenamed(
        {"estimate": "sessions", "total": "total_sessions"}
    )


def _hll_sketch(ids: Column) -> Column:
    # HLL sketches ignore empty strings, which are valid IDs here, so prefix every ID.
    return F.hll_sketch_agg(F.concat(F.lit("#"), ids), _HLL_LG_CONFIG_K)
