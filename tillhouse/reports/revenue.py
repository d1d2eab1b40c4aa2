"""Revenue reports. An order's `price` is its total revenue, regardless of quantity."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, month_starts
from tillhouse.functions.numbers import indicator
from tillhouse.operators.frames import explode_records, alias_columns, stack
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.ordering import rank_rows, top_n
from tillhouse.schemas import CUSTOMER_IDENTITY, MONEY_TOTAL

GRAINS = ("month", "quarter", "year")


def category_totals(
    orders: DataFrame, products: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate revenue and order counts by category and any order columns in `group_cols`.

    Orders with no matching product are dropped. A duplicate product ID fans out, so its orders are
    counted once per product row.
    """
    per_product = orders.groupBy("product_id", *group_cols).agg(
        *alias_columns(revenue=F.sum("price"), orders=F.count("order_id"))
    )
    totals = alias_columns(
        total_revenue=F.sum(F.col("revenue") * F.col("copies")).cast(MONEY_TOTAL),
        total_orders=F.sum(F.col("orders") * F.col("copies")),
    )
    joined = join_dimension(per_product, products, "product_id", "category")
    return joined.groupBy("category", *group_cols).agg(*totals)


def category_ranking(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank `category_totals` by descending revenue."""
    sort_keys = [F.desc_nulls_first("total_revenue"), "category"]
    return rank_rows(category_totals(orders, products), sort_keys)


def top_cities(orders: DataFrame, customers: DataFrame, limit: int = 15) -> DataFrame:
    """Return the top cities by revenue, with exact buyer counts."""
    per_customer = orders.groupBy("customer_id").agg(F.sum("price").alias("revenue"))
    totals = alias_columns(
        total_revenue=F.sum(F.col("revenue") * F.col("copies")).cast(MONEY_TOTAL),
        customers=F.count("*"),
    )
    joined = join_dimension(per_customer, customers, "customer_id", "city")
    per_city = joined.groupBy("city").agg(*totals)
    return top_n(per_city, [F.desc_nulls_first("total_revenue"), "city"], limit)


def reconcile_revenue(
    orders: DataFrame, products: DataFrame, customers: DataFrame
) -> DataFrame:
    """Reconcile four revenue totals against raw orders, showing dropped and overcounted revenue."""
    revenue = F.sum("price").alias("revenue")
    has_date = F.col("order_date").isNotNull().alias("dated")
    product_counts = products.groupBy("product_id").agg(F.count("*").alias("rows"))
    by_product = orders.groupBy("product_id", has_date).agg(revenue)
    by_product = by_product.join(product_counts, "product_id", "left")

    customer_counts = (
        customers.groupBy(*CUSTOMER_IDENTITY)
        .agg(F.count("*").alias("copies"))
        .groupBy("customer_id")
        .agg(*alias_columns(rows=F.sum("copies"), identities=F.count("*")))
    )
    by_customer = orders.groupBy("customer_id").agg(revenue)
    by_customer = by_customer.join(customer_counts, "customer_id", "left")

    row_count = F.col("rows")
    in_final_fact = indicator(F.col("dated") & row_count.isNotNull())
    return stack(
        [
            _reconciliation_rows(
                by_product, {"final_fact": in_final_fact, "category_report": row_count}
            ),
            _reconciliation_rows(
                by_customer, {"city_report": row_count, "headline": F.col("identities")}
            ),
        ]
    )


def calendar_rollup(orders: DataFrame) -> DataFrame:
    """Roll up revenue, orders and exact buyer counts by month, quarter and year.

    Includes prior-year revenue. Every period between the first and last order gets a row, even if
    it has no orders.
    """
    dated_orders = orders.dropna(subset="order_date")
    month = F.col("month")
    exploded_periods = explode_records(
        alias_columns(grain=F.lit(grain), period_start=F.trunc(month, grain))
        for grain in GRAINS
    )
    month_range = dated_orders.agg(
        month_starts(F.min("order_date"), F.max("order_date")).alias("months")
    )
    date_spine = month_range.select(F.explode("months").alias("month")).select(
        exploded_periods
    )

    per_buyer = (
        dated_orders.withColumn("month", month_start(F.col("order_date")))
        .select(exploded_periods, "customer_id", "order_id", "price")
        .groupBy("grain", "period_start", "customer_id")
        .agg(*alias_columns(revenue=F.sum("price"), orders=F.count("order_id")))
    )
    totals = alias_columns(
        total_revenue=F.zeroifnull(F.sum("revenue")).cast(MONEY_TOTAL),
        total_orders=F.zeroifnull(F.sum("orders")),
        buyers=F.count("customer_id"),
    )
    per_period = (
        stack([per_buyer, date_spine]).groupBy("grain", "period_start").agg(*totals)
    )

    # The date spine has no gaps, so the previous period with the same start month is a year earlier.
    yoy_window = Window.partitionBy("grain", F.month("period_start")).orderBy(
        "period_start"
    )
    return per_period.withColumn(
        "prior_year_revenue", F.lag("total_revenue").over(yoy_window)
    )


def _reconciliation_rows(
    totals: DataFrame, multipliers: Mapping[str, Column]
) -> DataFrame:
    def sum_revenue(multiplier: Column) -> Column:
        return F.zeroifnull(F.sum(F.col("revenue") * multiplier)).cast(MONEY_TOTAL)

    def build_record(measure: str, multiplier: Column) -> list[Column]:
        return alias_columns(
            measure=F.lit(measure),
            raw_revenue=sum_revenue(F.lit(1)),
            lost_revenue=sum_revenue(indicator(multiplier == 0)),
            extra_revenue=sum_revenue(F.greatest(multiplier - 1, F.lit(0))),
            reported_revenue=sum_revenue(multiplier),
        )

    records = (
        build_record(measure, F.zeroifnull(expr))
        for measure, expr in multipliers.items()
    )
    return totals.select(explode_records(records))
