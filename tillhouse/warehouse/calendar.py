"""The date dimension. It has one row per day, so it stays small regardless of fact table size."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, date_parts
from tillhouse.operators.frames import alias_columns, stack, union_with_label
from tillhouse.runtime.jobs import create_local_df
from tillhouse.schemas import DATE, TEXT, build_schema
from tillhouse.sources.store import TableStore

# Sessions and tickets begin before the first order, so the calendar is extended to this range.
EXTENDED_DATE_RANGE = (date(2015, 1, 1), date(2019, 12, 31))


def build_order_calendar(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last order, or no rows if none has a date."""
    return _generate_calendar_rows(
        orders.agg(*alias_columns(first=F.min("order_date"), last=F.max("order_date")))
    )


def build_fixed_calendar(
    spark: SparkSession, date_range: tuple[date, date] = EXTENDED_DATE_RANGE
) -> DataFrame:
    """Return one row per day in the inclusive date range."""
    return _generate_calendar_rows(
        create_local_df(spark, [date_range], build_schema(first=DATE, last=DATE))
    )


def find_missing_days(days: DataFrame, calendar: DataFrame) -> DataFrame:
    return days.join(calendar, "date_key", "left_anti")


def insert_missing_days(store: TableStore, days: DataFrame) -> None:
    """Insert the days missing from `dim_date`, leaving existing rows unchanged."""
    if store.exists("dim_date"):
        days = find_missing_days(days, store.read("dim_date"))
    store.append("dim_date", days)


def compute_calendar_coverage(
    fact_dates: Mapping[str, DataFrame],
    initial_calendar: DataFrame,
    extended_calendar: DataFrame,
) -> DataFrame:
    """Count each fact's rows dated outside the initial calendar and outside the extended one.

    Each DataFrame in `fact_dates` has a single column: the fact's date or timestamp.
    """
    date_keys_by_fact = {
        fact: dates.select(date_key(dates[0]).alias("date_key"))
        for fact, dates in fact_dates.items()
    }
    daily_counts = (
        union_with_label(date_keys_by_fact, "fact")
        .groupBy("fact", "date_key")
        .agg(F.count("*").alias("rows"))
        .join(
            initial_calendar.select("date_key", F.lit(True).alias("in_first")),
            "date_key",
            "left",
        )
        .join(
            extended_calendar.select("date_key", F.lit(True).alias("in_widened")),
            "date_key",
            "left",
        )
    )
    fact_names_df = create_local_df(
        initial_calendar.sparkSession, zip(fact_dates), build_schema(fact=TEXT)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("rows"))))

    has_date = F.col("date_key").isNotNull()
    is_outside_extended = has_date & F.col("in_widened").isNull()
    metrics = alias_columns(
        total_rows=F.zeroifnull(F.sum("rows")),
        undated_rows=count_rows_where(~has_date),
        rows_outside_first=count_rows_where(has_date & F.col("in_first").isNull()),
        rows_outside_widened=count_rows_where(is_outside_extended),
        days_outside_widened=F.count_if(is_outside_extended),
    )
    return stack([daily_counts, fact_names_df]).groupBy("fact").agg(*metrics)


def _generate_calendar_rows(date_range_df: DataFrame) -> DataFrame:
    full_date = F.col("full_date")
    days = date_range_df.select(
        F.explode(F.sequence("first", "last")).alias("full_date")
    )
    return days.select(
        date_key(full_date).alias("date_key"), full_date, *date_parts(full_date)
    )
