"""Date and timestamp expressions that are independent of the session time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}"


def date_key(moment: Column) -> Column:
    """Convert a date or timestamp to an integer yyyyMMdd date key."""
    date_col = moment.cast("date")
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def month_name(date_col: Column) -> Column:
    """Return the full English month name, without padding."""
    return F.date_format(date_col, "MMMM")


def date_parts(date_col: Column) -> list[Column]:
    """Split a date into `day`, `month`, `month_name`, `quarter` and `year` columns."""
    return [
        F.dayofmonth(date_col).alias("day"),
        F.month(date_col).alias("month"),
        month_name(date_col).alias("month_name"),
        F.quarter(date_col).alias("quarter"),
        F.year(date_col).alias("year"),
    ]


def month_start(moment: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(moment.cast("date"), "month")


def month_starts(start: Column, end: Column) -> Column:
    """Return an array of month start dates, from the month of `start` through that of `end`."""
    return F.sequence(month_start(start), month_start(end), F.expr("INTERVAL 1 MONTH"))


def days_since(date_col: Column, as_of: date) -> Column:
    """Return the number of days from `date_col` to `as_of`, negative for dates after `as_of`."""
    return F.datediff(F.lit(as_of), date_col)


def parse_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return F.when(text.rlike(_DATE_PATTERN + r"\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null for invalid input."""
    well_formed = text.rlike(_DATE_PATTERN + r" \d{2}:\d{2}:\d{2}\z")
    return F.when(well_formed, text.try_cast("timestamp_ntz"))
