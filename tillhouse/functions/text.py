"""Column expressions for cleaning and formatting strings."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def normalize_for_matching(text: Column) -> Column:
    """Normalize user-entered text for matching: trim spaces, lowercase, and map empty to null."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def format_amount(value: Column, decimals: int, grouped: bool = False) -> Column:
    """Format a number with fixed decimal places, rounding its exact value half to even."""
    formatted = F.format_number(value, decimals)
    return formatted if grouped else F.replace(formatted, F.lit(","))


def join_lines(lines: Column, fallback: str) -> Column:
    """Join an array of lines with newlines, or return `fallback` if the array is empty or null."""
    return F.when(F.size(lines) > 0, F.array_join(lines, "\n")).otherwise(fallback)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each `{name}` placeholder with the matching column, rendering nulls as `None`."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name:
            parts.append(F.coalesce(values[name].cast("string"), F.lit("None")))
    return F.concat(*parts)
