"""DataFrame and column helpers that do not require a shuffle."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import is_set, nan_to_null


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def union_with_label(frames: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames like `stack`, prepending a `label_col` column with each one's name."""
    return stack(
        df.select(F.lit(name).alias(label_col), "*") for name, df in frames.items()
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def explode_records(records: Iterable[Iterable[Column]]) -> Column:
    """Return a generator column for `select` that expands each row into one row per record."""
    return F.inline(F.array(*(F.struct(*record) for record in records)))


def quote_identifier(name: str) -> str:
    """Backtick-quote a column or table name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def clear_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns(
        {name: nan_to_null(F.col(quote_identifier(name))) for name in float_cols}
    )


def coerce_flags(df: DataFrame, flag_cols: Iterable[str]) -> DataFrame:
    """Convert numeric flag columns to non-null booleans."""
    return df.withColumns({name: is_set(F.col(name)) for name in flag_cols})
