"""Deterministic sampling based only on a seed and row values, independent of partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import with_row_number


def sample_rows(df: DataFrame, keys: Sequence[str], n: int, seed: int) -> DataFrame:
    """Return a uniform random sample of exactly `n` rows, or all rows if there are fewer."""
    return df.orderBy(*_random_sort_keys(keys, seed)).limit(n)


def with_random_row_number(
    df: DataFrame, keys: Sequence[str], seed: int, output_col: str
) -> DataFrame:
    """Add 1-based row numbers in random order, which can be used for exact-size splits."""
    return with_row_number(df, _random_sort_keys(keys, seed), output_col)


def _random_sort_keys(keys: Sequence[str], seed: int) -> list[Column | str]:
    return [F.xxhash64(F.lit(seed), *keys), *keys]
