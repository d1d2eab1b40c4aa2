"""Profile raw tables for missing values and duplicate keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import explode_records, clear_nan, alias_columns
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.scratch import materialize


def count_missing_values(df: DataFrame) -> DataFrame:
    """Compute `null_count` and `total_rows` in one pass for each column containing null or NaN."""

    def profile_column(column: str) -> list[Column]:
        null_count = F.count_if(F.col(column).isNull())
        return alias_columns(
            column_name=F.lit(column), null_count=null_count, total_rows=F.count("*")
        )

    return (
        clear_nan(df)
        .select(explode_records(map(profile_column, df.columns)))
        .filter(F.col("null_count") > 0)
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys, flagged as `conflicting` when their rows differ.

    Keys are counted first so that full rows are compared only for duplicate keys.
    """
    counts_df = df.dropna(subset=key).groupBy(key).count()
    duplicate_keys_df = materialize(counts_df.filter(F.col("count") > 1).select(key))
    return (
        skew_join(df.dropna(subset=key), duplicate_keys_df, key, how="left_semi")
        .groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(key).alias("natural_key"))
        .agg(*alias_columns(row_count=F.sum("_copies"), distinct_rows=F.count("*")))
        .withColumn("conflicting", F.col("distinct_rows") > 1)
    )
