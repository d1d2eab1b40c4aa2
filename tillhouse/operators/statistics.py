"""Medians, frequent values and z-scores over full tables."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import alias_columns
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_running_total

# Number of input partitions whose sketches are merged by a single task.
_SKETCHES_PER_TASK = 64


def exact_median(df: DataFrame, key: str, value_col: str, output_col: str) -> DataFrame:
    """Return the median of non-null values per `key`, averaging the middle two for an even count.

    Spark's built-in `median` gathers all of a group's values in one task. This instead counts and
    range-sorts the distinct values, then uses cumulative counts to locate the middle positions.
    """
    counts_df = (
        df.dropna(subset=value_col)
        .groupBy(key, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    positions_df = with_running_total(counts_df, [key, value_col], "_rows", "_last")
    positions_df = positions_df.withColumn(
        "_first", F.col("_last") - F.col("_rows") + 1
    )
    bounds_sum = F.min("_first") + F.max("_last")
    midpoints_df = positions_df.groupBy(key).agg(
        F.shiftright(bounds_sum, 1).alias("_lower"),
        F.shiftright(bounds_sum + 1, 1).alias("_upper"),
    )
    return (
        skew_join(positions_df, midpoints_df, key, how="inner", null_safe=True)
        .filter(
            (F.col("_first") <= F.col("_upper")) & (F.col("_last") >= F.col("_lower"))
        )
        .groupBy(key)
        .agg((F.min(value_col) / 2 + F.max(value_col) / 2).alias(output_col))
    )


def frequent_values(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Return values that occur in at least a `min_support` fraction of the non-null rows.

    `estimate` is the value's approximate row count, and `total` is the non-null row count.

    Fixed-size frequent-item sketches are shuffled instead of the values. The frequency error is
    below a quarter of `min_support`, and the reporting threshold is three quarters of it. Values
    that reach `min_support` are therefore always included, and those below half of it never are.
    """
    non_null_df = df.select(column).dropna()
    total_rows = non_null_df.count()
    top_k = math.ceil(10 / min_support)
    sketch = F.call_function(
        "approx_top_k", F.col(column), F.lit(top_k), F.lit(3 * top_k)
    )
    return (
        non_null_df.withColumn(
            "_lane", F.floor(F.spark_partition_id() / _SKETCHES_PER_TASK)
        )
        .groupBy("_lane")
        .agg(sketch.alias("_top"))
        .select(F.inline("_top"))
        .groupBy(F.col("item").alias(column))
        .agg(F.sum("count").alias("estimate"))
        .filter(F.col("estimate") >= 0.75 * min_support * total_rows)
        .withColumn("total", F.lit(total_rows).cast("long"))
    )


def z_scores(
    df: DataFrame, columns: Mapping[str, Column], sample: bool
) -> list[Column]:
    """Return expressions that standardize each column to zero mean and unit variance over `df`.

    Constant columns map to 0. Uses the sample standard deviation if `sample` is true, and the
    population standard deviation otherwise.
    """
    stddev = F.stddev_samp if sample else F.stddev_pop
    stats_exprs = {
        name: F.struct(
            *alias_columns(
                mean=F.avg(column),
                spread=stddev(column),
                varies=F.min(column) < F.max(column),
            )
        )
        for name, column in columns.items()
    }
    stats_row = df.agg(*alias_columns(**stats_exprs)).first()
    return [
        ((column - stats.mean) / stats.spread if stats.varies else F.lit(0.0)).alias(
            name
        )
        for (name, column), stats in zip(columns.items(), stats_row)
    ]
