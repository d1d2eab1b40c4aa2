"""Row numbers, running totals and top-N selection.

An unpartitioned window runs in a single task. For full tables, these operators instead
range-partition the data, compute within each partition, and add an offset for preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.runtime.scratch import materialize

Order = Sequence[str | Column]

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Order, output_col: str, after: int = 0
) -> DataFrame:
    """Prepend a column of consecutive row numbers in sort order, starting at `after` + 1."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    row_number = (
        _partition_offset(partitioned_df, F.count("*")) + F.col("_index") + (after + 1)
    )
    return partitioned_df.select(row_number.alias(output_col), *df.columns)


def with_running_total(
    df: DataFrame, order_by: Order, count_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of `count_col` in sort order, including the current row."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    local_running_total = F.sum(count_col).over(
        Window.partitionBy("_range").orderBy("_index")
    )
    running_total = (
        _partition_offset(partitioned_df, F.sum(count_col)) + local_running_total
    )
    return partitioned_df.select(*df.columns, running_total.alias(output_col))


def rank_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort a DataFrame of any size and add its row numbers as `rank_no`."""
    ranked_df = with_row_number(df, order_by, "rank_no")
    return ranked_df.select(*df.columns, F.col("rank_no").cast("int")).orderBy(
        "rank_no"
    )


def rank_summary(summary_df: DataFrame, order_by: Order) -> DataFrame:
    """Rank like `rank_rows`, but in a single task. Intended for reports with a fixed row count."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return summary_df.withColumn("rank_no", row_number).orderBy("rank_no")


def top_n(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first `n` rows in sort order, with `rank_no`. Each task keeps only its top `n`."""
    return rank_summary(df.orderBy(*order_by).limit(n), order_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, output_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, with their row number in `output_col`.

    Spark applies the row number limit both before and after the shuffle, so each task shuffles at
    most `n` rows even for a skewed group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def _range_partition_and_sort(df: DataFrame, order_by: Order) -> DataFrame:
    # Break ties by source partition id so a large group of tied rows can span several partitions.
    # Materialize the result because range boundaries are sampled and could change if recomputed.
    sorted_df = df.withColumn("_origin", F.spark_partition_id()).orderBy(
        *order_by, "_origin"
    )
    return materialize(
        sorted_df.select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().bitwiseAND(_INDEX_MASK).alias("_index"),
        )
    )


def _partition_offset(partitioned_df: DataFrame, agg_expr: Column) -> Column:
    # Only one value per shuffle partition is collected to the driver.
    totals_by_partition = dict(partitioned_df.groupBy("_range").agg(agg_expr).collect())
    totals = (
        totals_by_partition.get(i) or 0
        for i in range(max(totals_by_partition, default=0))
    )
    offsets = ",".join(map(str, accumulate(totals, initial=0)))
    return F.split(F.lit(offsets), ",").cast("array<bigint>")[F.col("_range")]
