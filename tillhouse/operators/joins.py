"""Joins that handle skewed keys.

Adaptive query execution only splits a skewed partition when both sides come directly from a
shuffle. Here facts are joined to aggregates, so all rows for a hot key (a guest account, a null id
or a best seller) would stay in one task. These joins handle that skew explicitly.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.session import get_shuffle_partitions

# Each split of a hot key is about one eighth the size of an average shuffle partition.
_SPLITS_PER_PARTITION = 8
_SAMPLED_ROWS_PER_SPLIT = 50


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    how: str = "left",
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    counted_in: str | None = None,
    small: bool = False,
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to a lookup `table` with few rows per key.

    Spark broadcasts the table if it is within the session's broadcast threshold. Otherwise a
    shuffle join is used: rows with a hot key are salted across several partitions, and the matching
    lookup rows are replicated once per salt. Either way, the result equals that of a regular join.

    Args:
        how: `left`, `inner`, `left_semi` or `left_anti`.
        null_safe: whether null join keys match each other.
        keys_from: a cheaper DataFrame with the same keys as `rows`, to sample for hot keys. In a
            chain of lookups, pass the DataFrame at the start of the chain.
        counted_in: the row count column, if `keys_from` is pre-aggregated to one row per key.
        small: force a broadcast join. The caller must ensure the size of `table` is bounded.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be a {how!r} join")
    join_keys = [on] if isinstance(on, str) else list(on)
    if small:
        table = F.broadcast(table)
    elif not _fits_broadcast(table):
        hot_keys_df = find_hot_keys(
            rows if keys_from is None else keys_from, join_keys, counted_in
        )
        if hot_keys_df is not None:
            rows, table = _salt(rows, table, join_keys, hot_keys_df)
            join_keys.append("_salt")

    right_keys = {key: f"_their_{key}" for key in join_keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if null_safe
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    return rows.join(table.withColumnsRenamed(right_keys), conditions, how).drop(
        "_salt", *right_keys.values()
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], counted_in: str | None = None
) -> DataFrame | None:
    """Return the hash and required split count of each key too large for a single split.

    Unless `counted_in` supplies row counts, they are estimated from a sample whose size scales with
    the number of shuffle partitions rather than the data volume.

    The number of hot keys cannot exceed the number of splits, which bounds the data collected and
    broadcast. Sampling affects only partition balance, never the join result. Returns None if
    there are no hot keys.
    """
    spark = rows.sparkSession
    num_splits = _SPLITS_PER_PARTITION * get_shuffle_partitions(spark)
    total_rows = rows.agg(F.sum(counted_in or F.lit(1))).first()[0] or 0
    if total_rows <= num_splits:
        return None
    if counted_in:
        rows = rows.filter(F.col(counted_in) > total_rows // num_splits)
    hashed_df = rows.select(F.xxhash64(*keys), counted_in or F.lit(1)).toDF(
        "_key_hash", "_rows"
    )
    sample_size = (
        total_rows
        if counted_in
        else min(total_rows, num_splits * _SAMPLED_ROWS_PER_SPLIT)
    )
    hot_keys_df = (
        hashed_df.sample(sample_size / total_rows, seed=0)
        .groupBy("_key_hash")
        .agg(F.ceil(F.sum("_rows") * (num_splits / sample_size)).alias("_pieces"))
        .filter(F.col("_pieces") > 1)
        .orderBy(F.desc("_pieces"))
        .limit(num_splits)
    )
    hot_keys = hot_keys_df.collect()
    return create_local_df(spark, hot_keys, hot_keys_df.schema) if hot_keys else None


def join_dimension(
    totals: DataFrame, dimension: DataFrame, on: str, attribute: str
) -> DataFrame:
    """Inner-join per-key totals to one attribute of a dimension that may have duplicate keys.

    The dimension is first aggregated to one row per key and attribute value, with the original row
    count in `copies`. Multiplying a total by `copies` gives the sum over all matching fact and
    dimension pairs without the join fan-out.
    """
    dimension_counts_df = dimension.groupBy(on, attribute).agg(
        F.count("*").alias("copies")
    )
    return totals.join(dimension_counts_df, on)


def _fits_broadcast(table: DataFrame) -> bool:
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= threshold


def _salt(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    # Cast the keys first: equal values only produce the same hash if their types match.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )
    num_splits = F.col("_pieces")

    def with_split_counts(df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(hot_keys_df), key_hash == F.col("_key_hash"), "left")

    # Use a hash instead of a random number so the salt is deterministic across task retries.
    # Including the partition id distributes exact duplicate rows across salts.
    hashable_cols = [
        name
        for name, dtype in rows.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    hash_bucket = F.pmod(F.xxhash64(F.spark_partition_id(), *hashable_cols), num_splits)
    row_salt = F.when(num_splits.isNotNull(), hash_bucket).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(num_splits, F.lit(1)) - 1)
    )
    return (
        with_split_counts(rows).select(*rows.columns, row_salt.alias("_salt")),
        with_split_counts(table).select(*table.columns, exploded_salts.alias("_salt")),
    )
