import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_multiset
from tests.support.spark import executed_plans, create_df, get_physical_plan, settings
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import find_hot_keys, skew_join
from tillhouse.operators.ordering import (
    top_n_per_group,
    with_row_number,
    with_running_total,
)
from tillhouse.operators.sampling import with_random_row_number, sample_rows
from tillhouse.operators.statistics import exact_median, frequent_values, z_scores
from tillhouse.runtime.scratch import materialize

ROWS = 6_000


@pytest.fixture
def all_partitions(spark):
    """Disable AQE coalescing so small shuffles use all partitions, as large ones would."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed(spark):
    """A DataFrame where a third of the rows share one hot key and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    return spark.range(ROWS, numPartitions=24).select(key.alias("key"))


def largest_partition_share(df, partition_col):
    return (
        max(row["count"] for row in df.groupBy(partition_col).count().collect())
        / df.count()
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(
    spark, skewed, without_broadcasts, how, null_safe
):
    lookup_df = create_df(
        spark, "key string, value int", ("hot", 1), ("hot", 2), (None, 3), ("4", 4)
    )
    renamed_df = lookup_df.withColumnRenamed("key", "other")
    condition = (
        F.col("key").eqNullSafe(F.col("other"))
        if null_safe
        else F.col("key") == F.col("other")
    )
    expected_df = skewed.join(renamed_df, condition, how).drop("other")
    assert collect_multiset(
        skew_join(skewed, lookup_df, "key", how=how, null_safe=null_safe)
    ) == collect_multiset(expected_df)


def test_skew_join_distributes_hot_and_null_keys(
    skewed, without_broadcasts, all_partitions
):
    joined_df = skew_join(
        skewed, skewed.groupBy("key").agg(F.count("*").alias("rows")), "key"
    )
    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == ROWS
    assert max(partition_sizes) < ROWS / 4


def test_skew_join_matches_hot_keys_across_integer_types(spark, without_broadcasts):
    df = spark.range(500, numPartitions=8).select(F.lit(7).alias("key"), "id")
    lookup_df = create_df(
        spark, "key long, value string", (7, "seven"), (2**40, "large")
    )
    assert skew_join(df, lookup_df, "key", how="inner").count() == 500


def test_small_table_is_broadcast_without_salting(spark, skewed):
    plan = get_physical_plan(
        skew_join(skewed, create_df(spark, "key string, value int", ("hot", 1)), "key")
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert find_hot_keys(spark.range(ROWS), ["id"]) is None


def test_find_hot_keys_pushes_down_filter_on_precomputed_counts(spark):
    # 640 rows over 64 salt buckets gives a hot-key threshold of 10 rows.
    rows = [(None, 319), ("hot", 300), ("warm", 11), ("fits", 10), ("unused", 0)]
    counts_df = materialize(create_df(spark, "key string, rows long", *rows))
    with executed_plans(spark) as plans:
        hot_keys_df = find_hot_keys(counts_df, ["key"], counted_in="rows")
    assert sorted(row["_pieces"] for row in hot_keys_df.collect()) == [2, 30, 32]
    assert "GreaterThan(rows,10)" in plans[-1]


def test_rows_are_numbered_in_order_across_partitions(skewed, all_partitions):
    numbered_df = with_row_number(skewed, ["key"], "number", after=10)
    rows = sorted(numbered_df.collect())
    assert [row.number for row in rows] == list(range(11, ROWS + 11))
    keys = [row.key or "" for row in rows]
    assert keys == sorted(keys)
    assert (
        largest_partition_share(
            numbered_df.withColumn("file", F.input_file_name()), "file"
        )
        < 1 / 4
    )


def test_running_total_across_partitions(spark, all_partitions):
    df = spark.range(500).withColumn("weight", F.col("id") % 7).repartition(5)
    totals = sorted(with_running_total(df, ["id"], "weight", "total").collect())
    assert [row.total for row in totals] == list(accumulate(n % 7 for n in range(500)))


def test_window_group_limit_is_applied_before_shuffle(skewed):
    df = skewed.withColumn("length", F.length("key"))
    after_shuffle, before_shuffle = get_physical_plan(
        top_n_per_group(df, ["key"], ["length"], 5, "no")
    ).split("Exchange hashpartitioning")
    assert "WindowGroupLimit" in before_shuffle
    assert "WindowGroupLimit" in after_shuffle


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_and_shuffle(num_partitions, seed):
        df = spark.range(200).repartition(num_partitions)
        shuffled_df = with_random_row_number(df, ["id"], seed, "number")
        return collect_multiset(sample_rows(df, ["id"], 20, seed)), collect_multiset(
            shuffled_df
        )

    assert (
        sample_and_shuffle(1, seed=42)
        == sample_and_shuffle(7, seed=42)
        != sample_and_shuffle(7, seed=43)
    )


def test_exact_median_matches_brute_force(spark, without_broadcasts, all_partitions):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), rng.randrange(-50, 400) / 4)
        for _ in range(900)
    ]
    rows += [("one", 2.0), ("pair", 1.0), ("pair", 2.0), ("ties", 5.0), ("ties", 5.0)]
    values_by_key = defaultdict(list)
    for key, value in rows:
        values_by_key[key].append(value)

    df = create_df(
        spark, "key string, value double", *rows, ("a", None), ("none", None)
    )
    medians = dict(exact_median(df, "key", "value", "median").collect())
    assert medians == {
        key: statistics.median(group) for key, group in values_by_key.items()
    }


def test_frequent_values_stay_within_error_bounds_when_sketches_overflow(spark):
    heavy_hitter = F.floor(F.sqrt(F.col("id") % 1000))
    value = F.when(F.col("id") % 5 < 2, heavy_hitter).otherwise(F.col("id") + 100)
    df = spark.range(200_000, numPartitions=70).select(value.alias("value"))
    exact_counts = Counter(df.toArrow()["value"].to_pylist())

    estimates = {
        row.value: row.estimate for row in frequent_values(df, "value", 0.01).collect()
    }
    required, allowed = (
        {v for v, count in exact_counts.items() if count >= min_count}
        for min_count in (2_000, 1_000)
    )
    assert required and required <= estimates.keys() <= allowed
    assert all(
        abs(estimate - exact_counts[value]) <= 500
        for value, estimate in estimates.items()
    )


def test_z_scores_of_varying_and_constant_columns(spark):
    df = create_df(spark, "x double, same double", (1.0, 0.1), (2.0, 0.1), (3.0, 0.1))
    score_cols = z_scores(df, {name: F.col(name) for name in df.columns}, sample=True)
    assert sorted(map(tuple, df.select(*score_cols).collect())) == [
        (-1, 0),
        (0, 0),
        (1, 0),
    ]


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1400))]
    edges += [(2001, 2002), (2002, 2003), (2003, 2001), (2002, 2001), (3000, 3000)]

    components_df = connected_components(
        create_df(spark, "a int, b int", *edges), "a", "b"
    )
    expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
        [*range(1001, 1400), 1999], 1000
    )
    assert sorted(components_df.collect()) == sorted(
        (expected | {2002: 2001, 2003: 2001}).items()
    )
