"""Assigns groups of rows to shards, balancing several load metrics at once.

Uses the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011): in
descending size order, each group goes to the shard whose residual capacity has the highest dot
product with its load. Groups are packed in size tiers, largest first. The actual capacity left by
earlier tiers is split among lanes, which are tasks that pack a tier in parallel. Lanes are
independent and may all choose the same shard, so tiers with larger groups get fewer lanes.
"""

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    column,
    group_into_tasks,
    unpack_row,
    to_utf8_bytes,
    pack_row,
    word_count,
)
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.runtime.scratch import materialize

# Load columns added by `with_document_metrics`, mapped to their balancing weights.
DOCUMENT_LOAD_WEIGHTS = {"size": 16.0, "n_tokens": 1.0, "n_rows": 1.0}

_ID_BYTES = 8

# In a multi-lane tier, one group from each lane totals less than this fraction of a shard.
_LARGE_GROUP_FRACTION = 1 / 64

# Factor by which group size shrinks and the lane limit grows from one tier to the next.
_TIER_RATIO = 4


def with_document_metrics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `size` (UTF-8 bytes plus 8 for the id), `n_tokens` (word count), `n_rows` and `digest`.

    Identical texts have the same digest. Null text is treated as empty.
    """
    return documents.withColumns(
        {
            "size": F.length(to_utf8_bytes(text_column)).cast("long") + _ID_BYTES,
            "n_tokens": word_count(text_column),
            "n_rows": F.lit(1),
            "digest": F.unhex(F.sha2(to_utf8_bytes(text_column), 256)),
        }
    )


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    *,
    loads: Mapping[str, float] = DOCUMENT_LOAD_WEIGHTS,
    group_column: str = "digest",
    id_column: str = "doc_id",
    lane_groups: int = 20_000,
) -> DataFrame:
    """Add `shard` and `slot`, a 0-based row number within the shard ordered by id, nulls first.

    Groups are never split, so a group larger than the target load overfills its shard. Null keys
    form one group, null loads count as 0, and duplicate rows each get a slot. With fewer groups
    than shards, some shards stay empty. The result is deterministic regardless of input order.
    Existing `shard` and `slot` columns are replaced and all others are preserved. Empty input
    returns an empty DataFrame.

    Args:
        loads: columns whose sums are balanced across shards, mapped to their weights.
        lane_groups: target number of groups per packing task. Tiers of large groups use fewer
            lanes, with up to about 256 groups per shard and load column in each lane.
    """
    if num_shards < 1 or not loads or min(loads.values()) <= 0:
        raise ValueError(
            "there must be a shard and a load, and weights must be positive"
        )
    load_cols = [f"load_{i}" for i in range(len(loads))]
    load_sums = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in load_cols]
    loads_df = rows.select(column(group_column), *map(column, loads)).toDF(
        "group", *load_cols
    )
    groups_df = materialize(
        loads_df.groupBy("group").agg(F.count("*").alias("members"), *load_sums)
    )
    num_groups, *totals = groups_df.agg(F.count("*"), *load_sums).first()
    target_loads = np.array([total or 1 for total in totals], float) / num_shards
    weights = np.array(list(loads.values()))

    def pack_tier(
        tier_df: DataFrame, num_lanes: int, capacity: np.ndarray
    ) -> DataFrame:
        def pack_lane(lane: pa.Table) -> pa.Table:
            lane = lane.sort_by("draw")
            sizes = (
                np.column_stack([lane[name].to_numpy() for name in load_cols])
                / target_loads
            )
            shard_ids = pack_bins(
                sizes, capacity, weights, first=lane["task"][0].as_py() % num_shards
            )
            return lane.select(columns).append_column("shard", pa.array(shard_ids))

        columns = tier_df.columns
        schema = tier_df.withColumn("shard", F.lit(0)).schema
        hashed_df = tier_df.withColumn("draw", F.xxhash64("group"))
        return materialize(
            group_into_tasks(hashed_df, "group", num_lanes).applyInArrow(
                pack_lane, schema
            )
        )

    load_fractions = [
        F.col(name) / float(target) for name, target in zip(load_cols, target_loads)
    ]
    tier = _size_tier(
        F.greatest(F.lit(0.0), *load_fractions), num_groups // lane_groups + 1
    )
    tiered_df = groups_df.withColumn("tier", tier)
    capacity = np.ones((num_shards, len(load_cols)))
    row_counts = np.zeros(num_shards, np.int64)
    packed_tiers = []
    for tier_index, group_count in sorted(
        tiered_df.groupBy("tier").count().collect()
    ) or [(0, 0)]:
        num_lanes = min(_TIER_RATIO**tier_index, group_count // lane_groups + 1)
        packed_df = pack_tier(
            groups_df.filter(tier == tier_index), num_lanes, capacity.copy()
        )
        for shard, added_rows, *added_loads in (
            packed_df.groupBy("shard").agg(F.sum("members"), *load_sums).collect()
        ):
            row_counts[shard] += added_rows
            capacity[shard] -= np.array(added_loads, float) / target_loads
        packed_tiers.append(packed_df)
    assignments_df = reduce(DataFrame.union, packed_tiers)

    shard_offsets = np.cumsum(row_counts) - row_counts
    keyed_df = rows.select(
        pack_row(rows),
        column(group_column).alias("group"),
        column(id_column).alias("id"),
    )
    sharded_df = skew_join(
        keyed_df, assignments_df.select("group", "shard"), "group", null_safe=True
    )
    numbered_df = with_row_number(
        sharded_df, ["shard", "id", "group"], "number", after=-1
    )
    slot = F.col("number") - F.lit(shard_offsets)[F.col("shard")]
    return unpack_row(numbered_df.withColumn("slot", slot), ["shard", "slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file name order matching slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def pack_bins(
    sizes: np.ndarray, capacity: np.ndarray, weights: np.ndarray, first: int = 0
) -> np.ndarray:
    """Return each item's bin index. `capacity` is relative and is scaled to the total item size.

    Ties are broken starting from bin `first`, so that lanes do not all favour the same bin.
    """
    free_capacity = np.maximum(np.roll(capacity, -first, axis=0), 0)
    residual = (
        free_capacity * sizes.sum(axis=0) / np.maximum(free_capacity.sum(axis=0), 1e-12)
    )
    bins = np.empty(len(sizes), np.int32)
    weighted_sizes = sizes * weights
    for item in np.argsort(-weighted_sizes.sum(axis=1), kind="stable"):
        bins[item] = best_bin = (
            np.maximum(residual, 0) @ weighted_sizes[item]
        ).argmax()
        residual[best_bin] -= sizes[item]
    return (bins + first) % len(capacity)


def _size_tier(shard_fraction: Column, max_lanes: int) -> Column:
    """Return the tier of a group given its fraction of a shard. The last tier allows `max_lanes`."""
    tier, lane_limit = F.lit(0), 1
    while lane_limit < max_lanes:
        lane_limit *= _TIER_RATIO
        tier += (shard_fraction < _LARGE_GROUP_FRACTION / lane_limit).cast("int")
    return tier
