"""Near-duplicate detection with SimHash (Charikar, 2002), using a self-join of binary tries.

Two fingerprints within Hamming distance d match on all but at most d bit blocks. For each choice of
matching blocks, the trie of distinct fingerprints can therefore be partitioned into subtries that
tasks join independently. An oversized subtrie is split into slices, and each pair of slices forms a
trie. A task emits at most one edge per fingerprint, to its component leader, rather than all pairs.
"""

from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import find_run_starts
from tillhouse.llm.frames import (
    compute_num_groups,
    group_into_tasks,
    deduplicate_by_row_key,
    row_key,
    spread,
    to_utf8_bytes,
)
from tillhouse.llm.hamming_trie import BITS, Tries, union_components
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.scratch import materialize

_SEED = 42
_EDGES_SCHEMA = "node long, leader long"
_TYPICAL_SUBTRIE_SIZE = 64
_VALUES_PER_TASK = 1 << 15
_SHINGLES_PER_CHUNK = 50_000


def simhash(text_column: str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit fingerprint, setting each bit that is set in over half the shingle hashes.

    Shingles are word n-grams with A-Z lowercased, joined by spaces and hashed by XXH64 with seed
    42, duplicates included. A text with fewer than `shingle_words` words forms a single shingle.
    A text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return compute_fingerprints(to_utf8_bytes(text_column))


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id` (the smallest id in its component).

    Fingerprints are connected if they differ in at most `max_distance` bits. Null and empty texts
    have fingerprint 0, which is matched like any other. `component_id` is null only if every id in
    the component is null. Each row is fingerprinted on its own untruncated text, even if it shares
    an id with another row. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprinted_df, clusters_df = _cluster_documents(
        documents, shingle_words, max_distance, id_column, text_column
    )
    component_ids_df = materialize(
        clusters_df.groupBy("leader").agg(F.min("best.key.id").alias("component_id"))
    )
    labeled_df = skew_join(clusters_df.drop("best"), component_ids_df, "leader").drop(
        "leader"
    )
    return skew_join(fingerprinted_df, labeled_df, "fingerprint").select(
        F.col("key.id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, choosing the smallest id."""
    _, clusters_df = _cluster_documents(
        documents, shingle_words, max_distance, id_column, text_column
    )
    retained_keys_df = (
        clusters_df.groupBy("leader")
        .agg(F.min("best")["key"].alias("key"))
        .select("key")
    )
    return deduplicate_by_row_key(documents, retained_keys_df, id_column, text_column)


def hamming_components(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    slice_values: int = 1 << 14,
    task_links: int = 1 << 21,
) -> DataFrame:
    """Map each distinct `fingerprint` (`node`) to the smallest one in its component (`leader`).

    No rows are returned for the leaders themselves.

    Args:
        slice_values: Approximate number of fingerprints per slice of an oversized subtrie.
        task_links: Approximate number of edges each task merges before the global connected
            components pass.
    """
    if not 0 <= max_distance < BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {BITS // 2 - 1}")
    num_fingerprints = fingerprints.count()
    masks = _blocking_masks(num_fingerprints, max_distance)
    subtrie_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    keyed_df = fingerprints.select(
        "fingerprint", F.explode(F.array(*subtrie_keys)).alias("subtrie")
    )
    slice_counts_df = keyed_df.groupBy("subtrie").agg(
        F.ceil(F.count("*") / slice_values).alias("slices")
    )
    sliced_df = skew_join(
        keyed_df, materialize(slice_counts_df.filter("slices > 2")), "subtrie"
    ).fillna({"slices": 2})

    # Build one trie per unordered pair of slices. With two slices, this is the whole subtrie.
    slice_id = F.pmod(F.xxhash64("fingerprint"), "slices")
    slice_pairs_df = sliced_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    )
    trie_id = F.xxhash64(
        "subtrie", F.least(slice_id, "other"), F.greatest(slice_id, "other")
    ).alias("trie")
    tries_df = slice_pairs_df.filter(slice_id != F.col("other")).select(
        trie_id, "fingerprint"
    )

    num_tasks = compute_num_groups(fingerprints, tries_df.count(), _VALUES_PER_TASK)
    joined_df = group_into_tasks(tries_df, "trie", num_tasks).applyInArrow(
        lambda table: _self_join(table, max_distance), _EDGES_SCHEMA
    )
    edges_df = materialize(joined_df.distinct())
    merged_df = group_into_tasks(
        edges_df, "node", edges_df.count() // task_links + 1
    ).applyInArrow(_merge_components, _EDGES_SCHEMA)
    return connected_components(merged_df, "node", "leader")


def _cluster_documents(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: key and fingerprint per row, and `best` and `leader` per fingerprint."""
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprinted_df = materialize(
        spread(documents).select(row_key(id_column, text_column), fingerprint)
    )
    representative = F.min(
        F.struct(F.col("key.id").isNull().alias("nameless"), "key")
    ).alias("best")
    distinct_df = materialize(
        fingerprinted_df.groupBy("fingerprint").agg(representative)
    )
    leader_lookup_df = hamming_components(distinct_df, max_distance).withColumnRenamed(
        "node", "fingerprint"
    )
    clusters_df = distinct_df.join(leader_lookup_df, "fingerprint", "left")
    return fingerprinted_df, materialize(
        clusters_df.withColumn("leader", F.coalesce("leader", "fingerprint"))
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _blocking_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match on at least one.

    Larger inputs get wider masks.
    """
    num_blocks = next(
        num_blocks
        for num_blocks in count(max_distance + 1)
        if num_fingerprints >> BITS * (num_blocks - max_distance) // num_blocks
        <= _TYPICAL_SUBTRIE_SIZE
        or num_blocks > max_distance + 3
    )
    boundaries = [1 << BITS * i // num_blocks for i in range(num_blocks + 1)]
    block_masks = [upper - lower for lower, upper in pairwise(boundaries)]
    masks = [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _self_join(table: pa.Table, max_distance: int) -> pa.Table:
    trie_ids = table["trie"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy()
    order = np.lexsort((fingerprints.view(np.uint64), trie_ids))
    order = order[find_run_starts(trie_ids[order], fingerprints[order])]
    leader_indices = Tries(
        trie_ids[order], fingerprints[order].view(np.uint64)
    ).components(max_distance)
    return _to_edge_table(fingerprints[order], leader_indices)


def _merge_components(links: pa.Table) -> pa.Table:
    endpoints = np.stack((links["node"].to_numpy(), links["leader"].to_numpy()))
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    return _to_edge_table(
        nodes, union_components(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    )


def _to_edge_table(nodes: np.ndarray, leader_indices: np.ndarray) -> pa.Table:
    is_non_leader = leader_indices != np.arange(len(nodes))
    return pa.table(
        {"node": nodes[is_non_leader], "leader": nodes[leader_indices[is_non_leader]]}
    )
