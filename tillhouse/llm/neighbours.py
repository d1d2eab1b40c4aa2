"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Indexed vectors and queries are shuffled to the buckets they hash to or probe, then scored exactly.
A skewed bucket is split into tiles, the cross product of its vector slices and query slices, so no
candidate is dropped and no task is overloaded. Duplicate vectors are first pruned to the few that
can win a tie-break, which avoids scoring them pairwise.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import concat_ranges, find_run_starts
from tillhouse.llm.cross_polytope import CrossPolytopeHash
from tillhouse.llm.frames import column, compute_num_groups, group_into_tasks, spread
from tillhouse.operators.frames import alias_columns, stack
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.runtime.jobs import log
from tillhouse.runtime.scratch import materialize

# Top-k candidates per query. The structs sort by descending score, then ascending id.
_TOP_K_SCHEMA = "query_id long, best array<struct<negated_score: double, id: long>>"

_VALUES_PER_TASK = 1 << 22
_SCORES_PER_BATCH = 1 << 19
_SENDERS_AT_ONCE = 1 << 11


@dataclass(frozen=True)
class VectorIndex:
    """An LSH index holding each valid vector (`id`, `vector`) with its `buckets`.

    A row is excluded, both from indexing and as a query, if its id is null or its vector is null,
    zero, or has a null or non-finite component. Shorter vectors are zero-padded. Duplicate rows
    count once, and queries with the same id share one result. Other columns are ignored. An empty
    index returns no results.
    """

    rows: DataFrame
    count: int
    hash: CrossPolytopeHash
    id_column: str
    vector_column: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        tables: int = 8,
        bucket_rows: int = 128,
        seed: int = 0,
    ) -> "VectorIndex":
        """Hash all rows into `tables` tables, with one to two times `bucket_rows` per bucket."""
        index_df = _filter_valid_vectors(spread(vectors), id_column, vector_column)
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        max_dimension = F.max(F.size("vector"))
        count, dimension, max_norm = index_df.agg(
            F.count("*"), max_dimension, F.max(norm)
        ).first()
        bits = max((count // bucket_rows).bit_length() - 1, 1)
        lsh = CrossPolytopeHash(dimension or 1, max_norm or 1.0, tables, bits, seed)
        index_df = materialize(
            index_df.withColumn("buckets", _hash_to_buckets(lsh.buckets, lsh.dimension))
        )
        return cls(index_df, count, lsh, id_column, vector_column)

    def probes_for(
        self, queries: DataFrame, k: int, recall: float = 0.96, sample_size: int = 256
    ) -> int:
        """Return the fewest probes per table that reach `recall`, measured against brute force.

        The ground truth is computed by scoring up to `sample_size` queries against the full index.
        """
        valid_queries = _filter_valid_vectors(
            queries, self.id_column, self.vector_column
        )
        valid_queries = (
            valid_queries.orderBy(F.xxhash64("id", "vector"))
            .limit(sample_size)
            .toArrow()
        )
        dimension = self.hash.dimension
        sample = _Vectors.of(valid_queries, dimension)

        def compute_exact_top_k(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterable[pa.RecordBatch]:
            for batch in batches:
                tiles = [(np.arange(len(sample.ids)), np.arange(len(batch)))]
                candidates = _Vectors.of(batch, dimension)
                yield from _top_k_candidates(sample, candidates, tiles, k).to_batches()

        scored_df = self.rows.drop("buckets").mapInArrow(
            compute_exact_top_k, _TOP_K_SCHEMA
        )
        scored_df = scored_df.withColumn("sender", F.spark_partition_id())
        exact_df = _merged(scored_df, k, self.rows.rdd.getNumPartitions())
        pairs_df = F.broadcast(
            exact_df.select("query_id", F.explode("best.id").alias("id"))
        )
        ground_truth = (
            self.rows.join(pairs_df, "id").select("query_id", "buckets").collect()
        )
        probes = 1
        while True:
            probed = dict(
                zip(
                    sample.ids,
                    map(set, self.hash.probes(sample.values, probes).tolist()),
                )
            )
            hits = sum(
                not probed[query_id].isdisjoint(buckets)
                for query_id, buckets in ground_truth
            )
            if hits >= min(recall, 1) * len(ground_truth):
                log.info(
                    "%d probes find %d of %d true neighbours",
                    probes,
                    hits,
                    len(ground_truth),
                )
                return probes
            probes += probes // 8 + 1

    def search(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int = 1024
    ) -> DataFrame:
        """Return each query's top `k` candidates as `query_id`, `rank`, id and `score`.

        The query's own id is excluded. The score is the double-precision inner product, with ties
        broken by the smaller id. Queries with too few candidates are retried with more probes.
        """
        if min(k, probes, tile_rows) < 1:
            raise ValueError("k, probes and tile_rows must be positive")
        valid_queries = _filter_valid_vectors(
            queries, self.id_column, self.vector_column
        )
        return (
            self.for_best(k)
            ._until_full(valid_queries, k, probes, tile_rows)
            .select("query_id", F.posexplode("best"))
            .select(
                "query_id",
                (F.col("pos") + 1).alias("rank"),
                F.col("col.id").alias(self.id_column),
                (0.0 - F.col("col.negated_score")).alias("score"),
            )
        )

    def for_best(self, k: int) -> "VectorIndex":
        """Return the index pruned of duplicate vectors that cannot appear in any top-`k` result.

        Duplicates have equal scores and ties are broken by the smaller id, so only the first `k`
        are needed, plus one in case the query itself is among them.
        """
        keyed_df = self.rows.withColumn("digest", F.xxhash64("vector"))
        counts_df = keyed_df.groupBy("digest").count()
        hot_keys_df = materialize(
            counts_df.filter(F.col("count") > k + 1).select("digest")
        )
        if hot_keys_df.isEmpty():
            return self
        duplicates_df = skew_join(
            keyed_df, hot_keys_df, "digest", how="left_semi"
        ).distinct()
        capped_df = top_n_per_group(duplicates_df, ["vector"], ["id"], k + 1, "place")
        remaining_df = skew_join(keyed_df, hot_keys_df, "digest", how="left_anti")
        pruned_df = materialize(
            stack([remaining_df, capped_df]).select(*self.rows.columns)
        )
        return replace(self, rows=pruned_df, count=pruned_df.count())

    def _until_full(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int
    ) -> DataFrame:
        results_df = materialize(self._probe(queries, k, probes, tile_rows))
        complete_df = results_df.filter(F.size("best") >= min(k, self.count))
        retry_df = queries.join(
            complete_df, F.col("id") == F.col("query_id"), "left_anti"
        )
        if probes >= 1 << self.hash.bits or retry_df.isEmpty():
            return results_df
        return complete_df.union(
            self._until_full(materialize(retry_df), k, 4 * probes, tile_rows)
        )

    def _probe(
        self, queries: DataFrame, k: int, probes: int, tile_rows: int
    ) -> DataFrame:
        lsh = self.hash
        probe_buckets = _hash_to_buckets(
            lambda vectors: lsh.probes(vectors, probes), lsh.dimension
        )
        union_df = self.rows.withColumn("asks", F.lit(False)).unionByName(
            materialize(
                queries.withColumns({"buckets": probe_buckets, "asks": F.lit(True)})
            )
        )
        entries_df = union_df.select(
            "id", "vector", "asks", F.explode("buckets").alias("bucket")
        )

        def count_slices(condition: Column) -> Column:
            return F.greatest(F.ceil(F.count_if(condition) / tile_rows), F.lit(1))

        is_query = F.col("asks")
        splits_df = entries_df.groupBy("bucket").agg(
            *alias_columns(across=count_slices(is_query), down=count_slices(~is_query))
        )
        splits_df = materialize(splits_df.filter("across * down > 1"))
        joined_df = skew_join(entries_df, splits_df, "bucket")
        query_slices = F.coalesce("across", F.lit(1))
        index_slices = F.coalesce("down", F.lit(1))
        salt = F.pmod(
            F.xxhash64("id"), F.when(is_query, query_slices).otherwise(index_slices)
        )
        other_salt = F.explode(
            F.sequence(
                F.lit(0), F.when(is_query, index_slices).otherwise(query_slices) - 1
            )
        )
        tile_idx = F.when(is_query, salt * index_slices + F.col("other")).otherwise(
            F.col("other") * index_slices + salt
        )
        tiles_df = joined_df.withColumn("other", other_salt).select(
            "id", "vector", "asks", F.xxhash64("bucket", tile_idx).alias("tile")
        )

        num_tasks = compute_num_groups(
            queries, tiles_df.count() * lsh.dimension, _VALUES_PER_TASK
        )
        scored_df = group_into_tasks(tiles_df, "tile", num_tasks).applyInArrow(
            lambda rows: _score_tiles(rows, lsh.dimension, k),
            f"{_TOP_K_SCHEMA}, sender int",
        )
        max_index_slices = splits_df.agg(F.max("down")).first()[0] or 1
        return _merged(
            scored_df, k, min(num_tasks, lsh.tables * probes * max_index_slices)
        )


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, dimension: int) -> "_Vectors":
        return cls(rows["id"].to_numpy(), _to_matrix(rows["vector"], dimension))


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        *alias_columns(id=column(id_column).cast("long"), vector=column(vector_column))
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    return df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert vectors to float64 matrix rows, zero-padded or truncated to the index dimension."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dimension)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def _hash_to_buckets(
    hash_fn: Callable[[np.ndarray], np.ndarray], dimension: int
) -> Column:
    @F.arrow_udf("array<long>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(hash_fn(_to_matrix(vectors, dimension))), pa.list_(pa.int64())
        )

    return compute_buckets("vector")


def _merged(partial_df: DataFrame, k: int, num_tasks: int) -> DataFrame:
    """Merge each query's partial results, from at most `num_tasks` tasks, into its global top `k`.

    The number of tasks grows with the index, so this uses a tree aggregation with a fixed fan-in.
    """
    num_groups = max(1, -(-num_tasks // _SENDERS_AT_ONCE))
    sorted_candidates = F.sort_array(F.flatten(F.collect_list("best")))
    deduplicated = F.filter(
        "best", lambda entry, i: ~entry.eqNullSafe(F.get("best", i - 1))
    )
    merged_df = (
        partial_df.groupBy("query_id", (F.col("sender") % num_groups).alias("sender"))
        .agg(sorted_candidates.alias("best"))
        .withColumn("best", F.slice(deduplicated, 1, k))
    )
    return (
        merged_df.drop("sender")
        if num_groups == 1
        else _merged(merged_df, k, num_groups)
    )


def _score_tiles(rows: pa.Table, dimension: int, k: int) -> pa.Table:
    vectors = _Vectors.of(rows, dimension)
    tile_ids = rows["tile"].to_numpy()
    is_query = rows["asks"].to_numpy()
    order = np.argsort(tile_ids)
    tiles = np.split(order, find_run_starts(tile_ids[order])[1:])
    top_k = _top_k_candidates(
        vectors,
        vectors,
        ((idx[is_query[idx]], idx[~is_query[idx]]) for idx in tiles),
        k,
    )
    return top_k.append_column("sender", pa.repeat(rows["task"][0], len(top_k)))


def _top_k_candidates(
    queries: _Vectors,
    candidates: _Vectors,
    tiles: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> pa.Table:
    """Return each query's top `k` among the candidates in its tiles.

    Rounding in a matrix product varies by position, so it is only used to prune clearly worse
    candidates. The rest are rescored by summing in index order, so equal vectors get equal scores.
    """
    thresholds = np.full(len(queries.ids), -np.inf)
    max_norm = np.linalg.norm(candidates.values, axis=1).max(initial=0)
    error_bound = 4 * np.finfo(float).eps * candidates.values.shape[1] * max_norm
    tolerances = error_bound * np.linalg.norm(queries.values, axis=1)
    partial_results = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64))]
    for query_idx, candidate_idx in tiles:
        if not len(query_idx) or not len(candidate_idx):
            continue
        for batch in np.array_split(
            query_idx, len(query_idx) * len(candidate_idx) // _SCORES_PER_BATCH + 1
        ):
            approx_scores = queries.values[batch] @ candidates.values[candidate_idx].T
            not_self = queries.ids[batch, None] != candidates.ids[candidate_idx]
            # Duplicate rows count only once, so they must not raise the pruning threshold.
            unique_idx = np.unique(candidates.ids[candidate_idx], return_index=True)[1]
            if len(unique_idx) >= k:
                eligible = np.where(not_self, approx_scores, -np.inf)[:, unique_idx]
                thresholds[batch] = np.maximum(
                    thresholds[batch],
                    np.partition(eligible, -k)[:, -k] - tolerances[batch],
                )
            left, right = np.nonzero(
                not_self & (approx_scores >= thresholds[batch, None])
            )
            left, right = batch[left], candidate_idx[right]
            scores = _inner_products(queries.values, left, candidates.values, right)
            partial_results.append(
                _top_k_per_query(
                    queries.ids[left], 0.0 - scores, candidates.ids[right], k
                )
            )
    query_ids, neg_scores, ids = _top_k_per_query(
        *map(np.concatenate, zip(*partial_results)), k
    )
    starts = find_run_starts(query_ids)
    entries = pa.StructArray.from_arrays([neg_scores, ids], ["negated_score", "id"])
    top_k = pa.ListArray.from_arrays(
        np.append(starts, len(ids)).astype(np.int32), entries
    )
    return pa.table({"query_id": query_ids[starts], "best": top_k})


def _inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    candidates: np.ndarray,
    candidate_idx: np.ndarray,
) -> np.ndarray:
    num_batches = len(query_idx) * candidates.shape[1] // _SCORES_PER_BATCH + 1
    pairs = zip(
        np.array_split(query_idx, num_batches),
        np.array_split(candidate_idx, num_batches),
    )
    running_sums = (np.cumsum(queries[a] * candidates[b], axis=1) for a, b in pairs)
    return np.concatenate([sums[:, -1].copy() for sums in running_sums])


def _top_k_per_query(
    query_ids: np.ndarray, neg_scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple:
    order = np.lexsort((ids, neg_scores, query_ids))
    order = order[find_run_starts(query_ids[order], neg_scores[order], ids[order])]
    starts = find_run_starts(query_ids[order])
    order = order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
    return query_ids[order], neg_scores[order], ids[order]
