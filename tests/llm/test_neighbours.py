from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support.spark import create_df
from tillhouse.llm import queries
from tillhouse.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from tillhouse.llm.neighbours import VectorIndex

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_knn(vectors, k):
    ids = np.array(list(vectors))
    values = np.array(list(vectors.values()), float)
    neighbours = {}
    for query_id in ids[ids % 20 == 0].tolist():
        scores = np.cumsum(values * vectors[query_id], axis=1)[:, -1]
        order = np.lexsort((ids, -scores))
        neighbours[query_id] = [
            (ids[i], scores[i]) for i in order[ids[order] != query_id][:k]
        ]
    return neighbours


def collect_neighbours(result):
    neighbours = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(result.collect()):
        neighbours[query_id].append((vec_id, score))
        assert rank == len(neighbours[query_id])
    assert all(
        hits == sorted(hits, key=lambda hit: (-hit[1], hit[0]))
        for hits in neighbours.values()
    )
    return neighbours


def recall(actual, expected):
    assert actual.keys() == expected.keys()
    assert all(
        len(actual[query_id]) == len(hits) for query_id, hits in expected.items()
    )
    return np.mean(
        [
            len(set(actual[query_id]) & set(hits)) / len(hits)
            for query_id, hits in expected.items()
        ]
    )


def search_neighbours(embeddings, k, probes=None, tile_rows=1024, **options):
    index = VectorIndex.build(embeddings, **options)
    query_vectors = embeddings.filter("vec_id % 20 = 0")
    return collect_neighbours(
        index.search(
            query_vectors, k, probes or index.probes_for(query_vectors, k), tile_rows
        )
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & col).bit_count() for col in range(16)] for row in range(16)
    ]
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


@pytest.mark.parametrize("bits", [1, 3, 9])
def test_probing_starts_at_query_bucket_and_can_cover_all_buckets(bits):
    lsh = CrossPolytopeHash(dimension=5, longest=1.0, tables=3, bits=bits, seed=0)
    unit_vectors = np.random.default_rng(0).normal(size=(9, 5))
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    assert (lsh.probes(unit_vectors, 1) == lsh.buckets(unit_vectors)).mean() > 0.9
    assert sorted(lsh.probes(unit_vectors, 1000)[0]) == list(range(3 << bits))


def test_recall_on_sample_data(spark, large_sample):
    embeddings = queries.read_table(spark, large_sample, "embeddings").select(
        "vec_id", "embedding"
    )
    actual = collect_neighbours(queries.nearest_neighbours(spark, large_sample))
    assert recall(actual, brute_force_knn(dict(embeddings.collect()), 20)) >= 0.93


def test_tiled_search_recall_with_varying_norms_and_skewed_buckets(
    spark, without_broadcasts
):
    rng = np.random.default_rng(9)
    values = rng.normal(size=(3000, 12)) * rng.lognormal(0, 0.7, (3000, 1))
    values[::3] = values[0] * 20
    vectors = dict(enumerate(values.tolist()))
    embeddings = create_df(spark, SCHEMA, *vectors.items())
    actual = search_neighbours(embeddings, 10, tile_rows=32, bucket_rows=16)
    assert recall(actual, brute_force_knn(vectors, 10)) >= 0.93
    assert [vec_id for vec_id, _ in actual[0]] == list(range(3, 33, 3))
    assert actual == search_neighbours(embeddings.repartition(3), 10, bucket_rows=16)


def test_scores_only_lowest_ids_of_duplicate_vectors(spark):
    values = np.random.default_rng(3).normal(size=(600, 4))
    values[::3] = values[0] * 5
    vectors = dict(enumerate(values.tolist()))
    embeddings = create_df(spark, SCHEMA, *vectors.items(), *[(0, vectors[0])] * 9)
    index = VectorIndex.build(embeddings, tables=1)
    candidate_ids = sorted(row.id for row in index.for_best(5).rows.collect())
    assert candidate_ids == [vec_id for vec_id in vectors if vec_id % 3 or vec_id < 18]
    result = index.search(
        embeddings.filter("vec_id % 20 = 0"), 5, probes=1 << index.hash.bits
    )
    assert collect_neighbours(result) == brute_force_knn(vectors, 5)


def test_pairwise_top_k_merge_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.llm.neighbours._SENDERS_AT_ONCE", 2)
    monkeypatch.setattr("tillhouse.llm.neighbours._VALUES_PER_TASK", 400)
    vectors = dict(enumerate(np.random.default_rng(4).normal(size=(400, 4)).tolist()))
    actual = search_neighbours(
        create_df(spark, SCHEMA, *vectors.items()), 7, probes=2, tile_rows=32, tables=1
    )
    assert actual == brute_force_knn(vectors, 7)


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = {
        0: [1.0, 0.0],
        1: [-1.0, 0.0],
        2: [0.0, 2.0],
        3: [0.0, 2.0],
        20: [-3.0, 1.0],
    }
    invalid = [None, [], [0.0, -0.0], [1.0, None], [nan, 1.0], [1.0, -inf]]
    rows = [*valid.items(), *zip(range(40, 200, 20), invalid), (None, [1.0, 1.0])]
    rows += [(2, valid[2]), (0, valid[0]), (4, [5.0])]
    embeddings = with_conflicting_columns(create_df(spark, SCHEMA, *rows))
    actual = search_neighbours(embeddings, 20, probes=1, tables=1, bucket_rows=1)
    assert actual == brute_force_knn(valid | {4: [5.0, 0.0]}, 20)
