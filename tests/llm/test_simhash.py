import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    create_corpus_df,
    id_order,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.spark import create_df
from tillhouse.llm import queries, simhash
from tillhouse.llm.hamming_trie import Tries

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_components(values, max_distance):
    """Return connected components as a set of sets, linking values by Hamming distance."""
    unvisited, components = set(values), set()
    while unvisited:
        component = [unvisited.pop()]
        for value in component:
            neighbors = {
                other
                for other in unvisited
                if (other ^ value).bit_count() <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        components.add(frozenset(component))
    return components


def reference_clusters(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    cluster_ids = {}
    for component in reference_components([value for _, value in fingerprints], 4):
        cluster_id = min(
            (doc_id for doc_id, value in fingerprints if value in component),
            key=id_order,
        )
        cluster_ids |= dict.fromkeys(component, cluster_id)
    return Counter(
        (doc_id, value, cluster_ids[value]) for doc_id, value in fingerprints
    )


def make_clustered_values(seed):
    """Generate 64-bit values: scattered points, a dense cluster and a long chain of neighbors."""
    rng = random.Random(seed)

    def flip_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 1, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    values += [flip_bits(values[9], rng.randint(1, 7)) for _ in range(700)]
    for _ in range(300):
        values.append(flip_bits(values[-1], rng.choice([3, 4, 4, 4, 4, 4, 4, 5])))
    return sorted(set(values))


def as_components(values, labels):
    return {
        frozenset(v for v, label in zip(values, labels) if label == root)
        for root in set(labels)
    }


@pytest.mark.parametrize("budget", [0, 1, 4, 9])
def test_trie_join_components_match_brute_force(budget):
    values = make_clustered_values(budget)
    labels = Tries(np.zeros(len(values)), np.array(values, np.uint64)).components(
        budget
    )
    assert as_components(values, labels.tolist()) == reference_components(
        values, budget
    )


@pytest.mark.parametrize("count", [10, 10**6, 10**9, 10**12])
def test_near_duplicates_share_a_blocking_key_at_every_corpus_size(count):
    masks = simhash._blocking_masks(count, 4)
    rng = random.Random(count)
    for _ in range(2000):
        difference = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(difference & mask == 0 for mask in masks)


def test_components_match_brute_force_when_split_across_slices_and_tasks(spark):
    values = make_clustered_values(5)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    df = create_df(spark, "fingerprint long", *zip(signed))
    labels = dict(
        simhash.hamming_components(df, 4, slice_values=40, task_links=300).collect()
    )
    assert as_components(
        values, [labels.get(v, v) for v in signed]
    ) == reference_components(values, 4)


def test_edge_case_clusters_match_brute_force_and_dedup_keeps_one_row_each(
    spark, without_broadcasts
):
    rows = make_edge_case_rows()
    documents = with_conflicting_columns(create_corpus_df(spark, rows))
    expected = reference_clusters(rows)
    actual = simhash.find_near_duplicates(documents).collect()
    assert (
        Counter(
            (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in actual
        )
        == expected
    )

    deduplicated_df = simhash.drop_near_duplicates(documents)
    cluster_ids = {value: cluster_id for _, value, cluster_id in expected}
    expected_ids = [
        cluster_ids[min(component)]
        for component in reference_components(cluster_ids, 4)
    ]
    assert deduplicated_df.columns == documents.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        expected_ids
    )


def test_sample_clusters_match_brute_force(spark, sample):
    rows = (
        queries.read_table(spark, sample, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in reference_clusters(rows)
    ]
    assert sorted(queries.simhash_near_dedup(spark, sample).collect()) == sorted(
        expected
    )
