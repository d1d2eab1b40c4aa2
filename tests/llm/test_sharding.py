import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import create_df
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    assign_shards,
    with_document_metrics,
    pack_bins,
    write_shards,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def compute_shard_skew(shards, metric_fn):
    totals = [sum(map(metric_fn, shard_rows)) for shard_rows in shards.values()]
    return (max(totals) - min(totals)) / np.mean(totals)


def test_pack_bins_maximizes_dot_product_with_residual_capacity():
    sizes = np.array([[4.0, 0.0], [3.5, 0.0], [0.0, 3.0], [0.0, 2.5], [0.5, 0.5]])
    assert pack_bins(sizes, np.ones((2, 2)), np.ones(2)).tolist() == [0, 1, 0, 1, 1]
    assert pack_bins(sizes, np.ones((2, 2)), np.ones(2), first=1).tolist() == [
        1,
        0,
        1,
        0,
        0,
    ]


def test_sample_shards_are_balanced_by_bytes_words_and_rows(spark, large_sample):
    rows = queries.vector_bin_sharding(spark, large_sample).collect()
    table = pq.read_table(f"{large_sample}/documents.parquet").to_pydict()
    texts = {
        doc_id: text.encode() for doc_id, text in zip(table["doc_id"], table["text"])
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shards = group_by_shard(rows)
    assert sorted(shards) == list(range(24))
    assert compute_shard_skew(shards, lambda row: row.size) < 0.01
    assert compute_shard_skew(shards, lambda row: row.n_tokens) < 0.05
    assert compute_shard_skew(shards, lambda row: 1) < 0.05


def test_sharding_edge_cases_preserves_columns_and_is_independent_of_partitioning(
    spark,
):
    def collect_sharded_rows(num_partitions):
        doc_metrics = with_document_metrics(
            with_conflicting_columns(
                create_corpus_df(spark, make_edge_case_rows(), num_partitions)
            )
        )
        return assign_shards(doc_metrics, 5, lane_groups=10).drop("tags").collect()

    rows = collect_sharded_rows(1)
    assert Counter(rows) == Counter(collect_sharded_rows(7))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        make_edge_case_rows()
    )
    assert len({(row.text or "", row.shard) for row in rows}) == len(
        {r.text or "" for r in rows}
    )
    overwritten_cols = {"shard", "slot", "size", "n_tokens", "digest"}
    assert {
        rows[0][name] for name in set(CONFLICTING_COLUMN_NAMES) - overwritten_cols
    } == {"mine"}
    group_by_shard(rows)


def test_skewed_group_stays_in_one_shard_and_bytes_stay_balanced(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, rng.randint(1, 200)) if n % 3 else "same")
        for n in range(3000)
    ]
    sharded = assign_shards(
        with_document_metrics(create_corpus_df(spark, rows)), 6, lane_groups=400
    )
    shards = group_by_shard(sharded.collect())
    assert (
        sum(
            any(row.text == "same" for row in shard_rows)
            for shard_rows in shards.values()
        )
        == 1
    )
    assert compute_shard_skew(shards, lambda row: row.size) < 0.1

    write_shards(sharded, str(tmp_path / "shards"))
    for shard, shard_rows in shards.items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        written_texts = [
            text for file in files for text in pq.read_table(file)["text"].to_pylist()
        ]
        assert written_texts == [row.text for row in shard_rows]


@pytest.mark.parametrize("middling", [[1000] * 300, [1500, 300, 300, *[90] * 10] * 100])
def test_parallel_bin_packing_does_not_overfill_least_loaded_shard(spark, middling):
    sizes = [90_000] * 23 + middling + [10] * 1000 + [1] * 20_000
    documents = create_df(spark, "doc_id long, size long", *enumerate(sizes))
    options = {"loads": {"size": 1.0}, "group_column": "doc_id", "lane_groups": 50}
    sharded = assign_shards(documents, 24, **options).collect()
    assert sorted(row[:2] for row in sharded) == list(enumerate(sizes))
    shards = group_by_shard(sharded)
    assert sorted(shards) == list(range(24))
    assert compute_shard_skew(shards, lambda row: row.size) < 0.01


def test_handles_null_group_keys_null_loads_and_empty_input(spark):
    schema = "doc_id long, site string, load long"
    options = {"loads": {"load": 1.0}, "group_column": "site"}
    documents = create_df(
        spark, schema, (1, None, None), (2, None, None), (3, "a", None)
    )
    shard_by_doc_id = {
        row.doc_id: row.shard
        for row in assign_shards(documents, 4, **options).collect()
    }
    assert len(shard_by_doc_id) == 3 and shard_by_doc_id[1] == shard_by_doc_id[2]
    assert assign_shards(create_df(spark, schema), 4, **options).collect() == []
