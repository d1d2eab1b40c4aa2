"""Test the predefined queries and the pipeline on sample, edge-case and empty tables."""

import random
from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tillhouse.llm import queries, statements
from tillhouse.runtime.jobs import run_concurrently
from tillhouse.runtime.scratch import materialize

PER_DOCUMENT_QUERIES = [
    queries.suffix_array_dedup,
    queries.vector_bin_sharding,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.source_mix,
    queries.bpe_round_trip,
    queries.substring_dedup,
]


@pytest.fixture(scope="module")
def odd(tmp_path_factory):
    """Write edge-case rows plus labelled rows (ids from 1000), every fourth with a test insult."""
    rng = random.Random(10)
    labelled_ids = range(1000, 1400)
    rows = make_edge_case_rows() + [
        (n, generate_text(rng, 20) + " nitwit" * (n % 4 == 0)) for n in labelled_ids
    ]
    documents = [
        {"doc_id": i, "text": t, "source": rng.choice(["a", "b", None])}
        for i, t in rows
    ]
    labels = [
        {"doc_id": n, "toxic": int(n % 4 == 0), "quality": n % 2} for n in labelled_ids
    ]
    labels += [{"doc_id": 500}, {"toxic": 1, "quality": 1}, labels[0]]
    return write_tables(
        tmp_path_factory.mktemp("odd"), documents=documents, labels=labels
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.exact_dedup, statements.EXACT_DUPLICATES_SQL, id="exact"),
        pytest.param(
            queries.substring_dedup,
            statements.REMOVE_REPEATED_WORDS_SQL,
            id="substring",
        ),
    ],
)
def test_query_matches_reference_sql(spark, small_sample, odd, query, statement):
    for sf_dir in (small_sample, odd):
        with duckdb.connect() as conn:
            conn.read_parquet(f"{sf_dir}/documents.parquet").create_view("documents")
            expected, result = conn.sql(statement), query(spark, sf_dir)
            assert result.columns == expected.columns
            assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def test_queries_return_one_result_per_edge_case_row(spark, odd):
    expected = Counter(
        row.doc_id for row in queries.read_table(spark, odd, "documents").collect()
    )
    for rows in run_concurrently(
        spark, lambda query: query(spark, odd).collect(), PER_DOCUMENT_QUERIES
    ):
        assert Counter(row.doc_id for row in rows) == expected


def test_empty_tables_give_empty_results(spark, tmp_path):
    sf_dir = write_tables(tmp_path)
    all_queries = [*PER_DOCUMENT_QUERIES, queries.nearest_neighbours]
    all_queries.append(corpus_pipeline.run)
    assert not any(
        run_concurrently(
            spark, lambda query: query(spark, sf_dir).collect(), all_queries
        )
    )


def test_each_stage_processes_previous_stage_output(spark, odd):
    docs = with_conflicting_columns(queries.read_table(spark, odd, "documents"))
    columns = docs.columns
    snapshots = [Counter(row[:2] for row in docs.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, odd))
        assert docs.columns == columns
        snapshots.append(Counter(row[:2] for row in docs.collect()))
    raw, non_toxic, deduped, near_deduped, mixed = snapshots

    assert non_toxic == Counter(
        row for row in raw.elements() if "nitwit" not in (row[1] or "")
    )
    assert sorted(t or "" for _, t in deduped.elements()) == sorted(
        {t or "" for _, t in non_toxic}
    )
    assert (
        deduped < non_toxic
        and near_deduped < deduped
        and len(near_deduped) > 0.95 * len(deduped)
    )
    assert mixed.keys() <= near_deduped.keys() and set(mixed.values()) == {1, 2}

    tokens = corpus_pipeline.run(spark, odd).collect()
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in tokens)
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, odd).collect()
    assert Counter(row.doc_id for row in encoded) == Counter(
        i for i, _ in mixed.elements()
    )
