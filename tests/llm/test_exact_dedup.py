from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan
from tillhouse.llm.cuckoo import Entry, TextBucket
from tillhouse.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    sha256,
)


def first_byte(text):
    """Return the first byte as a deliberately weak digest to force hash collisions."""
    return F.substring(text, 1, 1)


def brute_force_dedup(rows):
    def build_result_row(doc_id, text):
        ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = max(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        return doc_id, keep_id, len(ids), doc_id == keep_id

    return [build_result_row(*row) for row in rows]


def make_entry(doc_id):
    return Entry(b"%d" % (doc_id // 2), b"text %d" % doc_id, doc_id, 1)


@settings(deadline=None)
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 20)), max_size=100))
def test_bucket_inserts_and_deletes_match_counter(operations):
    bucket, expected = TextBucket(), Counter()
    for is_insert, doc_id in operations:
        if is_insert:
            bucket.insert(make_entry(doc_id))
            expected[doc_id] += 1
        else:
            bucket.delete(make_entry(doc_id))
            del expected[doc_id]
    assert {entry.keep_id: entry.group_size for entry in bucket} == expected


def test_cuckoo_filter_resizes_on_overflow_and_clears_deleted_entries():
    bucket = TextBucket()
    initial_size = len(bytes(bucket.filter))
    for doc_id in range(20_000):
        bucket.insert(make_entry(doc_id))
    assert initial_size < len(bytes(bucket.filter)) <= 4 * 10_000
    assert all(make_entry(doc_id).digest in bucket.filter for doc_id in range(20_000))
    assert sum(b"absent %d" % doc_id in bucket.filter for doc_id in range(10_000)) < 10
    for doc_id in range(20_000):
        bucket.delete(make_entry(doc_id))
    assert not any(bytes(bucket.filter))


@pytest.mark.parametrize("digest", [sha256, first_byte])
def test_duplicate_groups_match_brute_force_despite_collisions(
    spark, without_broadcasts, digest
):
    rows = make_edge_case_rows() + [
        (1000 + i, "a very common text") for i in range(300)
    ]
    documents = with_conflicting_columns(create_corpus_df(spark, rows))
    actual = find_exact_duplicates(
        documents, bucket_bytes=20_000, digest=digest
    ).collect()
    assert Counter(row[:4] for row in actual) == Counter(brute_force_dedup(rows))


def test_keeps_one_full_row_per_distinct_text(spark, without_broadcasts):
    rows = make_edge_case_rows()
    documents = with_conflicting_columns(create_corpus_df(spark, rows))
    deduped = drop_exact_duplicates(documents)
    expected = {
        (i, text or "")
        for (i, text), result in zip(rows, brute_force_dedup(rows))
        if result[3]
    }
    assert deduped.columns == documents.columns
    assert (
        get_physical_plan(deduped).count("Exchange hashpartitioning") == 2
    ), "once for rows, once for keys"
    assert Counter(
        (row.doc_id, row.text or "") for row in deduped.collect()
    ) == Counter(expected)


def test_saved_index_supports_inserts_and_deletes(spark, folder):
    initial_docs = create_corpus_df(
        spark, [(doc_id, f"text {doc_id % 400}") for doc_id in range(500)]
    )
    index = DigestIndex.empty(spark, 3).insert(initial_docs).save(folder / "first")
    index = index.delete(
        create_corpus_df(spark, [(0, "text 1"), (0, "text 2"), (0, "never seen")])
    )
    index = index.insert(
        create_corpus_df(spark, [(-1, "text 2"), (900, "text 3"), (901, "new")])
    )
    index.save(folder / "next")

    lookup_docs = create_corpus_df(
        spark, [(0, "new"), *((0, f"text {n}") for n in (1, 2, 3, 3, 399, 400))]
    )
    expected = [
        (b"new", 901, 1),
        (b"text 2", -1, 1),
        (b"text 3", 900, 3),
        (b"text 399", 399, 1),
    ]
    index = DigestIndex.load(folder / "next")
    assert index.entries().count() == 400
    for threshold in (0, 1 << 20):
        matches = index.known(lookup_docs, broadcast_bytes=threshold)
        assert sorted(matches.drop("digest").collect()) == expected
