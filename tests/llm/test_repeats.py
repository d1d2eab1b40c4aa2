"""Test byte-level and word-level substring deduplication against a brute-force reference."""

import random
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_corpus_df,
    id_order,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.spark import get_physical_plan
from tillhouse.llm.arrays import flatten_strings
from tillhouse.llm.prefix_free import Parse, Triggers, sort_suffixes
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_automaton import SuffixAutomaton
from tillhouse.llm.suffix_dedup import remove_repeated_bytes

small_alphabet_bytes = st.lists(
    st.sampled_from(b"\0ab"), min_size=30, max_size=300
).map(bytes)
small_vocabulary_words = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def brute_force_remove_repeats(rows, width, split, join):
    """Return a Counter of per-row (id, token count, removed count, removed spans, kept text)."""
    tokenized = [(doc_id, split((text or "").encode())) for doc_id, text in rows]
    min_id_by_ngram = {}
    for doc_id, tokens in sorted(tokenized, key=lambda row: id_order(row[0])):
        for pos in range(len(tokens) - width + 1):
            min_id_by_ngram.setdefault(tokens[pos : pos + width], id_order(doc_id))
    results = Counter()
    for doc_id, tokens in tokenized:
        removal_mask = [False] * len(tokens)
        for pos in range(len(tokens) - width + 1):
            if min_id_by_ngram[tokens[pos : pos + width]] < id_order(doc_id):
                removal_mask[pos : pos + width] = [True] * width
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removal_mask.__getitem__)
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        kept_text = join(
            [token for token, is_removed in zip(tokens, removal_mask) if not is_removed]
        )
        results[doc_id, len(tokens), sum(removal_mask), spans, kept_text] += 1
    return results


def without_bytes(rows, width):
    return brute_force_remove_repeats(rows, width, bytes, bytes)


def without_words(rows, width):
    return brute_force_remove_repeats(
        rows, width, lambda t: tuple(t.split()), lambda w: b" ".join(w).decode()
    )


def outcome(result):
    return Counter(
        (*row[:3], tuple(map(tuple, row.spans)), row.kept) for row in result.collect()
    )


@settings(deadline=None)
@given(small_alphabet_bytes, st.integers(1, 30))
def test_prefix_free_parse_order_matches_naive_suffix_sort(text, depth):
    triggers = Triggers(depth)
    trigger_positions = triggers.find(np.frombuffer(text, np.uint8)).tolist()
    starts = range(len(text) - depth + 1)
    next_triggers = [
        min(pos for pos in trigger_positions if pos >= start) for start in starts
    ]
    assert all(
        pos + triggers.width <= start + depth
        for start, pos in zip(starts, next_triggers)
    )

    phrases = [
        list(offsets) for _, offsets in groupby(starts, next_triggers.__getitem__)
    ]
    passages = pa.array([text[offsets[0] : offsets[-1] + depth] for offsets in phrases])
    order, matches_previous = sort_suffixes(*flatten_strings(passages), triggers)
    suffixes = [text[start : start + depth] for start in order]
    assert suffixes == sorted(text[start : start + depth] for start in starts)
    assert matches_previous.tolist() == [
        a == b for a, b in zip([None, *suffixes], suffixes)
    ]


def test_phrases_reconstruct_text_and_have_prefix_free_suffixes():
    text = generate_text(random.Random(0), 40).encode() * 20
    triggers = Triggers(20)
    parse = Parse.of(*flatten_strings(pa.array([text])), triggers)
    phrases = [text[start:end] for start, end in zip(parse.starts, parse.ends)]
    assert (
        phrases[0] + b"".join(phrase[triggers.width :] for phrase in phrases[1:])
        == text
    )
    assert len(set(parse.symbols)) == len(set(phrases)) < len(phrases) / 15
    suffixes = sorted(
        {
            phrase[pos:]
            for phrase in phrases[:-1]
            for pos in range(1, len(phrase) - triggers.width)
        }
    )
    assert not any(
        current.startswith(previous) for previous, current in pairwise(suffixes)
    )


@settings(deadline=None)
@given(
    st.lists(small_vocabulary_words, max_size=5),
    small_vocabulary_words,
    st.integers(0, 5),
)
def test_matching_statistics_use_only_earlier_passages(passages, words, cutoff):
    earlier = [b"".join(passage) for passage in passages[:cutoff]]
    text = b"".join(words)
    expected = [
        max(
            n
            for n in range(end + 1)
            if not n or any(text[end - n : end] in e for e in earlier)
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        SuffixAutomaton.of(enumerate(passages)).matching_statistics(words, cutoff)
        == expected
    )


@pytest.mark.parametrize(
    ("width", "options"),
    [(50, {}), (50, {"block_bytes": 30_000}), (7, {"block_bytes": 60_000}), (1, {})],
)
def test_byte_dedup_matches_brute_force(spark, width, options):
    rows = make_edge_case_rows()
    result = remove_repeated_bytes(
        with_conflicting_columns(create_corpus_df(spark, rows)), width, **options
    )
    assert outcome(result) == without_bytes(rows, width)


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (13, {}),
        (13, {"broadcast_shards": 0, "block_bytes": 30_000}),
        (13, {"shard_bytes": 4000, "block_bytes": 60_000}),
        (2, {"shard_bytes": 4000}),
        (1, {"shard_bytes": 4000}),
    ],
)
def test_word_dedup_matches_brute_force_across_broadcast_settings(
    spark, width, options
):
    rows = make_edge_case_rows()
    result = remove_repeated_words(
        with_conflicting_columns(create_corpus_df(spark, rows)), width, **options
    )
    assert outcome(result) == without_words(rows, width)


def test_heavily_duplicated_rows_produce_one_result_each(spark):
    rows = make_edge_case_rows()
    rows += [(None, None)] * 500 + [rows[-2]] * 300
    assert outcome(
        remove_repeated_bytes(create_corpus_df(spark, rows))
    ) == without_bytes(rows, 50)


def test_finds_all_matches_of_passage_shared_by_thousands_of_documents(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 16)
    rows = [
        (n, f"{generate_text(rng, 3)} {passage} {generate_text(rng, 3)}")
        for n in range(5000)
    ]
    documents = create_corpus_df(spark, rows)
    byte_result = remove_repeated_bytes(documents, block_bytes=200_000)
    word_result = remove_repeated_words(
        documents, block_bytes=200_000, broadcast_shards=0
    )
    assert outcome(byte_result) == without_bytes(rows, 50)
    assert outcome(word_result) == without_words(rows, 13)


@pytest.mark.parametrize(
    ("remove", "expected", "width"),
    [
        (remove_repeated_bytes, without_bytes, 50),
        (remove_repeated_words, without_words, 13),
    ],
)
def test_sample_matches_brute_force_with_single_file_scan(
    spark, sample, remove, expected, width
):
    documents = spark.read.parquet(f"{sample}/documents.parquet")
    result = remove(documents)
    assert outcome(result) == expected(
        documents.select("doc_id", "text").collect(), width
    )
    assert get_physical_plan(result).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    ("remove", "expected", "width"),
    [
        (remove_repeated_bytes, without_bytes, 50),
        (remove_repeated_words, without_words, 13),
    ],
)
def test_shuffle_count_is_independent_of_block_count(spark, remove, expected, width):
    rng = random.Random(3)
    passages = [generate_text(rng, 20) for _ in range(100)]
    rows = [(n, f"{generate_text(rng, 5)} {rng.choice(passages)}") for n in range(300)]
    few_blocks, many_blocks = (
        remove(create_corpus_df(spark, rows), block_bytes=size) for size in (5000, 150)
    )
    assert get_physical_plan(many_blocks).count("Exchange") == get_physical_plan(
        few_blocks
    ).count("Exchange")
    assert outcome(many_blocks) == expected(rows, width)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_handles_empty_corpus_and_null_text(spark, remove):
    assert remove(create_corpus_df(spark, [])).collect() == []
    assert [
        row[:4] for row in remove(create_corpus_df(spark, [(1, None)])).collect()
    ] == [(1, 0, 0, [])]
