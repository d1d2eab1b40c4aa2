"""Test the BPE encoder against the `tokenizers` library."""

import os
import random
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.spark import create_df
from tillhouse.llm import queries
from tillhouse.llm.bpe import decode_tokens, encode_documents
from tillhouse.llm.byte_pairs import TrieEncoder, Vocabulary, iter_word_trie


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def reference_bpe_encode(word, merges):
    symbols = list(word)
    for merged_id, pair in enumerate(merges, 256):
        pos = 0
        while pos < len(symbols):
            if tuple(symbols[pos : pos + 2]) == pair:
                symbols[pos : pos + 2] = [merged_id]
            pos += 1
    return struct.pack(f"<{len(symbols)}I", *symbols)


def test_trie_stores_shared_prefixes_once():
    branches = list(iter_word_trie({b"tea", b"te", b"ten", b"to", b"a"}))
    assert branches == [(0, b"a"), (0, b"te"), (2, b"tea"), (2, b"ten"), (1, b"to")]


@settings(deadline=None)
@given(
    st.randoms(),
    st.sets(st.text("ab", min_size=1, max_size=14).map(str.encode), max_size=20),
)
def test_trie_encoder_matches_reference_for_random_merges(rng, words):
    token_bytes = [bytes([byte]) for byte in range(256)]
    merges = []
    for _ in range(12):
        pair = tuple(rng.choices([*b"ab", *range(256, len(token_bytes))], k=2))
        if token_bytes[pair[0]] + token_bytes[pair[1]] not in token_bytes:
            merges.append(pair)
            token_bytes.append(token_bytes[pair[0]] + token_bytes[pair[1]])
    encoder = TrieEncoder(
        Vocabulary(merges, token_bytes, list(range(len(token_bytes))), {})
    )
    assert dict(encoder.encode(words)) == {
        word: reference_bpe_encode(word, merges) for word in words
    }


def test_edge_case_encoding_matches_library_and_round_trips(spark, vocabulary, library):
    characters = [
        chr(codepoint)
        for codepoint in range(0x34000)
        if not 0xD800 <= codepoint < 0xE000
    ]
    texts = ["it's  we'll\n\n 'S ''re 12 3½", "=" * 5001]
    texts.append("a<|endoftext|><|endoftext|> b <|endoftext")
    texts += [
        "".join(characters),
        " ".join(characters[:0x3100]),
        "x" * 40_000,
        " " * 999,
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, 1000))
    encoded = encode_documents(
        with_conflicting_columns(create_corpus_df(spark, rows)), vocabulary
    )
    actual = encoded.withColumn(
        "back", decode_tokens("token_ids", vocabulary)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (
            row.token_ids
            == library.encode(row.text or "", add_special_tokens=False).ids
        )
        assert (row.n_tokens, row.back, row["a.b"]) == (
            len(row.token_ids),
            row.text or "",
            "mine",
        )


def test_decoding_arbitrary_ids_matches_library(spark, vocabulary, library):
    rng = random.Random(8)
    id_lists = [
        [rng.randrange(id_limit) for _ in range(40)]
        for id_limit in (256, 50_257, 60_000) * 20
    ]
    rows = [(ids, struct.pack("<40I", *ids)) for ids in id_lists] + [
        (None, None),
        ([], b""),
    ]
    tokens = create_df(spark, "ids array<int>, packed binary", *rows)
    decoded_cols = [decode_tokens(name, vocabulary) for name in tokens.columns]
    for ids, from_array, from_binary in tokens.select("ids", *decoded_cols).collect():
        assert (
            from_array
            == from_binary
            == library.decode(ids or [], skip_special_tokens=False)
        )


def test_sample_digests_match_library(spark, sample, library):
    def compute_digests(row):
        ids = library.encode(row.text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        text = library.decode(ids, False).encode()
        return (
            row.doc_id,
            len(ids),
            sha256(packed).hexdigest(),
            sha256(text).hexdigest(),
        )

    expected = map(
        compute_digests, queries.read_table(spark, sample, "documents").collect()
    )
    assert sorted(queries.bpe_round_trip(spark, sample).collect()) == sorted(expected)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
