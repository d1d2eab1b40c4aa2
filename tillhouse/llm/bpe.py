"""BPE encoding and decoding of documents, matching the output of the `tokenizers` library.

Encoding needs no shuffle. Each task processes a few megabytes of text at a time and encodes the
uncached words with a single trie; see `byte_pairs`.
"""

import struct
import sys
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import to_binary_array, flatten_strings, slice_by_size
from tillhouse.llm.byte_pairs import TrieEncoder, Vocabulary
from tillhouse.llm.frames import column, spread, unpack_row, sanitize_text, pack_row

# The byte-level pre-tokenizer regex that splits text into words. Merges never span two words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SINGLE_WORD_PATTERN = r"^ ?\p{L}+$"

_TEXT_BYTES_PER_BATCH = 4 << 20
_MAX_CACHE_BYTES = 96 << 20
_BYTES_PER_CACHE_ENTRY = 150


def encode_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document, adding `token_ids` and `n_tokens`. Null text produces no tokens.

    Special tokens are not inserted, but any that appear in the text are mapped to their IDs.
    Invalid UTF-8 is replaced with U+FFFD. Text is never truncated, and duplicate rows are kept.
    Output columns overwrite columns of the same name, and empty input produces an empty result.

    Args:
        packed: return the IDs as binary (little-endian uint32) instead of an array.
        round_trip: also add `decoded`, the text decoded from the IDs.
    """
    unknown_chars = _characters_unknown_to_tokenizers()
    ids_type = "binary" if packed else "array<int>"

    @F.arrow_udf(f"token_ids {ids_type}, n_tokens long, decoded string")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _TextEncoder(vocabulary, unknown_chars)
        decoder = _make_decoder(vocabulary)
        for texts in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), _TEXT_BYTES_PER_BATCH
            ):
                ids = encoder.packed_ids(texts[batch_slice])
                id_lists = _unpack_token_ids(ids)
                decoded = (
                    decoder(id_lists) if round_trip else pa.nulls(len(ids), pa.string())
                )
                yield pa.StructArray.from_arrays(
                    [
                        ids if packed else id_lists,
                        id_lists.value_lengths().cast(pa.int64()),
                        decoded,
                    ],
                    ["token_ids", "n_tokens", "decoded"],
                )

    result_col = encode(sanitize_text(text_column)).alias("new")
    encoded_df = spread(documents).select(pack_row(documents), result_col)
    output_columns = ["token_ids", "n_tokens", *["decoded"] * round_trip]
    return unpack_row(encoded_df.select("row", "new.*"), output_columns)


def decode_tokens(ids_column: str, vocabulary: Vocabulary) -> Column:
    """Decode packed or unpacked token IDs to text, including special tokens.

    Null input produces an empty string, unknown and null IDs are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _make_decoder(vocabulary)
        for ids in batches:
            yield decoder(
                ids
                if pa.types.is_list(ids.type)
                else _unpack_token_ids(ids.fill_null(b""))
            )

    return decode(column(ids_column))


class _TextEncoder:
    """Encodes each distinct text segment once and keeps the results in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary, unknown_chars: frozenset[str]) -> None:
        self._trie = TrieEncoder(vocabulary)
        self._added = vocabulary.added
        longest_first = map(regex.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = regex.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._word_pattern = regex.compile(_PRETOKENIZE_PATTERN)
        self._unknown = unknown_chars
        self._forget()

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        if self._held > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_strings(texts)
        boundaries = _find_safe_word_boundaries(data, offsets)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        is_uncached = ~np.fromiter(
            map(self._known.__contains__, distinct), bool, len(distinct)
        )
        distinct_strings = segments.dictionary.cast(pa.string())
        is_word = np.asarray(
            pc.match_substring_regex(distinct_strings, _SINGLE_WORD_PATTERN)
        )
        self._learn(distinct[is_uncached & is_word], distinct[is_uncached & ~is_word])
        encodings = pa.array(map(self._known.get, distinct), pa.binary())
        ids, id_offsets = flatten_strings(encodings.take(segments.indices))
        return to_binary_array(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _forget(self) -> None:
        self._known = {
            text.encode(): struct.pack("<I", token_id)
            for text, token_id in self._added.items()
        }
        self._held = 0

    def _learn(self, words: Iterable[bytes], segments: Iterable[bytes]) -> None:
        splits = {
            segment: tuple(map(str.encode, self._split(segment.decode())))
            for segment in segments
        }
        uncached_words = {
            word
            for parts in splits.values()
            for word in parts
            if word not in self._known
        }
        encoded_segments = (
            (segment, b"".join(map(self._known.get, parts)))
            for segment, parts in splits.items()
        )
        for text, ids in chain(
            self._trie.encode(uncached_words.union(words)), encoded_segments
        ):
            self._known[text] = ids
            self._held += _BYTES_PER_CACHE_ENTRY + len(text) + len(ids)

    def _split(self, text: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                words.append(part)
            elif part.isascii() or self._unknown.isdisjoint(part):
                words += self._word_pattern.findall(part)
            else:
                masked = "".join(
                    "#" if char in self._unknown else char for char in part
                )
                words += (
                    part[slice(*match.span())]
                    for match in self._word_pattern.finditer(masked)
                )
        return words


def _find_safe_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces next to a visible ASCII character.

    These are word boundaries in any context, so the segments between them can be pre-tokenized
    independently.
    """
    is_visible = np.pad((data > 0x20) & (data < 0x7F), 1)
    is_boundary = np.append((data == 0x20) & (is_visible[:-2] | is_visible[2:]), False)
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _characters_unknown_to_tokenizers() -> frozenset[str]:
    """Return letters and digits that `tokenizers` treats as symbols due to older Unicode tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumerics = "".join(regex.findall(r"[\p{L}\p{N}]+", all_chars))
    unassigned_chars = [
        char for char in alphanumerics if unicodedata.category(char) == "Cn"
    ]
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return frozenset(
        char for char in unassigned_chars if len(pre_tokenize("#" + char)) == 1
    )


def _unpack_token_ids(packed: pa.Array) -> pa.Array:
    data, offsets = flatten_strings(packed)
    return pa.ListArray.from_arrays((offsets // 4).astype(np.int32), data.view("<i4"))


def _make_decoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    id_to_bytes = dict(zip(vocabulary.ids, vocabulary.spellings))
    id_to_bytes |= {
        token_id: text.encode() for text, token_id in vocabulary.added.items()
    }
    unknown_id = max(id_to_bytes) + 1
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(unknown_id + 1)],
        pa.binary(),
    )

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(unknown_id).to_numpy()
        tokens = token_bytes.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(id_lists.offsets, tokens), b"")
        return pa.array(
            [text.as_py().decode(errors="replace") for text in joined], pa.string()
        )

    return decode
