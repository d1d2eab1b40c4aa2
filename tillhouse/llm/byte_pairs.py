"""Byte-level BPE, computed over a trie of words so that shared prefixes are encoded once.

A token sequence is a valid BPE encoding if and only if every adjacent pair is the encoding of its
own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). A prefix's encoding is
therefore determined by its last token: the unique token that ends there and is compatible with the
last token of the preceding bytes. That token is stored as the state of the prefix's trie node.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

_BYTE_VOCAB_SIZE = 256

# Bytes that map to their own code point in a tokenizer file. The rest map in order from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary of 256 byte symbols, then one per merge. A symbol's index is its rank."""

    merges: list[tuple[int, int]]
    spellings: list[bytes]
    ids: list[int]
    added: dict[str, int]

    @classmethod
    def from_file(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE vocabulary from a `tokenizers` JSON file."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        code_points = iter(range(_BYTE_VOCAB_SIZE, 2 * _BYTE_VOCAB_SIZE))
        byte_tokens = [
            chr(byte if byte in _PRINTABLE_BYTES else next(code_points))
            for byte in range(_BYTE_VOCAB_SIZE)
        ]
        symbols = {token: symbol for symbol, token in enumerate(byte_tokens)}
        merges = []
        spellings = [bytes([byte]) for byte in range(_BYTE_VOCAB_SIZE)]
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in symbols or right not in symbols or left + right in symbols:
                raise ValueError(
                    f"{path} does not make {left + right!r} once, from earlier tokens"
                )
            symbols[left + right] = len(symbols)
            merges.append((symbols[left], symbols[right]))
            spellings.append(spellings[symbols[left]] + spellings[symbols[right]])
        ids = [config["model"]["vocab"][token] for token in symbols]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(merges, spellings, ids, added_tokens)


def iter_word_trie(words: Iterable[bytes]) -> Iterator[tuple[int, bytes]]:
    """Traverse the trie of distinct words depth-first, yielding (branch depth, word) pairs.

    Words are visited in sorted order, so the branch depth is the length of the longest common
    prefix with the previous word.
    """
    previous_word = b""
    for word in sorted(words):
        depth = 0
        for previous_byte, current_byte in zip(previous_word, word):
            if previous_byte != current_byte:
                break
            depth += 1
        yield depth, word
        previous_word = word


class TrieEncoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = [token_id.to_bytes(4, "little") for token_id in vocabulary.ids]
        self._lengths = list(map(len, vocabulary.spellings))
        self._merges = vocabulary.merges
        self._merged: list[dict[int, int]] = [{} for _ in self._ids]
        for symbol, (left, right) in enumerate(self._merges, _BYTE_VOCAB_SIZE):
            self._merged[left][right] = symbol
        # A token is unreachable if an earlier merge always preempts the merge that creates it.
        reachable = set(range(_BYTE_VOCAB_SIZE))
        for symbol, (left, right) in enumerate(self._merges, _BYTE_VOCAB_SIZE):
            if {left, right} <= reachable and self._stay_apart(left, right, symbol):
                reachable.add(symbol)
        self._symbols = {vocabulary.spellings[symbol]: symbol for symbol in reachable}

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Encode distinct `words`, yielding each with its token IDs as little-endian uint32."""
        states: list[int] = []
        for depth, word in iter_word_trie(words):
            del states[depth:]
            for _ in range(depth, len(word)):
                states.append(self._next_state(word, states))
            ids, end = [], len(word)
            while end:
                ids.append(self._ids[states[end - 1]])
                end -= self._lengths[states[end - 1]]
            yield word, b"".join(ids[::-1])

    def _next_state(self, word: bytes, states: list[int]) -> int:
        """Return the last token of the current prefix of `word` extended by one byte."""
        end, rank_limit = len(states) + 1, len(self._ids)
        for start in range(end - 1, 0, -1):
            symbol = self._symbols.get(word[start:end])
            if symbol is not None and self._stay_apart(
                states[start - 1], symbol, rank_limit
            ):
                return symbol
        return self._symbols[word[:end]]

    def _stay_apart(self, left: int, right: int, rank_limit: int) -> bool:
        """Return True if no merge ranked below `rank_limit` crosses the two tokens' boundary.

        Their merges are undone in reverse order to check every pair that was adjacent there.
        """
        while self._merged[left].get(right, rank_limit) >= rank_limit:
            if left < _BYTE_VOCAB_SIZE and right < _BYTE_VOCAB_SIZE:
                return True
            if left > right:
                rank_limit = left
                left = self._merges[left - _BYTE_VOCAB_SIZE][1]
            else:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._merges[right - _BYTE_VOCAB_SIZE][0]
        return False


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"]
            for t in config["added_tokens"]
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
    )
