"""Prefix-free parsing and suffix sorting based on the parse.

Follows Boucher et al., "Prefix-free parsing for building big BWTs" (2019). Trigger strings split a
text into overlapping phrases. Every text suffix starts with a phrase suffix that contains exactly
one trigger, at its end, so no such phrase suffix is a prefix of another. Text suffixes can
therefore be ordered by the rank of their phrase suffix in the dictionary's suffix array, with ties
broken by the rank of the remaining phrases in the parse's suffix array.
"""

from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    rolling_hash,
    find_run_starts,
    sliding_extreme,
)

_HASH_WINDOW_BYTES = 5
_BYTES_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class Triggers:
    """Closed syncmers: strings whose minimum rolling hash is at the first or last position.

    Unlike "hash divisible by p", this rule guarantees a complete trigger in any `depth` bytes. This
    bounds the phrase length, and two suffixes that match to that depth share their first trigger.
    """

    depth: int

    @property
    def hashed(self) -> int:
        return min(_HASH_WINDOW_BYTES, self.depth)

    @property
    def width(self) -> int:
        return (self.depth + self.hashed + 1) // 2

    def find(self, data: np.ndarray) -> np.ndarray:
        """Return the start offset of every trigger in `data`."""
        last_hash_offset = self.width - self.hashed
        trigger_starts = [np.zeros(0, np.int64)]
        for start in range(0, len(data) - self.width + 1, _BYTES_PER_CHUNK):
            chunk = data[start : start + _BYTES_PER_CHUNK + self.width - 1]
            hashes = rolling_hash(chunk, self.hashed, np.uint32)
            min_hashes = sliding_extreme(np.minimum, hashes, last_hash_offset + 1)
            is_trigger = (hashes[: len(min_hashes)] == min_hashes) | (
                hashes[last_hash_offset:] == min_hashes
            )
            trigger_starts.append(np.flatnonzero(is_trigger) + start)
        return np.concatenate(trigger_starts)


@dataclass(frozen=True)
class Parse:
    """Passages parsed into phrases, each spanning from one trigger to the end of the next.

    The first and last phrases of a passage extend to its boundaries. `symbols` holds the dictionary
    rank of each phrase, and `borders` holds the index of each passage's first phrase.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    symbols: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, triggers: Triggers) -> "Parse":
        trigger_starts = triggers.find(data)
        trigger_starts = trigger_starts[
            trigger_starts + triggers.width
            <= offsets[np.searchsorted(offsets, trigger_starts, "right")]
        ]
        triggers_before = np.searchsorted(trigger_starts, offsets)
        starts = np.insert(trigger_starts, triggers_before[:-1], offsets[:-1])
        ends = np.insert(
            trigger_starts + triggers.width, triggers_before[1:], offsets[1:]
        )
        symbols = rank_strings(data, starts, ends - starts)
        return cls(
            data, starts, ends, symbols, triggers_before + np.arange(len(offsets))
        )

    def suffix_ranks(self) -> np.ndarray:
        """Compute the parse's inverse suffix array by prefix doubling. Equal suffixes tie."""
        phrase_counts = np.diff(self.borders)
        ranks = self.symbols + 1
        remaining_phrases = self.borders[1:].repeat(phrase_counts) - np.arange(
            len(ranks)
        )
        for level in range(int(phrase_counts.max(initial=1) - 1).bit_length()):
            step = 1 << level
            next_ranks = np.where(remaining_phrases > step, np.roll(ranks, -step), 0)
            ranks = (
                np.unique(ranks * (len(ranks) + 1) + next_ranks, return_inverse=True)[1]
                + 1
            )
        return ranks

    def dictionary_ranks(
        self, phrases: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the inverse suffix array of the phrases' dictionary and their offsets into it."""
        _, first_idx, entry_idx = np.unique(
            self.symbols[phrases], return_index=True, return_inverse=True
        )
        starts = self.starts[phrases[first_idx]]
        ends = self.ends[phrases[first_idx]]
        suffix_counts = ends - starts - min_length + 1
        suffix_starts = concat_ranges(starts, suffix_counts)
        ranks = rank_strings(
            self.data, suffix_starts, ends.repeat(suffix_counts) - suffix_starts
        )
        return ranks, counts_to_offsets(suffix_counts)[entry_idx]


def sort_suffixes(
    data: np.ndarray, offsets: np.ndarray, triggers: Triggers
) -> tuple[np.ndarray, np.ndarray]:
    """Sort all passage suffixes that are at least `triggers.depth` bytes long.

    Each passage consists of one phrase, in which all of those suffixes start, plus enough trailing
    text to compare them to that depth. Suffixes are indexed consecutively across passages. Returns
    the indices in corpus suffix order and a mask of those matching their predecessor to full depth.
    """
    parse = Parse.of(data, offsets, triggers)
    suffix_counts = np.diff(offsets) - triggers.depth + 1
    phrase_idx = parse.borders[:-1].repeat(suffix_counts)
    suffix_ranks, entry_offsets = parse.dictionary_ranks(
        parse.borders[:-1], triggers.width
    )
    dictionary_ranks = suffix_ranks[concat_ranges(entry_offsets, suffix_counts)]
    parse_ranks = parse.suffix_ranks()[phrase_idx + 1]
    order = np.argsort(dictionary_ranks * (len(parse.symbols) + 1) + parse_ranks)

    tied = np.flatnonzero(np.diff(dictionary_ranks[order]) == 0)
    left_ends = parse.ends[phrase_idx[order[tied]]]
    right_ends = parse.ends[phrase_idx[order[tied + 1]]]
    remaining_bytes = (
        concat_ranges(offsets[:-1], suffix_counts)[order[tied]]
        + triggers.depth
        - left_ends
    )
    matches_previous = np.zeros(len(order), bool)
    matches_previous[tied + 1] = _substrings_equal(
        data, left_ends, right_ends, remaining_bytes
    )
    return order, matches_previous


def rank_strings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the lexicographic rank of each zero-padded string: the count of smaller strings.

    Uses an MSD radix sort. Each pass packs the current rank and as many bytes as fit into a 64-bit
    key, and only processes strings that are still tied.
    """
    words = np.ndarray(len(data) + 1, ">u8", np.pad(data, (0, 8)), strides=1)
    step = (64 - max(len(starts).bit_length(), 1)) // 8
    masks = np.array(
        [(1 << 8 * step) - (1 << 8 * (step - n)) for n in range(step + 1)], np.uint64
    )
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    for offset in range(0, lengths.max(initial=0), step):
        digits = words[np.minimum(starts[tied] + offset, len(data))] >> (64 - 8 * step)
        digits &= masks[np.clip(lengths[tied] - offset, 0, step)]
        keys = ranks[tied].astype(np.uint64) << 8 * step | digits
        order = np.argsort(keys)
        tied = tied[order]
        old_run_starts = find_run_starts(ranks[tied])
        new_run_starts = find_run_starts(keys[order])
        run_lengths = np.diff(new_run_starts, append=len(tied))
        ranks[tied] += new_run_starts.repeat(run_lengths) - old_run_starts.repeat(
            np.diff(old_run_starts, append=len(tied))
        )
        tied = tied[(run_lengths > 1).repeat(run_lengths)]
    return ranks


def _substrings_equal(
    data: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    is_equal = np.ones(len(lengths), bool)
    for offset in range(lengths.max(initial=0)):
        active = np.flatnonzero(is_equal & (lengths > offset))
        is_equal[active] = (
            data[left_starts[active] + offset] == data[right_starts[active] + offset]
        )
    return is_equal
