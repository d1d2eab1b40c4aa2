"""The subsequence string kernel (Lodhi et al., 2002) between words and a set of landmark words.

Similarity is based on shared three-letter subsequences, each down-weighted for every letter it
skips. This makes the kernel robust to inserted or deleted letters.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    flatten_strings,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
)

# A subsequence is packed into an integer as three 20-bit code points, enough for any letter. The
# boundary code marks both ends of a word. Two more bits store the number of skipped letters, which
# is capped to keep the cost linear in word length.
_LETTER_BITS = 20
_BOUNDARY_CODE = 1
_MAX_SKIPPED = 2

# Longer words are split into segments of this length and the results summed, to bound memory use.
_MAX_WORD_LENGTH = 10_000
_GATHER_CHUNK_SIZE = 1 << 10


class SubsequenceKernel:
    """Subsequence kernel, normalised to 1 for identical words and raised to `degree` to sharpen it."""

    def __init__(self, landmarks: Sequence[str], decay: float, degree: int) -> None:
        self.landmarks = list(landmarks)
        self._degree = degree
        self._decays = np.float32(decay) ** np.arange(
            _MAX_SKIPPED + 1, dtype=np.float32
        )
        batches = list(self._subsequences(pa.array(self.landmarks, pa.string())))
        sentinel = np.array([np.iinfo(np.int64).max])
        self._known = np.unique(
            np.concatenate([sentinel, *(keys.ravel() for _, keys, _ in batches)])
        )
        self._weights = np.zeros((len(self._known), len(self.landmarks)), np.float32)
        for landmark_indices, keys, weights in batches:
            key_indices = np.searchsorted(self._known, keys)
            np.add.at(self._weights, (key_indices, landmark_indices[:, None]), weights)

    def matrix(self, words: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        values = np.zeros((len(words), len(self.landmarks)), np.float32)
        for rows, similarities in self._rows(words):
            values[rows] += similarities
        return values

    def combined(self, words: pa.Array, coefficients: np.ndarray) -> np.ndarray:
        """Compute `matrix(words) @ coefficients` without materializing the matrix."""
        values = np.zeros(len(words))
        for rows, similarities in self._rows(words):
            values[rows] += (similarities * coefficients).sum(axis=1)
        return values

    def _rows(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for rows, keys, weights in self._subsequences(words):
            key_indices = np.searchsorted(self._known, keys)
            key_indices[self._known[key_indices] != keys] = len(self._known) - 1
            values = np.zeros((len(rows), 1, len(self.landmarks)), np.float32)
            tile_rows = max(1, _GATHER_CHUNK_SIZE // keys.shape[1])
            for row_start in range(0, len(rows), tile_rows):
                for col_start in range(0, keys.shape[1], _GATHER_CHUNK_SIZE):
                    tile = np.s_[
                        row_start : row_start + tile_rows,
                        col_start : col_start + _GATHER_CHUNK_SIZE,
                    ]
                    landmark_weights = self._weights.take(key_indices[tile], axis=0)
                    values[tile[0]] += weights[tile][:, None] @ landmark_weights
            yield rows, np.prod([values[:, 0]] * self._degree, axis=0)

    def _subsequences(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (word indices, subsequence keys, unit-norm weights), batched by word length."""
        word_lengths = pc.utf8_length(words).to_numpy()
        code_points = np.frombuffer(
            flatten_strings(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        segment_counts = -(-word_lengths // _MAX_WORD_LENGTH)
        word_indices = np.arange(len(words)).repeat(segment_counts)
        segment_offsets = (
            concat_ranges(np.zeros_like(segment_counts), segment_counts)
            * _MAX_WORD_LENGTH
        )
        starts = counts_to_offsets(word_lengths)[word_indices] + segment_offsets
        lengths = np.minimum(
            word_lengths[word_indices] - segment_offsets, _MAX_WORD_LENGTH
        )
        for length in np.unique(lengths).tolist():
            first, second, third = _positions(length + 2)
            segment_indices = np.flatnonzero(lengths == length)
            batch_size = _MAX_WORD_LENGTH // length
            for batch in np.split(
                segment_indices, range(batch_size, len(segment_indices), batch_size)
            ):
                padded = np.full((len(batch), length + 2), _BOUNDARY_CODE, np.int64)
                padded[:, 1:-1] = code_points[starts[batch, None] + np.arange(length)]
                keys = padded[:, first] << _LETTER_BITS | padded[:, second]
                keys = keys << _LETTER_BITS | padded[:, third]
                packed = np.sort(np.ascontiguousarray(keys << 2 | third - first - 2))
                keys = packed >> 2
                weights = self._decays[packed & 3]
                row_indices = np.arange(len(batch)).repeat(len(first))
                run_starts = find_run_starts(keys.ravel(), row_indices)
                squared_norms = np.bincount(
                    row_indices[run_starts],
                    np.add.reduceat(weights.ravel(), run_starts) ** 2,
                )
                yield word_indices[batch], keys, weights / np.sqrt(
                    squared_norms, dtype=np.float32
                )[:, None]


def _positions(length: int) -> np.ndarray:
    """Return a (3, n) array with the positions of the three letters of every subsequence."""
    patterns = [
        (0, mid, last) for last in range(2, _MAX_SKIPPED + 3) for mid in range(1, last)
    ]
    return np.hstack(
        [np.add.outer(pattern, np.arange(length - pattern[2])) for pattern in patterns]
    )
