"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def flatten_strings(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Strings without nulls laid end to end, and their offsets from 0."""
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of every range, one range after the other."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of rows that are equal in all columns begins."""
    begins = np.ones(len(columns[0]), bool)
    begins[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return np.flatnonzero(begins)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices that exceed `limit` by one item's size at most."""
    borders = [
        *find_run_starts(counts_to_offsets(sizes)[:-1] // limit).tolist(),
        len(sizes),
    ]
    return (slice(start, end) for start, end in pairwise(borders))


def factorize(values: Iterable) -> tuple[list, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them."""
    places: dict = {}
    numbers = np.fromiter(
        (places.setdefault(value, len(places)) for value in values), np.int64
    )
    return list(places), numbers


def group_minimum(groups: np.ndarray, values: np.ndarray, count: int) -> np.ndarray:
    least = np.full(count, np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(least, groups, values)
    return least


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Map unsigned integers one-to-one to others that look random."""
    bits = 8 * values.itemsize
    multiplier = values.dtype.type(_HASH_MULTIPLIER >> (64 - bits))
    for _ in range(2):
        values = (values ^ (values >> bits // 2)) * multiplier
    return values ^ (values >> bits // 2)


def rolling_hash(values: np.ndarray, width: int, dtype: type = np.uint64) -> np.ndarray:
    """The polynomial (Karp-Rabin) hash of every `width` consecutive values."""
    count = max(len(values) - width + 1, 0)
    return _polynomial_hash(
        (values[step : step + count] for step in range(width)), count, dtype
    )


def hash_at(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """`rolling_hash` at a few positions only."""
    return _polynomial_hash(
        (values[step:][starts] for step in range(width)), len(starts), np.uint64
    )


def sliding_extreme(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every `width` consecutive values, by doubling the width."""
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        values = choose(values[:-step], values[step:])
        reached += step
    return values


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))


def _polynomial_hash(
    terms: Iterable[np.ndarray], count: int, dtype: type
) -> np.ndarray:
    hashes = np.zeros(count, dtype)
    base = dtype(_HASH_MULTIPLIER >> (64 - 8 * hashes.itemsize))
    for term in terms:
        hashes *= base
        hashes += term
    return mix_bits(hashes)
