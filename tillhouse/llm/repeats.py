"""Candidate selection and span extraction shared by byte- and word-level substring deduplication.

A block's texts form one sequence of units (bytes or words). A window is a fixed number of units
within one document. Each window's key depends only on its content, so equal windows have equal
keys. A *piece* is a run of consecutive windows with the same key. Keys only determine which pieces
are shuffled together, so a collision adds work but never changes the result.

There is one piece for every few bytes of text, so one Spark row per piece would be many times the
size of the corpus. Instead, each row packs all the data for one block and key bucket into arrays.
"""

from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_strings,
    group_minimum,
    factorize,
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    sliding_extreme,
)
from tillhouse.llm.blocks import Block, BlockedCorpus
from tillhouse.llm.frames import repartition_round_robin

SPANS_TYPE = "array<struct<start: long, end: long>>"

# Key frequency classes: occurs once in the corpus, more than once, or too often for a single task.
ALONE, SHARED, HOT = range(3)
_HOT_KEY_THRESHOLD = 2000

# The upper 32 bits of a key determine its bucket, and `key` stores the lower 32 bits.
_KEYS_SCHEMA = "block int, bucket int, key array<int>, seen array<short>"
_SHARED_KEYS_SCHEMA = "block int, bucket int, key array<int>, frequency array<byte>"

# Pieces overlap and total several times the size of the text they cover, so `text` stores them
# concatenated and compressed. `places` counts each piece's occurrences in its block, with one entry
# in `start` per occurrence. Window runs already known to be repeats are stored in one row per block.
_PIECES_SCHEMA = (
    "block int, bucket int, text binary, length array<int>, id array<long>, tag array<short>, "
    "places array<int>, start array<int>, known_start array<int>, known_count array<int>"
)
_RUNS_SCHEMA = "block int, start array<int>, count array<int>"


class Pieces(NamedTuple):
    """Parallel arrays of each piece's first window, window count, key and document id."""

    starts: np.ndarray
    counts: np.ndarray
    keys: np.ndarray
    ids: np.ndarray

    def only(self, selection: np.ndarray) -> "Pieces":
        return Pieces(*(values[selection] for values in self))


def find_shared_keys(
    corpus: BlockedCorpus, parse: Callable[[Block], Pieces]
) -> DataFrame:
    """Return each block's keys that occur more than once in the corpus, with their `frequency`."""
    num_buckets = corpus.count

    def count_block_keys(block: Block) -> pa.Table:
        keys, counts = np.unique(
            _bucket_prefixed_keys(parse(block).keys, num_buckets), return_counts=True
        )
        buckets, lengths = np.unique(keys >> 32, return_counts=True)
        return pa.table(
            {
                "block": np.full(len(buckets), block.number, np.int32),
                "bucket": buckets.astype(np.int32),
                "key": _to_list_array(keys.astype(np.int32), lengths),
                "seen": _to_list_array(
                    np.minimum(counts, _HOT_KEY_THRESHOLD).astype(np.int16), lengths
                ),
            }
        )

    keys_df = repartition_round_robin(
        corpus.each_block(count_block_keys, _KEYS_SCHEMA), "bucket", num_buckets
    )
    return keys_df.groupBy("bucket").applyInArrow(_count_keys, _SHARED_KEYS_SCHEMA)


def get_frequency_classes(pieces: Pieces, block: Block, num_buckets: int) -> np.ndarray:
    """Classify each piece as ALONE, SHARED or HOT using the block's `find_shared_keys` rows."""
    keys, key_idx = np.unique(
        _bucket_prefixed_keys(pieces.keys, num_buckets), return_inverse=True
    )
    frequency = np.full(len(keys), ALONE, np.uint8)
    if len(block.found):
        buckets = (
            block.found["bucket"]
            .to_numpy()
            .astype(np.uint64)[_parent_indices(block.found["key"])]
        )
        shared_keys = buckets << 32 | _flatten(block.found["key"]).view(np.uint32)
        frequency[np.searchsorted(keys, shared_keys)] = _flatten(
            block.found["frequency"]
        )
    return frequency[key_idx]


def select_candidate_pieces(
    block: Block,
    num_buckets: int,
    pieces: Pieces,
    frequency: np.ndarray,
    is_repeated: np.ndarray,
    extract_texts: Callable[[Pieces], Iterable[bytes]],
    hash_windows: Callable[[np.ndarray], np.ndarray],
    tagged: bool = False,
) -> pa.Table:
    """Return the SHARED and HOT pieces, grouped by bucket, for `find_repeated_windows`.

    Each distinct piece is emitted once per block, with its `text`, its smallest document `id` and,
    if `tagged`, 16 bits of its key as `tag`. To avoid skew, a piece with a HOT key is split into
    single windows and rekeyed with `hash_windows`, which distributes its varying contexts across
    all buckets. `is_repeated` marks the windows already known to be repeats and is updated in place
    with those detected within the block.
    """

    def deduplicate_pieces(subset: Pieces) -> tuple[Pieces, list[bytes], np.ndarray]:
        texts, text_idx = factorize(extract_texts(subset))
        is_duplicate = (
            subset.ids > group_minimum(text_idx, subset.ids, len(texts))[text_idx]
        )
        is_repeated[
            concat_ranges(subset.starts[is_duplicate], subset.counts[is_duplicate])
        ] = True
        return subset.only(~is_duplicate), texts, text_idx[~is_duplicate]

    hot_pieces, _, _ = deduplicate_pieces(pieces.only(frequency == HOT))
    starts = concat_ranges(hot_pieces.starts, hot_pieces.counts)
    hot_windows = Pieces(
        starts,
        np.ones_like(starts),
        hash_windows(starts),
        hot_pieces.ids.repeat(hot_pieces.counts),
    )
    shared_pieces = pieces.only(frequency == SHARED)
    candidates, texts, text_idx = deduplicate_pieces(
        Pieces(*map(np.concatenate, zip(shared_pieces, hot_windows)))
    )

    distinct_pieces = candidates.only(np.unique(text_idx, return_index=True)[1])
    order = np.argsort(distinct_pieces.keys, kind="stable")
    piece_buckets = (
        _bucket_prefixed_keys(distinct_pieces.keys, num_buckets) >> 32
    ).astype(np.int32)
    buckets = np.union1d(piece_buckets, np.int32(block.number))
    row_idx = np.searchsorted(buckets, piece_buckets)
    lengths = np.bincount(row_idx, minlength=len(buckets))
    starts = candidates.starts[
        np.argsort(np.argsort(order)[text_idx], kind="stable")
    ].astype(np.int32)
    known_repeats = np.flatnonzero(is_repeated).astype(np.int32)
    run_starts, run_lengths = _find_runs(known_repeats)
    known_runs_per_row = np.where(buckets == block.number, len(run_starts), 0)
    data, offsets = flatten_strings(pa.array(texts, pa.binary()).take(order))
    bucket_texts = (
        data[start:end] for start, end in pairwise(offsets[counts_to_offsets(lengths)])
    )
    return pa.table(
        {
            "block": np.full(len(buckets), block.number, np.int32),
            "bucket": buckets,
            "text": [pa.compress(text, "zstd", asbytes=True) for text in bucket_texts],
            "length": _to_list_array(np.diff(offsets).astype(np.int32), lengths),
            "id": _to_list_array(distinct_pieces.ids[order], lengths),
            "tag": _to_list_array(
                distinct_pieces.keys[order].astype(np.int16), lengths * tagged
            ),
            "places": _to_list_array(
                np.bincount(text_idx)[order].astype(np.int32), lengths
            ),
            "start": _to_list_array(
                starts, np.bincount(row_idx[text_idx], minlength=len(buckets))
            ),
            "known_start": _to_list_array(
                known_repeats[run_starts], known_runs_per_row
            ),
            "known_count": _to_list_array(run_lengths, known_runs_per_row),
        }
    )


def find_repeated_windows(
    corpus: BlockedCorpus,
    shared_keys_df: DataFrame,
    select_candidates: Callable[[Block], pa.Table],
    find_repeats: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]],
) -> DataFrame:
    """Return each block's window runs (`start`, `count`) that also occur in an earlier document.

    `select_candidates` receives a block with its rows of `shared_keys_df` and returns the output of
    `select_candidate_pieces`. `find_repeats` receives each distinct piece in a bucket once, with
    its smallest document id, and returns the window count per piece and a mask of repeated windows.
    """
    pieces_df = repartition_round_robin(
        corpus.each_block(select_candidates, _PIECES_SCHEMA, shared_keys_df),
        "bucket",
        corpus.count,
    )
    return pieces_df.groupBy("bucket").applyInArrow(
        lambda rows: _find_repeated_runs(rows, find_repeats), _RUNS_SCHEMA
    )


def coverage_mask(block: Block, num_units: int, window_size: int) -> np.ndarray:
    """Return a mask of the units covered by the block's `find_repeated_windows` runs."""
    is_repeated = np.zeros(num_units, bool)
    if len(block.found):
        is_repeated[
            concat_ranges(
                _flatten(block.found["start"]), _flatten(block.found["count"])
            )
        ] = True
    return sliding_extreme(
        np.maximum, np.pad(is_repeated, (window_size - 1, 0)), window_size
    )


def find_maximal_spans(
    is_covered: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each document's maximal covered spans, relative to its start, and their total length."""
    boundaries = np.union1d(
        np.flatnonzero(is_covered[1:] != is_covered[:-1]) + 1, offsets
    )
    span_mask = is_covered[boundaries[:-1]]
    starts = boundaries[:-1][span_mask]
    ends = boundaries[1:][span_mask]
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = offsets[:-1].repeat(np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    lengths = np.diff(counts_to_offsets(ends - starts)[span_offsets])
    return pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans), lengths


def _bucket_prefixed_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket number."""
    return ((keys >> 32) * num_buckets >> 32) << 32 | keys.astype(np.uint32)


def _count_keys(rows: pa.Table) -> pa.Table:
    keys = _flatten(rows["key"])
    _, key_idx = np.unique(keys, return_inverse=True)
    key_counts = np.bincount(key_idx, _flatten(rows["seen"]))
    frequency = np.digitize(key_counts, (2, _HOT_KEY_THRESHOLD)).astype(np.int8)[
        key_idx
    ]
    is_shared = frequency != ALONE
    row_idx, lengths = np.unique(
        _parent_indices(rows["key"])[is_shared], return_counts=True
    )
    return pa.table(
        {
            "block": rows["block"].take(row_idx),
            "bucket": rows["bucket"].take(row_idx),
            "key": _to_list_array(keys[is_shared], lengths),
            "frequency": _to_list_array(frequency[is_shared], lengths),
        }
    )


def _find_repeated_runs(rows: pa.Table, find_repeats: Callable) -> pa.Table:
    """Find a bucket's repeated window runs. Every window in a later copy of a piece is a repeat."""
    column_names = ["block", "start", "count"]
    known_runs = rows.select(["block", "known_start", "known_count"]).rename_columns(
        column_names
    )
    known_runs = known_runs.take(np.unique(_parent_indices(known_runs["start"])))
    ids = _flatten(rows["id"])
    tags = _flatten(rows["tag"])
    if not len(ids):
        return known_runs
    texts = _piece_texts(rows)
    pieces = pa.table({"text": texts, "id": ids})
    if len(tags):
        pieces = pieces.append_column("tag", pa.array(tags.view(np.uint16)))
    text_idx = texts.dictionary_encode().indices.to_numpy()
    id_order = np.argsort(ids, kind="stable")
    earliest_idx = id_order[np.unique(text_idx[id_order], return_index=True)[1]]
    window_counts, is_repeated = find_repeats(pieces.take(earliest_idx))

    occurrence_counts = _flatten(rows["places"])
    text_idx = text_idx.repeat(occurrence_counts)
    ids = ids.repeat(occurrence_counts)
    is_repeated = is_repeated[
        concat_ranges(
            counts_to_offsets(window_counts)[text_idx], window_counts[text_idx]
        )
    ]
    is_repeated |= (ids > pieces["id"].to_numpy()[earliest_idx][text_idx]).repeat(
        window_counts[text_idx]
    )
    windows = concat_ranges(_flatten(rows["start"]), window_counts[text_idx])[
        is_repeated
    ].astype(np.int32)
    window_row_idx = _parent_indices(rows["start"]).repeat(window_counts[text_idx])[
        is_repeated
    ]
    run_starts, run_lengths = _find_runs(windows, window_row_idx)
    row_idx, runs_per_row = np.unique(window_row_idx[run_starts], return_counts=True)
    runs = [
        rows["block"].take(row_idx),
        _to_list_array(windows[run_starts], runs_per_row),
        _to_list_array(run_lengths, runs_per_row),
    ]
    return pa.concat_tables([known_runs, pa.table(runs, schema=known_runs.schema)])


def _piece_texts(rows: pa.Table) -> pa.Array:
    offsets = counts_to_offsets(_flatten(rows["length"]))
    uncompressed_sizes = np.diff(
        offsets[counts_to_offsets(pc.list_value_length(rows["length"]).to_numpy())]
    )
    chunks = zip(rows["text"].to_pylist(), uncompressed_sizes.tolist())
    data = b"".join(
        pa.decompress(chunk, size, "zstd", asbytes=True)
        for chunk, size in chunks
        if size
    )
    return to_binary_array(np.frombuffer(data, np.uint8), offsets)


def _find_runs(
    windows: np.ndarray, *group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive windows in the same group."""
    run_starts = find_run_starts(windows - np.arange(len(windows)), *group_keys)
    return run_starts, np.diff(run_starts, append=len(windows)).astype(np.int32)


def _to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(counts_to_offsets(lengths).astype(np.int32), values)


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _parent_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the source row index of each value returned by `_flatten`."""
    return np.arange(len(lists), dtype=np.int32).repeat(
        pc.list_value_length(lists).to_numpy()
    )
