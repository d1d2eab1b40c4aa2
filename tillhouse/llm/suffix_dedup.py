"""Removes duplicate byte sequences using a suffix array built by prefix-free parsing.

1. Parse each block's texts into phrases at rolling-hash triggers, and count the triggers. A suffix
   whose first trigger occurs only once in the corpus cannot be a duplicate and is skipped.
2. Shuffle the remaining phrases, the repetitive part of the corpus, by their closing trigger.
   Suffixes with a common prefix of `min_bytes` have the same first trigger, so they share a bucket.
3. In each bucket, combine the suffix arrays of the dictionary and the parse to sort the corpus
   suffixes by their first `min_bytes` bytes. Among suffixes with the same prefix, all but those of
   the earliest document are duplicates.
4. Remove the bytes covered by duplicates from each block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm import repeats
from tillhouse.llm.arrays import (
    to_binary_array,
    flatten_strings,
    hash_at,
    counts_to_offsets,
)
from tillhouse.llm.blocks import Block, BlockedCorpus
from tillhouse.llm.prefix_free import Triggers, sort_suffixes
from tillhouse.llm.repeats import Pieces

_RESULT_SCHEMA = (
    f"id long, n_bytes long, n_removed long, spans {repeats.SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove every sequence of `min_bytes` bytes that also occurs in a document with a smaller id.

    The full original texts are compared as UTF-8, and matches never cross document boundaries.
    Repeats within a document are kept, and rows with the same id do not match each other. Null ids
    sort last, and null text is treated as empty. Other columns are ignored. Empty input returns an
    empty DataFrame.

    Args:
        block_bytes: target amount of text a task holds in memory. Longer texts are not split.

    Returns:
        One row per input row, with the id, `n_bytes`, `n_removed`, the maximal removed `spans`
        (byte offsets, end exclusive) and the `kept` bytes, which may be cut mid-character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    triggers = Triggers(min_bytes)
    corpus = BlockedCorpus(documents, id_column, text_column, block_bytes)
    num_buckets = corpus.count
    matches = repeats.find_repeated_windows(
        corpus,
        repeats.find_shared_keys(corpus, lambda block: _parse_phrases(block, triggers)),
        lambda block: _select_candidate_phrases(block, num_buckets, triggers),
        lambda phrases: _find_repeats(phrases, triggers),
    )
    result_df = corpus.finish(
        lambda block: _remove_repeated_spans(block, min_bytes), _RESULT_SCHEMA, matches
    )
    return result_df.withColumnRenamed("id", id_column)


def _parse_phrases(block: Block, triggers: Triggers) -> Pieces:
    """Return the full-depth suffixes starting in each phrase, keyed by its closing trigger."""
    data, offsets = flatten_strings(block.rows["text"])
    trigger_positions = triggers.find(data)
    row_indices = np.arange(len(offsets) - 1).repeat(
        np.diff(np.searchsorted(trigger_positions, offsets))
    )
    starts = np.maximum(
        np.concatenate(([0], trigger_positions + 1))[:-1], offsets[row_indices]
    )
    counts = (
        np.minimum(trigger_positions, offsets[row_indices + 1] - triggers.depth)
        - starts
        + 1
    )
    pieces = Pieces(
        starts,
        counts,
        hash_at(data, trigger_positions, triggers.width),
        block.ids()[row_indices],
    )
    return pieces.only(counts > 0)


def _select_candidate_phrases(
    block: Block, num_buckets: int, triggers: Triggers
) -> pa.Table:
    pieces = _parse_phrases(block, triggers)
    data, _ = flatten_strings(block.rows["text"])
    text = data.tobytes()

    def extract_texts(candidates: Pieces) -> Iterator[bytes]:
        ends = candidates.starts + candidates.counts + triggers.depth - 1
        return (
            text[start:end] for start, end in zip(candidates.starts.data, ends.data)
        )

    return repeats.select_candidate_pieces(
        block,
        num_buckets,
        pieces,
        repeats.get_frequency_classes(pieces, block, num_buckets),
        np.zeros(len(data), bool),
        extract_texts,
        lambda starts: hash_at(data, starts, triggers.depth),
    )


def _find_repeats(
    phrases: pa.Table, triggers: Triggers
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_strings(phrases["text"])
    counts = np.diff(offsets) - triggers.depth + 1
    order, matches_previous = sort_suffixes(data, offsets, triggers)
    ids = phrases["id"].to_numpy().repeat(counts)[order]
    run_starts = np.flatnonzero(~matches_previous)
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = ids > np.minimum.reduceat(ids, run_starts).repeat(
        np.diff(run_starts, append=len(ids))
    )
    return counts, is_repeated


def _remove_repeated_spans(block: Block, min_bytes: int) -> pa.Table:
    data, offsets = flatten_strings(block.rows["text"])
    is_covered = repeats.coverage_mask(block, len(data), min_bytes)
    spans, removed_counts = repeats.find_maximal_spans(is_covered, offsets)
    return pa.table(
        {
            "id": block.rows["id"],
            "n_bytes": np.diff(offsets),
            "n_removed": removed_counts,
            "spans": spans,
            "kept": to_binary_array(
                data[~is_covered], offsets - counts_to_offsets(removed_counts)
            ),
        }
    )
