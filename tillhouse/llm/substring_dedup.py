"""Removes duplicate word sequences by matching documents against suffix automata of the corpus.

The corpus is its own reference, split into shards with one automaton each. Text is streamed through
an automaton to compute its matching statistics against earlier documents, and every maximal match
of at least `min_words` words is removed.

Broadcasting every shard would send the corpus through the driver and stream each document once per
shard, so the broadcast has a size budget. It covers the earliest documents, which all others must
be compared with and which contain the most common text. The rest of the reference is sharded by
minimizer, the smallest hash among a window's shorter n-grams. Identical windows have the same
minimizer, so text left unmatched by the broadcast is shuffled to just one more automaton. Text
whose minimizer occurs only once in the corpus is skipped. The result does not depend on the budget.
"""

import pickle
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillhouse.llm import arrays, repeats
from tillhouse.llm.blocks import MAX_ID, Block, BlockedCorpus
from tillhouse.llm.frames import group_into_tasks
from tillhouse.llm.repeats import Pieces
from tillhouse.llm.suffix_automaton import SuffixAutomaton

_RESULT_SCHEMA = (
    f"id long, n_words long, n_removed long, spans {repeats.SPANS_TYPE}, kept binary"
)

# Minimum size charged to the broadcast budget per document, which bounds the document count.
_MIN_DOCUMENT_BYTES = 256


def remove_repeated_words(
    documents: DataFrame,
    min_words: int = 13,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = 512 << 10,
    broadcast_shards: int = 2,
    block_bytes: int = 6 << 20,
) -> DataFrame:
    """Remove every sequence of `min_words` words that also occurs in a document with a smaller id.

    Words are compared verbatim across the full original texts, ignoring the whitespace between
    them. Repeats within a document are kept, and rows with the same id do not match each other.
    Null ids sort last, and null text is treated as empty. Other columns are ignored. Empty input
    returns an empty DataFrame.

    Args:
        shard_bytes: target text size per automaton. An automaton uses 50 times that in memory.
        broadcast_shards: maximum amount of text to broadcast, as a multiple of `shard_bytes`.
        block_bytes: target amount of text a task holds in memory. Longer texts are not split.

    Returns:
        One row per input row, with the id, `n_words`, `n_removed`, the maximal removed `spans`
        (0-based word offsets, end exclusive) and the `kept` words joined by single spaces.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    corpus = BlockedCorpus(documents, id_column, text_column, block_bytes)
    cutoff_id = _find_cutoff_id(corpus.texts, broadcast_shards * shard_bytes)
    reference_df = corpus.texts.filter(
        (F.col("id") < cutoff_id) & (F.length("text") > 0)
    )
    broadcast_automata = documents.sparkSession.sparkContext.broadcast(
        _build_automata(reference_df, broadcast_shards)
    )

    num_buckets = corpus.count
    matches = repeats.find_repeated_windows(
        corpus,
        repeats.find_shared_keys(
            corpus, lambda block: _TokenizedBlock(block).pieces(min_words)
        ),
        lambda block: _match_broadcast(
            block, num_buckets, broadcast_automata.value, cutoff_id, min_words
        ),
        lambda pieces: _match_in_shards(pieces, min_words, shard_bytes),
    )
    result_df = corpus.finish(
        lambda block: _remove_repeated_spans(block, min_words), _RESULT_SCHEMA, matches
    )
    result_df = result_df.withColumn("kept", F.col("kept").cast("string"))
    return result_df.withColumnRenamed("id", id_column)


class _TokenizedBlock:
    """The words of a block, indexed consecutively across its documents."""

    def __init__(self, block: Block) -> None:
        texts, hashes = [], []
        for text in block.rows["text"].to_pylist():
            words = text.split()
            texts.append(b" ".join([*words, b""]))
            hashes.append(
                np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
            )
        self.ids = block.ids()
        self.offsets = arrays.counts_to_offsets(
            [len(doc_hashes) for doc_hashes in hashes]
        )
        self.hashes = np.concatenate(hashes)
        self._text = b"".join(texts)
        spaces = np.flatnonzero(np.frombuffer(self._text, np.uint8) == ord(" "))
        self._positions = np.concatenate(([0], spaces + 1))

    def pieces(self, window_size: int) -> Pieces:
        """Group consecutive windows with the same minimizer into pieces."""
        ngram_size = (window_size + 1) // 2
        hashes = arrays.rolling_hash(self.hashes, ngram_size)
        counts = np.maximum(np.diff(self.offsets) - window_size + 1, 0)
        starts = arrays.concat_ranges(self.offsets[:-1], counts)
        minimizers = arrays.sliding_extreme(
            np.minimum, hashes, window_size - ngram_size + 1
        )[starts]
        row_indices = np.arange(len(counts)).repeat(counts)
        run_starts = arrays.find_run_starts(minimizers, row_indices)
        lengths = np.diff(run_starts, append=len(starts))
        return Pieces(
            starts[run_starts],
            lengths,
            arrays.mix_bits(minimizers[run_starts]),
            self.ids[row_indices[run_starts]],
        )

    def spell(self, pieces: Pieces, window_size: int) -> Iterator[bytes]:
        starts = self._positions[pieces.starts]
        ends = self._positions[pieces.starts + pieces.counts + window_size - 1] - 1
        return (self._text[start:end] for start, end in zip(starts.data, ends.data))


def _find_cutoff_id(texts_df: DataFrame, budget_bytes: int) -> int:
    """Return the largest id such that all documents with smaller ids fit in `budget_bytes`."""
    sizes = (
        texts_df.filter(F.col("id").isNotNull() & (F.length("text") > 0))
        .select(
            "id", F.greatest(F.length("text"), F.lit(_MIN_DOCUMENT_BYTES)).alias("size")
        )
        .orderBy("id")
        .limit(budget_bytes // _MIN_DOCUMENT_BYTES + 1)
        .collect()
    )
    running_totals = accumulate(row.size for row in sizes)
    return next(
        (row.id for row, total in zip(sizes, running_totals) if total > budget_bytes),
        MAX_ID,
    )


def _build_automata(texts_df: DataFrame, num_shards: int) -> list[bytes]:
    """Build automata for a size-limited reference on the executors, pickled as plain lists."""

    def build_automaton(table: pa.Table) -> pa.Table:
        passages = (
            (row["id"], row["text"].split()) for row in table.sort_by("id").to_pylist()
        )
        return pa.table(
            {"automaton": [pickle.dumps(tuple(SuffixAutomaton.of(passages)))]}
        )

    if not num_shards:
        return []
    automata_df = group_into_tasks(texts_df, "text", num_shards).applyInArrow(
        build_automaton, "automaton binary"
    )
    return [bytes(row.automaton) for row in automata_df.collect()]


def _match_broadcast(
    block: Block,
    num_buckets: int,
    automata: Sequence[bytes],
    cutoff_id: int,
    window_size: int,
) -> pa.Table:
    """Match a block against the automata for ids below `cutoff_id` and emit remaining candidates."""
    tokenized = _TokenizedBlock(block)
    pieces = tokenized.pieces(window_size)
    frequency = repeats.get_frequency_classes(pieces, block, num_buckets)
    is_shared = frequency != repeats.ALONE
    pieces = pieces.only(is_shared)
    frequency = frequency[is_shared]

    # Merge adjacent pieces so they are streamed as one passage.
    window_offsets = arrays.counts_to_offsets(pieces.counts)
    run_starts = arrays.find_run_starts(pieces.starts - window_offsets[:-1], pieces.ids)
    lengths = np.diff(window_offsets[run_starts], append=window_offsets[-1])
    passages = pieces.only(run_starts)._replace(counts=lengths)
    texts = list(tokenized.spell(passages, window_size))
    window_starts = arrays.concat_ranges(pieces.starts, pieces.counts)
    is_repeated = np.zeros(len(tokenized.hashes), bool)
    for pickled in automata if texts else ():
        automaton = SuffixAutomaton(*pickle.loads(pickled))
        is_repeated[window_starts] |= _flag_repeated_windows(
            automaton, passages.ids.tolist(), texts, window_size
        )

    piece_indices = np.arange(len(frequency)).repeat(pieces.counts)
    is_unresolved = (
        ~is_repeated[window_starts] & (pieces.ids >= cutoff_id)[piece_indices]
    )
    window_starts = window_starts[is_unresolved]
    piece_indices = piece_indices[is_unresolved]
    run_starts = arrays.find_run_starts(
        piece_indices, window_starts - np.arange(len(window_starts))
    )
    lengths = np.diff(run_starts, append=len(window_starts))
    return repeats.select_candidate_pieces(
        block,
        num_buckets,
        pieces.only(piece_indices[run_starts])._replace(
            starts=window_starts[run_starts], counts=lengths
        ),
        frequency[piece_indices[run_starts]],
        is_repeated,
        lambda candidates: tokenized.spell(candidates, window_size),
        lambda starts: arrays.hash_at(tokenized.hashes, starts, window_size),
        tagged=True,
    )


def _match_in_shards(
    pieces: pa.Table, window_size: int, shard_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Shard a bucket's pieces by minimizer and match each piece against its shard's automaton."""
    texts = pieces["text"].to_numpy()
    ids = pieces["id"].to_numpy()
    counts = np.array([text.count(b" ") + 2 - window_size for text in texts])
    offsets = arrays.counts_to_offsets(counts)
    is_repeated = np.zeros(offsets[-1], bool)
    tags = pieces["tag"].to_numpy().astype(np.int64)
    # Per minimizer, the earliest piece has nothing to match and the latest is never a reference.
    is_query = ids > arrays.group_minimum(tags, ids, tags.max() + 1)[tags]
    is_reference = ~ids > arrays.group_minimum(tags, ~ids, tags.max() + 1)[tags]
    shard_ids = tags % (pieces["text"].nbytes // shard_bytes + 1)
    order = np.lexsort((ids, shard_ids))
    for shard_rows in np.split(order, arrays.find_run_starts(shard_ids[order])[1:]):
        reference_rows = shard_rows[is_reference[shard_rows]]
        query_rows = shard_rows[is_query[shard_rows]]
        automaton = SuffixAutomaton.of(
            zip(ids[reference_rows].tolist(), map(bytes.split, texts[reference_rows]))
        )
        matches = _flag_repeated_windows(
            automaton, ids[query_rows].tolist(), texts[query_rows], window_size
        )
        is_repeated[arrays.concat_ranges(offsets[query_rows], counts[query_rows])] = (
            matches
        )
    return counts, is_repeated


def _flag_repeated_windows(
    automaton: SuffixAutomaton,
    ids: Sequence[int],
    texts: Sequence[bytes],
    window_size: int,
) -> np.ndarray:
    """Flag each window where the match ending at its last word has at least `window_size` words."""
    match_lengths = []
    for doc_id, text in zip(ids, texts):
        match_lengths += automaton.matching_statistics(text.split(), doc_id)[
            window_size - 1 :
        ]
    return np.array(match_lengths, np.int64) >= window_size


def _remove_repeated_spans(block: Block, window_size: int) -> pa.Table:
    texts = block.rows["text"].to_pylist()
    word_counts = np.array([len(text.split()) for text in texts], np.int64)
    offsets = arrays.counts_to_offsets(word_counts)
    is_covered = repeats.coverage_mask(block, offsets[-1], window_size)
    spans, removed_counts = repeats.find_maximal_spans(is_covered, offsets)
    deduplicated_texts = []
    for text, doc_spans in zip(texts, spans.to_pylist()):
        words = text.split()
        for span in reversed(doc_spans):
            del words[span["start"] : span["end"]]
        deduplicated_texts.append(b" ".join(words))
    return pa.table(
        {
            "id": block.rows["id"],
            "n_words": word_counts,
            "n_removed": removed_counts,
            "spans": spans,
            "kept": pa.array(deduplicated_texts, pa.binary()),
        }
    )
