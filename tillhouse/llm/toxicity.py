"""Scores documents for toxicity with a string-kernel support vector machine; see `sentence_svm`."""

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import sentence_svm
from tillhouse.llm.arrays import slice_by_size
from tillhouse.llm.frames import column, spread, to_utf8_bytes, sanitize_text
from tillhouse.llm.labels import join_labels
from tillhouse.llm.sentence_svm import SentenceSvm
from tillhouse.runtime.jobs import log, create_local_df
from tillhouse.runtime.scratch import materialize

_TEXT_CHUNK_SIZE = 6 << 20

# A text counts as long if it exceeds this fraction of its class's sample byte budget.
_LONG_TEXT_FRACTION = 1 / 16


def fit_toxicity(
    texts_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "toxic",
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 10_000,
    sample_bytes: int = 6 << 20,
    num_landmarks: int = 256,
    decay: float = 0.7,
    degree: int = 2,
    cost: float = 1.0,
) -> SentenceSvm:
    """Fit a classifier on labelled sentences, or on documents as bags of sentences; 1 is toxic.

    Texts are deduplicated and sampled by hash. Very long texts are sampled last so that they cannot
    exhaust the byte budget before the others. A model trained without toxic examples, including on
    empty input, never predicts toxic. See `join_labels` for label edge cases.

    Args:
        sample_rows: maximum number of training texts, split evenly between the classes.
        sample_bytes: maximum total training text size, also split evenly. No text is truncated.
        num_landmarks: number of landmark words used to approximate the kernel.
        decay: factor applied to a subsequence's weight for each skipped letter.
        degree: kernel exponent. Higher values tolerate less spelling variation.
        cost: penalty for a sentence that violates the margin (the SVM's C parameter).
    """
    text_hash = F.xxhash64(to_utf8_bytes(text_column)).alias("key")
    text_size = F.length(to_utf8_bytes(text_column)).alias("size")
    keyed_df = texts_df.select(column(id_column).alias("id"), text_hash, text_size)
    labelled_df = join_labels(keyed_df, labels_df, id_column, label_column)
    labelled_df = materialize(
        labelled_df.groupBy("key", "size").agg(F.max("label").alias("label"))
    )

    selected_rows = []
    is_long = F.col("size") > _LONG_TEXT_FRACTION * sample_bytes / 2
    for label in (0, 1):
        class_df = labelled_df.filter(
            (F.col("label") == label) & (F.col("size") <= sample_bytes // 2)
        )
        candidates = class_df.orderBy(is_long, "key").limit(sample_rows // 2).collect()
        running_totals = accumulate(row.size for row in candidates)
        selected_rows += [
            row
            for row, total in zip(candidates, running_totals)
            if total <= sample_bytes // 2
        ]
    sample = (
        texts_df.select(text_hash, sanitize_text(text_column).alias("text"))
        .join(
            F.broadcast(
                create_local_df(
                    texts_df.sparkSession, selected_rows, labelled_df.schema
                )
            ),
            "key",
        )
        .distinct()
        .toArrow()
        .sort_by("key")
    )

    label = sample["label"].to_numpy()
    if len(set(label)) < 2:
        log.warning("the toxicity labels do not cover both classes")
    class_counts = dict(labelled_df.groupBy("label").count().collect())
    class_priors = np.array([class_counts.get(0, 0), class_counts.get(1, 0)]) / max(
        sum(class_counts.values()), 1
    )
    weights = class_priors[label] * len(label) / np.bincount(label)[label]
    return sentence_svm.train(
        sample["text"].combine_chunks(),
        label == 1,
        weights,
        num_landmarks,
        decay,
        degree,
        cost,
    )


def toxicity_score(model: SentenceSvm, text_column: str = "text") -> Column:
    """Return the probability that the text is toxic, using all sentences without truncation.

    Text that is null, empty or has no letters scores 0. The score depends only on the text column,
    so identical texts get the same score.
    """
    return _make_score_udf(model)(sanitize_text(text_column))


def drop_toxic(
    documents: DataFrame,
    model: SentenceSvm,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows with a toxicity score below `threshold`, unchanged."""
    # Mark the UDF nondeterministic so Spark does not push the filter below the repartition.
    score = _make_score_udf(model).asNondeterministic()(sanitize_text(text_column))
    return spread(documents).filter(score < threshold)


def _make_score_udf(model: SentenceSvm) -> Callable[[Column], Column]:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chunk in slice_by_size(
            pc.binary_length(texts).to_numpy(), _TEXT_CHUNK_SIZE
        ):
            scores[chunk] = model.probability(texts[chunk])
        return pa.array(scores)

    return score
