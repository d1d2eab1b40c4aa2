"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over transformed statistics of the full text. Class moments are
aggregated over all labelled rows on the executors, so fitting requires no sampling.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import sigmoid
from tillhouse.llm.frames import column, spread, to_utf8_bytes
from tillhouse.llm.labels import join_labels

# Character classes whose proportion of the text is used as a feature.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "".join(char for char in string.punctuation if char not in ".,;:!?"),
    "line_breaks": "\n",
}
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in chars for byte in range(256)]
        for chars in _CHARACTER_CLASSES.values()
    ],
    int,
)

STATISTICS = (
    *_CHARACTER_CLASSES,
    "short_words",
    "single_character_words",
    "repeated_words",
    "stuttered_words",
    "text_in_repeated_lines",
    "log_words",
    "log_bytes_per_word",
)

# Pseudocounts added to every text's length to stabilise the statistics of very short texts.
_PADDING_WORDS, _PADDING_BYTES = 16, 100

_MIN_VARIANCE = 1e-6


@dataclass(frozen=True)
class Gaussian:
    """Parameters of one class: log prior, mean and lower Cholesky factor of the covariance."""

    log_prior: float
    mean: np.ndarray
    factor: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density plus the log prior, up to a constant shared by all classes."""
        whitened = np.array((features - self.mean).T)
        for row, weights in enumerate(self.factor):
            whitened[row] /= weights[row]
            whitened[row + 1 :] -= np.outer(self.factor[row + 1 :, row], whitened[row])
        mahalanobis = sum(whitened**2)
        return self.log_prior - np.log(np.diag(self.factor)).sum() - mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            self.good.log_density(features) - self.poor.log_density(features)
        )


def with_statistics(documents_df: DataFrame, text_column: str = "text") -> DataFrame:
    """Add a `statistics` array column, ordered as in STATISTICS. Null text is treated as empty.

    Proportions are arcsine-square-root transformed and counts log-transformed to stabilise their
    variances. The statistics are deterministic, cover the full text and use no other column.
    """

    @F.arrow_udf("array<double>")
    def statistics_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_statistics(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    return spread(documents_df).withColumn(
        "statistics", statistics_udf(to_utf8_bytes(text_column))
    )


def fit_quality(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    label_column: str = "quality",
    *,
    id_column: str = "doc_id",
    pooling: float = 0.5,
    shrinkage: float = 0.1,
) -> QualityModel:
    """Fit the model on all labelled rows from `with_statistics`. Label 1 means good quality.

    A class with no examples uses the other class's distribution, so scores depend only on the
    smoothed priors. With no labels at all, as in an empty table, every score is 0.5. See
    `join_labels` for how unexpected labels are handled.

    Args:
        pooling: weight of the pooled covariance in each class's covariance, from 0 to 1.
        shrinkage: how strongly the resulting covariance is shrunk towards its diagonal.
    """
    dim = len(STATISTICS) + 1
    features_df = statistics_df.select(column(id_column).alias("id"), "statistics")
    training_df = join_labels(features_df, labels_df, id_column, label_column)
    partial_moments_df = training_df.mapInArrow(
        _compute_moments, "cell int, sum double"
    )
    moments = np.zeros((2, dim, dim))
    for cell, total in partial_moments_df.groupBy("cell").sum("sum").collect():
        moments.flat[cell] = total

    counts, sums = moments[:, 0, 0], moments[:, 0, 1:]
    means = sums / np.maximum(counts, 1)[:, None]
    scatter_matrices = moments[:, 1:, 1:] - sums[:, :, None] * means[:, None, :]
    pooled_covariance = scatter_matrices.sum(axis=0) / max(counts.sum(), 1)

    def fit_gaussian(label: int) -> Gaussian:
        source_label = label if counts[label] else 1 - label
        covariance = (1 - pooling) * scatter_matrices[source_label] / max(
            counts[source_label], 1
        ) + pooling * pooled_covariance
        diagonal = np.diag(shrinkage * np.diag(covariance) + _MIN_VARIANCE)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + diagonal)
        return Gaussian(np.log(counts[label] + 1), means[source_label], factor)

    return QualityModel(fit_gaussian(0), fit_gaussian(1))


def quality_score(model: QualityModel) -> Column:
    """Return the probability that each row from `with_statistics` is of good quality."""

    @F.arrow_udf("double")
    def score_udf(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probability(_to_matrix(statistics)))

    return score_udf("statistics")


def _compute_statistics(text: bytes) -> np.ndarray:
    words, lines = text.split(), text.splitlines()
    word_lengths = np.fromiter(map(len, words), int, len(words))
    num_bytes = len(text) + _PADDING_BYTES
    num_words = len(words) + _PADDING_WORDS
    proportions = [
        *_CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / num_bytes,
        np.count_nonzero((word_lengths > 1) & (word_lengths <= 3)) / num_words,
        np.count_nonzero(word_lengths == 1) / num_words,
        (len(words) - len(set(words))) / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / num_bytes,
    ]
    return np.append(
        np.arcsin(np.sqrt(proportions)), np.log([num_words, num_bytes / num_words])
    )


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS))


def _compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum outer products of (1, statistics) per class to get counts, sums and cross-products."""
    moments = np.zeros((2, len(STATISTICS) + 1, len(STATISTICS) + 1))
    for batch in batches:
        features = np.insert(_to_matrix(batch["statistics"]), 0, 1, axis=1)
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features
    yield pa.record_batch(
        {"cell": np.arange(moments.size, dtype=np.int32), "sum": moments.ravel()}
    )
