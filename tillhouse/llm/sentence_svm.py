"""A sentence-level support vector machine with a Nystroem approximation of a string kernel.

The kernel between two sentences is the sum of the subsequence kernel over all their word pairs.
Landmark words (Williams and Seeger, 2001) map each sentence to a low-dimensional vector. Its margin
is then a sum over its words, so each distinct word is compared with the landmarks only once.

Labels apply to whole texts, which may contain many sentences. Every sentence in a clean text is
clean. Sentence labels in a toxic text are initialised from word counts and re-estimated after each
fit, as in multiple-instance learning (Andrews et al., 2003).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    counts_to_offsets,
    concat_ranges,
    find_run_starts,
    sigmoid,
    slice_by_size,
)
from tillhouse.llm.string_kernel import SubsequenceKernel

_MAX_SENTENCE_LENGTH = 24
_MIN_SPACED_LETTERS = 3
_STEM_LENGTHS = range(4, 8)
_CONFIDENT_LOG_ODDS = 3.0
_OBFUSCATIONS_PER_WORD = 12
_ZERO_PROBABILITY_COEFFICIENTS = np.array([-np.inf, 0, 0])
_NUM_FITS = 3
_NEWTON_STEPS = 30
_TRAINING_CHUNK_SIZE = 1 << 19


@dataclass(frozen=True)
class Sentences:
    """Tokenised texts: the distinct `words` and one token per distinct (sentence, word) pair."""

    words: pa.Array
    word_of_token: np.ndarray
    sentence_of_token: np.ndarray
    text_of_sentence: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Sentences":
        """Tokenise texts, lowercasing words, removing non-letters and joining s p a c e d letters.

        Sentences end at terminal punctuation or a line break. Long ones are split every 24 words.
        """
        tokens = pc.utf8_split_whitespace(pc.replace_substring(texts, "\n", " . "))
        text_idx = pc.list_parent_indices(tokens).to_numpy()
        encoded_tokens = tokens.flatten().dictionary_encode()
        token_ids = encoded_tokens.indices.to_numpy()
        is_terminator = np.asarray(
            pc.match_substring_regex(encoded_tokens.dictionary, r"[.!?]$")
        )[token_ids]
        terminators_before = np.cumsum(is_terminator) - is_terminator

        normalised = pc.replace_substring_regex(
            pc.utf8_lower(encoded_tokens.dictionary), r"\PL+", ""
        )
        lengths = pc.utf8_length(normalised).to_numpy()[token_ids]
        has_letters = lengths > 0
        text_idx, token_ids, terminators_before, lengths = (
            a[has_letters] for a in (text_idx, token_ids, terminators_before, lengths)
        )

        single_letter_idx = np.flatnonzero(lengths == 1)
        starts = find_run_starts(
            single_letter_idx - np.arange(len(single_letter_idx)),
            text_idx[single_letter_idx],
        )
        counts = np.diff(starts, append=len(single_letter_idx))
        starts, counts = (
            a[counts >= _MIN_SPACED_LETTERS]
            for a in (single_letter_idx[starts], counts)
        )
        spaced_letters = normalised.take(token_ids[concat_ranges(starts, counts)])
        spaced_words = pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), spaced_letters
        )
        token_ids[starts] = len(normalised) + np.arange(len(starts))
        words = pa.concat_arrays(
            [normalised, pc.binary_join(spaced_words, "")]
        ).dictionary_encode()

        counts = np.diff(
            find_run_starts(text_idx, terminators_before), append=len(text_idx)
        )
        is_sentence_start = (
            concat_ranges(np.zeros_like(counts), counts) % _MAX_SENTENCE_LENGTH == 0
        )
        sentence_idx, word_idx = _distinct_pairs(
            np.cumsum(is_sentence_start) - 1, words.indices.to_numpy()[token_ids]
        )
        return cls(
            words.dictionary, word_idx, sentence_idx, text_idx[is_sentence_start]
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word scalars or vectors within each sentence."""
        counts = np.bincount(self.sentence_of_token)
        starts = counts_to_offsets(counts)[:-1]
        totals = np.zeros((len(counts), *word_values.shape[1:]), word_values.dtype)
        for position in range(counts.max(initial=0)):
            active = np.flatnonzero(counts > position)
            totals[active] += word_values[self.word_of_token[starts[active] + position]]
        return totals


@dataclass(frozen=True)
class SentenceSvm:
    """A fitted SVM with a logistic calibration that maps a text's margins to a probability."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    bias: float
    usual_sentences: float
    calibration: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic, or 0 for a text with no words."""
        sentences = Sentences.of(texts)
        margins = (
            sentences.sums(self.kernel.combined(sentences.words, self.coefficients))
            + self.bias
        )
        features = _calibration_features(
            margins, sentences.text_of_sentence, len(texts), self.usual_sentences
        )
        has_words = np.bincount(sentences.text_of_sentence, minlength=len(texts)) > 0
        return sigmoid((features * self.calibration).sum(axis=1)) * has_words


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    num_landmarks: int,
    decay: float,
    degree: int,
    cost: float,
) -> SentenceSvm:
    """Fit on texts labelled by `is_toxic`. `sample_weights` restore the true class proportions."""
    sentences = Sentences.of(texts)
    text_idx = sentences.text_of_sentence
    candidates = _Suspects.among(sentences, is_toxic)
    if not candidates.votes.any():
        return SentenceSvm(
            SubsequenceKernel([], decay, degree),
            np.zeros(0),
            -1.0,
            1.0,
            _ZERO_PROBABILITY_COEFFICIENTS,
        )
    kernel = SubsequenceKernel(
        candidates.landmarks(num_landmarks, decay, degree), decay, degree
    )
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel.matrix(pa.array(kernel.landmarks))
    )
    whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )

    # Augment the data with obfuscated high-confidence toxic words, each a one-word toxic sentence.
    obfuscated_words = _obfuscate_words(
        sorted(candidates.sure.intersection(kernel.landmarks))
    )
    features = np.ones(
        (len(text_idx) + len(obfuscated_words), whitening.shape[1] + 1), np.float32
    )
    features[len(text_idx) :, :-1] = kernel.matrix(obfuscated_words) @ whitening
    for chunk in slice_by_size(
        pc.binary_length(texts).to_numpy(), _TRAINING_CHUNK_SIZE
    ):
        chunk_sentences = Sentences.of(texts[chunk])
        rows = slice(*np.searchsorted(text_idx, (chunk.start, chunk.stop)))
        features[rows, :-1] = (
            chunk_sentences.sums(kernel.matrix(chunk_sentences.words)) @ whitening
        )

    margins = sentences.sums(candidates.votes)
    hyperplane = np.zeros(features.shape[1], np.float32)
    labels = np.ones(len(features), np.float32)
    for _ in range(_NUM_FITS):
        labels[: len(text_idx)] = np.where(is_toxic[text_idx], margins > 0, -1)
        hyperplane = _fit_svm(features, labels, cost, hyperplane)
        margins = features[: len(text_idx)] @ hyperplane
    avg_sentences = len(text_idx) / len(np.unique(text_idx))
    calibration = _fit_platt_scaling(
        _calibration_features(margins, text_idx, len(texts), avg_sentences),
        is_toxic,
        sample_weights,
    )
    return SentenceSvm(
        kernel,
        whitening @ hyperplane[:-1],
        float(hyperplane[-1]),
        avg_sentences,
        calibration,
    )


@dataclass(frozen=True)
class _Suspects:
    """Initial toxic word candidates. Each toxic text votes for its highest-scoring words."""

    words: pa.Array
    suspicion: np.ndarray
    votes: np.ndarray
    clean_texts: np.ndarray
    sure: set[str]

    @classmethod
    def among(cls, sentences: Sentences, is_toxic: np.ndarray) -> "_Suspects":
        vocab_size, text_idx = (
            len(sentences.words),
            sentences.text_of_sentence[sentences.sentence_of_token],
        )
        text_idx, word_idx = _distinct_pairs(text_idx, sentences.word_of_token)
        scores = _log_odds(word_idx, is_toxic[text_idx], vocab_size)
        confident_words = set(
            sentences.words.filter(scores >= _CONFIDENT_LOG_ODDS).to_pylist()
        )
        # Also score each word by its stem, so that rare word forms are not missed.
        for stem_length in _STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(
                sentences.words, 0, stem_length
            ).dictionary_encode()
            stem_idx = stems.indices.to_numpy()
            pair_text_idx, pair_stem_idx = _distinct_pairs(text_idx, stem_idx[word_idx])
            scores = np.maximum(
                scores,
                _log_odds(pair_stem_idx, is_toxic[pair_text_idx], vocab_size)[stem_idx],
            )

        max_scores = np.full(len(is_toxic), -np.inf)
        np.maximum.at(max_scores, text_idx, scores[word_idx])
        vote_mask = is_toxic[text_idx] & (
            scores[word_idx] >= np.minimum(max_scores[text_idx], _CONFIDENT_LOG_ODDS)
        )
        votes, clean_counts = (
            np.bincount(word_idx[mask], minlength=vocab_size)
            for mask in (vote_mask, ~is_toxic[text_idx])
        )
        return cls(sentences.words, scores, votes, clean_counts, confident_words)

    def landmarks(self, num_landmarks: int, decay: float, degree: int) -> list[str]:
        """Select the top-ranked toxic words plus hard negatives: similar words from clean texts."""
        ranking_scores = np.sqrt(self.votes) * np.exp(self.suspicion)
        top_idx = np.argsort(-ranking_scores, kind="stable")[
            : min(-(-num_landmarks // 2), (ranking_scores > 0).sum())
        ]
        toxic_words = self.words.take(top_idx).to_pylist()
        high_degree_kernel = SubsequenceKernel(toxic_words, decay, 3 * degree)
        confusion_scores = self.clean_texts * high_degree_kernel.combined(
            self.words, self.suspicion[top_idx] ** 2
        )
        hard_negatives = self.words.take(
            np.argsort(-confusion_scores, kind="stable")[
                : num_landmarks - len(toxic_words)
            ]
        )
        return sorted({*toxic_words, *hard_negatives.to_pylist()} - {""})


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(left << 32 | right)
    pairs = pairs[find_run_starts(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _obfuscate_words(words: list[str]) -> pa.Array:
    """Generate variants of each word by inserting one random letter drawn from `words`."""
    rng = np.random.default_rng(0)
    alphabet = sorted(set("".join(words)))
    insertion_points = [
        (word, pos)
        for word in words
        for pos in range(1, min(len(word), _OBFUSCATIONS_PER_WORD + 1))
    ]
    variants = [
        word[:pos] + rng.choice(alphabet) + word[pos:] for word, pos in insertion_points
    ]
    return pa.array(variants, pa.string())


def _log_odds(items: np.ndarray, is_toxic: np.ndarray, num_items: int) -> np.ndarray:
    """Estimate each item's toxic-to-clean log odds conservatively, less one standard error."""
    toxic_counts, clean_counts = (
        np.bincount(items[mask], minlength=num_items) + 0.5
        for mask in (is_toxic, ~is_toxic)
    )
    log_ratio = np.log(
        toxic_counts / clean_counts * ((~is_toxic).sum() + 1) / (is_toxic.sum() + 1)
    )
    return log_ratio - np.sqrt(1 / toxic_counts + 1 / clean_counts)


def _fit_svm(
    features: np.ndarray, labels: np.ndarray, cost: float, hyperplane: np.ndarray
) -> np.ndarray:
    """Minimise |hyperplane|^2 + cost * squared hinge loss by Newton's method; label 0 omits a row."""

    def compute_loss(candidate: np.ndarray) -> float:
        slack = np.maximum(np.abs(labels) - labels * (features @ candidate), 0)
        return candidate[:-1] @ candidate[:-1] + cost * slack @ slack

    for _ in range(_NEWTON_STEPS):
        support_idx = np.flatnonzero(labels * (features @ hyperplane) < np.abs(labels))
        # The last feature is the constant bias term, which is left almost unregularised.
        hessian = np.diag(np.append(np.ones(len(hyperplane) - 1), 1e-6)) / cost
        rhs = np.zeros(len(hyperplane))
        for rows in np.array_split(support_idx, len(support_idx) // 8192 + 1):
            support_vectors = features[rows]
            hessian += support_vectors.T @ support_vectors
            rhs += labels[rows] @ support_vectors
        step, current_loss = np.linalg.solve(hessian, rhs).astype(
            np.float32
        ) - hyperplane, compute_loss(hyperplane)
        candidates = (hyperplane + step / 2**halvings for halvings in range(8))
        accepted = next(
            (
                candidate
                for candidate in candidates
                if compute_loss(candidate) < current_loss * (1 - 1e-4)
            ),
            None,
        )
        if accepted is None:
            break
        hyperplane = accepted
    return hyperplane


def _calibration_features(
    margins: np.ndarray, text_idx: np.ndarray, num_texts: int, avg_sentences: float
) -> np.ndarray:
    """Build per-text features: an intercept, a log soft count of toxic sentences and a length term."""
    sentence_scores = np.clip((margins + 1) / 2, 0, None)
    soft_counts = np.bincount(
        text_idx,
        np.clip(2 * sentence_scores - 0.5, 0, np.maximum(sentence_scores, 1)),
        num_texts,
    )
    sentence_counts = np.maximum(np.bincount(text_idx, minlength=num_texts), 1)
    length_correction = np.log1p(soft_counts) - np.log1p(
        soft_counts * avg_sentences / sentence_counts
    )
    return np.column_stack(
        (np.ones(num_texts), np.log1p(soft_counts), length_correction)
    )


def _fit_platt_scaling(
    features: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling. Smoothed targets keep the coefficients finite for separable classes."""
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    coefficients = np.zeros(features.shape[1])
    ridge = 0.01
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ coefficients)
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        gradient = (
            features.T @ (sample_weights * (probabilities - targets))
            + ridge * coefficients
        )
        coefficients -= np.linalg.solve(
            hessian + ridge * np.eye(len(coefficients)), gradient
        )
    return coefficients
