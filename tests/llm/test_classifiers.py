"""Test the toxicity and quality classifiers. The insults and low-quality texts are synthetic."""

import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support.spark import create_df
from tillhouse.llm import queries
from tillhouse.llm.quality import fit_quality, quality_score, with_statistics
from tillhouse.llm.string_kernel import SubsequenceKernel
from tillhouse.llm.toxicity import drop_toxic, fit_toxicity, toxicity_score

INSULTS = ("blockhead", "nitwit", "scoundrel")


def create_labels_df(spark, *rows):
    return create_df(spark, "doc_id long, mark int", *rows)


def reference_kernel(left, right, decay):
    def extract_features(word):
        features, word = Counter(), f"^{word}^"
        for positions in combinations(range(len(word)), 3):
            if (skipped := positions[2] - positions[0] - 2) <= 2:
                features[tuple(word[pos] for pos in positions)] += decay**skipped
        return features

    def dot(a, b):
        return sum(weight * b[key] for key, weight in a.items())

    left_vec = extract_features(left)
    right_vec = extract_features(right)
    return (
        dot(left_vec, right_vec)
        / (dot(left_vec, left_vec) * dot(right_vec, right_vec)) ** 0.5
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    rng = random.Random(4)

    def make_sentence(word):
        return f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}".replace(
            ".", ""
        )

    rows = [
        (n, make_sentence("" if n % 4 else rng.choice(INSULTS))) for n in range(1200)
    ]
    labels = create_labels_df(
        spark, *((n, int(n % 4 == 0)) for n in range(1200)), (1, None), (None, 1)
    )
    return fit_toxicity(
        with_conflicting_columns(create_corpus_df(spark, rows)), labels, "mark"
    )


def get_toxicity_scores(spark, model, texts):
    scored = create_corpus_df(spark, list(enumerate(texts))).select(
        "doc_id", toxicity_score(model)
    )
    return [score for _, score in sorted(scored.collect())]


def test_subsequence_kernel_matches_reference():
    landmarks = ["nitwit", "a", "aaaaaa", "größe"]
    words = ["nitwit", "nixtwit", "a", "aa", "grösse", "日本語", "banana" * 9, "wit"]
    expected = [
        [reference_kernel(word, landmark, 0.6) ** 2 for landmark in landmarks]
        for word in words
    ]
    actual = SubsequenceKernel(landmarks, 0.6, 2).matrix(pa.array(words))
    np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_detects_obfuscated_insults(spark, insult_model):
    obfuscated = [
        "NITWIT!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "blockxhead",
        "scounndrel",
        "sc*undrel",
    ]
    texts = [f"bade {word} gola" for word in [*obfuscated, "kume"]]
    scores = get_toxicity_scores(spark, insult_model, texts)
    assert [score >= 0.5 for score in scores] == [True] * len(obfuscated) + [False]


def test_detects_insults_at_end_of_long_text(spark, insult_model):
    clean = generate_text(random.Random(5), 50_000)
    toxic = clean + "\nbade nitwit gola.\nkume blockhead." * 20
    scores = get_toxicity_scores(
        spark, insult_model, [clean, toxic, "ba" * 100_000, None, "", "12 ?!"]
    )
    assert scores[0] < 0.5 <= scores[1] and scores[2] < 0.5 and scores[3:] == [0, 0, 0]


def test_long_labelled_texts_do_not_dominate_training_sample(spark):
    rng = random.Random(7)

    def make_sentence(word):
        return f"{generate_text(rng, 4)} {word} {generate_text(rng, 4)}".replace(
            ".", ""
        )

    texts = [make_sentence(rng.choice(INSULTS) * (n % 2)) for n in range(400)]
    texts += [str(n) * 10_000 for n in range(400, 800)]
    labels = create_labels_df(spark, *((n, n % 2) for n in range(800)))
    model = fit_toxicity(
        create_corpus_df(spark, list(enumerate(texts))),
        labels,
        "mark",
        sample_bytes=64_000,
    )
    scores = get_toxicity_scores(
        spark, model, [f"bade {word} gola" for word in (*INSULTS, "kume")]
    )
    assert [score >= 0.5 for score in scores] == [True, True, True, False]


def test_only_toxic_rows_are_dropped(spark, insult_model):
    documents = with_conflicting_columns(
        create_corpus_df(spark, [*make_edge_case_rows(), (7, "gola scoundrel fiku")])
    )
    filtered = drop_toxic(documents, insult_model)
    assert filtered.columns == documents.columns
    assert Counter((row.doc_id, row.text) for row in filtered.collect()) == Counter(
        make_edge_case_rows()
    )


@pytest.mark.parametrize("labels", [[], [(500, 0), (1, 0)]])
def test_model_trained_without_toxic_labels_predicts_non_toxic(spark, labels):
    model = fit_toxicity(
        create_corpus_df(spark, make_edge_case_rows()),
        create_labels_df(spark, *labels),
        "mark",
    )
    assert max(get_toxicity_scores(spark, model, ["nitwit", "bade gola", None])) < 0.5


def test_quality_scores_match_regularized_gaussian_posterior(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.randint(20, 60) + 15 * (n % 2)) for n in range(200)]
    doc_stats = with_statistics(create_corpus_df(spark, list(enumerate(texts))))
    labels = create_labels_df(
        spark, *((n, n % 2) for n in range(151)), (0, 0), (1, 0), (160, None)
    )
    model = fit_quality(doc_stats, labels, "mark", pooling=0.25, shrinkage=0.5)
    rows = sorted(
        doc_stats.select("doc_id", "statistics", quality_score(model)).collect()
    )

    features = np.array([row[1] for row in rows])
    class_samples = [features[label:151:2] for label in (0, 1)]
    pooled_cov = (
        sum(len(samples) * np.cov(samples.T, bias=True) for samples in class_samples)
        / 151
    )
    densities = []
    for samples in class_samples:
        blended_cov = 0.75 * np.cov(samples.T, bias=True) + 0.25 * pooled_cov
        shrunk_cov = 0.5 * blended_cov + np.diag(0.5 * np.diag(blended_cov) + 1e-6)
        deviations = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    np.testing.assert_allclose(
        [row[2] for row in rows], densities[1] / sum(densities), atol=1e-8
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1)], 2 / 3), ([(500, 0)], 0.2)]
)
def test_quality_score_falls_back_to_prior_when_a_class_is_missing(
    spark, labels, score
):
    doc_stats = with_statistics(
        with_conflicting_columns(create_corpus_df(spark, make_edge_case_rows()))
    )
    model = fit_quality(doc_stats, create_labels_df(spark, *labels), "mark")
    scores = [row[0] for row in doc_stats.select(quality_score(model)).collect()]
    assert scores == pytest.approx([score] * len(make_edge_case_rows()), abs=1e-6)


@pytest.mark.parametrize(
    ("query", "label", "folds", "remainder"),
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
class TestOnTheSample:
    def test_classifies_held_out_documents_accurately(
        self, spark, large_sample, query, label, folds, remainder
    ):
        rows = query(spark, large_sample).collect()
        labels = queries.read_table(spark, large_sample, "labels")
        true_labels = dict(labels.select("doc_id", label).collect())
        assert (
            len(rows) == pq.read_metadata(f"{large_sample}/documents.parquet").num_rows
        )
        for row in rows:
            assert row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == remainder)
            assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for class_id in (0, 1):
            class_rows = [
                row
                for row in rows
                if row.held_out and true_labels.get(row.doc_id) == class_id
            ]
            assert np.mean([row.predicted == class_id for row in class_rows]) > 0.9

    def test_held_out_labels_and_other_columns_do_not_affect_scores(
        self, spark, small_sample, tmp_path, query, label, folds, remainder
    ):
        documents = pq.read_table(
            f"{small_sample}/documents.parquet", columns=["doc_id", "text"]
        )
        labels = pq.read_table(f"{small_sample}/labels.parquet").to_pylist()
        for row in labels:
            row[label] ^= zlib.crc32(b"%d" % row["doc_id"]) % folds == remainder
        modified_dir = write_tables(
            tmp_path, documents=documents.to_pylist()[::-1], labels=labels
        )
        baseline, modified = (
            sorted(query(spark, sf_dir).collect())
            for sf_dir in (small_sample, modified_dir)
        )
        assert [row.score for row in baseline] == pytest.approx(
            [row.score for row in modified], abs=1e-6
        )
