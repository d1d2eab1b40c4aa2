from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns
from tests.support.spark import create_df, get_physical_plan
from tillhouse.llm import mixing, queries
from tillhouse.llm.frames import row_key, word_count


def reference_targets(sizes, scale, max_rate):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, scale * sum(sizes.values())
    while True:
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > max_rate * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = max_rate * sizes[source]
            remaining -= targets[source]
            del weights[source]


@pytest.mark.parametrize("scale", [0, 0.3, 1.5, 1.99, 5])
def test_redistributes_excess_until_no_target_exceeds_cap(spark, scale):
    sizes = {"b": 1000, "B": 10, "é": 300, "": 45, None: 700, "\U0001f600": 0, "￮": 90}
    totals = mixing.compute_source_sizes(
        create_df(spark, "source string, n long", *sizes.items()), F.col("n")
    )
    rates = mixing.compute_sampling_rates(
        mixing.assign_weights_round_robin(totals, (3, 1, 2)), scale, 2
    ).collect()
    expected = reference_targets(sizes, scale, 2)
    assert {row.source: row.target for row in rates} == pytest.approx(expected)
    assert all(row.rate * row.source_size == pytest.approx(row.target) for row in rates)


def test_sampled_sizes_are_within_tolerance_of_targets(spark, large_sample):
    rows = queries.source_mix(spark, large_sample).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    sum_squares = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        sum_squares[row.source] += row.size**2
        assert row.copies <= 2 and abs(row.copies - row.target / row.source_size) < 1
    assert {row.source: row.source_size for row in rows} == sizes
    for source, target in reference_targets(sizes, 1.5, 2).items():
        assert abs(sampled_sizes[source] - target) <= 2 * sum_squares[source] ** 0.5


def test_mixing_edge_cases_and_skewed_source_is_independent_of_partitioning(
    spark, without_broadcasts
):
    rows = [
        (*row, ("a", None, "b")[n % 3]) for n, row in enumerate(make_edge_case_rows())
    ]
    repeated_text = "seven words\tof\na hot source\xa0here too " * 9
    rows += [(n, repeated_text, "hot") for n in range(1000, 2000)]
    schema = "doc_id long, text string, source string"
    documents = with_conflicting_columns(create_df(spark, schema, *rows))
    rates = queries.default_sampling_rates(documents, word_count("text"))
    key = row_key("doc_id", "text")
    assert rates.filter("source = 'hot'").first().source_size == 63_000

    expected = Counter()
    for row in mixing.count_copies(documents, rates, key).collect():
        expected[row[:3]] += row.copies
    mixed = mixing.mix_sources(documents.repartition(5), rates, key)
    assert mixed.columns == documents.columns
    assert Counter(row[:3] for row in mixed.collect()) == expected
    reseeded = mixing.mix_sources(documents, rates, key, seed=1)
    assert Counter(row[:3] for row in reseeded.collect()) != expected


def test_mixing_few_sources_does_not_shuffle_documents(spark, sample):
    documents = queries.read_table(spark, sample, "documents")
    rates = queries.default_sampling_rates(documents, word_count("text"))
    assert "hashpartitioning" not in get_physical_plan(
        mixing.mix_sources(documents, rates, F.col("doc_id"))
    )
