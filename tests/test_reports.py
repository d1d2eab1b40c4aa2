from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import collect_multiset, run_in_duckdb
from tests.support.spark import executed_plans, create_df, get_physical_plan
from tillhouse.crosscheck import render_sql
from tillhouse.reports import marketing, queries, risk

parametrize_datasets = pytest.mark.parametrize("data", ["awkward", "large_sample"])


def exact(query_name, data_dir):
    rows = run_in_duckdb(render_sql(query_name), data_dir).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_counts_close(estimates, exact_counts):
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert abs(estimate - expected) <= (max(0.05 * expected, 3) if expected else 0)


@parametrize_datasets
def test_approx_city_buyers_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = {
        row[0]: row[1:] for row in queries.approx_city_buyers(spark, data_dir).collect()
    }
    expected = {row[0]: row[1:] for row in exact("city_buyers", data_dir)}
    assert actual.keys() == expected.keys()
    for city in expected:
        assert_counts_close(actual[city], expected[city])


@parametrize_datasets
def test_approx_active_customers_are_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_active_customers(spark, data_dir).collect()
    }
    expected = {row[:2]: row[2:] for row in exact("active_customers", data_dir)}
    assert actual.keys() == expected.keys()
    for month in expected:
        assert_counts_close(actual[month], expected[month])


@parametrize_datasets
def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    hours_by_group = {
        row[:2]: row[2] or [] for row in exact("sorted_resolution_hours", data_dir)
    }
    rows = queries.approx_resolution_percentiles(spark, data_dir).collect()
    assert {row[:2]: row.timed_tickets for row in rows} == {
        k: len(v) for k, v in hours_by_group.items()
    }
    for row in (row for row in rows if row.timed_tickets):
        hours = hours_by_group[row[:2]]
        tolerance = 0.005 * row.timed_tickets + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(hours, estimate) + 1
            max_rank = bisect_right(hours, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(hours)
                <= max_rank + tolerance
            )


@parametrize_datasets
def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, request, data):
    data_dir = request.getfixturevalue(data)
    customer_refs = exact("customer_mentions", data_dir)
    exact_counts = Counter(
        customer_id
        for fact, customer_id in customer_refs
        if fact == "activity" and customer_id is not None
    )
    total = exact_counts.total()
    actual = {
        row[0]: row for row in queries.approx_heavy_customers(spark, data_dir).collect()
    }
    assert {
        customer_id
        for customer_id, count in exact_counts.items()
        if count >= total / 1000
    } <= actual.keys()
    for customer_id, row in actual.items():
        assert (
            exact_counts[customer_id]
            >= total / 2000
            >= abs(row.sessions - exact_counts[customer_id])
        )
        assert row.total_sessions == total


def test_empty_activity_has_no_heavy_hitters(spark, empty):
    assert queries.approx_heavy_customers(spark, empty).isEmpty()


def test_scatter_sample_is_representative_of_customers(spark, large_sample):
    sample_df = queries.risk_scatter_sample(spark, large_sample)
    scores = run_in_duckdb(render_sql("recency_scores"), large_sample).select(
        sample_df.columns
    )
    population = Counter(tuple(row.values()) for row in scores.to_pylist())
    sampled = collect_multiset(sample_df)
    assert sampled.total() == 2000 and sampled <= population
    for level in ("High Risk", "Medium Risk", "Low Risk"):
        proportions = [
            sum(row[-1] == level for row in rows) / len(rows)
            for rows in (sampled, population)
        ]
        assert proportions[0] == pytest.approx(proportions[1], abs=0.05)


def test_risk_band_filter_preserves_global_ranks(spark, small_sample):
    ranked_df = queries.ranked_risk_table(spark, small_sample)
    band_df = queries.ranked_risk_table(spark, small_sample, "Medium Risk")
    assert (
        collect_multiset(band_df)
        == collect_multiset(ranked_df.filter(F.col("risk_level") == "Medium Risk"))
        != Counter()
    )
    with pytest.raises(ValueError, match="band"):
        risk.filter_by_band(ranked_df, "medium")


def test_roas_rounds_half_away_from_zero_and_sorts_zero_spend_first(spark):
    spend_and_revenue = {"half": ("8", "1"), "loss": ("8", "-1"), "free": ("0", "5")}
    spend_and_revenue["just below half"] = ("800000000000.01", "100000000000")
    campaigns_df = create_df(
        spark,
        "campaign_id string, source string, spend decimal(18,2), revenue decimal(18,2)",
        *(
            (name, name, *map(Decimal, amounts))
            for name, amounts in spend_and_revenue.items()
        ),
    )
    assert marketing.return_on_ad_spend(campaigns_df, campaigns_df).select(
        "source", "roas"
    ).collect() == [
        ("free", None),
        ("half", Decimal("0.13")),
        ("just below half", Decimal("0.12")),
        ("loss", Decimal("-0.13")),
    ]


def test_duplicate_campaigns_are_summed_without_join_explosion(spark):
    one = F.lit(1).cast("decimal(18,2)")
    duplicates_df = spark.range(1_000_000).withColumns(
        {
            "campaign_id": F.lit("M"),
            "source": F.lit("SMS"),
            "spend": one,
            "revenue": one,
        }
    )
    assert (
        marketing.return_on_ad_spend(duplicates_df, duplicates_df).first().total_spend
        == 10**12
    )


def test_report_prunes_unused_columns(spark, small_sample):
    plan = get_physical_plan(queries.revenue_by_city(spark, small_sample))
    assert "ReadSchema: struct<customer_id:string,price:decimal(18,2)>" in plan
    assert "ReadSchema: struct<customer_id:string,city:string>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query",
    [queries.revenue_by_category, queries.marketing_roas, queries.support_summary],
)
def test_free_text_groups_are_ranked_without_single_partition_window(
    spark, small_sample, query
):
    with executed_plans(spark) as plans:
        ranks = [row.rank_no for row in query(spark, small_sample).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
    assert "Window" not in "".join(plans)
