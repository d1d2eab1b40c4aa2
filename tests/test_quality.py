import json
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, collect_multiset
from tests.support.inputs import write_inputs
from tests.support.spark import executed_plans, create_df
from tillhouse.crosscheck import render_sql
from tillhouse.quality import queries, scorecard
from tillhouse.quality.evaluate import TableValidation, quarantine
from tillhouse.quality.rules import (
    ForeignKey,
    RowRule,
    exists_in,
    holds,
    not_null,
    unique,
)
from tillhouse.quality.suites import SUITES, order_rules
from tillhouse.sources.inputs import read_inputs
from tillhouse.warehouse.load import make_source_reader


def get_failure_counts(df, *rules):
    return {
        row.rule_id: row.failed_count
        for row in TableValidation.of(df, rules).verdicts().collect()
    }


def test_unique_rule_fails_all_duplicates_including_nulls(spark):
    keys_df = create_df(spark, "id string", *zip(["a", "a", "b", "A", None, None]))
    assert get_failure_counts(keys_df, unique("U", "id"), not_null("N", "id")) == {
        "U": 4,
        "N": 2,
    }


def test_null_and_nan_fail_comparison_rule(spark):
    hours_df = create_df(spark, "hours double", *zip([None, float("nan"), 0.0, 1.0]))
    assert get_failure_counts(hours_df, holds("H", "hours > 0")) == {"H": 3}


@pytest.mark.parametrize(
    "parent_ids, strict, expected",
    [
        (["a", "a"], False, {"K": 2}),
        (["a", None], False, {"K": 1}),
        (["a", None], True, {"K": 2}),
        ([], False, {}),
        ([], True, {"K": 3}),
        (None, False, {}),
    ],
)
def test_foreign_keys_with_null_empty_and_missing_parents(
    spark, parent_ids, strict, expected
):
    parent_df = (
        None if parent_ids is None else create_df(spark, "id string", *zip(parent_ids))
    )
    rule = ForeignKey("K", "known", ("id",), parent_df, strict)
    assert (
        get_failure_counts(create_df(spark, "id string", ["a"], ["b"], [None]), rule)
        == expected
    )


def test_threshold_check_uses_unrounded_pass_rate(spark):
    rules = [
        RowRule("all", "", F.col("id") > 0),
        RowRule("just met", "", F.col("id") >= 100, threshold_pct=99.9),
        RowRule("just missed", "", F.col("id") >= 101, threshold_pct=99.9),
    ]
    results_df = TableValidation.of(spark.range(100_000), rules).verdicts()
    assert set(results_df.select("rule_id", "pass_rate", "passed").collect()) == {
        ("all", 100.0, False),
        ("just met", 99.9, True),
        ("just missed", 99.9, False),
    }


def test_monthly_quality_gate_accepts_custom_rules(spark, tmp_path):
    days = [date(2018, 1, 1), date(2018, 1, 31), date(2018, 2, 1)]
    data_dir = write_inputs(
        tmp_path, raw_orders=[("A", None, None, d, None, None) for d in days]
    )
    results_df = queries.monthly_quality_gate(
        spark, data_dir, lambda inputs: [unique("U", "order_id")]
    )
    assert dict(results_df.select("order_month", "failed_count").collect()) == {
        days[0]: 2,
        days[2]: 0,
    }


def test_valid_tables_pass_all_58_rules(spark, store, tmp_path):
    day = date(2018, 1, 1)
    noon = datetime(2018, 1, 1, 12)
    one = Decimal(1)
    two = Decimal(2)
    data_dir = write_inputs(
        tmp_path,
        raw_customers=[("C", "", "", "2016-02-29", "Trial")],
        raw_products=[("P", "Home & Garden", "", "", one, two, "", None)],
        raw_orders=[("O", "C", "P", day, 1, one)],
        marketing_campaigns=[
            ("M", "", "Google Ads", "Retargeting", None, 1, 1, 1, one, one - one)
        ],
        website_activity=[("S", "C", noon, 1, "Tablet", 2, 1, 1, None)],
        support_tickets=[
            ("T", "C", "Account Access", noon, 0.1, "Closed", 5.0, "A", "Chat")
        ],
    )
    scorecard_df = scorecard.validate_tables(
        make_source_reader(read_inputs(spark, data_dir)), store
    )
    assert collect_multiset(scorecard_df.select("status", "marker", "overall")) == {
        ("CLEAN", *["ALL CLEAR"] * 2): 7
    }
    assert store.read(scorecard.RESULTS_TABLE).filter("passed").count() == 58
    assert store.read(scorecard.SAMPLES_TABLE).isEmpty()


def test_validation_scans_fact_once_per_key_and_once_in_full(spark, store, awkward):
    with executed_plans(spark) as plans:
        scorecard.validate_tables(
            make_source_reader(read_inputs(spark, awkward)), store
        )
    scans = re.findall("FileScan.*", "".join(plans))
    for table, measure, key_count in (
        ("raw_orders", "price", 3),
        ("website_activity", "checkout", 2),
    ):
        table_scans = [scan for scan in scans if f"{table}.parquet" in scan]
        assert (len(table_scans), sum(measure in scan for scan in table_scans)) == (
            key_count + 1,
            1,
        )


@pytest.mark.parametrize("inputs", ["awkward", "empty"])
@pytest.mark.parametrize("table", ["fact_orders", "fact_support_tickets"])
def test_prefiltered_validation_matches_baseline(
    spark, request, without_broadcasts, inputs, table
):
    read_table = make_source_reader(read_inputs(spark, request.getfixturevalue(inputs)))
    baseline = scorecard.build_table_validation(read_table, table)
    prefiltered = TableValidation.sifted(
        read_table(table), SUITES[table].rules(read_table), baseline.natural_key
    )
    assert collect_multiset(prefiltered.verdicts()) == collect_multiset(
        baseline.verdicts()
    )
    assert collect_multiset(prefiltered.samples()) == collect_multiset(
        baseline.samples()
    )


@pytest.mark.parametrize(
    "ids", [[], ["a"], [None, "a"], [None, None, "z", *"abcdefg" * 2]]
)
def test_prefiltered_validation_handles_null_unique_and_duplicate_ids(spark, ids):
    df = create_df(spark, "id string", *zip(ids))
    rules = [unique("U", "id")]
    baseline = TableValidation.of(df, rules)
    prefiltered = TableValidation.sifted(df, rules, "id")
    assert collect_multiset(prefiltered.verdicts()) == collect_multiset(
        baseline.verdicts()
    )
    for count in (1, 20):
        assert collect_multiset(prefiltered.samples(count)) == collect_multiset(
            baseline.samples(count)
        )


def test_scorecard_grades(spark):
    results = [
        (str(failed), rule >= failed) for failed in range(4) for rule in range(4)
    ]
    scorecard_df = scorecard.scorecard(
        create_df(spark, "table_name string, passed boolean", *results)
    )
    assert sorted(
        scorecard_df.select("rules_failed", "status", "marker", "overall").collect()
    ) == [
        (0, "CLEAN", "ALL CLEAR", "ISSUES FOUND"),
        (1, "WARN", "WARNINGS", "ISSUES FOUND"),
        (2, "WARN", "WARNINGS", "ISSUES FOUND"),
        (3, "FAIL", "CRITICAL", "ISSUES FOUND"),
    ]


def test_samples_are_first_failing_rows_per_rule(spark, awkward):
    samples_df = queries.rule_failure_samples(spark, awkward)
    rows = samples_df.collect()
    keys_df = create_df(spark, samples_df.schema, *rows).select(
        "rule_id", "sample_no", "natural_key"
    )
    assert_matches_sql(keys_df, render_sql("first_failing_keys"), awkward)
    for row in rows:
        assert (
            json.loads(row.row_json)[SUITES[row.table_name].natural_key]
            == row.natural_key
        )


def test_sample_selects_failing_row_among_duplicate_keys(spark):
    df = create_df(
        spark, "id string, owner string", ("a", "known"), ("a", None), ("b", "lost")
    )
    rule = exists_in(
        "K", "owner", "owners", create_df(spark, "owner string", ["known"])
    )
    (sample,) = TableValidation.of(df, [rule]).samples(count=1).collect()
    assert json.loads(sample.row_json) == {"id": "a", "owner": None}


def test_clean_and_quarantined_rows_together_equal_input(spark, store, awkward):
    inputs = read_inputs(spark, awkward)
    rules = order_rules(inputs.customers, inputs.products)
    quarantine(store, inputs.orders, rules, "clean", "bad")
    clean_df = store.read("clean")
    quarantined_df = store.read("bad").drop("failed_rules")
    assert collect_multiset(clean_df) and collect_multiset(clean_df) + collect_multiset(
        quarantined_df
    ) == collect_multiset(inputs.orders)
    assert set(get_failure_counts(clean_df, *rules).values()) == {0}


def test_quarantine_shuffles_all_orders_at_most_twice(
    spark, sample, without_broadcasts, monkeypatch
):
    inputs = read_inputs(spark, sample)
    ordered_ids_df, known_ids_df = (
        df.select("product_id") for df in (inputs.orders, inputs.products)
    )
    unknown_products_df = ordered_ids_df.subtract(known_ids_df)
    monkeypatch.setattr("tillhouse.quality.evaluate._FEW", unknown_products_df.count())
    with executed_plans(spark) as plans:
        quarantined_df = queries.quarantine_orders(spark, sample)
    (full_scan_plan,) = [
        plan for plan in plans if re.search("FileScan.*price.*raw_orders", plan)
    ]
    assert (
        1 <= full_scan_plan.count("SortMergeJoin") <= 2
        and "Aggregate" not in full_scan_plan
    )
    assert_matches_sql(quarantined_df, render_sql("quarantine_orders"), sample)


def test_full_row_duplicate_check_is_limited_to_duplicate_ids(spark, awkward):
    rules = order_rules(None, None)
    duplicates_df = TableValidation.of(
        read_inputs(spark, awkward).orders, rules
    ).offenders[rules[-1]]
    plan = duplicates_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"(?s)Aggregate \[order_id\S+ customer_id.*Join LeftSemi", plan)
