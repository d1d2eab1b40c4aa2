import math
from collections import defaultdict
from dataclasses import replace
from datetime import date, datetime
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, collect_multiset, run_in_duckdb
from tests.support.inputs import make_edge_case_tables, write_inputs
from tests.support.spark import create_df, get_physical_plan
from tillhouse.churn import attribution, baseline, evaluation, queries
from tillhouse.churn.clusters import BEHAVIOUR_FEATURES, cluster_by_behaviour
from tillhouse.churn.dataset import MODEL_INPUTS
from tillhouse.churn.model import ChurnModel, ForestSettings
from tillhouse.churn.scores import score_with_model
from tillhouse.crosscheck import render_sql
from tillhouse.schemas import CUSTOMER_IDENTITY

SMALL_FOREST = ForestSettings(trees=20, max_depth=5)


def reference_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of churned/active pairs ranked correctly."""
    score_diffs = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return (np.sign(score_diffs).mean() + 1) / 2


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic customers who churn if and only if they have two or more escalated tickets."""
    noise = {
        name: F.pmod(F.xxhash64(F.lit(name), "id"), F.lit(4)) for name in MODEL_INPUTS
    }
    identity_cols = dict.fromkeys(CUSTOMER_IDENTITY, F.col("id").cast("string"))
    df = spark.range(600).withColumns(identity_cols | noise | {"checkouts": F.lit(1)})
    return df.withColumn("churned", (F.col("escalated_tickets") >= 2).cast("int"))


@pytest.fixture(scope="module")
def noisy(planted):
    """The `planted` dataset with a quarter of the labels flipped to produce deeper trees."""
    flipped = (F.pmod(F.xxhash64("id"), F.lit(4)) == 0).cast("int")
    churned = F.col("churned").bitwiseXOR(flipped)
    return planted.withColumns({"churned": churned, "draw_no": F.col("id")})


@pytest.fixture(scope="module")
def model(planted):
    return ChurnModel.fit(planted.where("id < 500"), SMALL_FOREST)


@pytest.fixture(scope="module")
def predictions(spark, sample):
    return queries.train_churn_model(spark, sample).toArrow().to_pandas()


def test_model_learns_synthetic_signal_and_ranks_it_first(spark, planted, model):
    assert evaluation.area_under_roc(model.predict(planted.where("id >= 500"))) > 0.99
    first, *_, last = model.importance(spark).collect()
    assert (first.feature, first.input_no, first.rank_no) == ("escalated_tickets", 6, 1)
    assert (last.feature, last.importance) == ("checkouts", 0)


def test_forest_is_independent_of_partitioning(planted, model):
    refitted = ChurnModel.fit(planted.where("id < 500").repartition(3), SMALL_FOREST)
    assert collect_multiset(refitted.predict(planted)) == collect_multiset(
        model.predict(planted)
    )


def test_forest_is_identical_without_node_id_cache(spark, planted, model):
    uncached = ChurnModel.fit(
        planted.where("id < 500"), replace(SMALL_FOREST, node_cache_rows=499)
    )
    assert model.fitted.stages[1].getCacheNodeIds()
    assert not uncached.fitted.stages[1].getCacheNodeIds()
    assert collect_multiset(uncached.nodes(spark)) == collect_multiset(
        model.nodes(spark)
    )


def test_large_training_set_disables_node_id_cache(spark):
    identity_cols = dict.fromkeys(CUSTOMER_IDENTITY, F.col("id"))
    training_cols = dict.fromkeys([*MODEL_INPUTS, "churned"], F.col("id") % 2)
    df = spark.range(1_000_001).withColumns(identity_cols | training_cols)
    forest = ChurnModel.fit(df, ForestSettings(trees=1, max_depth=1)).fitted.stages[1]
    assert not forest.getCacheNodeIds()


def test_roc_auc_is_exact_for_many_distinct_scores(spark):
    rng = np.random.default_rng(0)
    scores = rng.random(20_000)
    churned = (rng.random(20_000) < scores).astype(int)
    negatives_below = np.searchsorted(
        np.sort(scores[churned == 0]), scores[churned == 1]
    )
    df = create_df(
        spark, "churned int, score double", *zip(churned.tolist(), scores.tolist())
    )
    for partitioned_df in (df.coalesce(1), df.repartition(5)):
        auc = evaluation.area_under_roc(partitioned_df, "score")
        assert auc == pytest.approx(
            negatives_below.mean() / (churned == 0).sum(), abs=1e-12
        )


def test_input_columns_preserve_double_precision(planted, model):
    large_values = {
        "ticket_count": F.lit(16_777_217),
        "avg_resolution_hours": F.lit(1e300),
    }
    row = planted.withColumns(large_values).select(*model.input_columns()).first()
    assert (row.ticket_count, row.avg_resolution_hours) == (16_777_217, 1e300)


def test_saved_model_with_custom_settings_scores_all_customers(
    spark, small_sample, folder
):
    settings = ForestSettings(trees=3, max_depth=2, sample_rows=100)
    predictions_df = queries.train_churn_model(
        spark, small_sample, folder=folder, settings=settings
    )
    assert ChurnModel.load(str(folder / "model")).nodes(spark).count() <= 3 * 7
    scores_df = queries.score_customers(
        spark, small_sample, model_folder=str(folder / "model")
    )
    expected = {
        row[:4]: 100 * row.churn_probability for row in predictions_df.collect()
    }
    actual = {row[:4]: row.churn_risk_score for row in scores_df.collect()}
    assert actual == pytest.approx(expected, abs=0.051)


def test_save_and_load_preserves_predictions(planted, model, tmp_path):
    model.save(str(tmp_path))
    reloaded = ChurnModel.load(str(tmp_path))
    assert reloaded.inputs == list(MODEL_INPUTS)
    assert collect_multiset(reloaded.predict(planted)) == collect_multiset(
        model.predict(planted)
    )


def test_model_predicts_in_session_with_observations(spark, planted):
    session = spark.newSession()
    df = session.createDataFrame(planted.toArrow())
    df.observe(Observation(), F.count("*")).collect()
    assert len(ChurnModel.fit(df, ForestSettings(trees=2)).predict(df).collect()) == 600


@pytest.mark.parametrize("only", [0, 1])
def test_single_class_training_set_raises_clear_error(planted, only):
    for fit in (ChurnModel.fit, baseline.odds_ratios):
        with pytest.raises(ValueError, match="needs both classes"):
            fit(planted.where(F.col("churned") == only))


def test_risk_level_uses_rounded_score(spark):
    class StubModel:
        def predict(self, df, name):
            return df.withColumn(name, F.col("p"))

    df = create_df(
        spark, "p double, segment string", *({"p": p} for p in (0.4994, 0.4996, 0.7496))
    )
    scores_df = score_with_model(StubModel(), df).select(
        "churn_risk_score", "risk_level"
    )
    assert scores_df.collect() == [
        (49.9, "Low Risk"),
        (50.0, "Medium Risk"),
        (75.0, "High Risk"),
    ]


def test_classification_report_handles_never_predicted_class(spark):
    df = create_df(spark, "churned int, predicted int", (0, 0), (0, 0), (0, 0), (1, 0))
    report = {row[0]: row[1:] for row in evaluation.classification_report(df).collect()}
    assert report == {
        "Active": pytest.approx((3, 4, 3, 0.75, 1, 6 / 7, 0.75)),
        "Churned": (1, 0, 0, 0, 0, 0, 0.75),
        "macro avg": pytest.approx((4, 4, 3, 0.375, 0.5, 3 / 7, 0.75)),
        "weighted avg": pytest.approx((4, 4, 3, 0.5625, 0.75, 9 / 14, 0.75)),
    }


def test_model_meets_minimum_holdout_auc(predictions):
    holdout = predictions[predictions.split == "test"]
    assert len(holdout) == math.ceil(len(predictions) / 5)
    assert reference_roc_auc(holdout.churned, holdout.churn_probability) >= 0.65
    assert (predictions.predicted == (predictions.churn_probability > 0.5)).all()


def test_holdout_report_matches_predictions(spark, sample, predictions):
    holdout = predictions[predictions.split == "test"]
    report = {
        row.label: row for row in queries.churn_holdout_report(spark, sample).collect()
    }
    assert report["Churned"].correct == (holdout.churned & holdout.predicted).sum()
    assert report["Churned"].predicted == holdout.predicted.sum()
    assert report["macro avg"].recall >= 0.57


def test_calibration_matches_holdout_predictions(spark, sample, predictions):
    holdout = predictions[predictions.split == "test"]
    rows = queries.churn_score_calibration(spark, sample).collect()
    assert sum(row.customers for row in rows) == len(holdout)
    for row in rows:
        bucket = holdout[
            (holdout.churn_probability * 10).astype(int) * 10 == row.score_from
        ]
        expected = len(bucket), bucket.churn_probability.mean(), bucket.churned.mean()
        assert row[1:] == pytest.approx(expected)


def test_web_activity_has_high_importance_and_segment_is_not_top_ranked(spark, sample):
    rows = sorted(
        queries.churn_feature_importance(spark, sample).collect(), key=lambda r: r[1]
    )
    assert [row.feature for row in rows] == list(MODEL_INPUTS)
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert sum(row.importance for row in rows[-4:]) > 0.3
    assert rows[0].rank_no > 1


def test_published_scores_match_saved_model_and_preserve_features(
    spark, sample, predictions
):
    scores_df = queries.score_customers(spark, sample)
    features_df = scores_df.drop("churn_risk_score", "risk_level")
    sql = f"SELECT {', '.join(features_df.columns)} FROM ({render_sql('build_customer_features')})"
    assert_matches_sql(features_df, sql, sample)

    joined = (
        scores_df.toArrow().to_pandas().merge(predictions, on=list(CUSTOMER_IDENTITY))
    )
    assert len(joined) == len(predictions)
    assert (joined.churn_risk_score == (joined.churn_probability * 100).round(1)).all()
    assert reference_roc_auc(joined.churned, joined.churn_risk_score) >= 0.70


def test_cross_validation_selects_depth_with_best_mean_auc(spark, sample, predictions):
    rows = queries.tune_churn_model(spark, sample).collect()
    assert [(row.max_depth, row.rows_used) for row in rows] == [
        (depth, len(predictions) * 4 // 5) for depth in (4, 8, 12)
    ]
    assert all(row.min_auc < row.mean_auc < row.max_auc for row in rows)
    (chosen,) = (row for row in rows if row.chosen)
    assert chosen.mean_auc == max(row.mean_auc for row in rows) >= 0.68


def test_cross_validation_fits_once_per_fold_and_matches_auc_of_separate_fits(noisy):
    with patch.object(ChurnModel, "fit", wraps=ChurnModel.fit) as fit_spy:
        rows = evaluation.cross_validate_depths(
            noisy, (6, 2), 2, SMALL_FOREST
        ).collect()
    assert fit_spy.call_count == 2
    assert [row.max_depth for row in rows] == [2, 6]

    folds = noisy.where("draw_no % 2 = 0"), noisy.where("draw_no % 2 = 1")
    for row in rows:
        settings = replace(SMALL_FOREST, max_depth=row.max_depth)
        fold_aucs = [
            evaluation.area_under_roc(
                ChurnModel.fit(train_df, settings).predict(validation_df)
            )
            for train_df, validation_df in (folds, folds[::-1])
        ]
        assert [row.min_auc, row.max_auc] == pytest.approx(sorted(fold_aucs), abs=1e-12)


def test_truncated_forest_matches_forest_fitted_at_same_depth(noisy):
    depths = {f"at_{depth}": depth for depth in (0, 4, 8, 12)}
    models = {
        name: ChurnModel.fit(noisy.where("id < 500"), ForestSettings(max_depth=depth))
        for name, depth in depths.items()
    }
    truncated_df = models["at_12"].predict_at_depths(noisy, depths)
    for name, forest in models.items():
        expected_df = forest.predict(noisy, name).select("id", name)
        assert dict(truncated_df.select("id", name).collect()) == dict(
            expected_df.collect()
        )


def test_backtest_predicts_next_year_churn(spark, sample):
    result_df = queries.churn_backtest(spark, sample)
    assert_matches_sql(
        result_df.drop("churn_probability"), render_sql("churn_during_2018"), sample
    )
    pdf = result_df.toArrow().to_pandas()
    assert reference_roc_auc(pdf.churned_next_year, pdf.churn_probability) >= 0.68


def test_backtest_has_no_future_data_leakage(spark, awkward, tmp_path):
    tables = make_edge_case_tables()
    for table, date_idx, cutoff in [
        ("raw_orders", 3, date(2018, 1, 1)),
        ("support_tickets", 3, datetime(2018, 1, 1)),
        ("website_activity", 2, datetime(2018, 1, 1)),
    ]:
        tables[table] = [
            row for row in tables[table] if row[date_idx] and row[date_idx] < cutoff
        ]
    with_future, without_future = (
        collect_multiset(
            queries.churn_backtest(spark, data_dir).drop("churned_next_year")
        )
        for data_dir in (awkward, write_inputs(tmp_path, **tables))
    )
    assert with_future == without_future


def test_odds_ratios_match_newtons_method(spark, sample):
    pdf = run_in_duckdb(render_sql("labelled_inputs"), sample).to_pandas()
    inputs = pdf[list(MODEL_INPUTS)]
    x = np.column_stack([(inputs - inputs.mean()) / inputs.std(), np.ones(len(pdf))])
    ridge = np.diag([0.01] * 10 + [0])
    weights = np.zeros(11)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - pdf.churned) / len(x) + ridge @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(x) + ridge, gradient)

    expected = dict(zip([*MODEL_INPUTS, "intercept"], np.exp(weights)))
    actual = dict(queries.churn_logistic_baseline(spark, sample).collect())
    assert actual == pytest.approx(expected, rel=1e-6)


def test_base_value_plus_contributions_equals_predicted_probability(
    spark, planted, model
):
    base_value = (
        model.nodes(spark).where("node = 0").agg(F.avg("probability")).first()[0]
    )
    for row in attribution.with_contributions(model, model.predict(planted)).collect():
        assert base_value + sum(row.contributions) == pytest.approx(
            row.churn_probability
        )
        assert row.contributions[MODEL_INPUTS.index("checkouts")] == 0


def test_synthetic_signal_is_top_risk_driver_for_every_churner(planted, model):
    drivers_df = attribution.get_top_risk_drivers(model, planted.where("churned = 1"))
    assert "Exchange" not in get_physical_plan(drivers_df)
    by_customer = defaultdict(list)
    for row in drivers_df.orderBy("rank_no").collect():
        by_customer[row.customer_id].append(row)
    for first, second, third in by_customer.values():
        assert (first.feature, first.raises_score) == ("escalated_tickets", True)
        assert first.customer_value >= 2
        assert first.points_added >= second.points_added >= third.points_added


def test_every_customer_has_three_distinct_risk_drivers(spark, awkward):
    drivers_df = queries.customer_risk_drivers(spark, awkward)
    counts_df = drivers_df.groupBy(*CUSTOMER_IDENTITY).agg(
        F.count_distinct("feature").alias("inputs")
    )
    select_clause = (
        "SELECT DISTINCT customer_id, name, city, segment, 3::BIGINT AS inputs"
    )
    assert_matches_sql(counts_df, f"{select_clause} FROM raw_customers", awkward)


def test_clusters_are_converged_compact_and_numbered_by_size(spark, sample):
    pdf = queries.cluster_customers(spark, sample).toArrow().to_pandas()
    points = np.log1p(pdf[list(BEHAVIOUR_FEATURES)].clip(lower=0))
    points = (points - points.mean()) / points.std(ddof=0)
    centroids = points.groupby(pdf.cluster_no).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(pdf)), pdf.cluster_no - 1]

    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert pdf.groupby("cluster_no").size().is_monotonic_decreasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.98
    assert assigned_sq_distances.sum() <= (points.to_numpy() ** 2).sum() / 2


@pytest.mark.parametrize("days", [[], [7], [0, 1, 5000], [0, 1, 5000, 5001, 5002]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, days):
    df = create_df(spark, "days_since_last_order int", *zip(days * 3)).withColumns(
        dict.fromkeys(
            [*CUSTOMER_IDENTITY, "total_orders", *BEHAVIOUR_FEATURES[2:]], F.lit(1)
        )
    )
    assignments = collect_multiset(
        cluster_by_behaviour(df).select("days_since_last_order", "cluster_no")
    )
    assert sorted(cluster for _, cluster in assignments) == list(
        range(1, len(days) + 1)
    )
