"""Evaluate a churn model on held-out data."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product
from statistics import mean

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.churn.model import ChurnModel, ForestSettings
from tillhouse.functions.numbers import indicator, safe_ratio
from tillhouse.operators.frames import explode_records, alias_columns
from tillhouse.runtime.jobs import run_concurrently, create_local_df
from tillhouse.runtime.scratch import cached
from tillhouse.schemas import DOUBLE, BOOLEAN, INT, LONG, build_schema

CLASS_NAMES = ("Active", "Churned")

_COUNT_COLUMNS = ("support", "predicted", "correct")
_METRIC_COLUMNS = ("precision", "recall", "f1")


def classify(model: ChurnModel, df: DataFrame) -> DataFrame:
    """Add `churn_probability` and a `predicted` label that is 1 if the probability exceeds 0.5."""
    return model.predict(df).withColumn(
        "predicted", indicator(F.col("churn_probability") > 0.5)
    )


def classification_report(predictions_df: DataFrame) -> DataFrame:
    """Return per-class precision, recall and F1, their macro and weighted averages, and accuracy."""
    report = {}
    for class_index, label in enumerate(CLASS_NAMES):
        is_actual = F.col("churned") == class_index
        is_predicted = F.col("predicted") == class_index
        support, predicted, correct = map(
            F.count_if, (is_actual, is_predicted, is_actual & is_predicted)
        )
        report[label] = {
            "support": support,
            "predicted": predicted,
            "correct": correct,
            "precision": _ratio_or_zero(correct, predicted),
            "recall": _ratio_or_zero(correct, support),
            "f1": _ratio_or_zero(2 * correct, support + predicted),
        }

    class_stats = list(report.values())
    totals = {
        column: sum(stats[column] for stats in class_stats) for column in _COUNT_COLUMNS
    }
    report["macro avg"] = totals | {
        metric: sum(stats[metric] for stats in class_stats) / len(class_stats)
        for metric in _METRIC_COLUMNS
    }
    report["weighted avg"] = totals | {
        metric: _ratio_or_zero(
            sum(stats[metric] * stats["support"] for stats in class_stats),
            totals["support"],
        )
        for metric in _METRIC_COLUMNS
    }
    accuracy = _ratio_or_zero(totals["correct"], totals["support"])
    records = (
        alias_columns(label=F.lit(label), **stats, accuracy=accuracy)
        for label, stats in report.items()
    )
    return predictions_df.select(explode_records(records))


def calibration(predictions_df: DataFrame) -> DataFrame:
    """Return the expected and observed churn rates for each 10-point score bucket.

    The risk bands treat a score as a percentage, which is valid only where the two rates agree.
    """
    bucket = F.least(F.floor(F.col("churn_probability") * 10), F.lit(9))
    return predictions_df.groupBy((bucket * 10).cast("int").alias("score_from")).agg(
        *alias_columns(
            customers=F.count("*"),
            expected_rate=F.avg("churn_probability"),
            observed_rate=F.avg("churned"),
        )
    )


def area_under_roc(
    predictions_df: DataFrame, score_column: str = "churn_probability"
) -> float:
    """Return the ROC AUC of `score_column` against the `churned` label; 0.5 is chance level."""
    evaluator = BinaryClassificationEvaluator(
        labelCol="churned", rawPredictionCol=score_column, numBins=0
    )
    return evaluator.evaluate(predictions_df)


def cross_validate_depths(
    train_df: DataFrame,
    depths: Sequence[int] = (4, 8, 12),
    num_folds: int = 3,
    settings: ForestSettings = ForestSettings(node_cache_rows=None),
) -> DataFrame:
    """Cross-validate each forest depth on the same folds and mark the best mean AUC as `chosen`.

    Folds are assigned round-robin over the training set's random ordering. Ties go to the smaller
    depth. Node caching is on by default, as runtime matters more than memory across multiple fits.

    Forests are trained level by level, so each fold fits only the deepest one and truncates it to
    evaluate the shallower depths without retraining.
    """
    fold_id = F.pmod("draw_no", F.lit(num_folds))
    depth_by_column = {f"at_depth_{depth}": depth for depth in sorted(depths)}
    max_depth_settings = replace(settings, max_depth=max(depths))

    def evaluate_fold(fold: int) -> dict[int, float]:
        model = ChurnModel.fit(train_df.filter(fold_id != fold), max_depth_settings)
        validation_df = model.predict_at_depths(
            train_df.filter(fold_id == fold), depth_by_column
        )
        with cached(validation_df.select("churned", *depth_by_column)) as scored_df:
            return {
                depth: area_under_roc(scored_df, column)
                for column, depth in depth_by_column.items()
            }

    fold_results = run_concurrently(
        train_df.sparkSession, evaluate_fold, range(num_folds), at_once=num_folds
    )
    aucs_by_depth = {
        depth: [result[depth] for result in fold_results]
        for depth in depth_by_column.values()
    }
    best_depth = max(aucs_by_depth, key=lambda depth: mean(aucs_by_depth[depth]))
    row_count = train_df.count()
    return create_local_df(
        train_df.sparkSession,
        [
            (depth, row_count, min(aucs), mean(aucs), max(aucs), depth == best_depth)
            for depth, aucs in aucs_by_depth.items()
        ],
        build_schema(
            max_depth=INT,
            rows_used=LONG,
            min_auc=DOUBLE,
            mean_auc=DOUBLE,
            max_auc=DOUBLE,
            chosen=BOOLEAN,
        ),
    )


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(safe_ratio(numerator, denominator))
