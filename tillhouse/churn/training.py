"""Training job: fit, evaluate and save a churn model from the feature CSV."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from tillhouse.churn.dataset import TEST, TRAIN, part, build_training_set
from tillhouse.churn.evaluation import classification_report, classify
from tillhouse.churn.features import read_features
from tillhouse.churn.labels import count_churn
from tillhouse.churn.model import ChurnModel, ForestSettings
from tillhouse.runtime.jobs import report


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its predictions for all customers, and its evaluation reports."""

    model: ChurnModel
    predictions: DataFrame
    class_balance: Row
    holdout_report: list[Row]
    importance: list[Row]


def train_and_save(
    spark: SparkSession,
    features_dir: str,
    model_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> TrainingResult:
    """Fit the random forest on 80% of customers, save it, and evaluate it on the holdout set."""
    labelled_df = build_training_set(
        read_features(spark, features_dir), settings.seed
    ).drop("draw_no")
    (class_balance,) = report("class balance", count_churn(labelled_df))
    model = ChurnModel.fit(part(labelled_df, TRAIN), settings)
    model.save(model_dir)
    return TrainingResult(
        model=model,
        predictions=classify(model, labelled_df),
        class_balance=class_balance,
        holdout_report=report(
            "hold-out", classification_report(classify(model, part(labelled_df, TEST)))
        ),
        importance=report("importance", model.importance(spark)),
    )
