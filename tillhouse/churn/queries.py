"""Entry points for running the feature, training and scoring jobs on an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.churn import attribution, baseline, dataset, evaluation, features, labels
from tillhouse.churn.clusters import cluster_by_behaviour
from tillhouse.churn.dataset import TEST, TRAIN, part
from tillhouse.churn.drift import compute_feature_drift
from tillhouse.churn.model import ChurnModel, ForestSettings
from tillhouse.churn.scoring import score_and_publish
from tillhouse.churn.training import train_and_save
from tillhouse.defaults import AS_OF, SEED
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.schemas import CUSTOMER_IDENTITY
from tillhouse.sources.catalog import scratch_store
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.inputs import read_inputs


def build_customer_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the 18-column customer feature table, publish it as CSV and read it back."""
    features_dir = create_scratch_folder(spark, "features") / "features"
    return features.publish_features(
        _load_features(spark, data_dir, as_of), str(features_dir)
    ).rows


def order_features(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute order count, spend and recency features for each customer."""
    inputs = read_inputs(spark, data_dir)
    contributions = [features.order_contributions(inputs.orders)]
    return features.aggregate_features(inputs.customers, contributions, as_of)


def ticket_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support features for each customer ID with a ticket, including unknown IDs."""
    tickets = read_inputs(spark, data_dir).tickets
    return features.finish(features.add_up([features.ticket_contributions(tickets)]))


def activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute web activity features for each customer ID with a session, including unknown IDs."""
    activity = read_inputs(spark, data_dir).activity
    return features.finish(features.add_up([features.session_contributions(activity)]))


def churn_rate(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute churned and active customer counts and the churn rate, overall and per segment."""
    return labels.churn_by_segment(
        labels.label_churn(order_features(spark, data_dir, as_of))
    )


def monthly_churn_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2016, 1, 1),
    end_date: date = AS_OF,
) -> DataFrame:
    """Count buyers and churned, newly churned and won-back customers at the start of each month."""
    inputs = read_inputs(spark, data_dir)
    return labels.compute_churn_history(
        inputs.customers, inputs.orders, start_date, end_date
    )


def churn_training_set(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten model features, the churn label and a deterministic 80/20 train/test split."""
    return _load_training_set(spark, data_dir, as_of).drop("draw_no")


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    folder: SharedPath | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train, evaluate and save the random forest, and return predictions for all customers.

    The features and model are written to the `features` and `model` subdirectories of `folder`.
    """
    folder = folder or create_scratch_folder(spark, "churn")
    write_csv(_load_features(spark, data_dir, as_of), str(folder / "features"))
    result = train_and_save(
        spark, str(folder / "features"), str(folder / "model"), settings
    )
    output_cols = ["churned", "split", "churn_probability", "predicted"]
    return result.predictions.select(*CUSTOMER_IDENTITY, *output_cols)


def score_customers(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    model_folder: str | None = None,
) -> DataFrame:
    """Score all customers and publish the scores, training a model first if none is given."""
    scratch_dir = create_scratch_folder(spark, "churn")
    features_dir = str(scratch_dir / "features")
    write_csv(_load_features(spark, data_dir, as_of), features_dir)
    if model_folder is None:
        model_folder = str(scratch_dir / "model")
        labelled_df = dataset.build_training_set(
            features.read_features(spark, features_dir), SEED
        )
        ChurnModel.fit(part(labelled_df, TRAIN)).save(model_folder)
    with scratch_store(spark) as store:
        return score_and_publish(
            store, features_dir, model_folder, str(scratch_dir / "scores")
        )


def churn_holdout_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the model's precision, recall, F1 and accuracy on the holdout set."""
    labelled_df = _load_training_set(spark, data_dir, as_of)
    model = ChurnModel.fit(part(labelled_df, TRAIN))
    return evaluation.classification_report(
        evaluation.classify(model, part(labelled_df, TEST))
    )


def churn_score_calibration(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare expected and observed churn on the holdout set per ten-point score bin."""
    labelled_df = _load_training_set(spark, data_dir, as_of)
    return evaluation.calibration(
        ChurnModel.fit(part(labelled_df, TRAIN)).predict(part(labelled_df, TEST))
    )


def churn_feature_importance(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Rank the ten model features by importance."""
    return ChurnModel.fit(
        part(_load_training_set(spark, data_dir, as_of), TRAIN)
    ).importance(spark)


def tune_churn_model(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare three maximum tree depths using three-fold cross-validation on the training split."""
    return evaluation.cross_validate_depths(
        part(_load_training_set(spark, data_dir, as_of), TRAIN)
    )


def churn_backtest(
    spark: SparkSession,
    data_dir: str,
    train_date: date = date(2017, 1, 1),
    test_date: date = date(2018, 1, 1),
) -> DataFrame:
    """Train on one year's churn and predict the next, using only data available on `test_date`."""
    if (test_date - train_date).days < labels.CHURN_DAYS:
        raise ValueError(
            "the year that the model learns from must end before the test date"
        )
    inputs = read_inputs(spark, data_dir)
    tables = inputs.customers, inputs.orders, inputs.tickets, inputs.activity
    model = ChurnModel.fit(materialize(dataset.build_snapshot(*tables, train_date)))
    return model.predict(dataset.build_snapshot(*tables, test_date)).select(
        *CUSTOMER_IDENTITY,
        "ticket_count",
        "total_sessions",
        F.col("churned").alias("churned_next_year"),
        "churn_probability",
    )


def churn_input_drift(
    spark: SparkSession,
    data_dir: str,
    baseline_date: date = date(2017, 1, 1),
    current_date: date = date(2018, 1, 1),
) -> DataFrame:
    """Measure drift in each of the ten model features between two snapshot dates."""
    inputs = read_inputs(spark, data_dir)
    tables = inputs.customers, inputs.orders, inputs.tickets, inputs.activity
    return compute_feature_drift(
        dataset.build_snapshot(*tables, baseline_date),
        dataset.build_snapshot(*tables, current_date),
    )


def churn_logistic_baseline(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a logistic regression of churn on all customers and return each feature's odds ratio."""
    labelled_df = labels.label_churn(
        dataset.encode_segment(_load_features(spark, data_dir, as_of))
    )
    return baseline.odds_ratios(
        materialize(labelled_df.select(*dataset.MODEL_INPUTS, "churned"))
    )


def customer_risk_drivers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the three features that increase each customer's model score the most."""
    labelled_df = _load_training_set(spark, data_dir, as_of)
    return attribution.get_top_risk_drivers(
        ChurnModel.fit(part(labelled_df, TRAIN)), labelled_df
    )


def cluster_customers(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Group customers into five clusters by orders, recency, sessions and tickets."""
    return cluster_by_behaviour(_load_features(spark, data_dir, as_of))


def _load_features(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    tables = inputs.customers, inputs.orders, inputs.tickets, inputs.activity
    return features.customer_features(*tables, as_of)


def _load_training_set(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    return dataset.build_training_set(_load_features(spark, data_dir, as_of), SEED)
