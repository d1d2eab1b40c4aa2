"""Scoring job: apply a saved model to the feature CSV and publish the risk scores."""

from pyspark.sql import DataFrame

from tillhouse.churn.features import read_features
from tillhouse.churn.model import ChurnModel
from tillhouse.churn.scores import SCORE_COLUMNS, score_with_model
from tillhouse.reports.risk import band_counts, headline_metrics, riskiest_customers
from tillhouse.runtime.jobs import report, run_concurrently
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import SCORES_TABLE
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.store import TableStore


def score_and_publish(
    store: TableStore, features_dir: str, model_dir: str, backup_dir: str
) -> DataFrame:
    """Score all customers, overwrite the scores table, and back up all columns as CSV."""
    model = ChurnModel.load(model_dir)
    scored_df = materialize(
        score_with_model(model, read_features(store.spark, features_dir))
    )
    output_jobs = [
        lambda: store.replace(SCORES_TABLE, scored_df.select(*SCORE_COLUMNS)),
        lambda: write_csv(scored_df, backup_dir),
        lambda: report("riskiest customers", riskiest_customers(scored_df)),
        lambda: report("risk bands", band_counts(scored_df)),
        lambda: report("score summary", headline_metrics(scored_df)),
    ]
    run_concurrently(store.spark, lambda job: job(), output_jobs)
    return store.read(SCORES_TABLE)
