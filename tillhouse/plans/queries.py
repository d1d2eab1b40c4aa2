"""Entry points for running the composite jobs on an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.churn.scores import SCORE_COLUMNS, score_by_recency
from tillhouse.defaults import AS_OF
from tillhouse.plans.dashboard import refresh_reports
from tillhouse.plans.stages import run_stages
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.sources.catalog import scratch_namespace, scratch_store
from tillhouse.sources.inputs import read_inputs
from tillhouse.warehouse.load import make_source_reader


def run_all_stages(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build the warehouse, then resume the pipeline in a second call to validate, train and score."""
    output_dir = str(create_scratch_folder(spark, "run"))
    with scratch_namespace(spark) as namespace:
        run_stages(
            spark,
            data_dir,
            output_dir,
            as_of,
            namespace=namespace,
            stop_after="conform",
        )
        return run_stages(spark, data_dir, output_dir, as_of, namespace=namespace)


def refresh_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the seven dashboard reports using recency scores and return their control totals."""
    inputs = read_inputs(spark, data_dir)
    scores = score_by_recency(inputs.customers, inputs.orders, as_of, inputs.tickets)
    materialized_scores = materialize(scores.select(*SCORE_COLUMNS))
    with scratch_store(spark) as target:
        return refresh_reports(make_source_reader(inputs), materialized_scores, target)
