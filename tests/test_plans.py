from datetime import date
from itertools import count

import pytest

from tests.support.compare import assert_matches_sql, collect_multiset
from tests.support.spark import make_failing_df
from tillhouse.churn.scores import score_by_recency
from tillhouse.crosscheck import render_sql
from tillhouse.defaults import AS_OF
from tillhouse.plans import stages
from tillhouse.plans.dashboard import refresh_reports
from tillhouse.runtime.jobs import SPARK_ERRORS
from tillhouse.sources.catalog import scratch_namespace
from tillhouse.sources.inputs import read_inputs
from tillhouse.warehouse.load import make_source_reader


def start(spark, data_dir, home, as_of=AS_OF, **options):
    """Run the pipeline in a fresh namespace, with no catalog state from earlier attempts."""
    with scratch_namespace(spark) as namespace:
        return stages.run_stages(
            spark, data_dir, str(home), as_of, namespace=namespace, **options
        )


def test_stages_interrupted_before_checkpoint_are_rerun(
    spark, awkward, tmp_path, monkeypatch
):
    for stage in ("load", "conform"):

        def run_then_interrupt(run, stage_fn=stages.STAGES[stage]):
            stage_fn(run)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setitem(stages.STAGES, stage, run_then_interrupt)
            start(spark, awkward, tmp_path)

    completed_df = start(spark, awkward, tmp_path)
    assert [row.start_no for row in completed_df.collect()] == [2, 3, 3, 3, 3, 3]
    counts_sql = f"SELECT stage, row_count FROM ({render_sql('run_all_stages')})"
    assert_matches_sql(completed_df.drop("start_no"), counts_sql, awkward)
    assert start(spark, awkward, tmp_path).collect() == completed_df.collect()

    backup_df = spark.read.csv(str(tmp_path / "scores"), header=True)
    assert backup_df.columns[18:] == ["segment_code", "churn_risk_score", "risk_level"]


def test_run_resumes_only_with_matching_settings(spark, empty, tmp_path, monkeypatch):
    load_counter = count(1)
    monkeypatch.setitem(stages.STAGES, "load", lambda run: next(load_counter))

    def run_load(**options):
        return (
            start(spark, empty, tmp_path, stop_after="load", **options)
            .first()
            .row_count
        )

    assert [run_load(), run_load(), run_load(afresh=True)] == [1, 1, 2]
    with pytest.raises(FileNotFoundError):
        start(spark, f"{empty}-mistyped", tmp_path)
    assert [run_load(), run_load(as_of=date(2020, 1, 1)), run_load()] == [2, 3, 4]
    assert run_load(max_depth=12) == 5


def test_refresh_reports_is_idempotent_and_propagates_errors(spark, store, awkward):
    inputs = read_inputs(spark, awkward)
    read_table = make_source_reader(inputs)
    scores_df = score_by_recency(inputs.customers, inputs.orders, AS_OF, inputs.tickets)

    def refresh_and_collect():
        refresh_reports(read_table, scores_df, store)
        return {table: collect_multiset(store.read(table)) for table in store.tables()}

    assert refresh_and_collect() == refresh_and_collect()
    with pytest.raises(SPARK_ERRORS):
        refresh_reports(
            lambda table: make_failing_df(read_table(table)), scores_df, store
        )
