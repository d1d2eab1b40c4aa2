from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import collect_multiset
from tests.support.spark import executed_plans, create_df
from tillhouse.churn.queries import build_customer_features, score_customers
from tillhouse.operators.frames import coerce_flags
from tillhouse.runtime.session import default_settings, get_shuffle_partitions
from tillhouse.schemas import ACTIVITY, CUSTOMERS, FUNNEL_FLAGS, TICKETS
from tillhouse.sources.folders import list_empty_files, stream_files
from tillhouse.sources.inputs import read_inputs
from tillhouse.sources.workbooks import read_sheet
from tillhouse.streaming import queries
from tillhouse.streaming.activity import DailyFunnel, WorkbookSessions
from tillhouse.streaming.job import StreamJob, read_parquet_stream
from tillhouse.streaming.tickets import TicketQualityJob
from tillhouse.warehouse.staging import SHEETS


@pytest.fixture
def stopped_once(monkeypatch):
    """Fail a job after its second batch is applied but before checkpointing, then restart it."""
    original_catch_up = StreamJob.catch_up
    failed_batch_ids = []

    def fail_and_restart(job, checkpoint):
        def apply_with_failure(batch_df, batch_id):
            job.apply(batch_df, batch_id)
            if batch_id == 1:
                failed_batch_ids.append(batch_id)
                raise RuntimeError("stopped on purpose")

        try:
            original_catch_up(replace(job, apply=apply_with_failure), checkpoint)
        except StreamingQueryException as error:
            assert "stopped on purpose" in str(error)
            original_catch_up(job, checkpoint)

    monkeypatch.setattr(StreamJob, "catch_up", fail_and_restart)
    yield
    assert failed_batch_ids == [1]


def test_streamed_workbooks_match_batch_read(spark, sample, stopped_once):
    batch_df = read_sheet(
        read_inputs(spark, sample).workbooks, SHEETS["website_activity"]
    )
    expected = collect_multiset(
        coerce_flags(batch_df, FUNNEL_FLAGS).drop("modified_at")
    )
    assert (
        expected
        and collect_multiset(queries.stream_workbook_activity(spark, sample))
        == expected
    )


def test_streamed_scores_match_batch_scores(spark, awkward, stopped_once):
    streamed_df = queries.stream_rescore_customers(spark, awkward)
    for batch_df in (
        score_customers(spark, awkward),
        build_customer_features(spark, awkward),
    ):
        common_columns = [
            name for name in streamed_df.columns if name in batch_df.columns
        ]
        assert collect_multiset(
            streamed_df.select(*common_columns)
        ) == collect_multiset(batch_df.select(*common_columns))


def test_unreadable_and_empty_workbooks_are_recorded(spark, folder, tmp_path):
    # Both files are intentionally corrupt.
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "cut.xlsx").write_bytes(b"PK")
    (tmp_path / "inbox" / "empty.xlsx").touch()

    sessions = WorkbookSessions(folder / "output")
    sessions.job(stream_files(folder / "inbox")).catch_up(folder / "checkpoint")
    sessions.record_empty(list_empty_files(folder / "inbox"))
    reasons = dict(sessions.unreadable.read().collect())
    assert reasons.keys() == {"cut.xlsx", "empty.xlsx"} and all(reasons.values())
    assert sessions.read().isEmpty()


def test_small_workbooks_are_packed_into_few_tasks(spark, folder, tmp_path):
    context, job_group_ids = spark.sparkContext, []
    file_count = 128 * context.defaultParallelism
    # The files are synthetic and intentionally corrupt.
    (tmp_path / "inbox").mkdir()
    for index in range(file_count):
        (tmp_path / "inbox" / f"{index}.xlsx").write_bytes(b"PK")

    sessions = WorkbookSessions(folder / "output")
    job = sessions.job(stream_files(folder / "inbox"))

    def record_group_and_apply(batch_df, batch_id):
        job_group_ids.append(spark.streams.active[0].runId)
        job.apply(batch_df, batch_id)

    replace(job, apply=record_group_and_apply).catch_up(folder / "checkpoint")
    tracker = context.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_ids[0]))
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    )
    max_tasks = max(stage.numTasks for stage in stages if stage)
    assert max_tasks <= max(
        2 * context.defaultParallelism, get_shuffle_partitions(spark)
    )
    assert sessions.unreadable.read().count() == file_count
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None


def test_duplicate_tickets_are_detected_across_batches(spark, folder):
    landing = (folder / "landing").make_folder()
    quality = TicketQualityJob(folder / "output")
    job = quality.job(
        read_parquet_stream(landing, TICKETS), create_df(spark, CUSTOMERS)
    )

    def ingest_and_count_duplicates(*ticket_ids):
        tickets_df = create_df(
            spark, TICKETS, *({"ticket_id": ticket_id} for ticket_id in ticket_ids)
        )
        tickets_df.write.parquet(str(landing), mode="append")
        job.catch_up(folder / "checkpoint")
        return quality.read().filter("rule_id = 'T2'").first().failed_count

    assert [
        ingest_and_count_duplicates("a", None),
        ingest_and_count_duplicates("a"),
        ingest_and_count_duplicates("a", None),
    ] == [0, 2, 5]


def test_ticket_batch_is_counted_once_without_broadcasting_customers(spark, folder):
    landing = folder / "landing"
    quality = TicketQualityJob(folder / "output")
    tickets_df = create_df(
        spark, TICKETS, *({"ticket_id": key, "customer_id": key} for key in "ab")
    )
    tickets_df.write.parquet(str(landing))
    job = quality.job(
        read_parquet_stream(landing, TICKETS),
        create_df(spark, CUSTOMERS, {"customer_id": "a"}),
    )
    with executed_plans(spark) as plans:
        query = job.start(folder / "checkpoint", availableNow=True)
        query.awaitTermination()

    # State rows: one total row count, two ticket IDs, two customer IDs and seven failed row rules.
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 12
    (anti_join_plan,) = (plan for plan in plans if "LeftAnti" in plan)
    assert "Broadcast" not in anti_join_plan and "Coalesce" not in anti_join_plan
    assert quality.read().filter("rule_id = 'T4'").first().failed_count == 1


def test_running_job_processes_new_files_one_per_batch(spark, folder):
    landing = (folder / "landing").make_folder()
    funnel = DailyFunnel(folder / "output")
    visit = {
        "session_id": "S",
        "activity_timestamp": datetime(2018, 1, 1),
        "purchase": 1,
    }
    query = funnel.job(read_parquet_stream(landing, ACTIVITY, files_per_batch=1)).start(
        folder / "state"
    )
    try:
        for row in (visit, visit | {"purchase": 2}, visit):
            create_df(spark, ACTIVITY, row, row).coalesce(1).write.parquet(
                str(landing), mode="append"
            )
        query.processAllAvailable()
    finally:
        query.stop()
    assert funnel.read().select("sessions", "purchases").collect() == [(2, 2)]


def test_funnel_recovers_state_from_snapshots_and_earlier_changelog(
    spark, folder, tmp_path
):
    landing = (folder / "landing").make_folder()
    funnel = DailyFunnel(folder / "output")
    job = funnel.job(read_parquet_stream(landing, ACTIVITY))
    null_id_visit = {"activity_timestamp": datetime(2018, 1, 1)}
    visit = null_id_visit | {"session_id": "S"}
    null_timestamp_visit = {"session_id": "S"}

    def ingest_and_count_sessions(*rows):
        create_df(spark, ACTIVITY, *rows).write.parquet(str(landing), mode="append")
        job.catch_up(folder / "checkpoint")
        return funnel.read().first().sessions

    changelog_settings = {
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true",
    }
    with default_settings(spark, changelog_settings):
        assert (
            ingest_and_count_sessions(null_id_visit, visit, visit, null_timestamp_visit)
            == 2
        )
    assert ingest_and_count_sessions(null_id_visit, visit | {"purchase": 1}) == 3
    assert [
        ingest_and_count_sessions(),
        ingest_and_count_sessions(visit, visit | {"purchase": 1}),
    ] == [3, 3]
    state_dir = tmp_path / "checkpoint" / "state" / "0" / "0"
    assert [path.stem for path in state_dir.glob("*.changelog")] == ["1"]
    assert {path.stem for path in state_dir.glob("*.zip")} >= {"2", "3", "4"}


def test_funnel_performs_one_state_lookup_per_session(spark, folder):
    landing = folder / "landing"
    funnel = DailyFunnel(folder / "output")
    base_row = {"activity_timestamp": datetime(2018, 1, 1)}
    sessions = (base_row | {"session_id": key} for key in ("a", "a", "b", None))
    create_df(spark, ACTIVITY, *sessions).write.parquet(str(landing))
    query = funnel.job(read_parquet_stream(landing, ACTIVITY)).start(
        folder / "state", availableNow=True
    )
    query.awaitTermination()
    assert (
        query.recentProgress[0].stateOperators[0].customMetrics["rocksdbGetCount"] == 3
    )
    assert funnel.read().first().sessions == 3
