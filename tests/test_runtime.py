import time
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tillhouse.runtime.jobs import SPARK_ERRORS, run_concurrently, time_limit
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.runtime.session import default_settings


def test_materialize_writes_to_checkpoint_dir_and_computes_once(spark):
    materialized_df = materialize(
        spark.range(5).select(F.current_timestamp().alias("now"))
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.collect() == materialized_df.collect()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")


def test_run_concurrently_preserves_order_and_propagates_job_tags_and_errors(spark):
    context = spark.sparkContext
    context.addJobTag("nightly")
    try:
        results = run_concurrently(
            spark, lambda item: (item, set(context.getJobTags())), range(20)
        )
    finally:
        context.removeJobTag("nightly")
    assert results == [(item, {"nightly"}) for item in range(20)]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda item: 1 / item, [1, 0, 2])


def test_time_limit_cancels_only_its_own_jobs(spark):
    start_time = time.monotonic()
    with pytest.raises(SPARK_ERRORS, match="cancelled"), time_limit(spark, 0.5):
        spark.range(10**14).agg(F.max(F.xxhash64("id"))).collect()
    assert time.monotonic() - start_time < 30
    assert spark.range(3).count() == 3


def test_default_settings_respect_session_config_and_revert_on_exit(spark):
    with default_settings(
        spark, {"spark.sql.shuffle.partitions": "99", "trial.setting": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("trial.setting") == "on"
    assert spark.conf.get("trial.setting", None) is None


def test_metadata_file_is_never_overwritten(folder):
    (folder / "note.json").write_json({"é": 1})
    with pytest.raises(OSError):
        (folder / "note.json").write_json({"é": 2})
    assert (folder / "note.json").read_json() == {"é": 1}
