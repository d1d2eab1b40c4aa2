"""Scratch storage in the cluster's shared directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.runtime.paths import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession, purpose: str) -> SharedPath:
    """Create a directory shared by all executors for the lifetime of the application."""
    return SharedPath(spark, get_shared_root(spark)).make_temporary_folder(
        f"tillhouse-{purpose}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss, and gives downstream joins
    the actual data size instead of an estimate.
    """
    spark = df.sparkSession
    table_path = str(create_scratch_folder(spark, "step") / "rows")
    df.write.parquet(table_path)
    return spark.read.schema(df.schema).parquet(table_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` and unpersist it on exit. Partitions lost with an executor are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()
