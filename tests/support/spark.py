"""Spark test helpers: session setup, DataFrame creation, fault injection and plan capture."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.session import build_session


def create_local_session() -> SparkSession:
    """Create a local session in a time zone with DST to expose time-zone-dependent results."""
    spark = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def create_df(
    spark: SparkSession, schema: StructType | str, *rows: Sequence | Mapping
) -> DataFrame:
    """Create a DataFrame from `rows`. Columns missing from a dict row are set to null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    full_rows = [
        list(map(row.get, schema.names)) if isinstance(row, Mapping) else row
        for row in rows
    ]
    return create_local_df(spark, full_rows, schema)


def make_failing_df(df: DataFrame) -> DataFrame:
    """Return a version of `df` whose tasks fail, to simulate a job interrupted mid-write."""
    return df.repartition(2).filter(
        F.assert_true(F.rand() < 0, "stopped on purpose").isNull()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the pre-AQE physical plan of each collect, count and Parquet write in the block."""
    plans = []
    df_type = type(spark.range(0))
    writer_type = type(spark.range(0).write)

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(target, *args, **kwargs):
            plans.append(
                get_physical_plan(
                    target._df if isinstance(target, writer_type) else target
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    with ExitStack() as stack:
        stack.enter_context(
            settings(spark, {"spark.sql.maxMetadataStringLength": "1000"})
        )
        actions = {"collect": df_type, "count": df_type, "parquet": writer_type}
        for name, cls in actions.items():
            stack.enter_context(
                patch.object(cls, name, with_plan_capture(getattr(cls, name)))
            )
        yield plans
