"""Helpers for jobs that run several Spark actions and report on them."""

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event, Thread
from typing import TypeVar
from uuid import uuid4

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

log = logging.getLogger("tillhouse")

# Exceptions that Spark raises when query planning or job execution fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_MAX_CONCURRENT_ACTIONS = 10


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = _MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply `func` to each item in a thread pool, so that small actions don't leave executors idle.

    Results are returned in the order of `items`. Threads inherit the caller's job group and tags,
    so cancelling the caller also cancels these actions.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel Spark jobs started in the block once `seconds` elapse. None disables the timeout."""
    sc = spark.sparkContext
    tag = f"time-limit-{uuid4().hex}"
    finished = Event()

    def cancel_on_timeout() -> None:
        # A query runs as several jobs and may time out between two of them, so keep cancelling.
        wait_seconds = seconds
        while not finished.wait(wait_seconds):
            sc.cancelJobsWithTag(tag)
            wait_seconds = 1

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which Spark reads without Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def report(title: str, summary: DataFrame) -> list[Row]:
    """Collect, log and return the rows of `summary`. Its size must not grow with the input data."""
    rows = summary.collect()
    for row in rows:
        log.info("%s: %s", title, row.asDict())
    return rows


def summarize_error(error: Exception) -> str:
    """Return the first line of an error, without the query plan or stack trace Spark appends."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
