"""Validate and execute SQL queries stored in a DataFrame.

Parsing or running a query requires the Spark session, so this is the only place where SQL text is
collected to the driver. Queries are deduplicated in Spark first, then fetched and processed one
page at a time.
"""

import hashlib
from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from tillhouse.assistant.safe_sql import (
    ReadOnlyQuery,
    UnsafeSqlError,
    check_query,
    run_sql,
)
from tillhouse.defaults import WAREHOUSE_NAMESPACE
from tillhouse.runtime.jobs import (
    SPARK_ERRORS,
    summarize_error,
    run_concurrently,
    create_local_df,
    time_limit,
)
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.schemas import LONG, TEXT, build_schema
from tillhouse.sources.incremental import BatchTable

REJECTED = "rejected"
ACCEPTED = "accepted"
FAILED = "failed"
OK = "ok"

_TEXTS_PER_PAGE = 2_000

_OUTCOME_SCHEMA = build_schema(
    sql_text=TEXT,
    status=TEXT,
    error=TEXT,
    tables_read=ArrayType(TEXT),
    row_count=LONG,
    column_names=ArrayType(TEXT),
    result_folder=TEXT,
)


def validate_queries(
    queries_df: DataFrame, namespace: str = WAREHOUSE_NAMESPACE
) -> DataFrame:
    """Validate each distinct `sql_text`, returning `accepted` and either `tables_read` or `error`."""
    outcomes_df = _process_queries(
        queries_df,
        lambda query: {"status": ACCEPTED, "tables_read": query.tables_in(namespace)},
    )
    is_accepted = (F.col("status") == ACCEPTED).alias("accepted")
    return outcomes_df.select("sql_text", is_accepted, "tables_read", "error")


def execute_queries(
    queries_df: DataFrame,
    results_path: SharedPath,
    namespace: str = WAREHOUSE_NAMESPACE,
    seconds_each: float | None = None,
    stored_in: str | None = None,
) -> DataFrame:
    """Execute each distinct read-only `sql_text` and write its output under `results_path`.

    Returns each query's `status` (`rejected`, `failed` or `ok`) and either its `error` or its
    `row_count` with the `result_folder` and `column_names` to pass to `read_result`. A query that
    exceeds `seconds_each` is cancelled and marked as failed. See `run_sql` for `stored_in`.
    """
    spark = queries_df.sparkSession

    def execute_query(query: ReadOnlyQuery) -> dict:
        folder = str(results_path / hashlib.sha256(query.text.encode()).hexdigest())
        try:
            with time_limit(spark, seconds_each):
                result_df = run_sql(
                    spark, query, namespace=namespace, stored_in=stored_in
                )
                parquet_df = _to_parquet_compatible(result_df)
                parquet_df.write.parquet(folder, mode="overwrite")
        except (*SPARK_ERRORS, PermissionError) as error:
            error_message = summarize_error(error).replace(
                stored_in or namespace, namespace
            )
            return {"status": FAILED, "error": error_message}
        return {
            "status": OK,
            "row_count": spark.read.schema(parquet_df.schema).parquet(folder).count(),
            "column_names": result_df.columns,
            "result_folder": folder,
        }

    return _process_queries(queries_df, execute_query).drop("tables_read")


def read_result(
    spark: SparkSession, result_folder: str, column_names: list[str]
) -> DataFrame:
    """Read a saved query result, restoring its original row order and column names."""
    return (
        spark.read.parquet(result_folder)
        .orderBy("place")
        .drop("place")
        .toDF(*column_names)
    )


def _to_parquet_compatible(df: DataFrame) -> DataFrame:
    """Rename columns by position (names may repeat), cast unsupported types and record row order."""
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    cast_columns = {
        f.name: F.col(f.name).cast(_to_parquet_type(f.dataType))
        for f in renamed_df.schema
    }
    return renamed_df.withColumns(
        cast_columns | {"place": F.monotonically_increasing_id()}
    )


def _to_parquet_type(data_type: DataType) -> DataType:
    """Recursively replace types that Parquet does not support with the string type."""
    match data_type:
        case ArrayType():
            return ArrayType(_to_parquet_type(data_type.elementType))
        case MapType():
            return MapType(
                _to_parquet_type(data_type.keyType),
                _to_parquet_type(data_type.valueType),
            )
        case StructType() if (
            0 < len({name.lower() for name in data_type.names}) == len(data_type)
        ):
            return StructType(
                [StructField(f.name, _to_parquet_type(f.dataType)) for f in data_type]
            )
        case StructType() | CalendarIntervalType() | NullType():
            return TEXT
    return data_type


def _process_queries(
    queries_df: DataFrame, handler: Callable[[ReadOnlyQuery], dict]
) -> DataFrame:
    spark = queries_df.sparkSession

    def process_query(sql_text: str) -> list:
        try:
            outcome = handler(check_query(spark, sql_text))
        except UnsafeSqlError as error:
            outcome = {"status": REJECTED, "error": str(error)}
        return [sql_text, *map(outcome.get, _OUTCOME_SCHEMA.names[1:])]

    distinct_df = materialize(queries_df.select("sql_text").dropna().distinct())
    outcomes_table = BatchTable(create_scratch_folder(spark, "sql"), _OUTCOME_SCHEMA)
    sql_texts = (row.sql_text for row in distinct_df.toLocalIterator())
    for batch_id, page in enumerate(
        iter(lambda: list(islice(sql_texts, _TEXTS_PER_PAGE)), [])
    ):
        outcomes_table.append(
            create_local_df(
                spark, run_concurrently(spark, process_query, page), _OUTCOME_SCHEMA
            ),
            batch_id,
        )
    return outcomes_table.read()
