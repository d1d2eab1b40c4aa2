"""Copy warehouse tables to another store or export them as files."""

from collections.abc import Iterable
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import alias_columns, quote_identifier
from tillhouse.runtime.jobs import (
    SPARK_ERRORS,
    summarize_error,
    log,
    run_concurrently,
    create_local_df,
)
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import (
    BOOLEAN,
    LONG,
    SCORES_TABLE,
    TEXT,
    WAREHOUSE_TABLES,
    build_schema,
)
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.store import TableStore

MIGRATED_TABLES = (*WAREHOUSE_TABLES, SCORES_TABLE)


def _write_parquet(df: DataFrame, folder: str) -> None:
    df.write.parquet(
        SharedPath(df.sparkSession, folder).replaceable(), mode="overwrite"
    )


def _read_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(folder)


EXPORT_FORMATS = {
    "csv": (write_csv, read_csv),
    "parquet": (_write_parquet, _read_parquet),
}


def copy_tables(
    source: TableStore, target: TableStore, tables: Iterable[str] = MIGRATED_TABLES
) -> DataFrame:
    """Overwrite each table in `target` with its copy from `source`, continuing if a table fails.

    Returns one row per table with its target row count or error, and the total rows copied.
    """

    def copy_table(table: str) -> tuple:
        try:
            target.replace(table, source.read(table))
            return table, True, target.count(table), None
        except (*SPARK_ERRORS, OSError, RuntimeError, ValueError) as error:
            log.warning("%s was not copied: %s", table, summarize_error(error))
            return table, False, None, summarize_error(error)

    results = run_concurrently(source.spark, copy_table, tables)
    total_rows = sum(row_count or 0 for _, _, row_count, _ in results)
    return create_local_df(
        source.spark,
        [(*result, total_rows) for result in results],
        build_schema(
            table_name=TEXT, copied=BOOLEAN, row_count=LONG, error=TEXT, total_rows=LONG
        ),
    )


def export_tables(
    store: TableStore, folder: str, file_format: str = "csv"
) -> DataFrame:
    """Export every table in the store to its own folder, overwriting any previous export.

    Each export is read back, and a row count, null count or checksum mismatch fails the job.
    Returns the manifest: `table_name`, `row_count`, `null_cells` and `folder`.
    """
    if file_format not in EXPORT_FORMATS:
        raise ValueError(
            f"the format must be one of {sorted(EXPORT_FORMATS)}, not {file_format!r}"
        )
    write, read = EXPORT_FORMATS[file_format]

    def export_table(table: str) -> tuple:
        df = store.read(table)
        export_path = f"{folder}/{quote(table, safe='').replace('.', '%2E')}"
        write(df, export_path)
        export_stats = (
            read(store.spark, export_path, df.schema)
            .agg(*_build_checksum_exprs(df))
            .first()
        )
        if export_stats != df.agg(*_build_checksum_exprs(df)).first():
            raise RuntimeError(
                f"the export of {table} does not read back equal to the table"
            )
        return table, export_stats.row_count, export_stats.null_cells, export_path

    return create_local_df(
        store.spark,
        run_concurrently(store.spark, export_table, store.tables()),
        build_schema(table_name=TEXT, row_count=LONG, null_cells=LONG, folder=TEXT),
    )


def _build_checksum_exprs(df: DataFrame) -> list[Column]:
    """Build row count, null count and checksum aggregates that are independent of row order."""
    columns = [F.col(quote_identifier(name)) for name in df.columns]
    hashable_columns = [
        F.to_json(col) if "map<" in dtype else col
        for col, (_, dtype) in zip(columns, df.dtypes)
    ]
    return alias_columns(
        row_count=F.count("*"),
        null_cells=F.zeroifnull(
            F.sum(sum(col.isNull().cast("int") for col in columns))
        ),
        checksum=F.sum(F.xxhash64(*hashable_columns).cast("decimal(20,0)")),
    )
