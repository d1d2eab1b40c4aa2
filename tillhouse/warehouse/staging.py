"""Load a folder of workbooks into the six staging tables that feed the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.runtime.jobs import run_concurrently
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.store import TableStore
from tillhouse.sources.workbooks import (
    LINEAGE_COLUMNS,
    Sheet,
    decode_workbooks,
    sheet_rows,
    sheet_statuses,
    unreadable_files,
)

# The source sheet for each staging table.
SHEETS = {
    "raw_customers": Sheet(
        "Customers", schemas.CUSTOMERS, dates_as_text=("signup_date",)
    ),
    "raw_products": Sheet("Products", schemas.PRODUCTS),
    "raw_orders": Sheet("Orders", schemas.ORDERS),
    "marketing_campaigns": Sheet("Marketing_Campaigns", schemas.CAMPAIGNS),
    "website_activity": Sheet("Website_Activity", schemas.FACT_ACTIVITY),
    "support_tickets": Sheet("Support_Tickets", schemas.TICKETS),
}
UNREADABLE_WORKBOOKS_TABLE = "unreadable_workbooks"


def stage_workbooks(store: TableStore, files_df: DataFrame) -> DataFrame:
    """Overwrite the six staging tables with the workbook rows and record any unreadable files.

    Returns the load status per file and sheet. An unreadable file does not block the others.
    """
    spark = store.spark
    records_df = decode_workbooks(files_df, list(SHEETS.values()))

    # Parse each workbook once and partition by sheet, so each staging table reads one partition.
    # Many small workbooks create many small tasks, so rebalance to avoid small output files.
    records_path = str(create_scratch_folder(spark, "workbooks") / "records")
    records_df.hint("rebalance", "sheet").write.parquet(
        records_path, partitionBy="sheet"
    )
    decoded_df = spark.read.schema(records_df.schema).parquet(records_path)

    tables = {table: sheet_rows(decoded_df, sheet) for table, sheet in SHEETS.items()}
    tables[UNREADABLE_WORKBOOKS_TABLE] = unreadable_files(decoded_df)
    run_concurrently(spark, lambda table: store.replace(table, tables[table]), tables)
    return sheet_statuses(decoded_df).drop("reason")


def read_staged_inputs(store: TableStore) -> Inputs:
    """Return the staging tables as inputs for a warehouse load, cast to their declared schemas."""

    def read_table(table: str) -> DataFrame:
        schema = schemas.SHEET_TABLES[table]
        return store.read(table).select(
            *(F.col(f.name).cast(f.dataType) for f in schema)
        )

    return Inputs(read_table)


def archived_customers(files_df: DataFrame) -> DataFrame:
    """Read customers from older workbooks to use as the archive for a backfill.

    Raises `ValueError` on an unreadable file, because a backfill would silently miss its customers.
    """
    sheet = SHEETS["raw_customers"]
    decoded_df = materialize(decode_workbooks(files_df, [sheet]))
    if bad_file := unreadable_files(decoded_df).first():
        raise ValueError(
            f"the archive file {bad_file.file_path} is unreadable: {bad_file.reason}"
        )
    return sheet_rows(decoded_df, sheet).drop(*LINEAGE_COLUMNS)
