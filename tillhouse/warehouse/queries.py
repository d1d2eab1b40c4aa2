"""Entry points for running the warehouse jobs on an input directory.

Each job builds the tables it needs in a scratch store. To persist a warehouse, open a
`CatalogStore` and call the underlying functions directly.
"""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import schemas
from tillhouse.defaults import WAREHOUSE_NAMESPACE
from tillhouse.operators.frames import alias_columns, stack, union_with_label
from tillhouse.runtime.jobs import run_concurrently, create_local_df
from tillhouse.runtime.scratch import create_scratch_folder, get_shared_root
from tillhouse.schemas import (
    INT,
    LONG,
    MONEY_TOTAL,
    TEXT,
    WAREHOUSE_TABLES,
    build_schema,
)
from tillhouse.sources.catalog import scratch_store
from tillhouse.sources.folders import (
    read_non_empty_files,
    decode_path,
    filter_empty_files,
    write_files,
)
from tillhouse.sources.inputs import Inputs, read_inputs
from tillhouse.sources.workbooks import Sheet, read_sheet
from tillhouse.warehouse import (
    backfill,
    calendar,
    conform,
    customers,
    keys,
    repair,
    transfer,
)
from tillhouse.warehouse.load import load_tables, count_table_rows, make_source_reader
from tillhouse.warehouse.staging import SHEETS, stage_workbooks, read_staged_inputs

DATABASE_URL_SETTING = "spark.tillhouse.database.url"


def load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and stage the archived workbooks, and return the status per file and sheet."""
    landing_dir = create_scratch_folder(spark, "inbox")
    workbooks_df = read_inputs(spark, data_dir).workbooks
    write_files(workbooks_df, landing_dir)
    files_df = read_non_empty_files(landing_dir).withColumn(
        "file_path", decode_path(F.col("file_path"))
    )
    with scratch_store(spark) as store:
        return stage_workbooks(
            store, files_df.unionByName(filter_empty_files(workbooks_df))
        )


def read_workbook_orders(
    spark: SparkSession, data_dir: str, sheet: Sheet = SHEETS["raw_orders"]
) -> DataFrame:
    """Read the typed rows of `sheet` (Orders by default) from every readable workbook."""
    return read_sheet(read_inputs(spark, data_dir).workbooks, sheet).drop("modified_at")


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six sheets into the ten warehouse tables and count the rows stored in each."""
    with scratch_store(spark) as store:
        load_tables(store, read_inputs(spark, data_dir))
        return count_table_rows(store.read, WAREHOUSE_TABLES)


def append_workbooks_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, append the late-arriving workbooks, and count each table's rows."""
    inputs = read_inputs(spark, data_dir)
    with scratch_store(spark) as staging, scratch_store(spark) as store:
        load_tables(store, inputs)
        stage_workbooks(staging, inputs.workbooks)
        load_tables(store, read_staged_inputs(staging), mode="append")
        return count_table_rows(store.read, WAREHOUSE_TABLES)


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the orders, extend it, and flag the new dates as `added`."""
    order_calendar_df = calendar.build_order_calendar(
        read_inputs(spark, data_dir).orders
    )
    with scratch_store(spark) as store:
        calendar.insert_missing_days(
            store, order_calendar_df.withColumn("added", F.lit(False))
        )
        calendar.insert_missing_days(
            store, calendar.build_fixed_calendar(spark).withColumn("added", F.lit(True))
        )
        return store.read("dim_date")


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each fact's rows with no matching date, before and after extending the calendar."""
    inputs = read_inputs(spark, data_dir)
    initial_df = calendar.build_order_calendar(inputs.orders)
    extended_df = stack(
        [
            initial_df,
            calendar.find_missing_days(
                calendar.build_fixed_calendar(spark), initial_df
            ),
        ]
    )
    fact_dates = {
        "orders": inputs.orders.select("order_date"),
        "activity": inputs.activity.select("activity_timestamp"),
        "tickets": inputs.tickets.select("created_at"),
        "marketing": inputs.campaigns.select("start_date"),
    }
    return calendar.compute_calendar_coverage(fact_dates, initial_df, extended_df)


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gap-free surrogate keys to all customers, products, devices and agents."""
    read_source = make_source_reader(read_inputs(spark, data_dir))

    def build_dimension_keys(dimension: keys.Dimension) -> tuple[str, DataFrame]:
        members_df = read_source(dimension.table).select(dimension.natural_key)
        return dimension.name, keys.list_surrogate_keys(
            keys.assign_keys(members_df, dimension), dimension
        )

    dimension_keys = run_concurrently(
        spark, build_dimension_keys, keys.KEYED_DIMENSIONS.values()
    )
    return union_with_label(dict(dimension_keys), "dimension")


def customer_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer ids each fact references and how many are missing from the dimension."""
    return backfill.compute_key_coverage(_count_id_usage(read_inputs(spark, data_dir)))


def orphan_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer ids found in facts but not in the dimension, flagging archived ones."""
    inputs = read_inputs(spark, data_dir)
    return backfill.find_orphan_ids(_count_id_usage(inputs), inputs.archive)


def mistyped_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan ids that differ from a known id only in case or leading/trailing spaces."""
    customers_df = read_inputs(spark, data_dir).customers
    return backfill.find_mistyped_ids(
        orphan_customer_ids(spark, data_dir), customers_df
    )


def backfill_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension after backfilling orphan customer ids from the archive."""
    inputs = read_inputs(spark, data_dir)
    with scratch_store(spark) as store:
        load_tables(store, inputs, tables=["dim_customer"])
        max_loaded_key = keys.get_max_key(store, keys.CUSTOMER)
        backfill.restore_customers(store, _count_id_usage(inputs), inputs.archive)
        is_backfilled = F.col("customer_key") > max_loaded_key
        return store.read("dim_customer").withColumn("backfilled", is_backfilled)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final order fact table with customer, product and date keys."""
    return _build_final_fact(spark, data_dir, conform.ORDERS)


def conform_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final web-session fact table with customer, device and date keys."""
    return _build_final_fact(spark, data_dir, conform.ACTIVITY)


def conform_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final support-ticket fact table with customer, agent and date keys."""
    return _build_final_fact(spark, data_dir, conform.TICKETS)


def conform_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three final fact tables and reconcile their row counts with the raw facts."""
    inputs = read_inputs(spark, data_dir)
    with scratch_store(spark) as store:
        load_tables(store, inputs, tables=["dim_date", *keys.KEYED_DIMENSIONS])
        return conform.conform_facts(store, inputs.archive, make_source_reader(inputs))


def rekey_unknown_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the final orders, rekey them after a backfill, and aggregate repairs per customer."""
    inputs = read_inputs(spark, data_dir)
    with scratch_store(spark) as store:
        load_tables(store, inputs, tables=["dim_customer", "dim_product"])
        conform.reload_final_fact(store, conform.ORDERS, inputs.orders, repairable=True)
        backfill.restore_customers(store, _count_id_usage(inputs), inputs.archive)
        repaired_df = repair.rekey_customers(store, conform.ORDERS)
    return repaired_df.groupBy("customer_id", "customer_key").agg(
        *alias_columns(
            orders_rekeyed=F.count("*"),
            amount_rekeyed=F.zeroifnull(F.sum("total_amount")),
        )
    )


def merge_workbook_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order fact table after upserting new and corrected orders from the workbooks."""
    inputs = read_inputs(spark, data_dir)
    with scratch_store(spark) as store:
        load_tables(store, inputs, tables=["fact_orders"])
        repair.merge_orders(store, read_sheet(inputs.workbooks, SHEETS["raw_orders"]))
        return store.read("fact_orders").select(*schemas.ORDERS.names, "source_file")


def customer_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customers added, removed or changed since the archived version of the sheet."""
    inputs = read_inputs(spark, data_dir)
    return customers.diff_versions(inputs.customers, inputs.archive)


def link_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link ids that belong to the same person across the current and archived customer sheets."""
    inputs = read_inputs(spark, data_dir)
    return customers.link_records(stack([inputs.customers, inputs.archive]))


def migrate_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a warehouse and copy it to a second store. No scores exist yet, so their copy fails."""
    with scratch_store(spark) as source, scratch_store(spark) as target:
        load_tables(source, read_inputs(spark, data_dir))
        return transfer.copy_tables(source, target)


def export_warehouse(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    file_format: str = "csv",
) -> DataFrame:
    """Load the warehouse, export every table, and return the manifest.

    The files persist after the job. `folder` defaults to a new folder in the cluster's shared root.
    """
    folder = folder or f"{get_shared_root(spark)}/tillhouse-export-{uuid4().hex}"
    with scratch_store(spark) as store:
        load_tables(store, read_inputs(spark, data_dir))
        return transfer.export_tables(store, folder, file_format)


def _count_id_usage(inputs: Inputs) -> DataFrame:
    return backfill.count_customer_id_usage(
        make_source_reader(inputs), inputs.customers
    )


def _build_final_fact(
    spark: SparkSession, data_dir: str, fact: conform.FinalFactSpec
) -> DataFrame:
    inputs = read_inputs(spark, data_dir)
    with scratch_store(spark) as store:
        load_tables(store, inputs, tables=["dim_customer", fact.dimension.table])
        backfill.restore_customers(store, _count_id_usage(inputs), inputs.archive)
        conform.reload_final_fact(
            store, fact, make_source_reader(inputs)(fact.raw_table)
        )
        return store.read(fact.table)
