"""Load the six source sheets into six dimensions and four raw fact tables.

Duplicates, nulls and orphan records are loaded unfiltered so the data quality rules can detect them.
"""

from collections.abc import Callable, Iterable
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import clear_nan, coerce_flags, union_with_label
from tillhouse.runtime.jobs import run_concurrently
from tillhouse.schemas import (
    DIM_CAMPAIGN,
    FACT_MARKETING,
    FUNNEL_FLAGS,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.calendar import insert_missing_days, build_order_calendar
from tillhouse.warehouse.keys import KEYED_DIMENSIONS, add_members, assign_keys

# Reads a warehouse table by name: a store's `read`, or the result of `make_source_reader`.
TableReader = Callable[[str], DataFrame]

_TABLE_BUILDERS: dict[str, Callable[[Inputs], DataFrame]] = {
    "dim_customer": lambda inputs: inputs.customers,
    "dim_product": lambda inputs: inputs.products,
    "dim_campaign": lambda inputs: inputs.campaigns.select(*DIM_CAMPAIGN.names),
    "dim_date": lambda inputs: build_order_calendar(inputs.orders),
    "dim_device": lambda inputs: inputs.activity.select("device_type").distinct(),
    "dim_support_agent": lambda inputs: inputs.tickets.select("agent_id").distinct(),
    "fact_orders": lambda inputs: inputs.orders,
    "fact_marketing_perf": lambda inputs: inputs.campaigns.select(
        *FACT_MARKETING.names
    ),
    "fact_customer_activity": lambda inputs: coerce_flags(
        inputs.activity, FUNNEL_FLAGS
    ),
    "fact_support_tickets": lambda inputs: clear_nan(inputs.tickets),
}


def make_source_reader(inputs: Inputs) -> TableReader:
    """Return a reader that builds warehouse tables from the inputs, without surrogate keys."""
    return lambda table: _TABLE_BUILDERS[table](inputs)


def load_tables(
    store: TableStore,
    inputs: Inputs,
    mode: Literal["append", "replace"] = "replace",
    tables: Iterable[str] = tuple(WAREHOUSE_TABLES),
) -> None:
    """Load the warehouse tables, creating any that do not exist.

    `replace` overwrites each table and is idempotent. `append` adds the source rows with new
    surrogate keys; for the date, device and agent dimensions it inserts only missing members.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"the write mode must be 'append' or 'replace', not {mode!r}")
    write = _append if mode == "append" else _replace
    read_source = make_source_reader(inputs)
    run_concurrently(
        store.spark, lambda table: write(store, table, read_source(table)), tables
    )


def count_table_rows(read_table: TableReader, tables: Iterable[str]) -> DataFrame:
    """Return the `row_count` for each `table_name`."""
    counts = {
        table: read_table(table).agg(F.count("*").alias("row_count"))
        for table in tables
    }
    return union_with_label(counts, "table_name")


def _replace(store: TableStore, table: str, rows: DataFrame) -> None:
    if table in KEYED_DIMENSIONS:
        rows = assign_keys(rows, KEYED_DIMENSIONS[table])
    store.replace(table, rows)


def _append(store: TableStore, table: str, rows: DataFrame) -> None:
    if table in KEYED_DIMENSIONS:
        add_members(store, KEYED_DIMENSIONS[table], rows)
    elif table == "dim_date":
        insert_missing_days(store, rows)
    else:
        store.append(table, rows)
