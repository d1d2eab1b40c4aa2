"""The retailer's raw input tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import INPUT_TABLES, SHEET_TABLES


def _table(name: str) -> property:
    return property(lambda inputs: inputs.read(name), doc=f"The table {name}.")


@dataclass(frozen=True)
class Inputs:
    """The input tables, read lazily on access.

    `read` takes a table name. Pass a store's `read` method to use staged workbooks.
    """

    read: Callable[[str], DataFrame]

    customers = _table("raw_customers")
    archive = _table("archived_customers")
    products = _table("raw_products")
    orders = _table("raw_orders")
    campaigns = _table("marketing_campaigns")
    activity = _table("website_activity")
    tickets = _table("support_tickets")
    workbooks = _table("workbook_files")
    chat_saves = _table("chat_saves")
    replies = _table("service_replies")

    def sheets(self) -> dict[str, DataFrame]:
        """Return the warehouse's six source tables, keyed by name."""
        return {name: self.read(name) for name in SHEET_TABLES}


def input_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read inputs from `<table>.parquet` files or directories using their declared schemas."""
    return Inputs(
        lambda table: spark.read.schema(INPUT_TABLES[table]).parquet(
            input_path(data_dir, table)
        )
    )
