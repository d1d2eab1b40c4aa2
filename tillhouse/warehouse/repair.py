"""Update stored fact tables with late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import stack
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.conform import UNMATCHED_ID_COLUMN, FinalFactSpec
from tillhouse.warehouse.keys import CUSTOMER, build_key_map, lookup_key

ORDERS_WITHOUT_ID_TABLE = "orders_without_id"

# Lineage columns of a merged order, in order of precedence for selecting the latest update.
_PROVENANCE_COLUMNS = {
    "modified_at": "source_modified_at",
    "file_path": "source_file",
    "sheet_row": "source_row",
}


def merge_orders(
    store: TableStore, workbook_orders_df: DataFrame, table: str = "fact_orders"
) -> None:
    """Upsert new and corrected orders from workbooks into the order fact table.

    For each order id, the update from the latest file replaces all existing rows. The table stores
    each update's lineage, so the merge is idempotent and files may be merged in any order.
    Rows without an order id are quarantined in `ORDERS_WITHOUT_ID_TABLE`.
    """
    updates_df = materialize(workbook_orders_df.withColumnsRenamed(_PROVENANCE_COLUMNS))
    has_id = F.col("order_id").isNotNull()
    _quarantine_orders(store, updates_df.filter(~has_id))

    existing_df = store.read(table)
    has_lineage = "source_file" in existing_df.columns
    candidates_df = updates_df.filter(has_id)
    if has_lineage:
        candidates_df = candidates_df.unionByName(
            existing_df.filter(F.col("source_file").isNotNull())
        )
    latest_first = [F.desc(column) for column in _PROVENANCE_COLUMNS.values()]
    latest_df = top_n_per_group(
        candidates_df, ["order_id"], latest_first, 1, "_place"
    ).drop("_place")
    updated_ids_df = candidates_df.select("order_id").distinct()
    unchanged_df = skew_join(existing_df, updated_ids_df, "order_id", how="left_anti")

    write = store.reload if has_lineage else store.replace
    write(table, stack([unchanged_df, latest_df]))


def rekey_customers(store: TableStore, fact: FinalFactSpec) -> DataFrame:
    """Update the customer key in a repairable final fact where the customer is now known.

    Only previously unmatched rows are joined; the rest are copied unchanged. The write is skipped
    when there is nothing to repair. Returns the repaired rows with their `customer_id`.
    """
    existing_df = store.read(fact.table)
    is_unmatched = F.col(UNMATCHED_ID_COLUMN).isNotNull()
    unmatched_df = existing_df.filter(is_unmatched).withColumnsRenamed(
        {UNMATCHED_ID_COLUMN: CUSTOMER.natural_key, CUSTOMER.key: "_placeholder"}
    )
    key_map_df = build_key_map(store.read(CUSTOMER.table), CUSTOMER)
    joined_df = materialize(lookup_key(unmatched_df, key_map_df, CUSTOMER))

    has_key = F.col(CUSTOMER.key).isNotNull()
    repaired_df = joined_df.filter(has_key).drop("_placeholder")
    if not repaired_df.isEmpty():
        updated_df = joined_df.withColumns(
            {
                UNMATCHED_ID_COLUMN: F.when(~has_key, F.col(CUSTOMER.natural_key)),
                CUSTOMER.key: F.coalesce(CUSTOMER.key, "_placeholder"),
            }
        )
        store.reload(
            fact.table,
            stack(
                [
                    existing_df.filter(~is_unmatched),
                    updated_df.select(*existing_df.columns),
                ]
            ),
        )
    return repaired_df


def _quarantine_orders(store: TableStore, df: DataFrame) -> None:
    if store.exists(ORDERS_WITHOUT_ID_TABLE):
        df = df.join(
            store.read(ORDERS_WITHOUT_ID_TABLE),
            list(_PROVENANCE_COLUMNS.values()),
            "left_anti",
        )
    store.append(ORDERS_WITHOUT_ID_TABLE, df)
