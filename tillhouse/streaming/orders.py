"""Streaming jobs for orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import stack
from tillhouse.reports.revenue import category_totals
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import cached, materialize
from tillhouse.schemas import DATE, INT, LONG, MONEY, MONEY_TOTAL, TEXT, build_schema
from tillhouse.sources.incremental import BatchTable, KeyedTable, sum_by_key
from tillhouse.streaming.job import StreamJob
from tillhouse.warehouse.conform import (
    ORDERS,
    UNKNOWN_CUSTOMER_KEY,
    KeyMaps,
    resolve_fact_keys,
)

LOADED = "loaded"

_KEYED_ORDERS_SCHEMA = build_schema(
    order_id=TEXT,
    customer_key=LONG,
    product_key=LONG,
    order_date_key=INT,
    quantity=INT,
    total_amount=MONEY,
)


class ConformOrdersJob:
    """Loads orders into the final fact, routing those with no product or date key to `rejects`."""

    def __init__(self, folder: SharedPath) -> None:
        self.fact = BatchTable(folder / "fact_orders_final", _KEYED_ORDERS_SCHEMA)
        self.rejects = BatchTable(
            folder / "rejected_orders", build_schema(_KEYED_ORDERS_SCHEMA, outcome=TEXT)
        )

    def job(self, orders: DataFrame, key_maps: KeyMaps) -> StreamJob:
        """Build a job that resolves surrogate keys with the same skew handling as a batch load."""
        key_maps = {
            dimension: materialize(key_map) for dimension, key_map in key_maps.items()
        }
        reject_reason = F.when(
            F.col("product_key").isNull(), "unknown_product"
        ).otherwise("no_date")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            keyed_df = resolve_fact_keys(
                batch_df, ORDERS, key_maps, carried=["order_id"]
            )
            with cached(
                keyed_df.fillna({"customer_key": UNKNOWN_CUSTOMER_KEY})
            ) as conformed_df:
                self.fact.append(conformed_df.filter(ORDERS.is_complete()), batch_id)
                rejected_df = conformed_df.filter(~ORDERS.is_complete())
                self.rejects.append(
                    rejected_df.withColumn("outcome", reject_reason), batch_id
                )

        return StreamJob(orders, process_batch)

    def read(self) -> DataFrame:
        """Return all loaded and rejected orders with their `outcome`."""
        return stack(
            [self.fact.read().withColumn("outcome", F.lit(LOADED)), self.rejects.read()]
        )


class CategoryRevenueJob:
    """Maintains monthly revenue and orders per category. Late orders count in their order month."""

    def __init__(self, folder: SharedPath) -> None:
        self._totals = KeyedTable(
            folder,
            build_schema(
                category=TEXT,
                order_month=DATE,
                total_revenue=MONEY_TOTAL,
                total_orders=LONG,
            ),
            sum_by_key("category", "order_month"),
            compact_every=1,
        )

    def job(self, orders: DataFrame, products: DataFrame) -> StreamJob:
        """Build a job that aggregates by product before the join and merges each batch once."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._totals.merge(
                category_totals(batch_df, products, "order_month"), "orders", batch_id
            )

        order_month = month_start(F.col("order_date")).alias("order_month")
        return StreamJob(
            orders.select("order_id", "product_id", "price", order_month), process_batch
        )

    def read(self) -> DataFrame:
        return self._totals.read()
