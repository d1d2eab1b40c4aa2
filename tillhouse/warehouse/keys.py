"""Assign and look up gap-free integer surrogate keys for dimension members."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import with_row_number
from tillhouse.sources.store import TableStore


@dataclass(frozen=True)
class Dimension:
    """A dimension with a surrogate key.

    A `derived` dimension holds the distinct values of a fact column and treats null as a valid
    member. Other dimensions hold every row of a source sheet, and a null id never matches a fact.
    """

    name: str
    table: str
    natural_key: str
    key: str
    derived: bool = False


CUSTOMER = Dimension("customer", "dim_customer", "customer_id", "customer_key")
PRODUCT = Dimension("product", "dim_product", "product_id", "product_key")
DEVICE = Dimension("device", "dim_device", "device_type", "device_key", derived=True)
AGENT = Dimension("agent", "dim_support_agent", "agent_id", "agent_key", derived=True)
KEYED_DIMENSIONS = {
    dimension.table: dimension for dimension in (CUSTOMER, PRODUCT, DEVICE, AGENT)
}


def assign_keys(
    members_df: DataFrame, dimension: Dimension, offset: int = 0
) -> DataFrame:
    """Assign surrogate keys from `offset` + 1, ordered by natural key, then the other columns."""
    attributes = [name for name in members_df.columns if name != dimension.natural_key]
    return with_row_number(
        members_df, [dimension.natural_key, *attributes], dimension.key, offset
    )


def get_max_key(store: TableStore, dimension: Dimension) -> int:
    """Return the highest surrogate key, or 0 if the table is missing or empty."""
    if not store.exists(dimension.table):
        return 0
    return store.read(dimension.table).agg(F.max(dimension.key)).first()[0] or 0


def add_members(store: TableStore, dimension: Dimension, members_df: DataFrame) -> None:
    """Append members to the stored dimension with new keys. Existing keys never change."""
    if dimension.derived and store.exists(dimension.table):
        members_df = members_df.subtract(
            store.read(dimension.table).select(dimension.natural_key)
        )
    store.append(
        dimension.table,
        assign_keys(members_df, dimension, get_max_key(store, dimension)),
    )


def build_key_map(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Map each natural key to its highest surrogate key, so duplicate ids cannot fan out joins."""
    max_key = F.max(dimension.key).alias(dimension.key)
    return dimension_df.groupBy(dimension.natural_key).agg(max_key)


def lookup_key(
    df: DataFrame,
    key_map_df: DataFrame,
    dimension: Dimension,
    keys_from: DataFrame | None = None,
    counted_in: str | None = None,
) -> DataFrame:
    """Add each row's surrogate key from a `build_key_map` result. Unmatched ids get null."""
    skew_options = {"keys_from": keys_from, "counted_in": counted_in}
    return skew_join(
        df,
        key_map_df,
        dimension.natural_key,
        null_safe=dimension.derived,
        **skew_options
    )


def list_surrogate_keys(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each `surrogate_key`, its `natural_key`, and whether lookups use it (`is_latest`)."""
    keys_df = dimension_df.select(
        F.col(dimension.key).alias("surrogate_key"), dimension.natural_key
    )
    key_map_df = build_key_map(dimension_df, dimension)
    return skew_join(keys_df, key_map_df, dimension.natural_key, null_safe=True).select(
        "surrogate_key",
        F.col(dimension.natural_key).alias("natural_key"),
        (F.col("surrogate_key") == F.col(dimension.key)).alias("is_latest"),
    )
