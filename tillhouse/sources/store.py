"""The table storage interface used by the jobs."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class TableStore(Protocol):
    """A namespace of tables. Every write method creates the table if it does not exist."""

    spark: SparkSession

    def tables(self) -> list[str]:
        """Return the names of all tables in the namespace."""

    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of the table."""

    def count(self, name: str) -> int:
        """Return the row count, computed by the storage backend."""

    def append(self, name: str, rows: DataFrame) -> None:
        """Append `rows` to the table, matching columns by name."""

    def reload(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table's data with `rows`, preserving the table definition."""

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace both the table's schema and its data with those of `rows`."""


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast columns to match `schema`. As in SQL, missing columns become null."""
    if extra_cols := [name for name in rows.columns if name not in schema.names]:
        raise ValueError(
            f"the table has no columns {extra_cols}; it has {schema.names}"
        )
    missing_fields = [field for field in schema if field.name not in rows.columns]
    return rows.withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in missing_fields}
    ).to(schema)
