"""Parquet tables in a Spark catalog namespace."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import quote_identifier
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.generations import Generations
from tillhouse.sources.store import conform_to_schema


class CatalogStore:
    """A `TableStore` with tables stored under `location` and registered as `<namespace>.<table>`.

    An overwrite writes a new generation and then points the catalog at it, so an interrupted write
    leaves the previous generation readable and a table can be rebuilt from its own data. Opening a
    store registers the tables found at its location, so they persist across sessions even without
    a metastore.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, location: str | SharedPath
    ) -> None:
        self.spark = spark
        self.namespace = _normalize_identifier(namespace)
        self.location = SharedPath(spark, location)
        _create_namespace(self.namespace, self.location)
        for table_dir in self.location.glob("[a-z0-9]*"):
            self._attach(table_dir.name)

    def sql_name(self, name: str) -> str:
        return f"{quote_identifier(self.namespace)}.{quote_identifier(_normalize_identifier(name))}"

    def tables(self) -> list[str]:
        table_rows = self.spark.sql(
            f"SHOW TABLES IN {quote_identifier(self.namespace)}"
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.sql_name(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.sql_name(name))

    def count(self, name: str) -> int:
        return self.read(name).count()

    def append(self, name: str, rows: DataFrame) -> None:
        if self.exists(name):
            conform_to_schema(rows, self.read(name).schema).write.insertInto(
                self.sql_name(name)
            )
        else:
            self.replace(name, rows)

    def reload(self, name: str, rows: DataFrame) -> None:
        if self.exists(name):
            path = self._generations(name).write(
                conform_to_schema(rows, self.read(name).schema)
            )
            self._point_at(name, path)
        else:
            self.replace(name, rows)

    def replace(self, name: str, rows: DataFrame) -> None:
        self._register(name, self._generations(name).write(rows), rows.schema)

    def _generations(self, name: str) -> Generations:
        return Generations(self.location / _normalize_identifier(name), kept=2)

    def _register(self, name: str, path: SharedPath, schema: StructType) -> None:
        """Create the catalog entry, or alter it in place so the table is never missing."""
        if not self.exists(name):
            self.spark.catalog.createTable(
                self.sql_name(name), str(path), "parquet", schema
            )
            return
        # Use the external catalog API, because SQL can only add columns to a Parquet table.
        jvm_session = self.spark._jsparkSession
        jvm_schema = jvm_session.parseDataType(schema.toNullable().json())
        metastore = jvm_session.sharedState().externalCatalog()
        metastore.alterTableSchema(
            self.namespace, _normalize_identifier(name), jvm_schema
        )
        self._point_at(name, path)

    def _point_at(self, name: str, path: SharedPath) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name(name)} SET LOCATION ?", [str(path)])

    def _attach(self, name: str) -> None:
        generations = Generations(self.location / name, kept=2)
        if num_generations := generations.count():
            latest_path = generations.folder(num_generations - 1)
            if not self.exists(name) or self._registered_folder(name) != str(
                latest_path
            ):
                self._register(
                    name, latest_path, self.spark.read.parquet(str(latest_path)).schema
                )

    def _registered_folder(self, name: str) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.sql_name(name)}"
        ).collect()
        location = {row.col_name: row.data_type for row in details}["Location"]
        return str(SharedPath(self.spark, location))


@contextmanager
def scratch_namespace(spark: SparkSession) -> Iterator[str]:
    """Yield a unique namespace name and drop its catalog entries on exit."""
    namespace = f"tillhouse_{uuid4().hex}"
    try:
        yield namespace
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {namespace} CASCADE")


@contextmanager
def scratch_store(spark: SparkSession) -> Iterator[CatalogStore]:
    """Yield an empty store for a single job. DataFrames read from it remain valid after exit."""
    with scratch_namespace(spark) as namespace:
        yield CatalogStore(spark, namespace, create_scratch_folder(spark, "store"))


@contextmanager
def scratch_views(spark: SparkSession, relations: Mapping[str, str]) -> Iterator[str]:
    """Yield a temporary namespace that exposes each relation as a view named after its key."""
    with scratch_namespace(spark) as namespace:
        _create_namespace(namespace, create_scratch_folder(spark, "views"))
        for name, relation in relations.items():
            spark.sql(
                f"CREATE VIEW {namespace}.{quote_identifier(name)} AS SELECT * FROM {relation}"
            )
        yield namespace


def _create_namespace(namespace: str, location: SharedPath) -> None:
    # Give the namespace its own directory, so dropping it does not delete the tables' data files.
    location.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(namespace)} LOCATION ?",
        [str(location / "_namespace")],
    )


def _normalize_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a name made of letters, digits and underscores"
        )
    return name.lower()
