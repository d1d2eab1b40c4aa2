"""Parquet tables that are updated incrementally, one batch at a time."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.frames import stack
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.paths import SharedPath
from tillhouse.sources.generations import Generations
from tillhouse.sources.store import conform_to_schema

# Merges DataFrames into one row per key. Inputs are ordered oldest first, each with unique keys.
MergeStrategy = Callable[[Sequence[DataFrame]], DataFrame]


def upsert_by_key(*keys: str) -> MergeStrategy:
    """Return an upsert strategy that keeps the most recently merged row for each key."""

    def merge(dfs: Sequence[DataFrame]) -> DataFrame:
        union_df = stack(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(dfs)
        )
        return top_n_per_group(union_df, keys, ["_age"], 1, "_place").drop(
            "_age", "_place"
        )

    return merge


def sum_by_key(*keys: str) -> MergeStrategy:
    """Return an additive strategy that keeps running totals of the non-key columns for each key."""

    def merge(dfs: Sequence[DataFrame]) -> DataFrame:
        value_cols = [name for name in dfs[0].columns if name not in keys]
        return (
            stack(dfs)
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in value_cols))
        )

    return merge


class KeyedTable:
    """A merge-on-read table with one row per key, adding merge support to plain Parquet.

    A merge writes only a delta of changed rows, so its cost scales with the batch rather than the
    table. Every `compact_every` merges, the deltas are compacted into a new full snapshot; until
    then `read` applies them. Merges are atomic.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType,
        strategy: MergeStrategy,
        compact_every: int = 8,
    ) -> None:
        self._spark = folder.spark
        self._schema = schema
        self._combine = strategy
        self._compact_every = compact_every
        self._generations = Generations(folder, kept=2 * compact_every)

    def read(self) -> DataFrame:
        """Return the current rows. The DataFrame remains valid for `compact_every` more merges."""
        return self._fold(self._since_last_full_copy())

    def applied(self) -> dict[str, int]:
        """Return the last merged batch ID for each named source."""
        num_generations = self._generations.count()
        return self._generations.note(num_generations - 1) if num_generations else {}

    def merge(
        self, changes_df: DataFrame, source: str | None = None, batch_id: int = 0
    ) -> bool:
        """Merge `changes_df` (at most one row per key) and return whether it was applied.

        If `source` is given, its `batch_id` is recorded in the same commit as the rows and replayed
        batches are skipped. This makes even additive merges idempotent.
        """
        last_batch_ids = self.applied()
        if source is not None:
            if last_batch_ids.get(source, -1) >= batch_id:
                return False
            last_batch_ids[source] = batch_id
        df = conform_to_schema(changes_df, self._schema)
        if self._generations.count() % self._compact_every == 0:
            df = self._fold([*self._since_last_full_copy(), df])
        self._generations.write(df, last_batch_ids)
        return True

    def _since_last_full_copy(self) -> list[DataFrame]:
        num_generations = self._generations.count()
        last_snapshot = (
            max(num_generations - 1, 0) // self._compact_every * self._compact_every
        )
        paths = [
            str(self._generations.folder(i))
            for i in range(last_snapshot, num_generations)
        ]
        return [self._spark.read.schema(self._schema).parquet(path) for path in paths]

    def _fold(self, dfs: Sequence[DataFrame]) -> DataFrame:
        if not dfs:
            return create_local_df(self._spark, [], self._schema)
        return (
            dfs[0]
            if len(dfs) == 1
            else conform_to_schema(self._combine(dfs), self._schema)
        )


class BatchTable:
    """An append-only table with one partition per batch.

    Appends are idempotent: a batch replayed after a restart overwrites its own partition.
    """

    def __init__(self, folder: SharedPath, schema: StructType) -> None:
        self._folder = folder.make_folder()
        self._schema = schema

    def append(self, df: DataFrame, batch_id: int) -> None:
        partition_path = self._folder / f"batch={batch_id}"
        conform_to_schema(df, self._schema).write.parquet(
            str(partition_path), mode="overwrite"
        )

    def read(self) -> DataFrame:
        df = self._folder.spark.read.schema(self._schema).parquet(str(self._folder))
        return df.select(*self._schema.names)
