"""Utilities for reading a landing folder as a stream and running streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import cached
from tillhouse.runtime.session import default_settings
from tillhouse.sources.folders import landing_reader

# State never expires, so store it on disk in RocksDB and use changelog checkpointing.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LISTING_TASKS_PER_CORE = 2


def read_parquet_stream(
    folder: SharedPath, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land under the folder as a streaming DataFrame."""
    return landing_reader(folder, files_per_batch).schema(schema).parquet(str(folder))


@dataclass(frozen=True)
class StreamJob:
    """A stream of new or updated rows (`changes`) and its `foreachBatch` handler (`apply`).

    After a restart, the last batch may be replayed with the same batch id, so `apply` must be
    idempotent, as writes to the tables in `tillhouse.sources.incremental` are. Set `stateful` when
    `changes` comes from a streaming aggregation. `state_settings` configures the state store;
    values already set on the session take precedence.
    """

    changes: DataFrame
    apply: Callable[[DataFrame, int], None]
    stateful: bool = False
    state_settings: dict[str, str] = field(default_factory=dict, hash=False)

    def start(self, checkpoint: SharedPath, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job. `trigger` is passed to Spark, e.g. `processingTime=...`.

        Retain the checkpoint as long as the tables exist: a new one restarts batch ids at 0.
        """
        process_batch = self._commit_state_and_apply if self.stateful else self.apply
        writer = self.changes.writeStream.outputMode("update").foreachBatch(
            process_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        with default_settings(
            self.changes.sparkSession, _ROCKSDB_STATE_STORE_CONF | self.state_settings
        ):
            return writer.start(checkpointLocation=str(checkpoint))

    def run(self, checkpoint: SharedPath, **trigger: str | bool) -> None:
        """Start the job with settings tuned for small files and await termination.

        By default, Spark launches one listing task per file in a batch and assumes a 4 MB open
        cost per file. The file source reads these settings from the caller's session on every
        batch, so they must stay set until the job ends.
        """
        spark = self.changes.sparkSession
        listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        small_files_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_tasks
            ),
            "spark.sql.files.openCostInBytes": "128k",
        }
        with default_settings(spark, small_files_conf):
            self.start(checkpoint, **trigger).awaitTermination()

    def catch_up(self, checkpoint: SharedPath) -> None:
        """Process all available data, then stop."""
        self.run(checkpoint, availableNow=True)

    def _commit_state_and_apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only when a batch is fully consumed, so count it even if `apply` skips it.
        with cached(batch_df):
            batch_df.count()
            # State partitions are sized for the full history. A batch needs fewer tasks and files.
            self.apply(
                batch_df.coalesce(
                    batch_df.sparkSession.sparkContext.defaultParallelism
                ),
                batch_id,
            )
