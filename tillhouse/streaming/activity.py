"""Streaming jobs for web sessions and the workbooks that contain them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import coerce_flags
from tillhouse.reports.audience import FUNNEL_COUNTS, funnel_counts
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import cached
from tillhouse.schemas import (
    DATE,
    FACT_ACTIVITY,
    FUNNEL_FLAGS,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from tillhouse.sources.incremental import (
    BatchTable,
    KeyedTable,
    upsert_by_key,
    sum_by_key,
)
from tillhouse.sources.workbooks import decode_workbooks, sheet_rows, unreadable_files
from tillhouse.streaming.job import StreamJob
from tillhouse.warehouse.staging import SHEETS

# The funnel's state store grows by one row per session.
_FUNNEL_STATE_CONF = {
    # With changelog checkpointing, each restart would replay every row since the last snapshot.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Snapshots also use executor disk space, so compress them and disable preallocation.
    "spark.sql.streaming.stateStore.rocksdb.compression": "zstd",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Tracking the `numRowsTotal` progress metric would cost an extra lookup per session.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class WorkbookSessions:
    """Ingests web sessions from incoming workbooks and records failed files in `unreadable`."""

    def __init__(self, folder: SharedPath) -> None:
        self._sessions = BatchTable(
            folder / "sessions",
            build_schema(build_schema(file_path=TEXT, sheet_row=INT), FACT_ACTIVITY),
        )
        self.unreadable = KeyedTable(
            folder / "unreadable",
            build_schema(file_path=TEXT, reason=TEXT),
            upsert_by_key("file_path"),
        )

    def job(self, files: DataFrame) -> StreamJob:
        sheet = SHEETS["website_activity"]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                sessions = coerce_flags(sheet_rows(batch_df, sheet), FUNNEL_FLAGS)
                self._sessions.append(
                    sessions.drop("modified_at").hint("rebalance"), batch_id
                )
                self.unreadable.merge(unreadable_files(batch_df))

        return StreamJob(decode_workbooks(files, [sheet]), process_batch)

    def record_empty(self, files: DataFrame) -> None:
        """Record zero-byte files as unreadable, since the streaming source skips them."""
        self.unreadable.merge(files.withColumn("reason", F.lit("the file is empty")))

    def read(self) -> DataFrame:
        return self._sessions.read()


class DailyFunnel:
    """Maintains funnel counts per day and device, deduplicating sessions on all columns."""

    def __init__(self, folder: SharedPath) -> None:
        count_fields = dict.fromkeys(["sessions", *FUNNEL_COUNTS.values()], LONG)
        self._counts = KeyedTable(
            folder,
            build_schema(activity_date=DATE, device_type=TEXT, **count_fields),
            sum_by_key("activity_date", "device_type"),
            compact_every=1,
        )

    def job(self, activity: DataFrame) -> StreamJob:
        activity_date = F.col("activity_timestamp").cast("date").alias("activity_date")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = batch_df.groupBy(activity_date, "device_type").agg(
                *funnel_counts()
            )
            self._counts.merge(counts, "activity", batch_id)

        valid_df = activity.dropna(subset="activity_timestamp")
        return StreamJob(
            deduplicate_stream(valid_df),
            process_batch,
            stateful=True,
            state_settings=_FUNNEL_STATE_CONF,
        )

    def read(self) -> DataFrame:
        return self._counts.read()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` shuffles all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. It emits the rows updated by each batch, and
    `current_timestamp` is that batch's checkpointed timestamp, so a row is new exactly when its
    minimum and maximum batch timestamps are equal.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
