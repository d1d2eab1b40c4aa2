"""Replay historical data through a streaming job to seed its tables or test it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import create_scratch_folder
from tillhouse.sources.folders import decode_path, write_files
from tillhouse.streaming.job import StreamJob, read_parquet_stream

NUM_BATCHES = 3


class StreamReplayer:
    """Splits tables and files into batches and delivers one batch per source before each run."""

    def __init__(self, spark: SparkSession, num_batches: int = NUM_BATCHES) -> None:
        self.folder = create_scratch_folder(spark, "replay")
        self._batches = num_batches
        self._feeds: list[SharedPath] = []

    def table(self, df: DataFrame) -> DataFrame:
        """Stage the table in batches and return a stream that delivers each row once."""
        feed = self._new_feed()
        _write_batches(df, feed / "waiting", self._batches)
        return read_parquet_stream(feed / "landed", df.schema)

    def files(self, files: DataFrame) -> SharedPath:
        """Stage files and return their landing folder. `as_given` restores the original paths."""
        feed = self._new_feed()
        batch_id = F.pmod(F.xxhash64("file_path"), F.lit(self._batches))
        staged_path = F.format_string("batch-%d/%s", batch_id, "file_path")
        write_files(files.withColumn("file_path", staged_path), feed / "waiting")
        return feed / "landed"

    @staticmethod
    def as_given(files: DataFrame) -> DataFrame:
        """Restore the original paths of files read from the landing folder."""
        original_path = F.regexp_replace(
            decode_path(F.col("file_path")), r"\A[^/]*/", ""
        )
        return files.withColumn("file_path", original_path)

    def run(self, job: StreamJob) -> None:
        """Deliver the batches in order, resuming the job from its checkpoint for each one."""
        for batch_id in range(self._batches):
            for feed in self._feeds:
                for staged_folder in (feed / "waiting").glob(f"batch?{batch_id}"):
                    staged_folder.move_to(feed / "landed" / f"batch-{batch_id}")
            job.catch_up(self.folder / "checkpoint")

    def _new_feed(self) -> SharedPath:
        feed = self.folder / f"feed-{len(self._feeds)}"
        (feed / "landed").make_folder()
        self._feeds.append(feed)
        return feed


def split_into_batches(
    df: DataFrame, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split a DataFrame into roughly equal batches, for jobs that take batches directly."""
    spark = df.sparkSession
    batch_folders = _write_batches(
        df, create_scratch_folder(spark, "batches") / "rows", num_batches
    )
    return [
        spark.read.schema(df.schema).parquet(str(folder)) for folder in batch_folders
    ]


def _write_batches(
    df: DataFrame, folder: SharedPath, num_batches: int
) -> list[SharedPath]:
    """Write rows round-robin to batch partitions in one pass. Empty batches get an empty file."""
    round_robin_batch = F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
    df.withColumn("batch", round_robin_batch).write.parquet(
        str(folder), partitionBy="batch"
    )
    batch_folders = [folder / f"batch={batch_id}" for batch_id in range(num_batches)]
    for missing_folder in (path for path in batch_folders if not path.exists()):
        df.limit(0).write.parquet(str(missing_folder))
    return batch_folders
