"""Column expressions and DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.runtime.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_INPUT_BYTES = 64 << 20
_MIN_TASK_BYTES = 256 << 10


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def to_utf8_bytes(name: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(column(name).cast("binary"), F.lit(b""))


def sanitize_text(name: str) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name), F.lit("")))


def word_count(name: str) -> Column:
    return F.coalesce(F.regexp_count(column(name), F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with temporary columns."""
    return F.struct(*map(column, df.columns)).alias("row")


def unpack_row(df: DataFrame, result_columns: Sequence[str] = ()) -> DataFrame:
    """Expand the `pack_row` struct and append `result_columns`, replacing same-named columns."""
    result_names = {name.lower() for name in result_columns}
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *result_columns
    )


def row_key(id_column: str, text_column: str) -> Column:
    """Build a composite `key` struct that identifies documents even with duplicate or null ids."""
    doc_id = column(id_column).cast("long")
    text_hash = F.xxhash64(to_utf8_bytes(text_column))
    return F.struct(doc_id.alias("id"), text_hash.alias("text")).alias("key")


def deduplicate_by_row_key(
    documents: DataFrame, keys_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return one full row of `documents` for each `row_key` in `keys_df`.

    Rows with the same key are combined map-side before the only shuffle. Ties are broken by a hash
    of the non-text columns, so the result does not depend on input order.
    """
    other_columns = [
        column(name).cast("string") for name in documents.columns if name != text_column
    ]
    # Cast the join keys to strings: structs would differ in nullability and force another shuffle.
    key = row_key(id_column, text_column).cast("string").alias("key")
    keyed_df = documents.select(
        key, pack_row(documents), F.xxhash64(*other_columns).alias("draw")
    )
    deduplicated_df = keyed_df.groupBy("key").agg(F.min_by("row", "draw").alias("row"))
    return unpack_row(
        deduplicated_df.join(keys_df.select(F.col("key").cast("string")), "key")
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a small input across the available cores, since it may be a single row group.

    Large inputs already have enough splits and are returned without a shuffle.
    """
    size_bytes = int(
        str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < _SMALL_INPUT_BYTES
        else df
    )


def compute_num_groups(df: DataFrame, total_size: int, max_group_size: int) -> int:
    """Return the number of groups needed to split `total_size` within `max_group_size`.

    Given enough work, the count is raised to use all shuffle partitions.
    """
    parallelism = min(
        get_shuffle_partitions(df.sparkSession), 32 * total_size // max_group_size
    )
    return max(1, -(-total_size // max_group_size), parallelism)


def repartition_round_robin(
    df: DataFrame, group_column: str, num_groups: int
) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin, which balances better than hashing."""
    return df.repartitionById(
        min(num_groups, get_shuffle_partitions(df.sparkSession)), F.col(group_column)
    )


def group_into_tasks(df: DataFrame, key: str, num_tasks: int) -> GroupedData:
    """Hash rows by `key` into `num_tasks` groups, identified by a `task` column."""
    task_id = F.pmod(F.xxhash64(key), F.lit(num_tasks)).cast("int")
    return repartition_round_robin(
        df.withColumn("task", task_id), "task", num_tasks
    ).groupBy("task")
