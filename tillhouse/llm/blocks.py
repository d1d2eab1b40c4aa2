"""Partition a corpus into blocks for multi-pass processing without reshuffling the text.

Documents are shuffled into blocks once. Intermediate results from each step are then cogrouped
with the documents on the `block` key.

Every step depends only on the contents of its group, so Spark can safely retry any lost task.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    column,
    repartition_round_robin,
    compute_num_groups,
    to_utf8_bytes,
)
from tillhouse.operators.joins import find_hot_keys
from tillhouse.runtime.scratch import materialize

MAX_ID = np.iinfo(np.int64).max

_ROW_OVERHEAD_BYTES = 64
_COPIES_PER_BATCH = 100_000


@dataclass(frozen=True)
class Block:
    """A block's rows, sorted by (`id`, `text`), with the previous step's results in `found`."""

    number: int
    rows: pa.Table
    found: pa.Table | None = None

    def ids(self) -> np.ndarray:
        """Return the IDs, replacing nulls with `MAX_ID` so that they sort last."""
        return self.rows["id"].fill_null(MAX_ID).to_numpy()


class BlockedCorpus:
    """Documents hash-partitioned by ID and text into blocks of about `block_bytes`.

    Rows that share only a text or only an ID are spread across blocks. Rows that share both hash
    to the same block, so if any ID is a hot key they are collapsed into one row with a `copies`
    count to avoid skew.
    """

    def __init__(
        self, documents: DataFrame, id_column: str, text_column: str, block_bytes: int
    ) -> None:
        texts_df = documents.select(
            column(id_column).cast("long").alias("id"),
            to_utf8_bytes(text_column).alias("text"),
        )
        if find_hot_keys(texts_df, ["id"]) is None:
            self.texts = texts_df
        else:
            self.texts = materialize(
                texts_df.groupBy("id", "text").agg(F.count("*").alias("copies"))
            )
        total_bytes = (
            self.texts.agg(F.sum(F.length("text") + _ROW_OVERHEAD_BYTES)).first()[0]
            or 0
        )
        self.count = compute_num_groups(documents, total_bytes, block_bytes)
        block_id = F.pmod(F.xxhash64("id", "text"), F.lit(self.count)).cast("int")
        self._blocks = repartition_round_robin(
            self.texts.withColumn("block", block_id), "block", self.count
        )

    def each_block(
        self,
        func: Callable[[Block], pa.Table],
        schema: str,
        previous_df: DataFrame | None = None,
    ) -> DataFrame:
        """Apply `func` to each block, cogrouped with any earlier results in `previous_df`."""

        def process_block(rows: pa.Table, previous_rows: pa.Table | None) -> pa.Table:
            sorted_rows = rows.sort_by([("id", "ascending"), ("text", "ascending")])
            return func(Block(rows["block"][0].as_py(), sorted_rows, previous_rows))

        if previous_df is None:
            return self._blocks.groupBy("block").applyInArrow(
                lambda rows: process_block(rows, None), schema
            )
        # `previous_df` derives from the blocks, so re-alias the columns to avoid self-join ambiguity.
        grouped_blocks = self._blocks.toDF(*self._blocks.columns).groupBy("block")
        grouped_previous = repartition_round_robin(
            previous_df, "block", self.count
        ).groupBy("block")
        return grouped_blocks.cogroup(grouped_previous).applyInArrow(
            process_block, schema
        )

    def finish(
        self, func: Callable[[Block], pa.Table], schema: str, previous_df: DataFrame
    ) -> DataFrame:
        """Run `each_block`, then expand any collapsed duplicates back into separate rows.

        `func` must return one row per input row, in the same order.
        """
        if "copies" not in self.texts.columns:
            return self.each_block(func, schema, previous_df)
        result_df = self.each_block(
            lambda block: func(block).append_column("copies", block.rows["copies"]),
            f"{schema}, copies long",
            previous_df,
        )
        remaining = F.explode(F.sequence("copies", F.lit(1), F.lit(-_COPIES_PER_BATCH)))
        copy_index = F.explode(
            F.sequence(F.lit(1), F.least("left", F.lit(_COPIES_PER_BATCH)))
        )
        return (
            result_df.withColumn("left", remaining)
            .withColumn("copy", copy_index)
            .drop("copies", "left", "copy")
        )
