"""Exact deduplication using an index backed by cuckoo filters.

The index is a table of distinct texts, bucketed by digest, with one filter per bucket over the
digests it currently contains. Digests are only used for lookup; texts are compared byte for byte.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.cuckoo import CuckooFilter, Entry, TextBucket
from tillhouse.llm.frames import (
    column,
    repartition_round_robin,
    compute_num_groups,
    deduplicate_by_row_key,
    row_key,
    to_utf8_bytes,
)
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import materialize

# Row kinds, in processing order within a bucket. Filter rows store the serialized filter in `text`.
_FILTER, _STORED, _INSERT, _DELETE = range(4)

_ROW_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "kind": pa.int32(),
        "digest": pa.binary(),
        "text": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
_ROWS_PER_BATCH = 500
_ENTRY_OVERHEAD_BYTES = 64


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class DigestIndex:
    """An incremental index of a corpus's distinct texts. Lazy and immutable, like a DataFrame.

    Null text is treated as empty, and null ids sort below all other ids. To change the number of
    buckets, insert the texts into a new index.
    """

    rows: DataFrame
    buckets: int
    digest: Callable[[Column], Column] = sha256

    @classmethod
    def empty(
        cls, spark: SparkSession, num_buckets: int, digest: Callable = sha256
    ) -> "DigestIndex":
        return cls(
            create_local_df(spark, [], from_arrow_schema(_ROW_SCHEMA)),
            num_buckets,
            digest,
        )

    @classmethod
    def load(cls, path: SharedPath, digest: Callable = sha256) -> "DigestIndex":
        num_buckets = (path / "index.json").read_json()["buckets"]
        return cls(path.spark.read.parquet(str(path / "rows")), num_buckets, digest)

    def save(self, path: SharedPath) -> "DigestIndex":
        """Write the index to a new directory and return it reloaded from there."""
        self.rows.write.parquet(str(path / "rows"))
        (path / "index.json").write_json({"buckets": self.buckets})
        return self.load(path, self.digest)

    def entries(self) -> DataFrame:
        """Return each indexed `text` with its `digest`, largest id (`keep_id`) and `group_size`."""
        return self.rows.where(F.col("kind") == _STORED).drop("bucket", "kind")

    def insert(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> "DigestIndex":
        return self._changed(documents, _INSERT, column(id_column), text_column)

    def delete(self, documents: DataFrame, text_column: str = "text") -> "DigestIndex":
        """Remove these texts so they count as new again. Texts not in the index are ignored."""
        return self._changed(documents, _DELETE, F.lit(None), text_column)

    def known(
        self,
        documents: DataFrame,
        text_column: str = "text",
        broadcast_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Return the index entries whose text appears in `documents`.

        If the filters fit in `broadcast_bytes`, they are broadcast to drop misses before shuffling.
        """
        text = to_utf8_bytes(text_column)
        lookup_df = documents.select(
            self.digest(text).alias("digest"), text.alias("text")
        )
        filters_df = self.rows.where(F.col("kind") == _FILTER).select("bucket", "text")
        if (filters_df.agg(F.sum(F.length("text"))).first()[0] or 0) <= broadcast_bytes:
            serialized_filters = {
                bucket: bytes(data) for bucket, data in filters_df.collect()
            }
            filters_bc = documents.sparkSession.sparkContext.broadcast(
                serialized_filters
            )

            @F.arrow_udf("boolean")
            def might_contain(buckets: pa.Array, digests: pa.Array) -> pa.Array:
                filters = {
                    bucket: CuckooFilter(data)
                    for bucket, data in filters_bc.value.items()
                }
                pairs = zip(buckets.to_pylist(), digests.to_pylist())
                hits = [key in filters.get(bucket, ()) for bucket, key in pairs]
                return pa.array(hits, pa.bool_())

            lookup_df = lookup_df.where(might_contain(self._bucket(), "digest"))
        return self.entries().join(
            lookup_df.distinct(), ["digest", "text"], "left_semi"
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).cast("int")

    def _changed(
        self, documents: DataFrame, kind: int, doc_id: Column, text: str
    ) -> "DigestIndex":
        schema = from_arrow_schema(_ROW_SCHEMA)
        values = [
            F.lit(0),
            F.lit(kind),
            self.digest(to_utf8_bytes(text)),
            to_utf8_bytes(text),
            doc_id,
            F.lit(1),
        ]
        changes_df = documents.select(
            *(
                value.cast(field.dataType).alias(field.name)
                for value, field in zip(values, schema)
            )
        )
        combined_df = changes_df.mapInArrow(
            lambda batches: _combine(batches, kind), schema
        )
        union_df = self.rows.unionByName(
            combined_df.withColumn("bucket", self._bucket())
        )
        sorted_df = repartition_round_robin(
            union_df, "bucket", self.buckets
        ).sortWithinPartitions("bucket", "kind")
        return replace(self, rows=sorted_df.mapInArrow(_apply_changes, schema))


def find_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 8 << 20,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return the id, `keep_id`, `group_size`, `kept` flag and text `digest` for each row.

    The largest id in each group of identical texts is kept; null ids sort lowest. Null text is
    treated as empty. Duplicate rows are all counted and get the same result. Texts are compared in
    full, regardless of length. Other columns are ignored, and empty input returns an empty result.
    """
    entries_df = _build_digest_index(
        documents, id_column, text_column, bucket_bytes, digest
    ).entries()
    groups_df = materialize(entries_df.drop("text"))
    text = to_utf8_bytes(text_column)
    hashed_df = documents.select(column(id_column), digest(text), text).toDF(
        "id", "digest", "text"
    )
    # Texts only need a second shuffle if there is a digest collision.
    if groups_df.groupBy("digest").count().where("count > 1").isEmpty():
        joined_df = skew_join(materialize(hashed_df.drop("text")), groups_df, "digest")
    else:
        joined_df = skew_join(hashed_df, entries_df, ["digest", "text"])
    is_kept = F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    return joined_df.select(
        F.col("id").alias(id_column), "keep_id", "group_size", is_kept, "digest"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the full rows that `find_exact_duplicates` marks as kept, one per distinct text."""
    entries_df = _build_digest_index(
        documents, id_column, text_column, bucket_bytes, sha256
    ).entries()
    keys_df = materialize(entries_df.select(row_key("keep_id", "text")))
    return deduplicate_by_row_key(documents, keys_df, id_column, text_column)


def _build_digest_index(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    bucket_bytes: int,
    digest: Callable,
) -> DigestIndex:
    total_bytes = documents.agg(
        F.sum(F.length(to_utf8_bytes(text_column)) + _ENTRY_OVERHEAD_BYTES)
    ).first()[0]
    num_buckets = compute_num_groups(documents, total_bytes or 0, bucket_bytes)
    index = DigestIndex.empty(documents.sparkSession, num_buckets, digest)
    return index.insert(documents, id_column, text_column)


def _combine(batches: Iterable[pa.RecordBatch], kind: int) -> Iterator[pa.RecordBatch]:
    """Combine duplicates map-side, so a hot key shuffles only one row per batch."""
    for batch in batches:
        texts = TextBucket()
        for _, _, *values in _iter_rows([batch]):
            texts.insert(Entry(*values))
        yield from _batches({"kind": kind} | vars(entry) for entry in texts)


def _apply_changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, rows in groupby(_iter_rows(batches), itemgetter(0)):
        texts = TextBucket()
        handlers = {
            _STORED: texts.restore,
            _INSERT: texts.insert,
            _DELETE: texts.delete,
        }
        for _, kind, digest, text, keep_id, group_size in rows:
            if kind == _FILTER:
                texts.filter = CuckooFilter(text)
            else:
                handlers[kind](Entry(digest, text, keep_id, group_size))
        yield from _batches(
            [{"bucket": bucket, "kind": _FILTER, "text": bytes(texts.filter)}]
        )
        yield from _batches(
            {"bucket": bucket, "kind": _STORED} | vars(entry) for entry in texts
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(*batch.slice(start, _ROWS_PER_BATCH).to_pydict().values())


def _batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ROW_SCHEMA)
