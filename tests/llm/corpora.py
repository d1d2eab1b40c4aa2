"""Small synthetic corpora for tests."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support.spark import create_df

Rows = list[tuple[int | None, str | None]]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id row key node bucket shard slot digest fingerprint score size rate copies copy count kept "
    "group features label n_tokens token_ids component_id _salt a.b"
).split()

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

_SYLLABLES = "ba de fi go ku la me ni po ré sa te vü wo".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows(seed: int = 0) -> Rows:
    """Build exact and near duplicates, shared passages, and null, empty, long and repeated rows."""
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    base = generate_text(rng, 400)
    long_text = generate_text(rng, 30_000)
    texts = [generate_text(rng, rng.randint(1, 120)) for _ in range(30)]
    texts += [
        f"{generate_text(rng, n)} {passage}\n{generate_text(rng, 9 - n)}"
        for n in range(10)
    ]
    texts += [
        base,
        base,
        base.upper(),
        base.replace(" ", " \t\n", 7),
        base + " tail",
        base[40:],
    ]
    texts += [
        long_text,
        long_text[90_000:91_000],
        "a" * 500,
        "a" * 70,
        "ab " * 90,
        "ab " * 14,
        "\0" * 60,
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \r\n",
        "one",
        "one",
        "日本語 " * 30,
        "x\xa0y\x1cz 🙂 " * 20,
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    duplicate_text = generate_text(rng, 40)
    rows += [(500, duplicate_text), (500, duplicate_text), (500, passage)]
    return [*rows, (None, duplicate_text), (None, generate_text(rng, 20))]


def create_corpus_df(
    spark: SparkSession, rows: Rows, num_partitions: int = 3
) -> DataFrame:
    return create_df(spark, "doc_id long, text string", *rows).repartition(
        num_partitions
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    unhashable_col = F.create_map(F.lit("kind"), F.lit("mine")).alias("tags")
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES),
        unhashable_col,
    )


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write the input tables as Parquet. Omitted tables are empty and omitted values are null."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)
