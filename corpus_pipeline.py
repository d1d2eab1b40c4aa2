"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import queries
from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.frames import row_key, to_utf8_bytes, word_count
from tillhouse.llm.mixing import mix_sources
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.toxicity import drop_toxic
from tillhouse.runtime.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in `sf_dir`."""
    return drop_toxic(docs, queries.fit_default_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source, emitting each document 0, 1 or 2 times. Copies keep the original id."""
    rates = queries.default_sampling_rates(docs, word_count("text"))
    return mix_sources(docs, rates, row_key("doc_id", "text"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, and flag in `round_trips` whether decoding restores it."""
    encoded = encode_documents(docs, queries.load_default_vocabulary(), round_trip=True)
    checked = encoded.withColumn(
        "round_trips", to_utf8_bytes("decoded") == to_utf8_bytes("text")
    )
    return checked.drop("text", "decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("source_mix", mixed),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
