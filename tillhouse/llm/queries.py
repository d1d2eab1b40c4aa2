"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import mixing
from tillhouse.llm.bpe import encode_documents
from tillhouse.llm.byte_pairs import Vocabulary
from tillhouse.llm.exact_dedup import find_exact_duplicates
from tillhouse.llm.frames import row_key, spread, to_utf8_bytes, word_count
from tillhouse.llm.labels import Fold
from tillhouse.llm.neighbours import VectorIndex
from tillhouse.llm.quality import fit_quality, quality_score, with_statistics
from tillhouse.llm.sentence_svm import SentenceSvm
from tillhouse.llm.sharding import (
    DOCUMENT_LOAD_WEIGHTS,
    assign_shards,
    with_document_metrics,
)
from tillhouse.llm.simhash import find_near_duplicates
from tillhouse.llm.substring_dedup import remove_repeated_words
from tillhouse.llm.suffix_dedup import remove_repeated_bytes
from tillhouse.llm.toxicity import fit_toxicity, toxicity_score
from tillhouse.runtime.scratch import materialize

# Labels held out from training so that the classifiers can be evaluated on them.
TOXICITY_HOLDOUT = Fold(folds=5, remainder=0)
QUALITY_HOLDOUT = Fold(folds=3, remainder=1)

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fit_default_toxicity_model(spark: SparkSession, data_dir: str) -> SentenceSvm:
    labels_df = read_table(spark, data_dir, "labels").filter(~TOXICITY_HOLDOUT.holds())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels_df)


def default_sampling_rates(documents_df: DataFrame, size: Column) -> DataFrame:
    """Compute source rates for 150% of the corpus, with round-robin weights 3, 1, 2 and a 2x cap."""
    weighted_sources_df = mixing.assign_weights_round_robin(
        mixing.compute_source_sizes(documents_df, size), (3, 1, 2)
    )
    return mixing.compute_sampling_rates(weighted_sources_df, scale=1.5, max_rate=2)


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,257-token byte-level vocabulary from `tokenizer_dir` (default: TOKENIZER_DIR)."""
    return Vocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 50-byte substrings, keeping first occurrences; report removals per document."""
    deduped_df = remove_repeated_bytes(read_table(spark, data_dir, "documents"), 50)
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def vector_bin_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, co-locating identical texts.

    `law` names the guarantee that the layout provides. Assignments are not guaranteed to be stable
    when a shard is added, so `grown_shard` is null.
    """
    metrics_df = with_document_metrics(spread(read_table(spark, data_dir, "documents")))
    checksum = F.crc32(to_utf8_bytes("text")).alias("text_crc32")
    projected_df = materialize(
        metrics_df.select("doc_id", "digest", checksum, *DOCUMENT_LOAD_WEIGHTS)
    )
    return assign_shards(projected_df, 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "n_tokens",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, in which the largest id is the one to keep."""
    duplicate_groups_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return duplicate_groups_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    documents_df = read_table(spark, data_dir, "documents")
    clusters_df = find_near_duplicates(documents_df, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return clusters_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic."""
    score = toxicity_score(fit_default_toxicity_model(spark, data_dir))
    return _predict_holdout(
        spread(read_table(spark, data_dir, "documents")), score, TOXICITY_HOLDOUT
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    documents_df = read_table(spark, data_dir, "documents")
    statistics_df = materialize(
        with_statistics(documents_df).select("doc_id", "statistics")
    )
    labels_df = read_table(spark, data_dir, "labels").filter(~QUALITY_HOLDOUT.holds())
    return _predict_holdout(
        statistics_df,
        quality_score(fit_quality(statistics_df, labels_df)),
        QUALITY_HOLDOUT,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the default source mix."""
    documents_df = spread(read_table(spark, data_dir, "documents"))
    size = word_count("text").alias("size")
    sizes_df = materialize(
        documents_df.select("doc_id", "source", size, row_key("doc_id", "text"))
    )
    copies_df = mixing.count_copies(
        sizes_df, default_sampling_rates(sizes_df, F.col("size")), F.col("key")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return copies_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    documents_df = read_table(spark, data_dir, "documents")
    encoded_df = encode_documents(
        documents_df, load_default_vocabulary(), packed=True, round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding with an id divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(embeddings_df)
    queries_df = embeddings_df.filter(F.col("vec_id") % 20 == 0)
    return index.search(queries_df, 20, index.probes_for(queries_df, 20))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 13-word sequences, keeping first occurrences; report removals per document."""
    deduped_df = remove_repeated_words(read_table(spark, data_dir, "documents"), 13)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def _predict_holdout(df: DataFrame, score: Column, holdout: Fold) -> DataFrame:
    scored_df = df.select(
        "doc_id", holdout.holds().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
