"""Diff two versions of the customer sheet and link ids that belong to the same person."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_for_matching
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import alias_columns, union_with_label
from tillhouse.operators.joins import skew_join

ATTRIBUTE_COLUMNS = ("name", "city", "signup_date", "segment")

# Match key: rows that agree on all of these columns are treated as the same person.
PERSON_MATCH_COLUMNS = ("name", "city", "signup_date")


def diff_versions(current_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Classify each customer id as added, removed, changed or same, and list changed attributes.

    An attribute has changed if any of its values occurs in only one version. Values are counted
    individually, so the rows of a heavily duplicated id are never collected into a set.
    """
    versions = {"current": current_df, "archived": archived_df}
    exploded_attributes = F.posexplode(F.array(*ATTRIBUTE_COLUMNS)).alias(
        "place", "value"
    )
    value_counts = (
        union_with_label(versions, "version")
        .dropna(subset="customer_id")
        .select("customer_id", "version", exploded_attributes)
        .groupBy("customer_id", "place", "value")
        .agg(*(F.count_if(F.col("version") == name).alias(name) for name in versions))
    )
    in_one_version_only = (F.col("current") == 0) | (F.col("archived") == 0)
    changed_columns = (
        F.when(F.bool_or(in_one_version_only & (F.col("place") == position)), name)
        for position, name in enumerate(ATTRIBUTE_COLUMNS)
    )

    def count_rows(version: str) -> Column:
        return F.sum(F.when(F.col("place") == 0, F.col(version)))

    diff_df = value_counts.groupBy("customer_id").agg(
        *alias_columns(
            differences=F.concat_ws(",", *changed_columns),
            current_rows=count_rows("current"),
            archived_rows=count_rows("archived"),
        )
    )
    status = (
        F.when(F.col("archived_rows") == 0, "added")
        .when(F.col("current_rows") == 0, "removed")
        .when(F.col("differences") != "", "changed")
        .otherwise("same")
    )
    return diff_df.select(
        "customer_id",
        status.alias("status"),
        F.when(status == "changed", F.col("differences")).alias("changed_columns"),
        "current_rows",
        "archived_rows",
    )


def link_records(customers: DataFrame) -> DataFrame:
    """Return the smallest linked id (`master_id`) and the `group_size` for each customer id.

    Ids are linked when their rows share a normalized match key, and links are transitive. Each id
    gets an edge only to the smallest id with the same match key, so a key shared by many ids
    produces one edge per id rather than one per pair.
    """
    customers_with_id = customers.dropna(subset="customer_id")
    normalized_df = customers_with_id.select(
        "customer_id",
        *(
            normalize_for_matching(F.col(name)).alias(name)
            for name in PERSON_MATCH_COLUMNS
        )
    ).dropna()
    shared_match_keys = (
        normalized_df.groupBy(*PERSON_MATCH_COLUMNS)
        .agg(
            *alias_columns(first_id=F.min("customer_id"), last_id=F.max("customer_id"))
        )
        .filter(F.col("first_id") != F.col("last_id"))
        .drop("last_id")
    )
    edges = skew_join(
        normalized_df, shared_match_keys, PERSON_MATCH_COLUMNS, how="inner"
    )
    duplicate_ids = connected_components(edges, "customer_id", "first_id").toDF(
        "customer_id", "master_id"
    )

    group_sizes = duplicate_ids.groupBy("master_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    master_ids = group_sizes.withColumn("customer_id", F.col("master_id"))
    linked_ids = skew_join(duplicate_ids, group_sizes, "master_id").unionByName(
        master_ids
    )
    return (
        customers_with_id.select("customer_id")
        .distinct()
        .join(linked_ids, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("master_id", "customer_id").alias("master_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )
