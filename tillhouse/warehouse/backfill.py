"""Find fact customer ids missing from the dimension and backfill them from an archive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_for_matching
from tillhouse.operators.frames import explode_records, alias_columns, union_with_label
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.jobs import log
from tillhouse.runtime.scratch import materialize
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.keys import CUSTOMER, add_members
from tillhouse.warehouse.load import TableReader

# Fact tables that reference customers, keyed by the short names used in reports.
CUSTOMER_FACTS = {
    "orders": "fact_orders",
    "activity": "fact_customer_activity",
    "tickets": "fact_support_tickets",
}


@dataclass(frozen=True)
class BackfillResult:
    """Counts of missing ids that were restored from the archive or left unresolved."""

    restored_ids: int
    unresolved_ids: int


def count_customer_id_usage(read_fact: TableReader, customers: DataFrame) -> DataFrame:
    """Count rows in each fact per `customer_id`, including null, and flag dimension ids as `known`.

    One aggregation over all four tables replaces three joins, and partial aggregation reduces a
    hot key to one row per task before the shuffle.
    """
    tables = {fact: read_fact(table) for fact, table in CUSTOMER_FACTS.items()} | {
        "known": customers
    }
    ids = union_with_label(
        {name: df.select("customer_id") for name, df in tables.items()}, "source"
    )
    return ids.groupBy("customer_id").agg(
        *(F.count_if(F.col("source") == fact).alias(fact) for fact in CUSTOMER_FACTS),
        F.bool_or(F.col("source") == "known").alias("known"),
    )


def compute_key_coverage(usage: DataFrame) -> DataFrame:
    """Count distinct ids, unknown ids and rows with unknown ids, per fact and overall (`all`)."""
    row_counts = {fact: F.col(fact) for fact in CUSTOMER_FACTS}
    row_counts["all"] = sum(row_counts.values())
    is_unknown = ~F.col("known")

    def build_metrics(fact: str, row_count: Column) -> list[Column]:
        return alias_columns(
            fact=F.lit(fact),
            distinct_ids=F.count_if(row_count > 0),
            missing_ids=F.count_if((row_count > 0) & is_unknown),
            missing_rows=F.zeroifnull(F.sum(F.when(is_unknown, row_count))),
        )

    return usage.select(
        explode_records(
            build_metrics(fact, row_count) for fact, row_count in row_counts.items()
        )
    )


def find_orphan_ids(usage: DataFrame, archive: DataFrame) -> DataFrame:
    """Return unknown, non-null ids with their row counts per fact and an `in_archive` flag."""
    archived_ids = archive.select(
        "customer_id", F.lit(True).alias("archived")
    ).distinct()
    orphans = usage.filter(~F.col("known") & F.col("customer_id").isNotNull())
    return orphans.join(archived_ids, "customer_id", "left").select(
        "customer_id",
        *alias_columns(
            order_rows=F.col("orders"),
            session_rows=F.col("activity"),
            ticket_rows=F.col("tickets"),
            in_archive=F.col("archived").isNotNull(),
        ),
    )


def find_mistyped_ids(orphans: DataFrame, customers: DataFrame) -> DataFrame:
    """Return orphan ids not in the archive that match a known id after `normalize_for_matching`.

    Each row has the suggested `likely_id`, the number of matching known ids (`candidates`), and
    the number of `fact_rows` that correcting the id at the source would recover.
    """
    normalized_id = normalize_for_matching(F.col("customer_id")).alias("form")
    known_ids = customers.groupBy(normalized_id).agg(
        *alias_columns(
            likely_id=F.min("customer_id"), candidates=F.count_distinct("customer_id")
        )
    )
    fact_rows = F.col("order_rows") + F.col("session_rows") + F.col("ticket_rows")
    return (
        orphans.filter(~F.col("in_archive"))
        .select("customer_id", normalized_id, fact_rows.alias("fact_rows"))
        .join(known_ids, "form")
        .select("customer_id", "likely_id", "candidates", "fact_rows")
    )


def restore_customers(
    store: TableStore, usage: DataFrame, archive: DataFrame
) -> BackfillResult:
    """Append the archived rows of all orphan ids to the stored customer dimension.

    `usage` must have been computed against that dimension. Existing rows and keys are unchanged.
    An unreadable archive fails the job before anything is appended.
    """
    orphans = materialize(
        find_orphan_ids(usage, archive).select("customer_id", "in_archive")
    )
    in_archive = F.col("in_archive")
    result = BackfillResult(
        *orphans.agg(F.count_if(in_archive), F.count_if(~in_archive)).first()
    )
    if result.restored_ids:
        restorable_ids = orphans.filter(in_archive).select("customer_id")
        add_members(
            store,
            CUSTOMER,
            skew_join(archive, restorable_ids, "customer_id", how="left_semi"),
        )
    log.info("customer backfill: %s", result)
    return result
