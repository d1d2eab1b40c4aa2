"""Conform raw facts into final fact tables by replacing natural keys with surrogate keys."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key
from tillhouse.functions.numbers import is_set, nan_to_null, round_even
from tillhouse.runtime.jobs import log, report, run_concurrently, create_local_df
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import BOOLEAN, FUNNEL_FLAGS, LONG, TEXT, build_schema
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.backfill import (
    CUSTOMER_FACTS,
    count_customer_id_usage,
    compute_key_coverage,
    restore_customers,
)
from tillhouse.warehouse.calendar import insert_missing_days, build_fixed_calendar
from tillhouse.warehouse.keys import (
    AGENT,
    CUSTOMER,
    DEVICE,
    PRODUCT,
    Dimension,
    build_key_map,
    lookup_key,
)
from tillhouse.warehouse.load import TableReader

# Surrogate key for fact rows with an unknown customer. The dimension has no row for it.
UNKNOWN_CUSTOMER_KEY = -1

# In a repairable final fact, this column holds the original customer id of those rows.
UNMATCHED_ID_COLUMN = "unmatched_customer_id"

KeyMaps = Mapping[Dimension, DataFrame]


@dataclass(frozen=True)
class FinalFactSpec:
    """Specification for building a final fact table from its raw table.

    Each final fact has a customer key, the key of one other `dimension` and a date key, followed
    by its `measures`. Rows missing either of the last two keys are dropped.
    """

    table: str
    raw_table: str
    dimension: Dimension
    dated_by: str
    date_key: str
    measures: Callable[[], list[Column]]

    def own_columns(self) -> list[Column]:
        """Return the date key and measures, which need no dimension lookup."""
        return [date_key(F.col(self.dated_by)).alias(self.date_key), *self.measures()]

    def is_complete(self) -> Column:
        return F.col(self.dimension.key).isNotNull() & F.col(self.date_key).isNotNull()


@dataclass(frozen=True)
class LoadAudit:
    """Row counts for a fact load. `nulls` holds per-column null counts before rows are dropped."""

    table: str
    rows_before: int
    rows_after: int
    unknown_customer_rows: int
    nulls: dict[str, int]

    @property
    def rows_dropped(self) -> int:
        return self.rows_before - self.rows_after


def _order_measures() -> list[Column]:
    return [F.col("quantity"), F.col("price").alias("total_amount")]


def _session_measures() -> list[Column]:
    return [
        F.lit(None).cast(LONG).alias("activity_type_key"),
        F.col("session_id"),
        F.col("session_duration_sec"),
        *(is_set(F.col(flag)).alias(flag) for flag in FUNNEL_FLAGS),
    ]


def _ticket_measures() -> list[Column]:
    return [
        round_even(nan_to_null(F.col(measure)), 1).alias(measure)
        for measure in ("resolution_hours", "satisfaction_score")
    ]


ORDERS = FinalFactSpec(
    table="fact_orders_final",
    raw_table="fact_orders",
    dimension=PRODUCT,
    dated_by="order_date",
    date_key="order_date_key",
    measures=_order_measures,
)
ACTIVITY = FinalFactSpec(
    table="fact_customer_activity_final",
    raw_table="fact_customer_activity",
    dimension=DEVICE,
    dated_by="activity_timestamp",
    date_key="date_key",
    measures=_session_measures,
)
TICKETS = FinalFactSpec(
    table="fact_support_tickets_final",
    raw_table="fact_support_tickets",
    dimension=AGENT,
    dated_by="created_at",
    date_key="date_key",
    measures=_ticket_measures,
)
FINAL_FACTS = (ORDERS, ACTIVITY, TICKETS)

_RECONCILIATION_SCHEMA = build_schema(
    table_name=TEXT,
    rows_before=LONG,
    rows_after=LONG,
    rows_dropped=LONG,
    unknown_customer_rows=LONG,
    complete=BOOLEAN,
    all_complete=BOOLEAN,
)


def load_key_maps(store: TableStore, fact: FinalFactSpec) -> KeyMaps:
    """Load the two key maps a final fact needs from the stored dimensions."""
    return {
        dim: build_key_map(store.read(dim.table), dim)
        for dim in (CUSTOMER, fact.dimension)
    }


def resolve_fact_keys(
    raw_df: DataFrame,
    fact: FinalFactSpec,
    key_maps: KeyMaps,
    carried: Iterable[str] = (),
    key_counts: Mapping[Dimension, DataFrame] | None = None,
) -> DataFrame:
    """Look up surrogate keys for every raw row, leaving unmatched keys null.

    Returns the `carried` passthrough columns followed by the final fact columns. For dimensions
    with per-id `rows` in `key_counts`, the raw data need not be sampled for hot keys.
    """
    keyed_df = raw_df
    for dim in (fact.dimension, CUSTOMER):
        skew_args = (
            (key_counts[dim], "rows") if key_counts and dim in key_counts else (raw_df,)
        )
        keyed_df = lookup_key(keyed_df, key_maps[dim], dim, *skew_args)
    return keyed_df.select(
        *carried, CUSTOMER.key, fact.dimension.key, *fact.own_columns()
    )


def reload_final_fact(
    store: TableStore,
    fact: FinalFactSpec,
    raw_df: DataFrame,
    repairable: bool = False,
    usage: DataFrame | None = None,
) -> LoadAudit:
    """Resolve surrogate keys against the stored dimensions and reload the final fact table.

    A `repairable` fact has an extra column that preserves each unknown customer id for
    `tillhouse.warehouse.repair.rekey_customers`. Passing the materialized result of
    `count_customer_id_usage` as `usage` saves a scan.
    """
    key_maps = load_key_maps(store, fact)
    dim = fact.dimension

    # Count nulls per natural key first, so only the aggregates are joined to the dimension.
    projected_df = raw_df.select(dim.natural_key, "customer_id", *fact.own_columns())
    columns = projected_df.columns[1:]
    non_null_aggs = (F.count(name).alias(name) for name in columns)
    counts_by_id = projected_df.groupBy(dim.natural_key).agg(
        F.count("*").alias("rows"), *non_null_aggs
    )
    key_counts = {dim: materialize(counts_by_id)}
    matched_rows = F.when(F.col(dim.key).isNotNull(), F.col("rows"))
    totals = (
        F.zeroifnull(F.sum(column)) for column in ("rows", matched_rows, *columns)
    )
    rows_before, *non_null_counts = (
        lookup_key(key_counts[dim], key_maps[dim], dim).agg(*totals).first()
    )
    column_counts = zip([dim.key, *columns], non_null_counts)
    null_counts = {
        name: rows_before - n for name, n in column_counts if n < rows_before
    }

    if usage is not None:
        usage_by_table = usage.withColumnsRenamed(CUSTOMER_FACTS)
        key_counts[CUSTOMER] = usage_by_table.select(
            "customer_id", F.col(fact.raw_table).alias("rows")
        )
    valid_df = resolve_fact_keys(
        raw_df, fact, key_maps, ["customer_id"], key_counts
    ).filter(fact.is_complete())
    if repairable:
        unmatched_id = F.when(F.col(CUSTOMER.key).isNull(), F.col("customer_id"))
        valid_df = valid_df.withColumn(UNMATCHED_ID_COLUMN, unmatched_id)
    store.reload(
        fact.table,
        valid_df.drop("customer_id").fillna({CUSTOMER.key: UNKNOWN_CUSTOMER_KEY}),
    )

    unknown_count_agg = F.count_if(F.col(CUSTOMER.key) == UNKNOWN_CUSTOMER_KEY)
    rows_after, unknown_rows = (
        store.read(fact.table).agg(F.count("*"), unknown_count_agg).first()
    )
    audit = LoadAudit(fact.table, rows_before, rows_after, unknown_rows, null_counts)
    log.info("%s, %d rows dropped", audit, audit.rows_dropped)
    return audit


def conform_facts(
    store: TableStore,
    archive: DataFrame | None = None,
    read_raw_fact: TableReader | None = None,
    facts: Iterable[FinalFactSpec] = FINAL_FACTS,
) -> DataFrame:
    """Extend the calendar, backfill customers, reload the final facts and reconcile them.

    Returns one row per final fact with its expected and stored row counts. A mismatch is reported
    but does not fail the job. The load is idempotent: a rerun changes no rows or keys.

    Args:
        archive: an older customer sheet to restore missing customers from.
        read_raw_fact: reads a raw fact table by name; defaults to `store.read`.
        facts: the final facts to reload; the others are left untouched.
    """
    read_raw_fact = read_raw_fact or store.read
    insert_missing_days(store, build_fixed_calendar(store.spark))
    usage = materialize(
        count_customer_id_usage(read_raw_fact, store.read(CUSTOMER.table))
    )
    report("customer id coverage", compute_key_coverage(usage))
    if archive is not None:
        restore_customers(store, usage, archive)

    audits = run_concurrently(
        store.spark,
        lambda fact: reload_final_fact(
            store, fact, read_raw_fact(fact.raw_table), usage=usage
        ),
        facts,
    )
    all_complete = not any(audit.rows_dropped for audit in audits)
    reconciliation_rows = [
        (
            audit.table,
            audit.rows_before,
            audit.rows_after,
            audit.rows_dropped,
            audit.unknown_customer_rows,
            audit.rows_dropped == 0,
            all_complete,
        )
        for audit in audits
    ]
    return create_local_df(store.spark, reconciliation_rows, _RECONCILIATION_SCHEMA)
