from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_matches_sql, collect_multiset, run_in_duckdb
from tests.support.inputs import write_inputs
from tests.support.spark import executed_plans, make_failing_df, create_df
from tillhouse import schemas
from tillhouse.crosscheck import render_sql
from tillhouse.runtime.jobs import SPARK_ERRORS
from tillhouse.schemas import (
    CUSTOMERS,
    INT,
    TEXT,
    TIMESTAMP,
    WAREHOUSE_TABLES,
    build_schema,
)
from tillhouse.sources.catalog import scratch_store
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.inputs import read_inputs
from tillhouse.warehouse import backfill, calendar, conform, queries, repair, transfer
from tillhouse.warehouse.keys import KEYED_DIMENSIONS
from tillhouse.warehouse.load import load_tables, count_table_rows, make_source_reader


@pytest.fixture(scope="module")
def loaded(spark, awkward):
    """Yield a loaded warehouse shared across tests, which must treat it as read-only."""
    with scratch_store(spark) as store:
        load_tables(store, read_inputs(spark, awkward))
        yield store


def collect_tables(store, tables):
    return {table: collect_multiset(store.read(table)) for table in tables}


def restore(store, inputs, archive_df):
    usage_df = backfill.count_customer_id_usage(
        make_source_reader(inputs), store.read("dim_customer")
    )
    return backfill.restore_customers(store, usage_df, archive_df)


def test_loaded_tables_match_schemas_without_null_flags_or_nan(loaded):
    assert loaded.tables() == sorted(WAREHOUSE_TABLES)
    for table, schema in WAREHOUSE_TABLES.items():
        assert loaded.read(table).schema.simpleString() == schema.simpleString()
    assert loaded.read("fact_customer_activity").filter("purchase IS NULL").isEmpty()
    assert (
        loaded.read("fact_support_tickets")
        .filter(F.isnan("resolution_hours"))
        .isEmpty()
    )


def test_append_assigns_new_surrogate_keys_and_replace_overwrites(
    spark, store, awkward
):
    def load_and_count(mode):
        load_tables(store, read_inputs(spark, awkward), mode)
        return dict(count_table_rows(store.read, WAREHOUSE_TABLES).collect())

    initial_counts = load_and_count("append")
    initial_members = collect_tables(store, KEYED_DIMENSIONS)
    derived_dims = ("dim_date", "dim_device", "dim_support_agent")
    assert load_and_count("append") == {
        table: n if table in derived_dims else 2 * n
        for table, n in initial_counts.items()
    }
    for table, members in collect_tables(store, KEYED_DIMENSIONS).items():
        assert initial_members[table] <= members
        assert sorted(row[0] for row in members) == list(range(1, members.total() + 1))

    assert load_and_count("replace") == initial_counts
    with pytest.raises(ValueError, match="write mode"):
        load_and_count("merge")


def test_extending_date_dimension_preserves_existing_rows(spark, store):
    existing_day_df = calendar.build_fixed_calendar(
        spark, (date(2015, 5, 1), date(2015, 5, 1))
    )
    calendar.insert_missing_days(
        store, existing_day_df.withColumn("month_name", F.lit("kept"))
    )
    for _ in range(2):
        calendar.insert_missing_days(store, calendar.build_fixed_calendar(spark))
    assert store.read("dim_date").count() == 1826
    assert (
        store.read("dim_date").filter("date_key = 20150501").first().month_name
        == "kept"
    )


def test_backfill_reports_unresolved_customers_and_is_idempotent(
    spark, store, tmp_path
):
    def make_customer(customer_id, name):
        return customer_id, name, None, None, None

    data_dir = write_inputs(
        tmp_path,
        raw_customers=[make_customer("B", "current")],
        archived_customers=[
            make_customer(*fields)
            for fields in ("Bx", "Ay", "Ay", "Cz", (None, "nobody"))
        ],
        raw_orders=[
            (None, customer_id, None, None, None, None)
            for customer_id in ("A", "B", "lost", None)
        ],
    )
    inputs = read_inputs(spark, data_dir)
    load_tables(store, inputs, tables=["dim_customer"])
    with pytest.raises(SPARK_ERRORS):
        restore(store, inputs, make_failing_df(inputs.archive))

    assert restore(store, inputs, inputs.archive) == backfill.BackfillResult(1, 1)
    assert restore(store, inputs, inputs.archive) == backfill.BackfillResult(0, 1)
    customers_df = store.read("dim_customer").select(
        "customer_key", "customer_id", "name"
    )
    assert sorted(customers_df.collect()) == [
        (1, "B", "current"),
        (2, "A", "y"),
        (3, "A", "y"),
    ]


def test_conform_facts_is_idempotent(spark, store, awkward):
    inputs = read_inputs(spark, awkward)
    load_tables(store, inputs)

    def conform_and_collect():
        return collect_multiset(
            conform.conform_facts(store, inputs.archive)
        ), collect_tables(store, store.tables())

    assert conform_and_collect() == conform_and_collect()


def test_conform_facts_scans_each_raw_fact_three_times(
    spark, store, small_sample, without_broadcasts
):
    inputs = read_inputs(spark, small_sample)
    load_tables(store, inputs, tables=["dim_date", *KEYED_DIMENSIONS])
    with executed_plans(spark) as plans:
        conform.conform_facts(store, inputs.archive, make_source_reader(inputs))
    for table in ("raw_orders", "website_activity", "support_tickets"):
        assert "".join(plans).count(f"{table}.parquet") == 3


def test_audit_counts_nulls_before_rows_are_dropped(spark, store):
    store.replace(
        "dim_customer",
        create_df(spark, "customer_key long, customer_id string", (4, "A")),
    )
    store.replace(
        "dim_product", create_df(spark, "product_key long, product_id string", (9, "P"))
    )
    valid_order = dict(
        customer_id="A",
        product_id="P",
        order_date=date.max,
        quantity=1,
        price=Decimal(1),
    )
    overrides = [
        {},
        {"customer_id": None},
        {"product_id": "?"},
        {"order_date": None, "quantity": None},
    ]
    orders_df = create_df(
        spark, schemas.ORDERS, *(valid_order | override for override in overrides)
    )

    audit = conform.reload_final_fact(store, conform.ORDERS, orders_df)
    assert (audit.rows_before, audit.rows_dropped, audit.unknown_customer_rows) == (
        4,
        2,
        1,
    )
    assert audit.nulls == {
        "customer_id": 1,
        "product_key": 1,
        "order_date_key": 1,
        "quantity": 1,
    }


@pytest.mark.parametrize(
    "fact, statement",
    [(conform.ORDERS, "conform_orders"), (conform.TICKETS, "conform_tickets")],
)
def test_rekeyed_fact_matches_fact_built_after_backfill(
    spark, store, awkward, fact, statement
):
    inputs = read_inputs(spark, awkward)
    load_tables(store, inputs, tables=["dim_customer", fact.dimension.table])
    conform.reload_final_fact(
        store, fact, make_source_reader(inputs)(fact.raw_table), repairable=True
    )
    restore(store, inputs, inputs.archive)

    assert not repair.rekey_customers(store, fact).isEmpty()
    assert repair.rekey_customers(store, fact).isEmpty()
    repaired_df = store.read(fact.table).drop(conform.UNMATCHED_ID_COLUMN)
    assert_matches_sql(repaired_df, render_sql(statement), awkward)


def test_merged_orders_match_brute_force_merge(spark, sample):
    inputs = read_inputs(spark, sample)
    modified_at_by_file = dict(
        inputs.workbooks.select("file_path", "modified_at").collect()
    )
    updates = (
        queries.read_workbook_orders(spark, sample).dropna(subset="order_id").collect()
    )
    updates.sort(
        key=lambda row: (
            modified_at_by_file[row.file_path],
            row.file_path,
            row.sheet_row,
        )
    )
    latest_updates = {row.order_id: (*row[2:], row.file_path) for row in updates}
    unchanged_rows = [
        (*row, None)
        for row in inputs.orders.collect()
        if row.order_id not in latest_updates
    ]

    merged_rows = collect_multiset(queries.merge_workbook_orders(spark, sample))
    assert merged_rows == Counter([*unchanged_rows, *latest_updates.values()])


def test_merge_keeps_latest_update_regardless_of_file_order(spark, store):
    updates_schema = build_schema(
        build_schema(file_path=TEXT, modified_at=TIMESTAMP, sheet_row=INT),
        schemas.ORDERS,
    )

    def make_updates_df(day, *orders):
        file_metadata = {
            "file_path": f"day {day}",
            "modified_at": datetime(2019, 1, day),
        }
        rows = (
            file_metadata | {"sheet_row": index} | order
            for index, order in enumerate(orders)
        )
        return create_df(spark, updates_schema, *rows)

    existing_orders = [
        {"order_id": order_id, "quantity": 1} for order_id in ("A", "A", "B", "B", None)
    ]
    store.replace("fact_orders", create_df(spark, schemas.ORDERS, *existing_orders))
    newer_df = make_updates_df(
        2, {"order_id": "A", "quantity": 7}, {"order_id": "A"}, {"quantity": 8}
    )
    older_df = make_updates_df(
        1, {"order_id": "A", "quantity": 5}, {"order_id": "C", "quantity": 6}
    )
    for updates_df in (newer_df, older_df, newer_df):
        repair.merge_orders(store, updates_df)

    assert collect_multiset(
        store.read("fact_orders").select("order_id", "quantity", "source_file")
    ) == {
        ("A", None, "day 2"): 1,
        ("B", 1, None): 2,
        ("C", 6, "day 1"): 1,
        (None, 1, None): 1,
    }
    assert collect_multiset(
        store.read(repair.ORDERS_WITHOUT_ID_TABLE).select("quantity")
    ) == {(8,): 1}


def test_migration_continues_after_failure_and_is_idempotent(loaded, store):
    tables = ["absent", "dim_customer", "fact_orders"]
    for _ in range(2):
        results = transfer.copy_tables(loaded, store, tables).collect()
    assert [result.copied for result in results] == [False, True, True]
    assert "absent" in results[0].error and results[0].row_count is None
    assert {result.total_rows for result in results} == {
        results[1].row_count + results[2].row_count
    }
    assert collect_tables(store, tables[1:]) == collect_tables(loaded, tables[1:])


def test_migration_before_scoring_copies_all_tables_except_scores(spark, small_sample):
    results_df = queries.migrate_warehouse(spark, small_sample)
    assert [row.table_name for row in results_df.filter("NOT copied").collect()] == [
        schemas.SCORES_TABLE
    ]
    copied_df = results_df.filter("copied").select("table_name", "row_count")
    assert_matches_sql(copied_df, render_sql("load_warehouse"), small_sample)


def test_export_manifest_counts_rows_and_nulls(spark, awkward):
    manifest_df = queries.export_warehouse(spark, awkward)
    assert_matches_sql(
        manifest_df["table_name", "row_count"], render_sql("load_warehouse"), awkward
    )

    manifest_by_table = {row.table_name: row for row in manifest_df.collect()}
    profile = run_in_duckdb(render_sql("null_profile"), awkward).to_pylist()
    expected_nulls = sum(
        row["null_count"] for row in profile if row["table_name"] == "support_tickets"
    )
    assert manifest_by_table["fact_support_tickets"].null_cells == expected_nulls

    exported_df = read_csv(
        spark,
        manifest_by_table["dim_customer"].folder,
        WAREHOUSE_TABLES["dim_customer"],
    )
    assert collect_multiset(exported_df.select(*CUSTOMERS.names)) == collect_multiset(
        read_inputs(spark, awkward).customers
    )


@pytest.mark.parametrize("file_format", transfer.EXPORT_FORMATS)
def test_export_discovers_new_tables_and_overwrites_previous_output(
    spark, store, tmp_path, file_format
):
    store.replace("first", spark.range(3))
    transfer.export_tables(store, str(tmp_path), file_format)
    store.replace(
        "added", create_df(spark, "tags map<string,int>, note string", ({"a": 1}, None))
    )
    manifest_df = transfer.export_tables(store, str(tmp_path), file_format)
    assert collect_multiset(manifest_df.drop("folder")) == {
        ("added", 1, 1): 1,
        ("first", 3, 0): 1,
    }
