from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support.compare import collect_multiset
from tests.support.inputs import EDGE_CASE_TEXTS
from tests.support.spark import make_failing_df, create_df
from tillhouse.runtime.jobs import SPARK_ERRORS
from tillhouse.schemas import LONG, TEXT, build_schema
from tillhouse.sources.catalog import CatalogStore, scratch_namespace
from tillhouse.sources.csv_files import read_csv, write_csv
from tillhouse.sources.incremental import (
    BatchTable,
    KeyedTable,
    upsert_by_key,
    sum_by_key,
)

COUNTS_SCHEMA = build_schema(key=TEXT, amount=LONG)


@pytest.fixture(params=["store", "database"])
def any_store(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def sales(spark):
    return create_df(
        spark,
        "label string, day date, price decimal(18,2)",
        (" Padded ", date(1900, 1, 1), Decimal("-0.01")),
        (" Padded ", date(1900, 1, 1), Decimal("-0.01")),
        ("", date(9999, 12, 31), Decimal("9999999999999999.99")),
        (None, None, None),
    )


def test_table_reloads_from_itself_with_bounded_storage(spark, store):
    store.replace("numbers", spark.range(1))
    for _ in range(3):
        store.reload("numbers", store.read("numbers").selectExpr("id + 1 AS id"))
    assert spark.sql(f"SELECT id FROM {store.namespace}.numbers").first().id == 3
    assert len(store.location.glob("numbers/*")) == 2


def test_reopening_store_recovers_missing_and_stale_catalog_entries(
    spark, folder, sales
):
    location = folder / "with space"
    with scratch_namespace(spark) as first_namespace, scratch_namespace(
        spark
    ) as second_namespace:
        CatalogStore(spark, first_namespace, location).replace("sales", sales)
        reopened = CatalogStore(spark, second_namespace, location)
        assert collect_multiset(reopened.read("sales")) == collect_multiset(sales)

        reopened.reload("sales", sales.limit(1))
        assert CatalogStore(spark, first_namespace, location).read("sales").count() == 1


def test_rejects_path_traversal_in_table_name(store, sales):
    with pytest.raises(ValueError):
        store.replace("../elsewhere", sales)


def test_interrupted_catalog_update_leaves_table_readable(store, sales, monkeypatch):
    def interrupt(*args):
        raise InterruptedError

    store.replace("sales", sales.drop("day"))
    monkeypatch.setattr(store, "_point_at", interrupt)
    with pytest.raises(InterruptedError):
        store.replace("sales", sales.limit(1))
    assert collect_multiset(store.read("sales").drop("day")) == collect_multiset(
        sales.drop("day")
    )
    reopened = CatalogStore(store.spark, store.namespace, store.location)
    assert collect_multiset(reopened.read("sales")) == collect_multiset(sales.limit(1))


def test_upserts_persist_across_compactions_and_reopening(spark, folder):
    expected = {}
    for step in range(8):
        updates = {"always": step, None: -step, f"key {step // 3}": step}
        table = KeyedTable(folder, COUNTS_SCHEMA, upsert_by_key("key"), compact_every=3)
        table.merge(create_df(spark, COUNTS_SCHEMA, *updates.items()))
        expected |= updates
        assert collect_multiset(table.read()) == Counter(expected.items())
    assert len(folder.glob("*")) == 6


def test_merge_skips_replayed_batches(spark, folder):
    table = KeyedTable(folder, COUNTS_SCHEMA, sum_by_key("key"), compact_every=2)
    batch_df = create_df(spark, COUNTS_SCHEMA, ("a", 1))
    assert table.read().count() == 0
    batch_keys = [
        ("till", 0),
        ("till", 0),
        ("web", 0),
        ("till", 1),
        ("till", 0),
        ("web", 0),
    ]
    assert [table.merge(batch_df, *batch_key) for batch_key in batch_keys] == [
        True,
        False,
        True,
        True,
        False,
        False,
    ]
    assert collect_multiset(table.read()) == {("a", 3): 1}


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, folder):
    table = KeyedTable(folder, COUNTS_SCHEMA, sum_by_key("key"), compact_every=1)
    batch_df = create_df(spark, COUNTS_SCHEMA, ("a", 1))
    table.merge(batch_df, "till", 0)
    with pytest.raises(SPARK_ERRORS):
        table.merge(make_failing_df(batch_df), "till", 1)
    assert collect_multiset(table.read()) == {("a", 1): 1}
    assert table.merge(batch_df, "till", 1)
    assert collect_multiset(table.read()) == {("a", 2): 1}


def test_batch_append_is_idempotent(spark, folder):
    table = BatchTable(folder / "log", COUNTS_SCHEMA)
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.append(create_df(spark, COUNTS_SCHEMA, ("a", batch_id)), batch_id)
    assert collect_multiset(table.read()) == {("a", 0): 1, ("a", 1): 1}


def csv_round_trip(df, folder):
    write_csv(df, str(folder))
    return read_csv(df.sparkSession, str(folder), df.schema)


@settings(max_examples=6, deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(' ,"\\\r\n\t#\0a'), min_size=40))
@example([*EDGE_CASE_TEXTS, None, "\r", "\n", "\ufeffmark", '"\0'])
def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path_factory, texts):
    df = create_df(
        spark,
        "a string, b string",
        *zip(texts, reversed(texts)),
        (None, None),
        ("", ""),
    )
    assert collect_multiset(
        csv_round_trip(df, tmp_path_factory.mktemp("csv"))
    ) == collect_multiset(df)


def test_csv_round_trip_preserves_all_types(spark, tmp_path):
    schema = "d date, t timestamp_ntz, m decimal(28,2), x double, f boolean, b binary, l array<int>"
    non_null_row = (
        date.max,
        datetime(2018, 3, 11, 2, 30, 0, 1),
        Decimal("-0.10"),
        1 / 3,
        True,
        b"\0",
        [1],
    )
    df = create_df(spark, schema, non_null_row, [None] * 7)
    assert collect_multiset(csv_round_trip(df, tmp_path)) == collect_multiset(df)


def test_single_column_csv_preserves_nulls_and_overwrites_previous_output(
    spark, tmp_path
):
    write_csv(spark.range(9), str(tmp_path))
    df = create_df(
        spark, "only string", *zip([None, "", " ", "x", "N", r"\N", r"\\N", r"\Nx"])
    )
    assert collect_multiset(csv_round_trip(df, tmp_path)) == collect_multiset(df)


def test_read_csv_raises_on_schema_mismatch(spark, tmp_path):
    write_csv(create_df(spark, "amount long, key string", (1, "2")), str(tmp_path))
    with pytest.raises(SPARK_ERRORS):
        read_csv(spark, str(tmp_path), COUNTS_SCHEMA).collect()


def test_write_csv_never_overwrites_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="notes.txt"):
            write_csv(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
