from tests.support.compare import run_in_duckdb
from tests.support.spark import create_df
from tillhouse.assistant import queries
from tillhouse.assistant.schema_notes import get_current_briefing, publish_briefing
from tillhouse.churn.scores import SCORES_SCHEMA
from tillhouse.crosscheck import render_sql
from tillhouse.schemas import SCORES_TABLE, WAREHOUSE_TABLES

TABLES = WAREHOUSE_TABLES | {SCORES_TABLE: SCORES_SCHEMA}


def query_stored_values(table, data_dir):
    if table == SCORES_TABLE:
        return run_in_duckdb(render_sql("recency_scores"), data_dir).to_pydict()
    statement = f"{render_sql('warehouse_views')} SELECT * FROM warehouse.{table}"
    return run_in_duckdb(statement, data_dir).to_pydict()


def test_briefing_describes_every_column_under_its_table(spark, small_sample, folder):
    notes = queries.build_schema_briefing(spark, small_sample, folder=folder).collect()
    columns = [
        (table, column) for table, schema in TABLES.items() for column in schema.names
    ]
    assert sorted(note[:2] for note in notes) == sorted(columns)
    assert sum(note.known_values is not None for note in notes) == 11

    text = (folder / "edition-0.json").read_json()["text"]
    lines_by_table = {line.partition("(")[0]: line for line in text.splitlines()}
    stored_values = {
        table: query_stored_values(table, small_sample) for table in TABLES
    }
    for table, column, known_values, other_rows, example, description in notes:
        values = stored_values[table].get(column)
        assert other_rows == (
            known_values and sum(value not in [None, *known_values] for value in values)
        )
        assert example == (
            min(filter(None, values)) if column.endswith("_id") else None
        )
        data_type = TABLES[table][column].dataType.simpleString()
        assert all(
            part in description
            for part in (column, data_type, example or "", *(known_values or ()))
        )
        assert description in lines_by_table[f"warehouse.{table}"]
    assert "refers to dim_product.product_id" in lines_by_table["warehouse.fact_orders"]
    assert (
        "refers to dim_support_agent.agent_id"
        in lines_by_table["warehouse.fact_support_tickets"]
    )
    assert (
        "revenue of the whole order" in text and "without explanation or markup" in text
    )


def test_known_values_match_exactly_and_examples_are_verbatim(spark, store, folder):
    rows = [
        ("", "Trial"),
        (None, None),
        ("𝒜", "trial"),
        ("ｚ'\\", "trial"),
        ("𝒜", "Trial "),
    ]
    store.replace("people", create_df(spark, "person_id string, segment string", *rows))
    id_note, segment_note = publish_briefing(store, folder).collect()
    assert id_note.example == "ｚ'\\" and id_note.example in id_note.description
    assert segment_note.known_values == [
        "Basic",
        "Enterprise",
        "Premium",
        "Standard",
        "Trial",
    ]
    assert segment_note.other_rows == 3


def test_empty_warehouse_has_no_examples_or_unknown_values(spark, empty):
    notes = queries.build_schema_briefing(spark, empty).collect()
    assert len(notes) == sum(map(len, TABLES.values()))
    assert {(note.example, note.other_rows) for note in notes} == {
        (None, None),
        (None, 0),
    }


def test_schema_change_invalidates_published_briefing(spark, store, folder):
    store.replace("people", create_df(spark, "person_id string", ["P-1"]))
    assert "P-1" not in get_current_briefing(store, folder)
    publish_briefing(store, folder)
    assert "P-1" in get_current_briefing(store, folder)

    store.replace("people", create_df(spark, "person_id string, age int", ["P-2", 30]))
    assert "warehouse.people(person_id string; age int)" in get_current_briefing(
        store, folder
    )
    publish_briefing(store, folder)
    assert "P-2" in get_current_briefing(store, folder)
