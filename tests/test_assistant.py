"""Tests for the assistant. All chat turns, service replies and malicious SQL are synthetic."""

import json
import threading
import time
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import pytest

from tests.support.compare import assert_matches_sql, run_in_duckdb
from tests.support.spark import create_df
from tillhouse.assistant import analyst, briefings, queries
from tillhouse.assistant.conversations import (
    ConversationStore,
    get_answered_turns,
    record_failed_turns,
)
from tillhouse.assistant.replies import generate_texts
from tillhouse.assistant.safe_sql import (
    ReadOnlyQuery,
    UnsafeSqlError,
    check_query,
    run_sql,
)
from tillhouse.assistant.screening import read_result, execute_queries, validate_queries
from tillhouse.assistant.service import TextService
from tillhouse.crosscheck import render_sql
from tillhouse.runtime.jobs import SPARK_ERRORS
from tillhouse.schemas import (
    CONVERSATIONS,
    CUSTOMER_IDENTITY,
    INPUT_TABLES,
    WAREHOUSE_TABLES,
)
from tillhouse.sources.catalog import CatalogStore
from tillhouse.sources.inputs import read_inputs
from tillhouse.streaming.replay import split_into_batches

READ_ONLY_QUERIES = {
    "select 1": [],
    "VALUES (1);;": [],
    "/* a /* nested */ ; drop */ SELECT 'x; DELETE' FROM Warehouse.`A`; -- done; really": [
        "a"
    ],
    "SELECT ';--' -- ;\nFROM warehouse.b JOIN other.c JOIN spark_catalog.warehouse.a": [
        "a",
        "b",
    ],
    "WITH w AS (TABLE warehouse.a) SELECT (SELECT 1 FROM warehouse.b) FROM w;": [
        "a",
        "b",
    ],
    "(SELECT 'FROM warehouse.z') UNION (SELECT warehouse.y FROM t warehouse)": [],
    "SELECT 1 WHERE EXISTS (SELECT 1 FROM warehouse.a) AND 1 IN (FROM warehouse.b)": [
        "a",
        "b",
    ],
    "SELECT 'reflect(' AS reflect": [],
    "SELECT '${env:HOME}' FROM warehouse.a -- costs in ${currency}": ["a"],
    "SELECT IDENTIFIER('x') FROM IDENTIFIER('warehouse.a'), other.warehouse.b": ["a"],
    "SELECT rank() OVER w FROM t WINDOW w AS (ORDER BY (SELECT 1 FROM warehouse.a))": [
        "a"
    ],
}
REJECTED_QUERIES = (
    "",
    ";",
    "-- only a comment",
    "These tables hold nothing on that.",
    "```sql\nSELECT 1\n```",
    "SELECT a FROM t WHERE (",
    "SELECT 1; SELECT 2",
    "SELECT 1; DROP TABLE t",
    "/* select */ update t set a = 1",
    "WITH w AS (SELECT 1) INSERT INTO t SELECT * FROM w;",
    "FROM a -- ;\nINSERT INTO t SELECT *",
    "WITH w AS (SELECT 1) INSERT OVERWRITE DIRECTORY 'out' USING csv SELECT * FROM w",
    "CREATE TABLE t AS SELECT 1",
    "BEGIN SELECT 1; END",
    "EXECUTE IMMEDIATE 'DROP TABLE t'",
    "EXPLAIN SELECT 1",
    "SELECT REFLECT('java.lang.System', 'exit', 1)",
    "SELECT * FROM VALUES (1, 'a'), (2, java_method('java.lang.System', 'getenv', 'HOME'))",
    "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'exit', 1)",
    "SELECT TRANSFORM(a) USING 'sh' AS b FROM t",
    "SELECT IDENTIFIER('reflect')('java.lang.System', 'exit', 1)",
    "SELECT rank() OVER w FROM t WINDOW w AS (ORDER BY reflect('java.lang.System', 'exit', 1))",
    "SELECT 'a = '; DROP TABLE t; SELECT ' '",
    "SELECT 1 /* = '*/; DROP TABLE t /*' */",
    "SELECT 1 WHERE a = 300Y",
)


def service(respond, call_log_dir=None, **options):
    """Create a fake service that replies with `respond(messages)`.

    If `call_log_dir` is set, each request is logged there as a separate file.
    """

    def post(request, timeout):
        if call_log_dir:
            Path(call_log_dir, uuid4().hex).write_text(f"{timeout} {request}")
        content = respond(json.loads(request)["messages"])
        if isinstance(content, int):
            return content, json.dumps({"error": {"message": "busy"}})
        return 200, json.dumps({"choices": [{"message": {"content": content}}]})

    return TextService(post, tasks=2, **options)


def chats(spark, **sessions):
    """Create a DataFrame of conversations with alternating user and assistant messages."""
    rows = [
        (
            session_id,
            datetime(2018, 1, 1),
            list(zip(["user", "assistant"] * len(texts), texts)),
        )
        for session_id, texts in sessions.items()
    ]
    return create_df(spark, CONVERSATIONS, *rows)


@pytest.mark.parametrize("text", READ_ONLY_QUERIES)
def test_accepts_read_only_queries_and_extracts_tables(spark, text):
    assert check_query(spark, text).tables_in("warehouse") == READ_ONLY_QUERIES[text]


@pytest.mark.parametrize("text", REJECTED_QUERIES)
def test_rejects_unsafe_or_invalid_queries(spark, text):
    with pytest.raises(UnsafeSqlError):
        check_query(spark, text)


def test_batch_validation_matches_per_query_checks(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.assistant.screening._TEXTS_PER_PAGE", 7)
    queries_df = create_df(
        spark,
        "sql_text string",
        *zip([*READ_ONLY_QUERIES, *REJECTED_QUERIES, *REJECTED_QUERIES, None]),
    )
    results = validate_queries(queries_df).collect()
    assert {
        row.sql_text: row.tables_read for row in results
    } == READ_ONLY_QUERIES | dict.fromkeys(REJECTED_QUERIES)
    assert len(results) == len(READ_ONLY_QUERIES) + len(REJECTED_QUERIES)
    assert all(
        row.accepted == (row.sql_text in READ_ONLY_QUERIES) != bool(row.error)
        for row in results
    )


def test_each_distinct_query_is_parsed_once_in_full(spark):
    sql_texts = [
        "Sorry.",
        *(f"SELECT 1 WHERE a = {value}" for value in ("'x'", "'y'", 123)),
    ]
    queries_df = create_df(spark, "sql_text string", *zip(sql_texts * 3))
    with patch(
        "tillhouse.assistant.screening.check_query", wraps=check_query
    ) as check_spy:
        assert validate_queries(queries_df).filter("accepted").count() == 3
    assert sorted(call.args[1] for call in check_spy.call_args_list) == sorted(
        sql_texts
    )


def test_bound_parameters_prevent_sql_injection_and_query_errors_propagate(
    spark, small_sample
):
    for payload in ("x' OR '1'='1", "\\' OR true --", "${spark.app.name}"):
        assert run_sql(spark, "SELECT :v", {"v": payload}).first()[0] == payload
    assert queries.adhoc_segment_revenue(spark, small_sample, "x' OR '1'='1").isEmpty()
    with pytest.raises(SPARK_ERRORS):
        run_sql(spark, "SELECT * FROM warehouse.absent")


def test_files_and_other_namespaces_cannot_be_read(spark, small_sample):
    for relation in (
        f"parquet.`{small_sample}/raw_orders.parquet`",
        "payroll.wages",
        "wages",
    ):
        with pytest.raises(PermissionError):
            run_sql(spark, f"SELECT * FROM {relation}")
    assert run_sql(spark, "WITH Wages AS (SELECT 1) SELECT * FROM wages").count() == 1


@pytest.mark.parametrize(
    "text",
    [
        "SELECT wages.* FROM wages, (WITH wages AS (SELECT 1) SELECT * FROM wages) x",
        "WITH wages AS (SELECT * FROM wages) SELECT * FROM wages",
        "WITH early AS (TABLE wages), wages AS (SELECT 1) SELECT * FROM early",
        "SELECT rank() OVER w FROM range(1) WINDOW w AS (ORDER BY (SELECT 1 FROM wages))",
        "SELECT * FROM IDENTIFIER('wages')",
    ],
)
def test_rejects_obfuscated_references_to_disallowed_tables(spark, text):
    with pytest.raises(PermissionError, match="wages"):
        run_sql(spark, text)


def test_analyzed_plan_is_also_validated(spark, store):
    def run_unvalidated(text):
        return run_sql(spark, ReadOnlyQuery(text, frozenset(), frozenset()))

    store.replace("wages", spark.range(1))
    with pytest.raises(PermissionError, match="wages"):
        run_unvalidated(f"SELECT (SELECT max(id) FROM {store.namespace}.wages)")
    with pytest.raises(UnsafeSqlError):
        run_unvalidated(
            "SELECT try_reflect('java.lang.System', 'setProperty', 'probe', 'ran')"
        )
    assert spark._jvm.System.getProperty("probe") is None


def test_sql_variables_are_not_substituted(spark):
    assert run_sql(spark, "SELECT '${env:HOME}' -- ${x}").first()[0] == "${env:HOME}"
    assert spark.conf.get("spark.sql.variable.substitute") == "true"


def test_table_references_can_be_remapped_to_another_namespace(spark, store):
    store.replace("t", spark.range(3))
    text = """
        WITH RECURSIVE t(n) AS (
            SELECT max(id) FROM`Warehouse`.T UNION ALL SELECT 9 FROM t WHERE n < 9)
        SELECT '🙂 warehouse.t', warehouse.t.id, warehouse.t.*, (SELECT sum(n) FROM t)
        FROM warehouse . t WHERE id = :id AND id IN (FROM IDENTIFIER('warehouse.t'))"""
    result_df = run_sql(spark, text, {"id": 1}, stored_in=store.namespace)
    assert result_df.collect() == [("🙂 warehouse.t", 1, 1, 11)]


def test_sql_queries_are_isolated_from_an_existing_warehouse(
    spark, small_sample, folder
):
    warehouse = CatalogStore(spark, "warehouse", folder)
    try:
        warehouse.replace("fact_orders", spark.range(2))
        revenue_df = queries.adhoc_segment_revenue(spark, small_sample)
        assert_matches_sql(
            revenue_df, render_sql("adhoc_segment_revenue"), small_sample
        )
        assert_answers_match_duckdb(spark, small_sample)
        assert (warehouse.tables(), warehouse.count("fact_orders")) == (
            ["fact_orders"],
            2,
        )
    finally:
        spark.sql("DROP DATABASE warehouse CASCADE")


def test_queries_run_independently_and_write_results(spark, store, folder):
    store.replace("t", spark.range(3))
    table = f"{store.namespace}.t"
    valid_sql = f"SELECT id `a b`, -id `a b`, NULL n, make_interval(1) i FROM {table} ORDER BY 2;"
    expected_statuses = {
        valid_sql: "ok",
        "SELECT array(make_interval(1)), struct(), map(1, struct(NULL)), struct(1 a, 2 A)": "ok",
        f"SELECT 1 / id FROM {table}": "failed",
        f"SELECT margin FROM {table}": "failed",
        f"DROP TABLE {table}": "rejected",
    }
    runs_df = execute_queries(
        create_df(spark, "sql_text string", *zip(expected_statuses)),
        folder,
        store.namespace,
    )
    runs = {row.sql_text: row for row in runs_df.collect()}
    assert {text: run.status for text, run in runs.items()} == expected_statuses
    assert all(bool(run.error) == (run.row_count is None) for run in runs.values())

    result_df = read_result(
        spark, runs[valid_sql].result_folder, runs[valid_sql].column_names
    )
    assert result_df.columns == ["a b", "a b", "n", "i"]
    assert [row[:2] for row in result_df.collect()] == [(2, -2), (1, -1), (0, 0)]
    assert store.read("t").count() == runs[valid_sql].row_count == 3


def test_query_is_cancelled_on_timeout(spark, folder):
    slow_query_df = create_df(
        spark, "sql_text string", ["SELECT max(hash(id)) FROM range(100000000000000)"]
    )
    assert (
        execute_queries(slow_query_df, folder, seconds_each=1).first().status
        == "failed"
    )


def assert_answers_match_duckdb(spark, small_sample):
    answers_df = queries.answer_questions(spark, small_sample)
    questions_sql = (
        f"SELECT session_id, message_no FROM ({render_sql('question_histories')})"
    )
    assert_matches_sql(
        answers_df.select("session_id", "message_no"), questions_sql, small_sample
    )

    audit = {
        row[0]: row
        for row in queries.screen_generated_sql(spark, small_sample).collect()
    }
    outcomes = answers_df.drop("session_id", "message_no").distinct().collect()
    assert {row.status for row in outcomes} == {
        "ok",
        "failed",
        "rejected",
        "unanswered",
    }
    for text, status, row_count, _ in outcomes:
        assert (status == "unanswered") == (text is None)
        assert text is None or audit[text].accepted == (status != "rejected")
        if status == "ok":
            expected = run_in_duckdb(render_sql("warehouse_views") + text, small_sample)
            assert row_count == expected.num_rows


def test_audit_counts_answer_occurrences_and_distinct_sessions(spark):
    chats_df = chats(
        spark, a=["?", " SELECT 1\n", "?", "SELECT 1"], b=["?", "\tSELECT 1", "?", None]
    )
    assert analyst.audit_answers(chats_df).collect() == [("SELECT 1", 3, 2, True, [])]


def test_generates_saves_and_executes_answers_to_pending_questions(spark, folder):
    def respond(messages):
        return (
            500
            if messages[-1]["content"] == "hard"
            else f"```sql\nSELECT {len(messages)}\n```"
        )

    chats_df = chats(
        spark, new=["?"], follow_up=["?", "SELECT 0", "more"], stuck=["hard"], no=[]
    )
    store = ConversationStore(folder / "chats")
    source = analyst.make_service_answer_source(service(respond))
    result_df = analyst.answer_conversations(
        chats_df, source, store, folder / "results"
    )
    assert set(
        result_df.select("session_id", "message_no", "sql_text", "status").collect()
    ) == {
        ("new", 1, "SELECT 2", "ok"),
        ("follow_up", 1, "SELECT 0", "ok"),
        ("follow_up", 3, "SELECT 4", "ok"),
        ("stuck", 1, None, "unanswered"),
    }
    errors_df = result_df.dropna(subset="service_error")
    assert errors_df.select("session_id", "service_error").collect() == [
        ("stuck", "http_error: status 500: busy")
    ]
    message_counts = {
        row.session_id: len(row.messages) for row in store.read().collect()
    }
    assert message_counts == {"new": 2, "follow_up": 4, "stuck": 1, "no": 0}


def test_last_only_skips_earlier_answers(spark, folder):
    chats_df = chats(spark, a=["?", "SELECT 1", "and?", "SELECT 2"])
    store = ConversationStore(folder / "chats")
    source = analyst.saved_answers
    result_df = analyst.answer_conversations(
        chats_df, source, store, folder / "rows", last_only=True
    )
    assert result_df.select("message_no", "sql_text").collect() == [(3, "SELECT 2")]
    assert len(folder.glob("rows/*")) == 1


def test_reply_with_duplicate_json_key_is_parsed_into_a_turn(spark):
    body = '{"id": "a", "id": "b", "choices": [{"message": {"content": "hi"}}, 5]}'
    reply = dict(question="?", status_code=200, reply_body=body)
    reply["chat_opened_at"] = datetime(2018, 1, 1)
    turns_df = get_answered_turns(
        create_df(spark, INPUT_TABLES["service_replies"], reply)
    )
    assert turns_df.first().new_messages == [("user", "?"), ("assistant", "hi")]


def test_each_logged_question_yields_one_turn_or_one_failure_record(spark, store):
    noon = datetime(2018, 1, 1, 12)
    error_body = '{"error": {"message": "slow down"}}'
    replies = [
        (200, '{"choices": [{"message": {"content": "SELECT 1"}}]}'),
        (429, error_body),
        (200, error_body),
        (200, '{"choices": [{"mess'),
        (502, "<html>Bad gateway</html>"),
        (None, None),
    ]
    rows = [
        (n, noon, None, noon, "How many?", *reply) for n, reply in enumerate(replies)
    ]
    non_chat_row = (9, noon, "C1", None, None, 429, error_body)
    log_df = create_df(
        spark, INPUT_TABLES["service_replies"], *rows, *rows, non_chat_row
    )

    assert record_failed_turns(store, log_df.filter("reply_id < 3")).count() == 2
    failures = sorted(record_failed_turns(store, log_df).collect())
    assert {row[1:4] for row in failures} == {
        ("session_20180101_120000", "How many?", noon)
    }
    assert [(row.reply_id, *row[4:]) for row in failures] == [
        (1, 429, "http_error", "slow down"),
        (2, 200, "no_content", "slow down"),
        (3, 200, "malformed", '{"choices": [{"mess'),
        (4, 502, "http_error", "<html>Bad gateway</html>"),
        (5, None, "no_reply", None),
    ]
    assert get_answered_turns(log_df).first().turns_added == len(replies) - len(
        failures
    )


def test_generate_sql_deduplicates_requests_and_returns_only_safe_queries(
    spark, tmp_path
):
    replies = {
        "count": "Here:\n```\nSELECT 1;\n```",
        "wipe": "DROP TABLE t",
        "busy": 429,
    }
    fake_service = service(lambda messages: replies[messages[-1]["content"]], tmp_path)
    chats_df = chats(spark, a=["count"], b=["count", "SELECT 1", "wipe"], c=["busy"])
    generated_df = analyst.generate_sql(chats_df, fake_service)
    rows = {row[:2]: row for row in generated_df.collect()}

    assert {key: row.sql_text for key, row in rows.items()} == {
        ("a", 1): "SELECT 1;",
        ("b", 1): "SELECT 1;",
        ("b", 3): None,
        ("c", 1): None,
    }
    assert (
        rows["a", 1].error is None
        and rows["b", 3].error
        and "429" in rows["c", 1].error
    )
    assert generated_df.count() == 4 and len(list(tmp_path.iterdir())) == 3


def test_request_contains_schema_prompt_and_exact_history(spark, awkward):
    contexts_df = queries.question_contexts(spark, awkward)
    assert_matches_sql(
        contexts_df.drop("request"), render_sql("question_histories"), awkward
    )
    system_message = {"role": "system", "content": analyst.render_schema_briefing()}
    for row in contexts_df.collect():
        history = [message.asDict() for message in row.history]
        assert json.loads(row.request) == {
            "model": "house-text-1",
            "messages": [system_message, *history],
        }
    for table, schema in WAREHOUSE_TABLES.items():
        assert f"warehouse.{table}({schema.names[0]} " in system_message["content"]
    for expected in (
        "warehouse.customer_risk_scores(",
        "'Premium'",
        "'Google Ads'",
        "'High Risk'",
    ):
        assert expected in system_message["content"]


def test_failures_and_timeouts_are_isolated_per_request(spark):
    def respond(messages):
        if messages == "hang":
            time.sleep(30)
        return {"fine": "text", "refused": 429, "hollow": None}[messages]

    kinds = ["fine", "refused", "hollow", "raise", "hang"]
    requests = [(kind, json.dumps({"messages": kind})) for kind in kinds]
    requests_df = create_df(spark, "kind string, request string", *requests)
    replies_df = generate_texts(requests_df, service(respond, timeout_seconds=1))
    assert set(replies_df.collect()) == {
        ("fine", "text", None),
        ("refused", None, "http_error: status 429: busy"),
        ("hollow", None, "no_content: status 200"),
        ("raise", None, "no_reply: KeyError: 'raise'"),
        ("hang", None, "no_reply: no reply in 1 s"),
    }


def test_send_uses_bounded_thread_pool_and_matches_replies_to_requests(spark):
    def post(request, timeout):
        return threading.get_native_id(), request

    texts = [None, "", "twice", "twice", *map(str, range(200))]
    requests_df = create_df(spark, "sent string, request string", *zip(texts, texts))
    echo_service = TextService(post, tasks=1, calls_per_task=3)
    replies = echo_service.send(requests_df).collect()
    assert len(replies) == len(texts)
    assert all((row.reply_body, row.failure) == (row.sent, None) for row in replies)
    assert len({row.status_code for row in replies}) <= 3
    assert echo_service.send(requests_df.limit(0)).isEmpty()


def test_send_continues_after_timeout_or_worker_thread_exit(spark):
    def post(request, timeout):
        if request == "exit":
            raise SystemExit
        # The combined duration of the slow calls exceeds the per-call timeout.
        time.sleep({"late": 1.5, "slow": 0.2}[request])
        return 200, request

    kinds = ["late", "exit"] * 2 + ["slow"] * 8
    requests_df = create_df(spark, "kind string, request string", *zip(kinds, kinds))
    replies_df = TextService(post, timeout_seconds=1, tasks=1, calls_per_task=1).send(
        requests_df
    )
    assert set(replies_df.collect()) == {
        ("slow", 200, "slow", None),
        ("late", None, None, "no reply in 1 s"),
        ("exit", None, None, "no reply in 1 s"),
    }


def test_rereading_explanations_does_not_resend_requests(
    spark, store, awkward, tmp_path
):
    briefings_df = queries.customer_briefings(spark, awkward)
    echo_service = service(lambda messages: messages[0]["content"], tmp_path)
    explanations_df = briefings.explain_risk(store, briefings_df, echo_service)

    expected = {
        row[: len(CUSTOMER_IDENTITY)]: row.briefing for row in briefings_df.collect()
    }
    for row in explanations_df.collect() + explanations_df.collect():
        assert (
            row.explained and expected[row[: len(CUSTOMER_IDENTITY)]] in row.explanation
        )
    calls = [path.read_text() for path in tmp_path.iterdir()]
    assert len(calls) == len(expected) == explanations_df.count()
    assert all(call.startswith('60.0 {"model":"house-text-1"') for call in calls)


def test_incremental_run_reprocesses_only_changed_and_failed_customers(spark, store):
    def explain(respond, **texts):
        schema = ", ".join(
            f"{name} string" for name in (*CUSTOMER_IDENTITY, "briefing")
        )
        briefings_df = create_df(
            spark, schema, *({"name": name, "briefing": b} for name, b in texts.items())
        )
        explanations_df = briefings.explain_risk(store, briefings_df, service(respond))
        return sorted(explanations_df.select("name", "explanation").collect())

    def respond_on_first_run(messages):
        return 429 if "unlucky" in messages[0]["content"] else "old"

    first_run = explain(
        respond_on_first_run, a="same", b="before", c="unlucky", d="gone"
    )
    assert first_run == [("a", "old"), ("b", "old"), ("c", None), ("d", "old")]
    second_run = explain(lambda messages: "new", a="same", b="after", c="unlucky")
    assert second_run == [("a", "old"), ("b", "new"), ("c", "new")]


def test_profile_lookup_by_name_is_case_insensitive(spark, awkward):
    profiles_df = queries.find_customer_profile(spark, awkward, "aNN")
    assert {row.name for row in profiles_df.collect()} == {"Ann"}
    assert queries.find_customer_profile(spark, awkward, "nobody").isEmpty()


def test_conversation_store_is_idempotent_and_handles_out_of_order_saves(
    spark, folder, awkward
):
    inputs = read_inputs(spark, awkward)
    store = ConversationStore(folder)
    first, second, third = split_into_batches(inputs.chat_saves)
    for batch in (third, first, second, first):
        store.save(batch)
    assert_matches_sql(store.read(), render_sql("upsert_chat_sessions"), awkward)

    turns_df = get_answered_turns(inputs.replies)
    assert [store.append(turns_df, "monday") for _ in range(2)] == [True, False]
    store.save(second)
    expected_sql = (
        f"SELECT * EXCLUDE (turns_added) FROM ({render_sql('append_chat_turns')})"
    )
    assert_matches_sql(store.read(), expected_sql, awkward)
