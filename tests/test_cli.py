"""End-to-end CLI tests using synthetic workbooks and chats and a stub LLM service."""

import io
import json
import shutil
from contextlib import redirect_stderr, redirect_stdout
from datetime import date, datetime
from unittest.mock import patch

import pytest

from tests.support.compare import collect_multiset
from tests.support.spark import create_df
from tests.support.workbooks import build_workbook
from tillhouse.churn.features import customer_features
from tillhouse.churn.model import ChurnModel
from tillhouse.churn.scores import score_with_model
from tillhouse.cli import main
from tillhouse.defaults import AS_OF
from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import coerce_flags, stack
from tillhouse.plans.follow import follow
from tillhouse.plans.stages import open_warehouse
from tillhouse.reports.revenue import category_totals
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.session import pickle_module_by_value
from tillhouse.schemas import CONVERSATIONS, FUNNEL_FLAGS, INPUT_TABLES
from tillhouse.sources.catalog import scratch_namespace

pickle_module_by_value(__name__)

SERVICE = f"--service={__name__}:count_messages"
NOON = datetime(2019, 1, 1, 12)


def count_messages(request, timeout):
    sql = f"SELECT 'saw {len(json.loads(request)['messages'])}'"
    return 200, json.dumps({"choices": [{"message": {"content": sql}}]})


def look_for_example(request, timeout):
    system_prompt = json.loads(request)["messages"][0]["content"]
    sql = "SELECT 'shown'" if "for example 'C0'" in system_prompt else "SELECT 'absent'"
    return 200, json.dumps({"choices": [{"message": {"content": sql}}]})


def overloaded(request, timeout):
    return 429, json.dumps({"error": {"message": "slow down"}})


def create_workbook_folder(folder, **sheets):
    folder.mkdir(parents=True)
    (folder / "book.xlsx").write_bytes(build_workbook(sheets))
    return folder


@pytest.fixture(scope="module")
def tillhouse(spark):
    """Yield a function that runs a CLI command in the test Spark session and returns its output."""

    def run(*args, status=0):
        output = io.StringIO()
        with redirect_stdout(output), redirect_stderr(output):
            assert main(list(map(str, args))) == status, output.getvalue()
        return output.getvalue()

    with patch("tillhouse.cli.build_session", lambda master: spark):
        yield run


@pytest.fixture(scope="module")
def namespace(spark):
    with scratch_namespace(spark) as name:
        yield name


@pytest.fixture(scope="module")
def home(tillhouse, namespace, tmp_path_factory):
    """Build a warehouse from two workbooks and return its --home and --namespace options."""
    root = tmp_path_factory.mktemp("shop")
    customer_ids = [f"C{i}" for i in range(20)]
    orders = [
        [cid, cid, "P", 43400 - 500 * (i % 2), 10] for i, cid in enumerate(customer_ids)
    ]
    new_dir = create_workbook_folder(
        root / "new",
        Customers=[["customer_id", "name"], *zip(customer_ids[1:], customer_ids[1:])],
        Products=[["product_id", "category"], ["P", "Books"]],
        Orders=[
            ["order_id", "customer_id", "product_id", "order_date", "price"],
            *orders,
        ],
        Website_Activity=[["customer_id", "purchase"], ["C1", True], ["C2", 0]],
    )
    old_dir = create_workbook_folder(
        root / "old", Customers=[["customer_id", "name"], ["C0", "Found"]]
    )
    tillhouse(
        "stage",
        "--workbooks",
        new_dir,
        "--older-workbooks",
        old_dir,
        "--to",
        root / "inputs",
    )
    options = f"--home={root}/home", f"--namespace={namespace}"
    tillhouse(
        "run",
        *options,
        "--input",
        root / "inputs",
        "--as-of=2019-01-01",
        "--max-depth=5",
    )
    return options


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    late_records = {
        "raw_orders": {
            "order_id": "late",
            "product_id": "P",
            "order_date": date(2019, 2, 3),
        },
        "website_activity": {"customer_id": "C7", "activity_timestamp": NOON},
        "support_tickets": {"ticket_id": "T", "customer_id": "C7"},
        "chat_saves": {"session_id": "late chat", "started_at": NOON, "messages": []},
    }
    for table, row in late_records.items():
        create_df(spark, INPUT_TABLES[table], row).write.parquet(str(root / table))
    create_workbook_folder(
        root / "workbooks", Website_Activity=[["session_id"], ["late visit"]]
    )
    return root


def test_reports_and_sql_include_backfilled_and_scored_customers(
    tillhouse, home, namespace
):
    assert "200.00" in tillhouse("dashboard", *home)
    lookup_sql = (
        f"SELECT name FROM {namespace}.customer_risk_scores WHERE customer_id = :id"
    )
    assert "Found" in tillhouse("sql", *home, lookup_sql, "--value", "id", "C0")
    assert "read-only" in tillhouse(
        "sql", *home, f"DROP TABLE {namespace}.dim_date", status=1
    )


def test_explain_ask_and_answer_commands(spark, tillhouse, home, tmp_path):
    assert tillhouse("explain", *home, SERVICE, "--name", "found").count("saw 1") == 1
    assert "|saw 2" in tillhouse("ask", *home, SERVICE, "How many?")
    assert "|saw 4" in tillhouse("ask", *home, SERVICE, "--follow-up", "And now?")
    throttled_service = f"--service={__name__}:overloaded"
    assert "429: slow down" in tillhouse(
        "ask", *home, throttled_service, "--follow-up", "More?", status=1
    )

    chats_path = str(tmp_path / "chats")
    create_df(
        spark, CONVERSATIONS, ("session", NOON, [("user", "How many?")])
    ).write.parquet(chats_path)
    assert "|ok" in tillhouse("answer", *home, SERVICE, "--chats", chats_path)


def test_ask_includes_published_schema_context(tillhouse, home):
    assert "refers to dim_customer.customer_key" in tillhouse(
        "brief", *home, "--rows=200"
    )
    assert "|shown" in tillhouse(
        "ask", *home, f"--service={__name__}:look_for_example", "Who?"
    )


def test_recording_unanswered_questions_is_idempotent(spark, tillhouse, home, tmp_path):
    log_path = str(tmp_path / "log")
    failed_reply = (1, NOON, None, NOON, "Why?", *overloaded("", 0))
    create_df(spark, INPUT_TABLES["service_replies"], failed_reply).write.parquet(
        log_path
    )
    for _ in range(2):
        assert (
            tillhouse("unanswered", *home, "--replies", log_path).count("slow down")
            == 1
        )


def test_merge_writes_orders_to_final_fact_table(tillhouse, home, namespace, tmp_path):
    orders = [
        ["order_id", "product_id", "order_date", "quantity"],
        ["new", "P", 43400, 77],
    ]
    workbook_dir = create_workbook_folder(tmp_path / "in", Orders=orders)
    assert tillhouse("merge", *home, "--workbooks", workbook_dir).count("_final") == 1
    assert "|77" in tillhouse(
        "sql", *home, f"SELECT quantity FROM {namespace}.fact_orders_final"
    )


@pytest.mark.parametrize(
    "job, expected",
    [
        ("workbook_sessions", "late visit"),
        ("final_orders", "20190203"),
        ("daily_funnel", "2019-01-01"),
        ("ticket_quality", "T12"),
        ("conversations", "late chat"),
    ],
)
def test_streaming_job_ingests_from_landing_folder(
    tillhouse, home, landing, job, expected
):
    assert expected in tillhouse("follow", job, *home, "--landing", landing)


@pytest.mark.parametrize("job", ["risk_scores", "customer_figures", "category_revenue"])
def test_streaming_matches_batch_over_history_and_late_files(
    spark, home, namespace, landing, tmp_path, job
):
    root = SharedPath(spark, home[0].removeprefix("--home="))
    store = open_warehouse(spark, str(root), namespace)
    landing_dir = SharedPath(spark, str(tmp_path))

    def assert_matches_batch(orders, tickets, activity):
        features_df = customer_features(
            store.read("dim_customer"), orders, tickets, activity, AS_OF
        )
        monthly_df = orders.withColumn("order_month", month_start(orders.order_date))
        expected_df = {
            "risk_scores": score_with_model(
                ChurnModel.load(str(root / "model")), features_df
            ),
            "customer_figures": features_df,
            "category_revenue": category_totals(
                monthly_df, store.read("dim_product"), "order_month"
            ),
        }[job]
        actual_df = follow(job, store, root, landing_dir)
        assert collect_multiset(
            actual_df.dropna(subset=actual_df.columns[0])
        ) == collect_multiset(expected_df.select(*actual_df.columns))

    fact_tables = ("fact_orders", "fact_support_tickets", "fact_customer_activity")
    history_dfs = [store.read(table) for table in fact_tables]
    assert_matches_batch(*history_dfs)
    shutil.copytree(landing, tmp_path, dirs_exist_ok=True)
    late_tables = ("raw_orders", "support_tickets", "website_activity")
    late_dfs = (spark.read.parquet(str(tmp_path / table)) for table in late_tables)
    coerced_dfs = (coerce_flags(df, {*FUNNEL_FLAGS} & {*df.columns}) for df in late_dfs)
    assert_matches_batch(*map(stack, zip(history_dfs, coerced_dfs)))


def test_queries_can_be_listed_run_and_saved(spark, tillhouse, small_sample, tmp_path):
    assert "revenue_by_city: The 15 cities" in tillhouse("list")
    output_path = tmp_path / "cities"
    tillhouse(
        "query", "revenue_by_city", "--input", small_sample, "--save", output_path
    )
    assert spark.read.parquet(str(output_path)).count() == 15
    assert "no query" in tillhouse(
        "query", "revenue", "--input", small_sample, status=1
    )
