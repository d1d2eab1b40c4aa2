"""Command-line interface with one subcommand per job. Each prints the DataFrame its job returns."""

import argparse
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.assistant import analyst, briefings
from tillhouse.assistant.conversations import (
    ConversationStore,
    record_failed_turns,
    append_question,
)
from tillhouse.assistant.safe_sql import run_sql
from tillhouse.assistant.schema_notes import get_current_briefing, publish_briefing
from tillhouse.assistant.screening import OK, read_result
from tillhouse.assistant.service import TextService
from tillhouse.churn.model import ForestSettings
from tillhouse.defaults import SEED, TEXT_MODEL, WAREHOUSE_NAMESPACE
from tillhouse.plans.dashboard import refresh_reports
from tillhouse.plans.follow import FILES_PER_BATCH, STREAM_JOBS, follow
from tillhouse.plans.stages import STAGES, open_warehouse, run_stages
from tillhouse.queries import discover_queries
from tillhouse.runtime.jobs import summarize_error, log
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.session import build_session
from tillhouse.schemas import CONVERSATIONS, SCORES_TABLE, SERVICE_REPLIES
from tillhouse.sources.catalog import CatalogStore, scratch_store
from tillhouse.sources.database import DatabaseStore
from tillhouse.sources.folders import read_files
from tillhouse.sources.inputs import input_path
from tillhouse.sources.workbooks import read_sheet
from tillhouse.warehouse import transfer
from tillhouse.warehouse.conform import ORDERS, conform_facts
from tillhouse.warehouse.repair import merge_orders
from tillhouse.warehouse.staging import (
    SHEETS,
    archived_customers,
    stage_workbooks,
    read_staged_inputs,
)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.job(build_session(options.master), options).show(
            options.rows, truncate=False
        )
    except (AnalysisException, OSError, ValueError) as error:
        print(f"tillhouse: {summarize_error(error)}", file=sys.stderr)
        return 1
    return 0


def _stage(spark: SparkSession, options: Options) -> DataFrame:
    """Turn a folder of workbooks into a new folder of input tables."""
    with scratch_store(spark) as store:
        status_df = stage_workbooks(
            store, read_files(SharedPath(spark, options.workbooks))
        )
        tables = read_staged_inputs(store).sheets()
    if options.older_workbooks:
        older_files = read_files(SharedPath(spark, options.older_workbooks))
        tables["archived_customers"] = archived_customers(older_files)
    for name, df in tables.items():
        df.write.parquet(input_path(options.to, name))
    return status_df


def _run(spark: SparkSession, options: Options) -> DataFrame:
    """Load, conform, validate, build features, train and score; or resume doing so."""
    return run_stages(
        spark,
        options.input,
        options.home,
        options.as_of,
        options.seed,
        options.namespace,
        options.stop_after,
        options.afresh,
        options.max_depth,
    )


def _dashboard(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh the report tables from the warehouse and its published scores."""
    store = _get_warehouse(spark, options)
    target = CatalogStore(
        spark, f"{store.namespace}_reports", f"{options.home}/reports"
    )
    return refresh_reports(store.read, store.read(SCORES_TABLE), target)


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run one read-only query on the warehouse."""
    return run_sql(
        spark,
        options.text,
        dict(options.value),
        _get_warehouse(spark, options).namespace,
    )


def _explain(spark: SparkSession, options: Options) -> DataFrame:
    """Have a text service explain customers' churn risk."""
    store = _get_warehouse(spark, options)
    scores_df = store.read(SCORES_TABLE)
    if options.name is not None:
        scores_df = briefings.filter_customers_by_name(scores_df, options.name)
    briefings_df = briefings.build_briefings(
        scores_df, store.read("fact_support_tickets")
    )
    return briefings.explain_risk(
        store, briefings_df, TextService(options.service, options.model)
    )


def _brief(spark: SparkSession, options: Options) -> DataFrame:
    """Profile the warehouse, so that `ask` and `answer` can show the service what ids look like."""
    store = _get_warehouse(spark, options)
    return publish_briefing(
        store, _get_briefing_folder(spark, options), store.namespace
    )


def _answer(spark: SparkSession, options: Options) -> DataFrame:
    """Have a text service write SQL for the open questions of saved chats, and run it."""
    return _answer_conversations(
        spark.read.schema(CONVERSATIONS).parquet(options.chats), options
    )


def _ask(spark: SparkSession, options: Options) -> DataFrame:
    """Ask one question in plain language and get the rows that answer it."""
    history_df = _get_conversation_store(spark, options).read()
    conversation_df = append_question(
        history_df, options.question, datetime.now(), options.follow_up
    )
    answer = _answer_conversations(conversation_df, options, last_only=True).first()
    log.info("%s: %s", answer.session_id, answer.sql_text)
    if answer.status != OK:
        raise ValueError(f"{answer.status}: {answer.error or answer.service_error}")
    return read_result(spark, answer.result_folder, answer.column_names)


def _unanswered(spark: SparkSession, options: Options) -> DataFrame:
    """Record the questions that got no SQL, from a log of the text service's replies."""
    namespace = f"{_get_warehouse(spark, options).namespace}_assistant"
    store = CatalogStore(spark, namespace, f"{options.home}/assistant")
    return record_failed_turns(
        store, spark.read.schema(SERVICE_REPLIES).parquet(options.replies)
    )


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge new and corrected orders from late workbooks, and rebuild the final orders."""
    store = _get_warehouse(spark, options)
    files = read_files(SharedPath(spark, options.workbooks))
    merge_orders(store, read_sheet(files, SHEETS["raw_orders"]))
    return conform_facts(store, facts=[ORDERS])


def _follow(spark: SparkSession, options: Options) -> DataFrame:
    """Keep one table current from the files that land in a folder."""
    home = SharedPath(spark, options.home)
    landing = SharedPath(spark, options.landing)
    store = _get_warehouse(spark, options)
    return follow(
        options.name, store, home, landing, options.every, options.files_per_batch
    )


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Export every warehouse table to a folder of its own."""
    return transfer.export_tables(
        _get_warehouse(spark, options), options.to, options.format
    )


def _migrate(spark: SparkSession, options: Options) -> DataFrame:
    """Copy the warehouse and its scores to a relational database."""
    store = _get_warehouse(spark, options)
    credentials = (
        json.loads(options.credentials.read_text()) if options.credentials else {}
    )
    target = DatabaseStore(spark, options.url, store.namespace, credentials)
    return transfer.copy_tables(store, target)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run one ready-made query on a folder of input tables."""
    query = discover_queries().get(options.name)
    if query is None:
        raise ValueError(
            f"there is no query {options.name!r}; the command `list` shows them all"
        )
    result_df = query(spark, options.input)
    if options.save is None:
        return result_df
    result_df.write.parquet(options.save)
    return spark.read.parquet(options.save)


def _get_warehouse(spark: SparkSession, options: Options) -> CatalogStore:
    if not SharedPath(spark, options.home).exists():
        raise FileNotFoundError(
            f"there is no warehouse under {options.home}; `run` builds one"
        )
    return open_warehouse(spark, options.home, options.namespace)


def _get_conversation_store(spark: SparkSession, options: Options) -> ConversationStore:
    return ConversationStore(SharedPath(spark, options.home) / "conversations")


def _get_briefing_folder(spark: SparkSession, options: Options) -> SharedPath:
    return SharedPath(spark, options.home) / "briefings"


def _answer_conversations(
    conversations_df: DataFrame, options: Options, last_only: bool = False
) -> DataFrame:
    spark = conversations_df.sparkSession
    store = _get_warehouse(spark, options)
    answer_source = analyst.make_service_answer_source(
        TextService(options.service, options.model),
        get_current_briefing(
            store, _get_briefing_folder(spark, options), store.namespace
        ),
    )
    return analyst.answer_conversations(
        conversations_df,
        answer_source,
        _get_conversation_store(spark, options),
        SharedPath(spark, options.home) / "answers",
        store.namespace,
        options.seconds_each,
        last_only=last_only,
    )


def _imported(name: str) -> object:
    try:
        return pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    session.add_argument(
        "--rows", type=int, default=60, help="how many result rows to print"
    )
    home = argparse.ArgumentParser(add_help=False)
    home.add_argument(
        "--home", required=True, help="the folder of the warehouse, model and scores"
    )
    home.add_argument(
        "--namespace", default=WAREHOUSE_NAMESPACE, help="its name in the catalog"
    )
    service = argparse.ArgumentParser(add_help=False)
    service.add_argument(
        "--service", required=True, type=_imported, metavar="MODULE:FUNCTION"
    )
    service.add_argument("--model", default=TEXT_MODEL)

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        job: Callable[[SparkSession, Options], DataFrame],
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        name = job.__name__.lstrip("_")
        help_text = job.__doc__
        subparser = subparsers.add_parser(
            name, parents=[*parents, session], help=help_text, description=help_text
        )
        subparser.set_defaults(job=job)
        return subparser

    stage = add_command(_stage)
    stage.add_argument("--workbooks", required=True, help="a folder of .xlsx files")
    stage.add_argument(
        "--older-workbooks", help="a folder of older ones, for customer backfills"
    )
    stage.add_argument(
        "--to", required=True, help="the folder of input tables to create"
    )

    run = add_command(_run, home)
    run.add_argument("--input", required=True, help="a folder of input tables")
    run.add_argument(
        "--as-of", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    run.add_argument("--seed", type=int, default=SEED)
    run.add_argument(
        "--max-depth", type=int, default=ForestSettings.max_depth, help="of the trees"
    )
    run.add_argument("--stop-after", choices=STAGES)
    run.add_argument(
        "--afresh", action="store_true", help="begin a new run instead of resuming"
    )

    add_command(_dashboard, home)

    sql = add_command(_sql, home)
    sql.add_argument("text")
    sql.add_argument(
        "--value", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )

    add_command(_explain, home, service).add_argument(
        "--name", help="only the customers of this name"
    )

    add_command(_brief, home)

    ask = add_command(_ask, home, service)
    answer = add_command(_answer, home, service)
    ask.add_argument("question")
    ask.add_argument(
        "--follow-up", action="store_true", help="continue the most recent chat"
    )
    answer.add_argument(
        "--chats", required=True, help="Parquet files of saved conversations"
    )
    for command in (ask, answer):
        command.add_argument(
            "--seconds-each", type=float, help="cancel a query that runs longer"
        )

    unanswered = add_command(_unanswered, home)
    unanswered.add_argument(
        "--replies", required=True, help="Parquet files of logged replies"
    )

    add_command(_merge, home).add_argument(
        "--workbooks", required=True, help="a folder of .xlsx files"
    )

    stream = add_command(_follow, home)
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="a folder with one subfolder per input"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)

    export = add_command(_export, home)
    export.add_argument("--to", required=True)
    export.add_argument("--format", choices=transfer.EXPORT_FORMATS, default="csv")

    migrate = add_command(_migrate, home)
    migrate.add_argument("--url", required=True, help="the database's JDBC address")
    migrate.add_argument(
        "--credentials", type=Path, help="a JSON file of connection properties"
    )

    query = add_command(_query)
    query.add_argument("name")
    query.add_argument("--input", required=True, help="a folder of input tables")
    query.add_argument(
        "--save", help="a new folder to keep the whole result in, as Parquet"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser
