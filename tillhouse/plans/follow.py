"""Streaming jobs that read from a landing folder and use the batch pipeline's warehouse and model.

New Parquet files for an input table arrive in `<landing>/<table>`, and workbooks in
`<landing>/workbooks`. Each job stores its tables and checkpoint in `<home>/live/<job>`. Totals,
rule results and scores are bootstrapped from the warehouse facts when the job first starts, so
only land records that are not already in the warehouse.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.assistant.conversations import ConversationStore
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.folders import list_empty_files, stream_files
from tillhouse.sources.generations import Generations
from tillhouse.sources.inputs import Inputs
from tillhouse.sources.store import TableStore
from tillhouse.streaming.activity import DailyFunnel, WorkbookSessions
from tillhouse.streaming.chats import conversation_job
from tillhouse.streaming.customers import CustomerFeaturesJob, ChurnScoringJob
from tillhouse.streaming.job import StreamJob, read_parquet_stream
from tillhouse.streaming.orders import CategoryRevenueJob, ConformOrdersJob
from tillhouse.streaming.tickets import TicketQualityJob
from tillhouse.warehouse.conform import ORDERS, load_key_maps

# A streaming job and a function that reads its output table.
JobWithReader = tuple[StreamJob, Callable[[], DataFrame]]

FILES_PER_BATCH = 10_000

_WAREHOUSE_TABLE_BY_INPUT = {
    "raw_orders": "fact_orders",
    "website_activity": "fact_customer_activity",
    "support_tickets": "fact_support_tickets",
}


@dataclass(frozen=True)
class _JobContext:
    store: TableStore
    home: SharedPath
    landing: SharedPath
    folder: SharedPath
    files_per_batch: int

    @property
    def output(self) -> SharedPath:
        return self.folder / "tables"

    @property
    def arrivals(self) -> Inputs:
        """Input streams of new files in the landing folder."""
        return Inputs(lambda table: self._stream(self.inbox(table), table))

    @property
    def streams(self) -> Inputs:
        """Input streams that union the job's initial warehouse snapshot with new files."""
        return Inputs(
            lambda table: self._history(table).union(self.arrivals.read(table))
        )

    def inbox(self, name: str) -> SharedPath:
        return (self.landing / name).make_folder()

    def _stream(self, folder: SharedPath, table: str) -> DataFrame:
        return read_parquet_stream(folder, INPUT_TABLES[table], self.files_per_batch)

    def _history(self, table: str) -> DataFrame:
        # Stream from a snapshot because the warehouse files change on every reload.
        snapshot = Generations(self.folder / "history" / table, kept=1)
        if not snapshot.count():
            input_cols = (
                F.col(field.name).cast(field.dataType) for field in INPUT_TABLES[table]
            )
            snapshot.write(
                self.store.read(_WAREHOUSE_TABLE_BY_INPUT[table]).select(*input_cols)
            )
        return self._stream(snapshot.folder(0), table)


def _build_workbook_sessions_job(site: _JobContext) -> JobWithReader:
    sink = WorkbookSessions(site.output)
    landing_dir = site.inbox("workbooks")
    sink.record_empty(list_empty_files(landing_dir))
    return sink.job(stream_files(landing_dir, site.files_per_batch)), sink.read


def _build_final_orders_job(site: _JobContext) -> JobWithReader:
    sink = ConformOrdersJob(site.output)
    return sink.job(site.arrivals.orders, load_key_maps(site.store, ORDERS)), sink.read


def _build_category_revenue_job(site: _JobContext) -> JobWithReader:
    sink = CategoryRevenueJob(site.output)
    return sink.job(site.streams.orders, site.store.read("dim_product")), sink.read


def _build_customer_metrics_job(site: _JobContext) -> JobWithReader:
    sink = CustomerFeaturesJob(site.output)
    streams = site.streams
    return sink.job(streams.orders, streams.tickets, streams.activity), sink.read


def _build_daily_funnel_job(site: _JobContext) -> JobWithReader:
    sink = DailyFunnel(site.output)
    return sink.job(site.streams.activity), sink.read


def _build_ticket_quality_job(site: _JobContext) -> JobWithReader:
    sink = TicketQualityJob(site.output)
    return sink.job(site.streams.tickets, site.store.read("dim_customer")), sink.read


def _build_conversations_job(site: _JobContext) -> JobWithReader:
    sink = ConversationStore(site.output)
    return conversation_job(site.arrivals.chat_saves, sink), sink.read


def _build_risk_scores_job(site: _JobContext) -> JobWithReader:
    sink = ChurnScoringJob(site.output)
    streams = site.streams
    customers = site.store.read("dim_customer")
    model_path = str(site.home / "model")
    return sink.job(streams.tickets, streams.activity, customers, model_path), sink.read


STREAM_JOBS: dict[str, Callable[[_JobContext], JobWithReader]] = {
    "workbook_sessions": _build_workbook_sessions_job,
    "final_orders": _build_final_orders_job,
    "category_revenue": _build_category_revenue_job,
    "customer_figures": _build_customer_metrics_job,
    "daily_funnel": _build_daily_funnel_job,
    "ticket_quality": _build_ticket_quality_job,
    "conversations": _build_conversations_job,
    "risk_scores": _build_risk_scores_job,
}


def follow(
    job_name: str,
    store: TableStore,
    home: SharedPath,
    landing: SharedPath,
    trigger_interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Run a streaming job on all available input and return its output table.

    With a `trigger_interval` such as "5 minutes", the job keeps running until it is stopped.
    """
    job_dir = home / "live" / job_name
    job, read_output = STREAM_JOBS[job_name](
        _JobContext(store, home, landing, job_dir, files_per_batch)
    )
    if trigger_interval is None:
        job.catch_up(job_dir / "checkpoint")
    else:
        job.run(job_dir / "checkpoint", processingTime=trigger_interval)
    return read_output()
