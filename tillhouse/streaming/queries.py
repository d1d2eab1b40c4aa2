"""Entry points that replay an input folder through a streaming job and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.assistant.conversations import ConversationStore
from tillhouse.churn.queries import train_churn_model
from tillhouse.sources.catalog import scratch_store
from tillhouse.sources.folders import stream_files, filter_empty_files
from tillhouse.sources.inputs import read_inputs
from tillhouse.streaming.activity import DailyFunnel, WorkbookSessions
from tillhouse.streaming.chats import conversation_job
from tillhouse.streaming.customers import CustomerFeaturesJob, ChurnScoringJob
from tillhouse.streaming.orders import CategoryRevenueJob, ConformOrdersJob
from tillhouse.streaming.replay import StreamReplayer
from tillhouse.streaming.tickets import TicketQualityJob
from tillhouse.warehouse.conform import ORDERS, load_key_maps
from tillhouse.warehouse.load import load_tables


def stream_workbook_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load web sessions from workbooks as they land in a folder, each file exactly once."""
    replayer = StreamReplayer(spark)
    workbooks = read_inputs(spark, data_dir).workbooks
    landing_folder = replayer.files(workbooks)
    sessions = WorkbookSessions(replayer.folder / "output")
    replayer.run(sessions.job(replayer.as_given(stream_files(landing_folder))))
    sessions.record_empty(filter_empty_files(workbooks).select("file_path"))
    return sessions.read()


def stream_conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve keys for incoming orders and append them to the final fact or the rejects table."""
    inputs = read_inputs(spark, data_dir)
    replayer = StreamReplayer(spark)
    orders = ConformOrdersJob(replayer.folder / "output")
    with scratch_store(spark) as store:
        load_tables(store, inputs, tables=["dim_customer", "dim_product"])
        replayer.run(
            orders.job(replayer.table(inputs.orders), load_key_maps(store, ORDERS))
        )
    return orders.read()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly revenue per product category as orders arrive."""
    inputs = read_inputs(spark, data_dir)
    replayer = StreamReplayer(spark)
    revenue = CategoryRevenueJob(replayer.folder / "output")
    replayer.run(revenue.job(replayer.table(inputs.orders), inputs.products))
    return revenue.read()


def stream_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each customer's features from the order, ticket and web activity streams."""
    inputs = read_inputs(spark, data_dir)
    replayer = StreamReplayer(spark)
    features = CustomerFeaturesJob(replayer.folder / "output")
    replayer.run(
        features.job(
            *map(replayer.table, (inputs.orders, inputs.tickets, inputs.activity))
        )
    )
    return features.read().select(
        "customer_id",
        "total_orders",
        "total_spent",
        "last_order_date",
        "ticket_count",
        "avg_satisfaction",
        "escalated_tickets",
        "total_sessions",
        "online_purchases",
    )


def stream_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily funnel counts per device from a session stream that may contain duplicates."""
    replayer = StreamReplayer(spark)
    funnel = DailyFunnel(replayer.folder / "output")
    replayer.run(funnel.job(replayer.table(read_inputs(spark, data_dir).activity)))
    return funnel.read()


def stream_ticket_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the ticket quality rules incrementally, including uniqueness across batches."""
    inputs = read_inputs(spark, data_dir)
    replayer = StreamReplayer(spark)
    quality = TicketQualityJob(replayer.folder / "output")
    replayer.run(quality.job(replayer.table(inputs.tickets), inputs.customers))
    return quality.read()


def stream_chat_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the conversation store from save events that may be late or duplicated."""
    replayer = StreamReplayer(spark)
    store = ConversationStore(replayer.folder / "output")
    replayer.run(
        conversation_job(replayer.table(read_inputs(spark, data_dir).chat_saves), store)
    )
    return store.read(with_save_counts=True)


def stream_rescore_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the churn model, then rescore customers as tickets and sessions arrive."""
    inputs = read_inputs(spark, data_dir)
    replayer = StreamReplayer(spark)
    train_churn_model(spark, data_dir, folder=replayer.folder)
    scores = ChurnScoringJob(replayer.folder / "output")
    tickets = replayer.table(inputs.tickets)
    activity = replayer.table(inputs.activity)
    replayer.run(
        scores.job(tickets, activity, inputs.customers, str(replayer.folder / "model"))
    )
    return scores.read()
