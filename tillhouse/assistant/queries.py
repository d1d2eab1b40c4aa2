"""Entry points that run the briefing, conversation and SQL jobs on an input directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.assistant import analyst, briefings, conversations
from tillhouse.assistant.conversations import ConversationStore
from tillhouse.assistant.replies import get_latest_explanations, parse_replies
from tillhouse.assistant.safe_sql import run_sql
from tillhouse.assistant.schema_notes import publish_briefing
from tillhouse.churn.scores import SCORE_COLUMNS, score_by_recency
from tillhouse.defaults import AS_OF
from tillhouse.operators.frames import quote_identifier
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import materialize, create_scratch_folder
from tillhouse.schemas import SCORES_TABLE
from tillhouse.sources.catalog import scratch_store, scratch_views
from tillhouse.sources.inputs import input_path, read_inputs
from tillhouse.streaming.replay import split_into_batches
from tillhouse.warehouse.load import load_tables

# Pre-aggregate orders before each join to avoid skew from high-volume customers or products.
SEGMENT_REVENUE_SQL = """
WITH members AS (
    SELECT DISTINCT customer_id FROM warehouse.dim_customer WHERE segment = :segment
),
baskets AS (
    SELECT customer_id, product_id, SUM(price) AS revenue, COUNT(order_id) AS orders
    FROM warehouse.fact_orders
    GROUP BY customer_id, product_id
),
sold AS (
    SELECT product_id, SUM(revenue) AS revenue, SUM(orders) AS orders
    FROM baskets JOIN members USING (customer_id)
    GROUP BY product_id
),
listed AS (
    SELECT product_id, category, COUNT(*) AS copies
    FROM warehouse.dim_product
    GROUP BY product_id, category
)
SELECT category,
       CAST(SUM(revenue * copies) AS DECIMAL(28, 2)) AS total_revenue,
       SUM(orders * copies) AS total_orders
FROM sold JOIN listed USING (product_id)
GROUP BY category
"""


def find_customer_profile(
    spark: SparkSession,
    data_dir: str,
    name: str = "émbrel TOLVASKÉ",
    as_of: date = AS_OF,
) -> DataFrame:
    """Look up customers by case-insensitive name, with their risk metrics and first five tickets."""
    inputs = read_inputs(spark, data_dir)
    matched_customers = materialize(
        briefings.filter_customers_by_name(inputs.customers, name)
    )
    customer_ids = matched_customers.select("customer_id").distinct()
    orders = skew_join(inputs.orders, customer_ids, "customer_id", how="left_semi")
    tickets = skew_join(inputs.tickets, customer_ids, "customer_id", how="left_semi")
    return briefings.build_customer_profiles(
        score_by_recency(matched_customers, orders, as_of, tickets), tickets
    )


def customer_briefings(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build a text briefing with profile, order history and support history for every customer."""
    inputs = read_inputs(spark, data_dir)
    scores = score_by_recency(inputs.customers, inputs.orders, as_of, inputs.tickets)
    return briefings.build_briefings(scores, inputs.tickets, inputs.customers)


def parse_service_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generated text or failure reason for each logged reply."""
    replies = parse_replies(read_inputs(spark, data_dir).replies)
    return replies.select("reply_id", "outcome", "content", "error_message").distinct()


def latest_risk_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest logged explanation and failed request count."""
    return get_latest_explanations(read_inputs(spark, data_dir).replies)


def upsert_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all saves into a conversation store in batches and return its contents."""
    store = ConversationStore(create_scratch_folder(spark, "conversations"))
    for batch in split_into_batches(read_inputs(spark, data_dir).chat_saves):
        store.save(batch)
    return store.read()


def append_chat_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append newly answered questions to the conversation store and return its contents."""
    inputs = read_inputs(spark, data_dir)
    store = ConversationStore(create_scratch_folder(spark, "conversations"))
    store.save(inputs.chat_saves)
    turns = materialize(conversations.get_answered_turns(inputs.replies))
    store.append(turns, delivery_id="service_replies")
    with_turn_counts = store.read().join(
        turns.select("session_id", "turns_added"), "session_id", "left"
    )
    return with_turn_counts.fillna({"turns_added": 0})


def unanswered_questions(
    spark: SparkSession, data_dir: str, reply_log: DataFrame | None = None
) -> DataFrame:
    """Record every question for which the text service returned no SQL, with its status and error.

    `reply_log` defaults to the service reply log in `data_dir`.
    """
    if reply_log is None:
        reply_log = read_inputs(spark, data_dir).replies
    with scratch_store(spark) as store:
        return conversations.record_failed_turns(store, reply_log)


def latest_chat_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently saved conversation."""
    return conversations.get_latest_conversation(
        read_inputs(spark, data_dir).chat_saves
    )


def chat_session_recaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's save time, question count and last five questions."""
    return conversations.summarize_conversations(_load_conversations(spark, data_dir))


def build_schema_briefing(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    folder: SharedPath | None = None,
) -> DataFrame:
    """Describe every column of a freshly loaded and scored warehouse for the SQL assistant.

    The full briefing is published to `folder`. It does not depend on the score values, so
    customers are scored by recency, which requires no model.
    """
    inputs = read_inputs(spark, data_dir)
    scores = score_by_recency(inputs.customers, inputs.orders, as_of, inputs.tickets)
    with scratch_store(spark) as warehouse:
        load_tables(warehouse, inputs)
        warehouse.replace(SCORES_TABLE, scores.select(*SCORE_COLUMNS))
        return publish_briefing(
            warehouse, folder or create_scratch_folder(spark, "briefings")
        )


def question_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversation history and SQL generation request for each question."""
    request = analyst.build_sql_request(F.col("history")).alias("request")
    questions = conversations.extract_questions(_load_conversations(spark, data_dir))
    return questions.select("session_id", "message_no", "history", request)


def screen_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved answers are a single read-only query and the warehouse tables they read."""
    return analyst.audit_answers(_load_conversations(spark, data_dir))


def answer_questions(
    spark: SparkSession,
    data_dir: str,
    answer_source: analyst.AnswerSource = analyst.saved_answers,
) -> DataFrame:
    """Execute each question's SQL against a freshly loaded warehouse and report its status."""
    inputs = read_inputs(spark, data_dir)
    folder = create_scratch_folder(spark, "answers")
    with scratch_store(spark) as warehouse:
        load_tables(warehouse, inputs)
        outcomes = analyst.answer_conversations(
            inputs.chat_saves,
            answer_source,
            ConversationStore(folder / "chats"),
            folder / "results",
            stored_in=warehouse.namespace,
        )
    return outcomes.select(
        "session_id", "message_no", "sql_text", "status", "row_count", "error"
    )


def adhoc_segment_revenue(
    spark: SparkSession, data_dir: str, segment: str = "Premium"
) -> DataFrame:
    """Compute revenue by category for one customer segment using a parameterized SQL query."""
    source_by_table = {
        "fact_orders": "raw_orders",
        "dim_product": "raw_products",
        "dim_customer": "raw_customers",
    }
    tables = {
        table: f"parquet.{quote_identifier(str(SharedPath(spark, input_path(data_dir, source))))}"
        for table, source in source_by_table.items()
    }
    with scratch_views(spark, tables) as scratch_namespace:
        return run_sql(
            spark,
            SEGMENT_REVENUE_SQL,
            {"segment": segment},
            stored_in=scratch_namespace,
        )


def _load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    return conversations.get_latest_saves(read_inputs(spark, data_dir).chat_saves)
