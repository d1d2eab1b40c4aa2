"""Generate, validate and execute SQL for analysts' natural-language questions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.assistant.conversations import (
    ConversationStore,
    get_latest_saves,
    extract_questions,
)
from tillhouse.assistant.replies import generate_texts
from tillhouse.assistant.schema_notes import render_schema_briefing
from tillhouse.assistant.screening import execute_queries, validate_queries
from tillhouse.assistant.service import TextService
from tillhouse.defaults import TEXT_MODEL, WAREHOUSE_NAMESPACE
from tillhouse.functions.messages import (
    ASSISTANT,
    SYSTEM,
    USER,
    append_message,
    message,
    build_request_json,
)
from tillhouse.functions.text import strip_whitespace
from tillhouse.operators.frames import alias_columns, stack
from tillhouse.operators.joins import skew_join
from tillhouse.runtime.paths import SharedPath
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import TEXT

# Takes conversations and returns them with any available answers appended. May add a
# `service_error` column explaining why a conversation's last question was not answered.
AnswerSource = Callable[[DataFrame], DataFrame]

UNANSWERED = "unanswered"

_CODE_FENCE_PATTERN = r"(?s)```(?:[A-Za-z]*[ \t]*\r?\n)?(.*?)```"


def build_sql_request(
    history: Column, model: str = TEXT_MODEL, system_prompt: str | None = None
) -> Column:
    """Build the JSON request to generate SQL for the last question in `history`."""
    system_message = message(SYSTEM, F.lit(system_prompt or render_schema_briefing()))
    return build_request_json(model, F.concat(F.array(system_message), history))


def generate_sql(
    conversations: DataFrame, service: TextService, system_prompt: str | None = None
) -> DataFrame:
    """Return one read-only query (`sql_text`) or an `error` for each question.

    Requests include the conversation history to support follow-up questions, and identical
    histories share one request. SQL is extracted from code fences and validated, but not executed.
    """
    questions = extract_questions(conversations).withColumn(
        "digest", F.sha2(F.to_json("history"), 256)
    )
    requests = (
        questions.select("digest", "history")
        .dropDuplicates(["digest"])
        .select(
            "digest",
            build_sql_request(F.col("history"), service.model, system_prompt).alias(
                "request"
            ),
        )
    )
    sql_text = _extract_sql(F.col("content")).alias("sql_text")
    replies = generate_texts(requests, service).withColumnRenamed("error", "trouble")
    replies = materialize(replies.select("digest", sql_text, "trouble"))
    validated = skew_join(replies, validate_queries(replies), "sql_text").select(
        "digest",
        F.when(F.col("accepted"), F.col("sql_text")).alias("sql_text"),
        F.coalesce("trouble", "error").alias("error"),
    )
    keyed_questions = materialize(
        questions.select("session_id", "message_no", "question", "digest")
    )
    return skew_join(keyed_questions, materialize(validated), "digest").drop("digest")


def saved_answers(conversations: DataFrame) -> DataFrame:
    """Return conversations unchanged, as a no-op `AnswerSource` that uses only saved answers."""
    return conversations


def make_service_answer_source(
    service: TextService, system_prompt: str | None = None
) -> AnswerSource:
    """Create an `AnswerSource` that calls the service for each conversation ending in a question."""

    def append_answers(conversations: DataFrame) -> DataFrame:
        messages = F.col("messages")
        needs_answer = F.try_element_at(messages, F.lit(-1))["role"].eqNullSafe(USER)
        requests = conversations.filter(needs_answer).withColumn(
            "request", build_sql_request(messages, service.model, system_prompt)
        )
        messages_with_answer = append_message(
            messages, ASSISTANT, _extract_sql(F.col("content"))
        )
        updated = generate_texts(requests, service).withColumn(
            "messages",
            F.when(F.col("error").isNull(), messages_with_answer).otherwise(messages),
        )
        updated = updated.select(
            *conversations.columns, F.col("error").alias("service_error")
        )
        return stack([conversations.filter(~needs_answer), updated])

    return append_answers


def answer_conversations(
    saves: DataFrame,
    answer_source: AnswerSource,
    store: ConversationStore,
    results_dir: SharedPath,
    namespace: str = WAREHOUSE_NAMESPACE,
    query_timeout_seconds: float | None = None,
    stored_in: str | None = None,
    last_only: bool = False,
) -> DataFrame:
    """Get SQL for the questions and persist the conversations before executing it.

    Returns one row per question (per conversation if `last_only`) with the columns of
    `execute_queries`. Questions without an answer have status `unanswered`, plus a `service_error`
    if the service request failed. Identical queries run once. A failed query does not affect the
    others, and no query can modify a table.
    """
    conversations = answer_source(get_latest_saves(saves))
    if "service_error" not in conversations.columns:
        conversations = conversations.withColumn(
            "service_error", F.lit(None).cast(TEXT)
        )
    conversations = materialize(conversations)
    store.save(conversations)
    questions = extract_questions(conversations, "service_error")
    questions = (questions.filter("is_last") if last_only else questions).select(
        "session_id",
        "message_no",
        strip_whitespace(F.col("answer")).alias("sql_text"),
        F.when(F.col("is_last"), F.col("service_error")).alias("service_error"),
    )
    outcomes = execute_queries(
        questions, results_dir, namespace, query_timeout_seconds, stored_in
    )
    return skew_join(questions, outcomes, "sql_text").fillna({"status": UNANSWERED})


def audit_answers(
    conversations: DataFrame, namespace: str = WAREHOUSE_NAMESPACE
) -> DataFrame:
    """Return usage and session counts, the validation result and tables read per distinct answer."""
    usage = materialize(
        conversations.select("session_id", F.inline("messages"))
        .filter((F.col("role") == ASSISTANT) & F.col("content").isNotNull())
        .groupBy(strip_whitespace(F.col("content")).alias("sql_text"))
        .agg(*alias_columns(uses=F.count("*"), sessions=F.count_distinct("session_id")))
    )
    return usage.join(validate_queries(usage, namespace).drop("error"), "sql_text")


def _extract_sql(reply: Column) -> Column:
    fenced_sql = F.when(
        reply.rlike(_CODE_FENCE_PATTERN),
        F.regexp_extract(reply, _CODE_FENCE_PATTERN, 1),
    )
    return strip_whitespace(F.coalesce(fenced_sql, reply))
