"""Store and query analysts' conversations with the SQL assistant.

Each save is a full snapshot of a conversation. Despite its name, `started_at` is the save timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.assistant.replies import OK, parse_replies
from tillhouse.functions.messages import (
    ASSISTANT,
    USER,
    append_message,
    last_user_messages,
    message,
    questions_asked,
    session_id,
)
from tillhouse.operators.frames import alias_columns, stack
from tillhouse.runtime.jobs import create_local_df
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import CONVERSATIONS, LONG, MESSAGES, TIMESTAMP, build_schema
from tillhouse.sources.incremental import KeyedTable
from tillhouse.sources.store import TableStore

UNANSWERED_TABLE = "unanswered_questions"


class ConversationStore:
    """A table holding the latest save of each session.

    The latest save is kept regardless of arrival order or batching, so stale or duplicate saves
    do not change a conversation. An interrupted write leaves the previous version readable.
    """

    def __init__(self, folder: SharedPath) -> None:
        self._table = KeyedTable(
            folder,
            build_schema(CONVERSATIONS, saves_seen=LONG),
            lambda dfs: get_latest_saves(
                stack(dfs), F.sum("saves_seen").alias("saves_seen")
            ),
        )

    def read(self, with_save_counts: bool = False) -> DataFrame:
        """Return one row per session, optionally with `saves_seen`, the number of saves received."""
        sessions = self._table.read()
        return sessions if with_save_counts else sessions.drop("saves_seen")

    def save(
        self, saves: DataFrame, source: str | None = None, batch_id: int = 0
    ) -> bool:
        """Upsert sessions. Each `batch_id` from a given `source` is applied only once."""
        updates = get_latest_saves(saves, F.count("*").alias("saves_seen"))
        return self._table.merge(updates, source, batch_id)

    def append(self, turns: DataFrame, delivery_id: str) -> bool:
        """Append turns from `get_answered_turns`, creating conversations as needed.

        Idempotent per `delivery_id`.
        """
        existing_messages = F.coalesce("messages", F.array().cast(MESSAGES))
        updated = turns.join(self.read(), "session_id", "left").select(
            "session_id",
            F.greatest("started_at", "answered_at").alias("started_at"),
            F.concat(existing_messages, "new_messages").alias("messages"),
        )
        return self.save(updated, source=delivery_id)


def get_latest_saves(saves: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest save per session, breaking ties by longest, then greatest, `messages`."""
    save = F.struct("started_at", F.size("messages"), "messages")
    latest = saves.groupBy("session_id").agg(F.max(save).alias("save"), *aggregates)
    return latest.select(
        "session_id", "save.started_at", "save.messages", *latest.columns[2:]
    )


def get_answered_turns(reply_log: DataFrame) -> DataFrame:
    """Group the log's answered questions by session, ordered by reply time.

    Returns `new_messages`, the `turns_added` count and `answered_at`, the time of the last reply.
    """
    turns = (
        parse_replies(_filter_chat_requests(reply_log))
        .filter(F.col("outcome") == OK)
        .select("chat_opened_at", "received_at", "reply_id", "question", "content")
        .distinct()
    )
    message_pair = F.array(
        message(USER, F.col("question")), message(ASSISTANT, F.col("content"))
    )
    turn = F.struct("received_at", "reply_id", message_pair.alias("exchange"))
    return turns.groupBy(session_id(F.col("chat_opened_at")).alias("session_id")).agg(
        *alias_columns(
            new_messages=F.flatten(F.sort_array(F.collect_list(turn))["exchange"]),
            turns_added=F.count("*"),
            answered_at=F.max("received_at"),
        )
    )


def get_failed_turns(reply_log: DataFrame) -> DataFrame:
    """Return the deduplicated questions excluded by `get_answered_turns`, with error details.

    `reason` is the reply's outcome. `service_error` is the service's error message, falling back
    to the raw body, so that refusals, malformed replies and timeouts can be distinguished.
    """
    requests = _filter_chat_requests(reply_log).withColumn(
        "whole_body", F.col("reply_body")
    )
    return (
        parse_replies(requests)
        .filter(F.col("outcome") != OK)
        .select(
            "reply_id",
            session_id(F.col("chat_opened_at")).alias("session_id"),
            "question",
            "received_at",
            "status_code",
            F.col("outcome").alias("reason"),
            F.coalesce("error_message", "whole_body").alias("service_error"),
        )
        .distinct()
    )


def record_failed_turns(store: TableStore, reply_log: DataFrame) -> DataFrame:
    """Append the output of `get_failed_turns` to `UNANSWERED_TABLE` and return the full table.

    Replies already in the table are skipped, so logs can safely overlap or be replayed.
    """
    failed_turns = get_failed_turns(reply_log)
    if store.exists(UNANSWERED_TABLE):
        failed_turns = failed_turns.join(
            store.read(UNANSWERED_TABLE), "reply_id", "left_anti"
        )
    store.append(UNANSWERED_TABLE, failed_turns)
    return store.read(UNANSWERED_TABLE)


def append_question(
    conversations: DataFrame, question: str, asked_at: datetime, resume: bool = False
) -> DataFrame:
    """Return one save with `question` appended to a new session, or to the latest if `resume`."""
    schema = build_schema(started_at=TIMESTAMP, messages=MESSAGES)
    save = create_local_df(conversations.sparkSession, [(asked_at, [])], schema)
    save = save.withColumn("session_id", session_id(F.col("started_at")))
    if resume and not conversations.isEmpty():
        saved_at = F.greatest("started_at", F.lit(asked_at.isoformat()).cast(TIMESTAMP))
        save = get_latest_conversation(conversations).withColumn("started_at", saved_at)
    messages = append_message(F.col("messages"), USER, F.lit(question))
    return save.select("session_id", "started_at", messages.alias("messages"))


def get_latest_conversation(saves: DataFrame) -> DataFrame:
    """Return the most recently saved conversation from stored sessions or raw saves.

    The latest save overall is also the latest in its session, so no aggregation is needed.
    """
    sort_columns = [
        F.desc("started_at"),
        "session_id",
        F.size("messages").desc(),
        F.desc("messages"),
    ]
    question_count = questions_asked(F.col("messages")).alias("questions_asked")
    return (
        saves.orderBy(*sort_columns)
        .limit(1)
        .select("session_id", "started_at", question_count, "messages")
    )


def summarize_conversations(
    conversations: DataFrame, max_questions: int = 5
) -> DataFrame:
    """Return each conversation's save time, question count and last `max_questions` questions."""
    return conversations.select(
        "session_id",
        "started_at",
        questions_asked(F.col("messages")).alias("questions_asked"),
        last_user_messages(F.col("messages"), max_questions).alias("last_questions"),
    )


def extract_questions(conversations: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per user message, with its `question` and `message_no` among all messages.

    `history` is the conversation up to and including the question, `answer` is the content of the
    next message if it is from the assistant, and `is_last` marks the final question. Select only
    the columns you need, as unused ones are pruned and never computed.
    """
    messages = F.col("messages")
    message_no = F.col("place") + 1
    next_message = F.get(messages, message_no)
    position_from_end = F.array_position(F.reverse(messages["role"]), USER)
    last_question_index = (F.size(messages) - position_from_end).alias("last")
    return (
        conversations.select(
            "session_id", *passthrough_columns, messages, last_question_index
        )
        .select("*", F.posexplode(messages).alias("place", "item"))
        .filter(F.col("item.role") == USER)
        .select(
            "session_id",
            *passthrough_columns,
            *alias_columns(
                message_no=message_no,
                question=F.col("item.content"),
                history=F.slice(messages, 1, message_no),
                answer=F.when(
                    next_message["role"] == ASSISTANT, next_message["content"]
                ),
                is_last=F.col("place") == F.col("last"),
            ),
        )
    )


def _filter_chat_requests(reply_log: DataFrame) -> DataFrame:
    return reply_log.dropna(subset=["chat_opened_at", "question"])
