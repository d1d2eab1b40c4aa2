"""Column expressions for conversations, stored as arrays of (role, content), oldest first."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"


def session_id(opened_at: Column) -> Column:
    """Build a `session_yyyyMMdd_HHmmss` ID from the time a chat was opened.

    This slices the timestamp string because `date_format` would shift a time that falls in a
    daylight saving time (DST) gap in the session time zone.
    """
    timestamp_str = F.substring(opened_at.cast("string"), 1, 19)
    return F.concat(F.lit("session_"), F.translate(timestamp_str, " -:", "_"))


def message(role: str, content: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), content.alias("content"))


def append_message(messages: Column, role: str, content: Column) -> Column:
    return F.concat(messages, F.array(message(role, content)))


def questions_asked(messages: Column) -> Column:
    """Count complete exchanges as half the message count, rounded down, regardless of role."""
    return F.floor(F.size(messages) / 2).cast("int")


def last_user_messages(messages: Column, count: int = 5) -> Column:
    """Return the contents of the last `count` user messages, oldest first."""
    user_contents = F.filter(messages, lambda msg: msg["role"] == USER)["content"]
    return F.reverse(F.slice(F.reverse(user_contents), 1, count))


def build_request_json(model: str, messages: Column) -> Column:
    """Build the JSON request body for the text service, keeping null contents as JSON nulls."""
    body = F.struct(F.lit(model).alias("model"), messages.alias("messages"))
    return F.to_json(body, {"ignoreNullFields": "false"})
