"""Parse replies from the text generation service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.assistant.service import TextService
from tillhouse.functions.documents import json_object_or_null, extract_json_string
from tillhouse.operators.frames import alias_columns

OK = "ok"


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replace `reply_body` with the reply's `outcome`, `content` and `error_message`.

    `outcome` is the first match among `no_reply`, `http_error`, `malformed`, `no_content` and
    `ok`. `content` is the text of the first choice, and is null unless the outcome is `ok`.
    """
    status = F.col("status_code")
    body = F.col("_body")
    text = F.col("_text")
    parsed = replies.withColumn("_body", json_object_or_null(F.col("reply_body")))
    parsed = parsed.withColumn(
        "_text", extract_json_string(body, "$.choices[0].message.content")
    )
    outcome = (
        F.when(status.isNull(), "no_reply")
        .when(status != 200, "http_error")
        .when(body.isNull(), "malformed")
        .when(text.isNull(), "no_content")
        .otherwise(OK)
    )
    return parsed.withColumns(
        {
            "outcome": outcome,
            "content": F.when(status == 200, text),
            "error_message": extract_json_string(body, "$.error.message"),
        }
    ).drop("reply_body", "_body", "_text")


def get_latest_explanations(reply_log: DataFrame) -> DataFrame:
    """Return each logged customer's request count, failure count and latest explanation."""
    replies = (
        parse_replies(reply_log.dropna(subset="customer_id"))
        .select("customer_id", "received_at", "reply_id", "content")
        .distinct()
    )
    has_content = F.col("content").isNotNull()
    customer_stats = replies.groupBy("customer_id").agg(
        *alias_columns(
            requests=F.count("*"),
            failed_requests=F.count_if(~has_content),
            latest=F.max(
                F.when(has_content, F.struct("received_at", "reply_id", "content"))
            ),
        )
    )
    latest_columns = {
        "explained_at": F.col("latest.received_at"),
        "explanation": F.col("latest.content"),
    }
    return customer_stats.withColumns(latest_columns).drop("latest")


def generate_texts(requests: DataFrame, service: TextService) -> DataFrame:
    """Send each `request` and replace it with the generated `content`, or an `error` on failure."""
    status = F.concat(F.lit("status "), F.col("status_code").cast("string"))
    error_details = F.concat_ws(": ", "outcome", status, "error_message", "failure")
    return parse_replies(service.send(requests)).select(
        *requests.drop("request").columns,
        "content",
        F.when(F.col("outcome") != OK, error_details).alias("error"),
    )
