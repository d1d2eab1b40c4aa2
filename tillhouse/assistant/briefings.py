"""Build customer profiles, text briefings and churn risk explanations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.assistant.replies import generate_texts
from tillhouse.assistant.service import TextService
from tillhouse.churn.scores import RISK_METRIC_COLUMNS, SCORE_COLUMNS
from tillhouse.functions.messages import USER, message, build_request_json
from tillhouse.functions.text import fill_template, format_amount, join_lines
from tillhouse.operators.frames import clear_nan
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.runtime.scratch import materialize
from tillhouse.schemas import CUSTOMER_IDENTITY
from tillhouse.sources.store import TableStore

TICKETS_PER_PROFILE = 5
TICKET_DETAIL_COLUMNS = (
    "issue_type",
    "resolution_hours",
    "resolution_status",
    "channel",
)
EXPLANATIONS_TABLE = "customer_risk_explanations"

# Templates for a briefing, each ticket line, and the placeholder for customers with no tickets.
BRIEFING_TEMPLATE = """
CUSTOMER PROFILE:
  Name: {name}
  City: {city}
  Segment: {segment}
  Churn risk score: {churn_risk_score} / 100
  Risk level: {risk_level}

ORDER HISTORY:
  Total orders: {total_orders}
  Total spent: ${total_spent}
  Days since last order: {days_since_last_order} days

SUPPORT HISTORY:
  Number of tickets: {ticket_count}
  Avg satisfaction: {avg_satisfaction} / 5.0
  Tickets:
{ticket_lines}
"""
TICKET_LINE_TEMPLATE = (
    "  - {issue_type} via {channel} ({resolution_hours} hours, {resolution_status})"
)
NO_TICKETS_LINE = "  - No support tickets on record"

EXPLANATION_PROMPT = """\
The retention team needs a short note on the customer described below.
{briefing}
In everyday words, give the reason for this customer's churn risk, then the top three warning \
signs, then one retention action for the team to take.
"""


def filter_customers_by_name(customers: DataFrame, name: str) -> DataFrame:
    """Filter customers by name. Matching ignores case, but not whitespace or accents."""
    return customers.filter(F.lower("name") == F.lower(F.lit(name)))


def build_customer_profiles(scores: DataFrame, tickets: DataFrame) -> DataFrame:
    """Join scored customers to their first tickets, returning one row per customer and ticket.

    Customers without tickets get a single row with `ticket_no` 0.
    """
    joined = skew_join(
        scores.select(*SCORE_COLUMNS), _get_first_tickets(tickets), "customer_id"
    )
    columns = [
        *CUSTOMER_IDENTITY,
        "ticket_no",
        *RISK_METRIC_COLUMNS,
        *TICKET_DETAIL_COLUMNS,
    ]
    return joined.fillna({"ticket_no": 0}).select(*columns)


def build_briefings(
    scores: DataFrame, tickets: DataFrame, customers: DataFrame | None = None
) -> DataFrame:
    """Render a text `briefing` of each scored customer's profile, orders and support history.

    If `scores` is not materialized, pass the `customers` it was derived from so that skewed join
    keys can be detected without recomputing the scores.
    """
    ticket_fields = {name: F.col(name) for name in TICKET_DETAIL_COLUMNS}
    ticket_fields["resolution_hours"] = format_amount(
        F.zeroifnull("resolution_hours"), 0
    )
    numbered_line = F.struct(
        "ticket_no", fill_template(TICKET_LINE_TEMPLATE, **ticket_fields).alias("line")
    )
    ticket_lines = (
        _get_first_tickets(tickets)
        .filter(F.col("issue_type") != "")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list(numbered_line))["line"].alias("lines"))
    )

    briefing_fields = {name: F.col(name) for name in SCORE_COLUMNS} | {
        "churn_risk_score": format_amount(F.col("churn_risk_score"), 1),
        "total_spent": format_amount(F.col("total_spent"), 2, grouped=True),
        "avg_satisfaction": format_amount(F.col("avg_satisfaction"), 1),
        "ticket_lines": join_lines(F.col("lines"), NO_TICKETS_LINE),
    }
    joined = skew_join(
        scores.select(*SCORE_COLUMNS), ticket_lines, "customer_id", keys_from=customers
    )
    return joined.select(
        *CUSTOMER_IDENTITY,
        fill_template(BRIEFING_TEMPLATE, **briefing_fields).alias("briefing"),
    )


def explain_risk(
    store: TableStore, briefings: DataFrame, service: TextService
) -> DataFrame:
    """Return each customer's generated `explanation`, or an `error` if the request failed.

    Responses are cached in a table keyed by a hash of the customer and request, and the result is
    read from that table. Later runs call the service only for new briefings and failed requests.
    """
    prompt = fill_template(EXPLANATION_PROMPT, briefing=F.col("briefing"))
    request = build_request_json(service.model, F.array(message(USER, prompt))).alias(
        "request"
    )
    digest = F.sha2(F.to_json(F.struct(*CUSTOMER_IDENTITY, "request")), 256)
    all_requests = briefings.select(*CUSTOMER_IDENTITY, request).withColumn(
        "digest", digest
    )

    def fetch_explanations(requests: DataFrame) -> DataFrame:
        return generate_texts(requests, service).select(
            *CUSTOMER_IDENTITY,
            F.col("error").isNull().alias("explained"),
            F.col("content").alias("explanation"),
            "error",
            "digest",
        )

    if not store.exists(EXPLANATIONS_TABLE):
        store.replace(EXPLANATIONS_TABLE, fetch_explanations(all_requests))
        return store.read(EXPLANATIONS_TABLE).drop("digest")

    all_requests = materialize(all_requests)
    cached_explanations = store.read(EXPLANATIONS_TABLE).filter("explained")
    new_explanations = fetch_explanations(
        all_requests.join(cached_explanations, "digest", "left_anti")
    )
    store.reload(EXPLANATIONS_TABLE, cached_explanations.unionByName(new_explanations))
    return (
        store.read(EXPLANATIONS_TABLE)
        .join(all_requests, "digest", "left_semi")
        .drop("digest")
    )


def _get_first_tickets(tickets: DataFrame) -> DataFrame:
    sort_columns = ["ticket_id", *TICKET_DETAIL_COLUMNS]
    customer_tickets = clear_nan(
        tickets.filter(F.col("customer_id").isNotNull()).select(
            "customer_id", *sort_columns
        )
    )
    first_tickets = top_n_per_group(
        customer_tickets,
        ["customer_id"],
        sort_columns,
        TICKETS_PER_PROFILE,
        "ticket_no",
    )
    return first_tickets.drop("ticket_id")
