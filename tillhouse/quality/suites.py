"""The warehouse's 58 data quality rules, grouped into one suite per table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import parse_date
from tillhouse.quality.rules import (
    RowRule,
    Rule,
    Unique,
    always_true,
    exists_in,
    holds,
    implies,
    not_null,
    one_of,
    unique,
    valid_timestamp,
)
from tillhouse.schemas import ORDERS
from tillhouse.warehouse.load import TableReader

# Business-defined allowed values for each categorical column.
SEGMENTS = ("Standard", "Basic", "Premium", "Enterprise", "Trial")
CATEGORIES = ("Electronics", "Home & Garden", "Clothing", "Books", "Sports", "Beauty")
SOURCES = (
    "Facebook",
    "Google Ads",
    "Email",
    "Instagram",
    "LinkedIn",
    "YouTube",
    "SMS",
    "TikTok",
    "Affiliate",
    "Display",
)
GOALS = (
    "Brand Awareness",
    "Product Launch",
    "Retargeting",
    "Lead Generation",
    "Seasonal Sale",
)
DEVICES = ("Mobile", "Desktop", "Tablet")
ISSUE_TYPES = (
    "Delayed Delivery",
    "Order Cancellation",
    "Product Defect",
    "Account Access",
    "Payment Issue",
)
CHANNELS = ("Phone", "Email", "Chat", "Social Media")
STATUSES = ("Resolved", "Escalated", "Pending", "Refunded", "Closed")


def customer_rules() -> list[Rule]:
    return [
        not_null("C1", "customer_id"),
        unique("C2", "customer_id"),
        not_null("C3", "name"),
        not_null("C4", "city"),
        valid_timestamp("C5", "signup_date", parse_date(F.col("signup_date"))),
        one_of("C6", "segment", SEGMENTS),
    ]


def product_rules() -> list[Rule]:
    return [
        not_null("P1", "product_id"),
        unique("P2", "product_id"),
        not_null("P3", "product_name"),
        one_of("P4", "category", CATEGORIES),
        not_null("P5", "brand"),
        holds("P6", "price_min > 0"),
        holds("P7", "price_max > price_min"),
        not_null("P8", "supplier"),
    ]


def campaign_rules() -> list[Rule]:
    return [
        not_null("D1", "campaign_id"),
        unique("D2", "campaign_id"),
        one_of("D3", "source", SOURCES),
        one_of("D4", "goal", GOALS),
        not_null("D5", "campaign_name"),
    ]


def order_rules(customers: DataFrame | None, products: DataFrame | None) -> list[Rule]:
    return [
        not_null("O1", "order_id"),
        unique("O2", "order_id"),
        not_null("O3", "customer_id"),
        exists_in("O4", "customer_id", "dim_customer", customers),
        exists_in("O5", "product_id", "dim_product", products),
        holds("O6", "price > 0"),
        holds("O7", "quantity > 0"),
        valid_timestamp("O8", "order_date"),
        Unique("O9", "no duplicate rows", tuple(ORDERS.names)),
    ]


def marketing_metric_rules() -> list[RowRule]:
    """Return the range and consistency checks for campaign metrics."""
    return [
        holds("M4", "impressions > 0"),
        holds("M5", "clicks <= impressions"),
        holds("M6", "conversions <= clicks"),
        holds("M7", "spend > 0"),
        holds("M8", "revenue >= 0"),
    ]


def marketing_rules(campaigns: DataFrame | None) -> list[Rule]:
    return [
        not_null("M1", "campaign_id"),
        unique("M2", "campaign_id"),
        exists_in("M3", "campaign_id", "dim_campaign", campaigns),
        *marketing_metric_rules(),
    ]


def session_rules(customers: DataFrame | None) -> list[Rule]:
    return [
        not_null("S1", "session_id"),
        unique("S2", "session_id"),
        not_null("S3", "customer_id"),
        exists_in("S4", "customer_id", "dim_customer", customers),
        valid_timestamp("S5", "activity_timestamp"),
        holds("S6", "session_duration_sec > 0"),
        one_of("S7", "device_type", DEVICES),
        always_true("S8", "page_view"),
        implies("S9", "purchase", "checkout"),
        implies("S10", "checkout", "add_to_cart"),
    ]


def ticket_rules(customers: DataFrame | None, agents: DataFrame | None) -> list[Rule]:
    return [
        not_null("T1", "ticket_id"),
        unique("T2", "ticket_id"),
        not_null("T3", "customer_id"),
        exists_in("T4", "customer_id", "dim_customer", customers),
        one_of("T5", "issue_type", ISSUE_TYPES),
        valid_timestamp("T6", "created_at"),
        holds("T7", "resolution_hours > 0"),
        holds("T8", "satisfaction_score between 1 and 5"),
        not_null("T9", "agent_id"),
        exists_in("T10", "agent_id", "dim_support_agent", agents),
        one_of("T11", "channel", CHANNELS),
        one_of("T12", "resolution_status", STATUSES),
    ]


@dataclass(frozen=True)
class Suite:
    """A table's natural key and its rule factory, which takes a reader for referenced tables."""

    natural_key: str
    rules: Callable[[TableReader], list[Rule]]


SUITES = {
    "dim_customer": Suite("customer_id", lambda read_table: customer_rules()),
    "dim_product": Suite("product_id", lambda read_table: product_rules()),
    "dim_campaign": Suite("campaign_id", lambda read_table: campaign_rules()),
    "fact_orders": Suite(
        "order_id",
        lambda read_table: order_rules(
            read_table("dim_customer"), read_table("dim_product")
        ),
    ),
    "fact_marketing_perf": Suite(
        "campaign_id", lambda read_table: marketing_rules(read_table("dim_campaign"))
    ),
    "fact_customer_activity": Suite(
        "session_id", lambda read_table: session_rules(read_table("dim_customer"))
    ),
    "fact_support_tickets": Suite(
        "ticket_id",
        lambda read_table: ticket_rules(
            read_table("dim_customer"), read_table("dim_support_agent")
        ),
    ),
}
