"""Schemas of the input and warehouse tables.

Every column is nullable: the sheets enforce no constraints, and invalid rows must reach the data
quality rules. The first column of a sheet is its natural key.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(*schemas: StructType, **columns: DataType) -> StructType:
    """Concatenate `schemas` and append `columns`. A repeated name overrides the earlier type."""
    column_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


FUNNEL_FLAGS = ("page_view", "add_to_cart", "checkout", "purchase")

# Distinct rows can share a customer_id, so customers are identified by this composite key.
CUSTOMER_IDENTITY = ("customer_id", "name", "city", "segment")

CUSTOMERS = build_schema(
    customer_id=TEXT, name=TEXT, city=TEXT, signup_date=TEXT, segment=TEXT
)
PRODUCTS = build_schema(
    product_id=TEXT,
    category=TEXT,
    brand=TEXT,
    product_name=TEXT,
    price_min=MONEY,
    price_max=MONEY,
    supplier=TEXT,
    supplier_sku=TEXT,
)
ORDERS = build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    product_id=TEXT,
    order_date=DATE,
    quantity=INT,
    price=MONEY,
)
DIM_CAMPAIGN = build_schema(
    campaign_id=TEXT, campaign_name=TEXT, source=TEXT, goal=TEXT
)
FACT_MARKETING = build_schema(
    campaign_id=TEXT,
    start_date=DATE,
    impressions=LONG,
    clicks=LONG,
    conversions=LONG,
    spend=MONEY,
    revenue=MONEY,
)
CAMPAIGNS = build_schema(DIM_CAMPAIGN, FACT_MARKETING)
ACTIVITY = build_schema(
    session_id=TEXT,
    customer_id=TEXT,
    activity_timestamp=TIMESTAMP,
    session_duration_sec=INT,
    device_type=TEXT,
    **dict.fromkeys(FUNNEL_FLAGS, INT),
)
FACT_ACTIVITY = build_schema(ACTIVITY, **dict.fromkeys(FUNNEL_FLAGS, BOOLEAN))
TICKETS = build_schema(
    ticket_id=TEXT,
    customer_id=TEXT,
    issue_type=TEXT,
    created_at=TIMESTAMP,
    resolution_hours=DOUBLE,
    resolution_status=TEXT,
    satisfaction_score=DOUBLE,
    agent_id=TEXT,
    channel=TEXT,
)
WORKBOOK_FILES = build_schema(
    file_path=TEXT, modified_at=TIMESTAMP, file_bytes=BinaryType()
)
MESSAGES = ArrayType(build_schema(role=TEXT, content=TEXT))
CONVERSATIONS = build_schema(session_id=TEXT, started_at=TIMESTAMP, messages=MESSAGES)
SERVICE_REPLIES = build_schema(
    reply_id=LONG,
    received_at=TIMESTAMP,
    customer_id=TEXT,
    chat_opened_at=TIMESTAMP,
    question=TEXT,
    status_code=INT,
    reply_body=TEXT,
)

SHEET_TABLES = {
    "raw_customers": CUSTOMERS,
    "raw_products": PRODUCTS,
    "raw_orders": ORDERS,
    "marketing_campaigns": CAMPAIGNS,
    "website_activity": ACTIVITY,
    "support_tickets": TICKETS,
}
INPUT_TABLES = SHEET_TABLES | {
    "archived_customers": CUSTOMERS,
    "workbook_files": WORKBOOK_FILES,
    "chat_saves": CONVERSATIONS,
    "service_replies": SERVICE_REPLIES,
}

WAREHOUSE_TABLES = {
    "dim_customer": build_schema(build_schema(customer_key=LONG), CUSTOMERS),
    "dim_product": build_schema(build_schema(product_key=LONG), PRODUCTS),
    "dim_campaign": DIM_CAMPAIGN,
    "dim_date": build_schema(
        date_key=INT,
        full_date=DATE,
        day=INT,
        month=INT,
        month_name=TEXT,
        quarter=INT,
        year=INT,
    ),
    "dim_device": build_schema(device_key=LONG, device_type=TEXT),
    "dim_support_agent": build_schema(agent_key=LONG, agent_id=TEXT),
    "fact_orders": ORDERS,
    "fact_marketing_perf": FACT_MARKETING,
    "fact_customer_activity": FACT_ACTIVITY,
    "fact_support_tickets": TICKETS,
}

# Added to the warehouse by the scoring job.
SCORES_TABLE = "customer_risk_scores"

CUSTOMER_FEATURES = build_schema(
    **dict.fromkeys(CUSTOMER_IDENTITY, TEXT),
    total_orders=LONG,
    total_spent=MONEY_TOTAL,
    avg_order_value=DOUBLE,
    last_order_date=DATE,
    days_since_last_order=INT,
    ticket_count=LONG,
    avg_satisfaction=DOUBLE,
    avg_resolution_hours=DOUBLE,
    resolved_tickets=LONG,
    escalated_tickets=LONG,
    total_sessions=LONG,
    online_purchases=LONG,
    cart_additions=LONG,
    checkouts=LONG,
)
