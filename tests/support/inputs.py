"""Helpers for building directories of test input tables. All generated data is synthetic."""

import json
import os
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.schemas import INPUT_TABLES

_FILES_PER_TABLE = 3

EDGE_CASE_TEXTS = (
    "",
    " ",
    " padded ",
    "a,b",
    'say "hi"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "carriage\r\nreturn\r",
    "#hash",
    "null",
    "\\N",
    "{braces} %s",
    "ﬁ ligature",
    "🛒 cart",
)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


def write_inputs(folder: Path, **tables: Sequence[Sequence]) -> str:
    """Write each input table as several Parquet part files. Omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True)
        for part in range(_FILES_PER_TABLE):
            arrow_table = pa.Table.from_pylist(
                records[part::_FILES_PER_TABLE], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"part-{part}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, exact and conflicting duplicates, skewed keys and edge values."""
    rng = random.Random(seed)

    def one_of(*values: object) -> Callable[[], object]:
        return lambda: rng.choice(values)

    def skewed_ids(prefix: str, count: int) -> Callable[[], str]:
        regular_ids = [f"{prefix}{number}" for number in range(1, count)]
        malformed_ids = ["", f"{prefix}1 ", f"{prefix.lower()}1", "ﬁ", "🛒"]
        return one_of(*[f"{prefix}0"] * (count // 2), *regular_ids, *malformed_ids)

    def random_date() -> date:
        edge_cases = [
            date(2018, 1, 1),
            date(2018, 1, 2),
            date(2016, 2, 29),
            date(2020, 3, 1),
        ]
        if rng.random() < 0.05:
            return rng.choice(edge_cases)
        return date(2014, 6, 1) + timedelta(rng.randrange(1700))

    def random_timestamp() -> datetime:
        edge_cases = [datetime(1900, 1, 1), datetime(2018, 3, 11, 2, 30), datetime.max]
        if rng.random() < 0.05:
            return rng.choice(edge_cases)
        return datetime(2015, 1, 1) + timedelta(
            microseconds=rng.randrange(126 * 10**12)
        )

    def random_amount() -> Decimal:
        return (
            Decimal(rng.choice([0, -5, 10**13, *rng.sample(range(-900, 250_000), 12)]))
            / 100
        )

    def make_rows(count: int, *generators: Callable[[], object]) -> list[tuple]:
        rows = [
            tuple(
                None if rng.random() < 0.06 else generate() for generate in generators
            )
            for _ in range(count)
        ]
        rows += rng.sample(rows, count // 10) + [rows[0]] * (count // 3)
        rng.shuffle(rows)
        return rows

    customer_id = skewed_ids("C", 260)
    product_id = skewed_ids("P", 24)
    flag = one_of(0, 0, 1, 1, 2, -1)
    customer_columns = (
        customer_id,
        one_of(
            "Émbrel Tolvaské",
            "ÉMBREL TOLVASKÉ",
            "Émbrel Tolvaské",
            "Ann",
            *EDGE_CASE_TEXTS,
        ),
        one_of("Port", "port ", "", *(f"Town {number}" for number in range(16))),
        one_of(
            "2015-03-31",
            "2016-02-29",
            "2017-02-29",
            "2016-2-3",
            "2016-01-01 ",
            "soon",
            "",
        ),
        one_of(
            "Standard",
            "Basic",
            "Premium",
            "Premium",
            "Enterprise",
            "Trial",
            "premium",
            "",
        ),
    )
    count = one_of(0, 3, 40, 40, 900, -1, 2**62)
    text = one_of(*EDGE_CASE_TEXTS)
    category = one_of("Books", "Beauty", "books", "")
    session_id = one_of(
        *(f"session_20180311_0230{second:02}" for second in range(4, 20))
    )

    def random_messages() -> list[dict]:
        role = one_of("user", "user", "assistant", "User", None)
        content = one_of("a", "b", None)
        return [
            {"role": role(), "content": content()}
            for _ in range(rng.choice([0, 3, 3, 16]))
        ]

    timestamps = [datetime(2018, 3, 11, 2, 30, second, 500) for second in range(12)]
    valid_body = json.dumps(
        {"choices": [{"message": {"content": " SELECT\n'é' "}}, {"message": 1}]}
    )
    body = one_of(
        *[valid_body] * 6,
        valid_body[:-1],
        valid_body + " x",
        f"[{valid_body}]",
        '{"choices": [{"message": {"content": 5}}]}',
        '{"choices": {"message": {"content": "x"}}}',
        ' {"error": {"message": "busy"}, "choices": [{"message": {"content": ""}}]}\n',
        '{"error": {"message": ["busy"]}}',
        "<html/>",
        "",
        None,
    )
    status = one_of(200, 200, 200, 429, None)
    chat_opened_at = one_of(*timestamps, None)
    replies = [
        (
            reply_id,
            rng.choice(timestamps),
            customer_id(),
            chat_opened_at(),
            text(),
            status(),
            body(),
        )
        for reply_id in range(90)
    ]
    return {
        "raw_customers": make_rows(220, *customer_columns),
        "archived_customers": make_rows(160, *customer_columns),
        "raw_products": make_rows(
            30,
            product_id,
            category,
            text,
            text,
            random_amount,
            random_amount,
            text,
            text,
        ),
        "raw_orders": make_rows(
            700,
            skewed_ids("O", 900),
            customer_id,
            product_id,
            random_date,
            one_of(1, 4, 0, -2),
            random_amount,
        ),
        "marketing_campaigns": make_rows(
            90,
            skewed_ids("M", 60),
            text,
            one_of("Email", "SMS", "sms", "TikTok", ""),
            one_of("Retargeting", "Fame"),
            random_date,
            *[count] * 3,
            random_amount,
            random_amount,
        ),
        "website_activity": make_rows(
            800,
            skewed_ids("S", 900),
            customer_id,
            random_timestamp,
            one_of(30, 600, 0, -4),
            one_of("Mobile", "Desktop", "Desktop ", ""),
            *[flag] * 4,
        ),
        "support_tickets": make_rows(
            400,
            skewed_ids("T", 500),
            customer_id,
            one_of("Product Defect", "Payment Issue", "Other", ""),
            random_timestamp,
            one_of(0.5, 1.5, 2.5, 2.345, 12.35, 1234.5, 0.0, -0.3, float("nan")),
            one_of("Resolved", "Escalated", "Pending", "resolved"),
            one_of(1.0, 2.75, 3.25, 5.0, 7.0, -1.0, float("nan")),
            skewed_ids("A", 12),
            one_of("Phone", "Chat", "Fax"),
        ),
        "chat_saves": [
            (session_id(), rng.choice(timestamps[:2]), random_messages())
            for _ in range(150)
        ],
        "service_replies": replies + replies[:20],
    }
