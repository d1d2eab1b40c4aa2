import json
from datetime import date, datetime

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.spark import create_df
from tillhouse.functions import dates, documents, messages, numbers, text

AMOUNTS = st.lists(
    st.floats(-1e12, 1e12) | st.integers(-(10**6), 10**6).map(lambda n: n / 1000),
    min_size=30,
)


def apply(spark, column_fn, data_type, values):
    df = create_df(spark, f"value {data_type}", *zip(values))
    return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]


def test_date_key_and_parts(spark):
    timestamps = [datetime(2018, 3, 11, 2, 30), datetime.max, None]
    assert apply(spark, dates.date_key, "timestamp_ntz", timestamps) == [
        20180311,
        99991231,
        None,
    ]
    parts_df = create_df(spark, "d date", [date(2016, 5, 31)]).select(
        *dates.date_parts(F.col("d"))
    )
    assert tuple(parts_df.first()) == (31, 5, "May", 2, 2016)


def test_parses_only_valid_dates_in_exact_format(spark):
    invalid = [
        "2018-02-30",
        "2018-2-3",
        " 2018-02-03",
        "2018-02-03\n",
        "2018",
        "0000-01-01",
        "",
        None,
    ]
    parsed = apply(spark, dates.parse_date, "string", ["2016-02-29", *invalid])
    assert parsed == [date(2016, 2, 29)] + [None] * len(invalid)

    timestamps = [
        "2018-03-11 02:30:00",
        "2018-03-11 24:00:00",
        "2018-03-11T02:30:00",
        "2018-03-11",
    ]
    parsed = apply(spark, dates.parse_timestamp, "string", timestamps)
    assert parsed == [datetime(2018, 3, 11, 2, 30), None, None, None]


@settings(max_examples=8, deadline=None, database=None)
@given(AMOUNTS)
@example([0.125, 2.675, 2.345, 3.25, 3.75, -0.05])
def test_round_even_matches_numpy(spark, values):
    rounded = apply(spark, lambda value: numbers.round_even(value, 1), "double", values)
    assert rounded == np.round(values, 1).tolist()


@settings(max_examples=8, deadline=None, database=None)
@given(AMOUNTS)
@example([0.125, 2.675, 2.345, 0.5, 1.5, -0.3, 1234567.891])
def test_format_amount_matches_python_formatting(spark, values):
    def format_variants(value):
        return F.array(
            text.format_amount(value, 2, grouped=True), text.format_amount(value, 0)
        )

    assert apply(spark, format_variants, "double", values) == [
        [f"{v:,.2f}", f"{v:.0f}"] for v in values
    ]


def test_round_half_up_tolerates_floating_point_error(spark):
    means = [12.35, 12.349999999999998, -12.35, 12.3499]
    rounded = apply(
        spark, lambda value: numbers.round_half_up(value, 1), "double", means
    )
    assert rounded == [12.4, 12.4, -12.4, 12.3]


def test_percent_rounds_exact_halves_to_even(spark):
    counts_df = create_df(
        spark, "part long, whole long", (1, 800), (3, 800), (1, 20_000), (0, 0)
    )
    rates = counts_df.select(numbers.percent(F.col("part"), F.col("whole"))).collect()
    assert [row[0] for row in rates] == [0.12, 0.38, 0.0, 0.0]


def test_is_set_is_true_for_non_zero_and_false_for_null(spark):
    flags = apply(spark, numbers.is_set, "int", [0, 1, 2, -1, None])
    assert flags == [False, True, True, True, False]


def test_fill_template_does_not_expand_placeholders_in_values(spark):
    rendered = apply(
        spark, lambda v: text.fill_template("<{a}>%", a=v), "string", ["{a} %s", None]
    )
    assert rendered == ["<{a} %s>%", "<None>%"]


def test_session_id_preserves_timestamp_in_dst_gap(spark):
    timestamps = [datetime(2018, 3, 11, 2, 30, 5, 999)]
    assert apply(spark, messages.session_id, "timestamp_ntz", timestamps) == [
        "session_20180311_023005"
    ]


def test_last_user_messages_of_short_and_long_conversations(spark):
    # The conversations are synthetic test data.
    def make_chat(num_turns):
        return [
            (role, str(turn))
            for turn in range(num_turns)
            for role in ("user", "assistant")
        ]

    data_type = "array<struct<role: string, content: string>>"
    actual = apply(
        spark,
        messages.last_user_messages,
        data_type,
        [make_chat(0), make_chat(2), make_chat(7)],
    )
    assert actual == [[], ["0", "1"], ["2", "3", "4", "5", "6"]]


def test_json_extraction_requires_single_complete_object(spark):
    valid = json.dumps({"a": 'é\n"'})
    # These payloads are intentionally invalid.
    invalid = [
        valid[:-1],
        valid + "x",
        valid + "]",
        f"{valid},{valid}",
        f"[{valid}]",
        "{'a': 'b'}",
    ]
    invalid += ['{"a": 1}', '{"a": null}', '{"a": {"b": "c"}}', '"a"', "", None]
    invalid += [
        '{"a": ["b"]}',
        '{"a": "b", "c": NaN}',
        '{"a": "b",}',
        '{"a": "line\nbreak"}',
    ]

    def extract_field(payload):
        return documents.extract_json_string(
            documents.json_object_or_null(payload), "$.a"
        )

    assert apply(spark, extract_field, "string", [f" {valid}\n", *invalid]) == [
        'é\n"'
    ] + [None] * len(invalid)
