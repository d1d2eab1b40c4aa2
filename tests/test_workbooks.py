"""Workbook ingestion tests. All workbooks are synthetic, and some are deliberately corrupted."""

import zipfile
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql import functions as F

from tests.support.compare import collect_multiset
from tests.support.inputs import write_inputs
from tests.support.spark import create_df
from tests.support.workbooks import (
    ERROR_CELL,
    RawCell,
    make_inline_string_cell,
    repack_workbook,
    build_workbook,
)
from tillhouse import schemas
from tillhouse.schemas import ORDERS, WORKBOOK_FILES, build_schema
from tillhouse.sources import folders
from tillhouse.sources.folders import decode_path, read_files, write_files
from tillhouse.sources.inputs import read_inputs
from tillhouse.sources.workbooks import Sheet, read_sheet
from tillhouse.streaming.queries import stream_workbook_activity
from tillhouse.warehouse import queries
from tillhouse.warehouse.staging import (
    SHEETS,
    UNREADABLE_WORKBOOKS_TABLE,
    archived_customers,
    stage_workbooks,
)

SENT_AT = datetime(2019, 1, 7)


def files(spark, **contents):
    return create_df(
        spark,
        WORKBOOK_FILES,
        *((name, SENT_AT, data) for name, data in contents.items()),
    )


def read_cells(spark, data_type, cells, **options):
    workbook = build_workbook(
        {"S": [["value", "note"], *([cell, "x"] for cell in cells)]}, **options
    )
    sheet_df = read_sheet(
        files(spark, book=workbook), Sheet("S", build_schema(value=data_type))
    )
    return [row.value for row in sheet_df.orderBy("sheet_row").collect()]


CELL_CASES = {
    "text": (
        schemas.TEXT,
        [
            (" a & <b>\n", " a & <b>\n"),
            (make_inline_string_cell("OR", "D-1 "), "ORD-1 "),
            (RawCell('t="str"><f>A1</f><v>computed</v>'), "computed"),
            ("line_x000D_end", "line\rend"),
            (5, None),
            (True, None),
        ],
    ),
    "int": (
        schemas.INT,
        [(3, 3), (-2.0, -2), (2.5, None), (2**31, None), ("3", None), (True, None)],
    ),
    "long": (schemas.LONG, [(2**62 + 1, 2**62 + 1), (1e16, 10**16), (1e300, None)]),
    "money": (
        schemas.MONEY,
        [
            (2.675, Decimal("2.68")),
            (-0.125, Decimal("-0.13")),
            (RawCell("><v>551.30999999999995</v>"), Decimal("551.31")),
            (1e17, None),
            ("9.99", None),
        ],
    ),
    "flag": (
        schemas.BOOLEAN,
        [(True, True), (False, False), (0, False), (-0.5, True), ("1", None)],
    ),
    "date": (
        schemas.DATE,
        [
            (43101.99, date(2018, 1, 1)),
            (2958465, date.max),
            (2958466, None),
            ("2016-02-29", date(2016, 2, 29)),
            ("2017-02-29", None),
            (RawCell('t="d"><v>2018-05-06T07:08:09</v>'), date(2018, 5, 6)),
        ],
    ),
    "time": (
        schemas.TIMESTAMP,
        [
            (43170.104166666, datetime(2018, 3, 11, 2, 30)),
            (43101.9999999, datetime(2018, 1, 2)),
            ("2018-03-11 02:30:00", datetime(2018, 3, 11, 2, 30)),
            ("2018-03-11", None),
            (1e300, None),
        ],
    ),
}


@pytest.mark.parametrize("case", CELL_CASES)
def test_casts_cells_to_declared_type_or_null(spark, case):
    data_type, pairs = CELL_CASES[case]
    cells, expected = zip(*pairs, (ERROR_CELL, None), (None, None))
    assert read_cells(spark, data_type, cells) == list(expected)


def test_supports_1904_date_system(spark):
    assert read_cells(spark, schemas.DATE, [41639], from_1904=True) == [
        date(2018, 1, 1)
    ]


def test_matches_columns_by_header_and_preserves_row_numbers(spark, tmp_path):
    empty_cells = [None] * 27
    rows = [
        ["price", "Order_ID", *empty_cells, "order_id"],
        [1.5, "other", *empty_cells, "A"],
        [RawCell('s="1">')],
        [1.5, "other", *empty_cells, "A"],
        [None, ERROR_CELL],
    ]
    workbook = build_workbook(
        {"orders": [["order_id"], ["wrong sheet"]], "Orders": rows}
    )
    data_dir = write_inputs(tmp_path, workbook_files=[("in/a.xlsx", SENT_AT, workbook)])
    assert collect_multiset(queries.read_workbook_orders(spark, data_dir)) == {
        ("in/a.xlsx", 2, "A", None, None, None, None, Decimal("1.50")): 1,
        ("in/a.xlsx", 4, "A", None, None, None, None, Decimal("1.50")): 1,
        ("in/a.xlsx", 5, None, None, None, None, None, None): 1,
    }


def test_reports_status_per_sheet_and_tolerates_corrupt_files(spark, tmp_path):
    valid = build_workbook({"Orders": [ORDERS.names, ["A"], ["B"]], "Products": []})
    malformed = build_workbook({"Orders": [ORDERS.names, ["A"], [RawCell("><v>1")]]})
    contents = {
        "good": valid,
        "_a b/é+%.xlsx": valid,
        "empty": b"",
        "cut": valid[:300],
        "torn": malformed,
    }
    data_dir = write_inputs(
        tmp_path, workbook_files=[(p, SENT_AT, c) for p, c in contents.items()]
    )

    loaded_sheets = {"Orders": ("loaded", 2), "Products": ("loaded", 0)}

    def get_expected_outcome(path, sheet):
        return (
            loaded_sheets.get(sheet, ("missing", 0))
            if contents[path] is valid
            else ("unreadable", 0)
        )

    assert collect_multiset(queries.load_workbooks(spark, data_dir)) == {
        (path, sheet.name, *get_expected_outcome(path, sheet.name)): 1
        for path in contents
        for sheet in SHEETS.values()
    }


def test_staging_tables_match_load_report(spark, store, sample):
    statuses = stage_workbooks(store, read_inputs(spark, sample).workbooks).collect()
    for table, sheet in SHEETS.items():
        reported_count = sum(
            row.row_count for row in statuses if row.sheet == sheet.name
        )
        assert store.read(table).count() == reported_count > 0

    reasons = dict(store.read(UNREADABLE_WORKBOOKS_TABLE).collect())
    assert reasons.keys() == {
        row.file_path for row in statuses if row.status == "unreadable"
    }
    assert reasons and all(reasons.values())


def test_appends_workbook_rows_to_warehouse(spark, small_sample):
    inputs = read_inputs(spark, small_sample)
    workbook_order_count = queries.read_workbook_orders(spark, small_sample).count()
    counts = dict(queries.append_workbooks_to_warehouse(spark, small_sample).collect())
    assert counts["fact_orders"] == inputs.orders.count() + workbook_order_count

    tickets = read_sheet(inputs.workbooks, SHEETS["support_tickets"]).select("agent_id")
    agents = tickets.union(inputs.tickets.select("agent_id")).distinct()
    assert counts["dim_support_agent"] == agents.count()


def test_archive_reads_signup_dates_as_strings_and_rejects_unreadable_files(spark):
    workbook = build_workbook({"Customers": [["signup_date"], [43101], ["soon"]]})
    dates = archived_customers(files(spark, book=workbook)).select("signup_date")
    assert collect_multiset(dates) == {("2018-01-01",): 1, ("soon",): 1}
    with pytest.raises(ValueError, match="cut is unreadable"):
        archived_customers(files(spark, book=workbook, cut=workbook[:99]))


def test_special_paths_round_trip_without_escaping_folder(spark, folder, tmp_path):
    paths = [
        "a/b",
        "../out",
        "/root",
        "a//b",
        ".hidden/_x",
        "q*[1]?:#=%2F+ é",
        "end/",
        "empty",
    ]
    paths.append("注文" * 40 + ".xlsx")
    contents = {path: b"" if path == "empty" else path.encode() for path in paths}
    inbox = folder / "in box"
    write_files(files(spark, **contents), inbox)

    assert [entry.name for entry in tmp_path.iterdir()] == ["in box"]
    actual_df = read_files(inbox).select(decode_path(F.col("file_path")), "file_bytes")
    assert sorted(actual_df.collect()) == sorted(contents.items())


def test_reads_rows_beyond_excel_row_limit(spark):
    workbook = build_workbook({"Orders": [["order_id"], ["A"], ["B"]]})
    workbook = repack_workbook(
        workbook, edit=lambda part: part.replace(b'<row r="3">', b'<row r="1048577">')
    )
    sheet_df = read_sheet(files(spark, book=workbook), SHEETS["raw_orders"])
    assert sorted(sheet_df.select("sheet_row", "order_id").collect()) == [
        (2, "A"),
        (1_048_577, "B"),
    ]


def test_batch_and_streaming_tolerate_corrupt_files(spark, tmp_path):
    valid = repack_workbook(
        build_workbook({"Website_Activity": [["session_id"], ["S"]]}), zipfile.ZIP_LZMA
    )
    contents = {
        "good": valid,
        "damaged": valid[:70] + b"\xff" * 40 + valid[110:],
        "empty": b"",
    }
    data_dir = write_inputs(
        tmp_path, workbook_files=[(p, SENT_AT, c) for p, c in contents.items()]
    )
    with patch.object(type(spark.range(0)), "inputFiles", side_effect=AssertionError):
        unreadable = queries.load_workbooks(spark, data_dir).filter(
            "status = 'unreadable'"
        )
        assert {row.file_path for row in unreadable.collect()} == {"damaged", "empty"}
        sessions = stream_workbook_activity(spark, data_dir).collect()
        assert [row.file_path for row in sessions] == ["good"]


def test_translates_hadoop_uri_scheme_for_arrow():
    with patch.object(folders, "FileSystem") as file_system:
        folders.arrow_file_system("s3a://made-up-bucket/in%20box")
    file_system.from_uri.assert_called_once_with("s3://made-up-bucket/in%20box")


def test_supports_custom_file_system(spark, folder, tmp_path):
    def open_file_system(uri):
        return LocalFileSystem(), str(tmp_path / "mounted")

    contents = {"a/b/empty": b"", "a/full": b"x", "top": b""}
    write_files(files(spark, **contents), folder / "far", open_file_system)
    (tmp_path / "mounted" / "a" / "_SUCCESS").touch()
    assert collect_multiset(
        folders.list_empty_files(folder / "far", open_file_system)
    ) == {("a/b/empty",): 1, ("top",): 1}
