"""Read sheets from .xlsx workbooks into typed DataFrames.

The input is a batch or streaming DataFrame of `file_path`, `modified_at` and `file_bytes`; see
`tillhouse.sources.folders`. Workbooks are decoded in parallel, one file at a time per task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.functions.dates import parse_date, parse_timestamp
from tillhouse.runtime.session import pickle_module_by_value
from tillhouse.schemas import (
    BOOLEAN,
    INT,
    LONG,
    TEXT,
    TIMESTAMP,
    WORKBOOK_FILES,
    build_schema,
)
from tillhouse.sources import xlsx

pickle_module_by_value(xlsx.__name__)

# Columns that trace a record back to its source file and sheet row.
LINEAGE_COLUMNS = ("file_path", "modified_at", "sheet_row")

_RECORD_SCHEMA = build_schema(
    file_path=TEXT,
    modified_at=TIMESTAMP,
    sheet=TEXT,
    status=TEXT,
    row_count=LONG,
    reason=TEXT,
    sheet_row=INT,
    kinds=ArrayType(TEXT),
    values=ArrayType(TEXT),
    from_1904=BOOLEAN,
)

# Excel stores a date as a serial number of days since one of these two epochs.
_EXCEL_EPOCH = date(1899, 12, 30)
_EXCEL_EPOCH_1904 = date(1904, 1, 1)
_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Sheet:
    """The exact name and schema of a sheet to read. Columns are matched to the headers in row 1.

    `dates_as_text` lists the string columns that also accept date cells, formatted as yyyy-MM-dd.
    """

    name: str
    schema: StructType
    dates_as_text: tuple[str, ...] = ()


def read_sheet(files_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Read one sheet's data rows from every readable workbook, including `LINEAGE_COLUMNS`."""
    return sheet_rows(decode_workbooks(files_df, [sheet]), sheet)


def decode_workbooks(files_df: DataFrame, sheets: Sequence[Sheet]) -> DataFrame:
    """Decode all `sheets` in one pass per workbook, for `sheet_rows` and `sheet_statuses`."""
    columns_by_sheet = {sheet.name: sheet.schema.names for sheet in sheets}
    decode = partial(
        xlsx.decode_files,
        wanted=columns_by_sheet,
        schema=to_arrow_schema(_RECORD_SCHEMA),
    )
    return files_df.select(*WORKBOOK_FILES.names).mapInArrow(decode, _RECORD_SCHEMA)


def sheet_statuses(decoded_df: DataFrame) -> DataFrame:
    """Return the `status`, `row_count` and, if unreadable, the `reason` for each file and sheet."""
    status_df = decoded_df.where(F.col("status").isNotNull())
    return status_df.select("file_path", "sheet", "status", "row_count", "reason")


def unreadable_files(decoded_df: DataFrame) -> DataFrame:
    """Return the path and failure reason of each file that could not be read as a workbook."""
    unreadable_df = decoded_df.where(F.col("status") == xlsx.UNREADABLE)
    return unreadable_df.select("file_path", "reason").distinct()


def sheet_rows(decoded_df: DataFrame, sheet: Sheet) -> DataFrame:
    """Return a sheet's rows cast to its schema. Blank, error and wrong-type cells become null."""
    sheet_df = decoded_df.where(
        (F.col("sheet") == sheet.name) & F.col("sheet_row").isNotNull()
    )
    typed_cols = (
        _cast_cell(col_index, field.dataType, field.name in sheet.dates_as_text).alias(
            field.name
        )
        for col_index, field in enumerate(sheet.schema)
    )
    return sheet_df.select(*LINEAGE_COLUMNS, *typed_cols)


def _cast_cell(col_index: int, wanted: DataType, date_as_text: bool) -> Column:
    def get_value_if_type(cell_type: str) -> Column:
        return F.when(
            F.col("kinds")[col_index] == cell_type, F.col("values")[col_index]
        )

    text = get_value_if_type(xlsx.TEXT)
    raw_number = get_value_if_type(xlsx.NUMBER)
    number = raw_number.try_cast("double")
    match wanted:
        case StringType() if date_as_text:
            return F.coalesce(
                text, _cast_cell(col_index, DateType(), False).cast("string")
            )
        case StringType():
            return text
        case BooleanType():
            return F.coalesce(
                get_value_if_type(xlsx.BOOLEAN).try_cast(wanted), number != 0
            )
        case IntegralType():
            integral_value = F.when(
                number == F.rint(number), number.try_cast("decimal(38,0)")
            )
            return F.coalesce(
                raw_number.try_cast(wanted), integral_value.try_cast(wanted)
            )
        case FractionalType():
            return number.try_cast(wanted)
        case DateType():
            iso_value = get_value_if_type(xlsx.ISO_TIME).try_cast(wanted)
            return F.coalesce(_serial_to_date(number), parse_date(text), iso_value)
        case TimestampNTZType():
            iso_value = get_value_if_type(xlsx.ISO_TIME).try_cast(wanted)
            return F.coalesce(
                _serial_to_timestamp(number), parse_timestamp(text), iso_value
            )
    raise TypeError(f"a cell cannot be read as {wanted.simpleString()}")


def _days_since_excel_epoch(serial: Column) -> Column:
    """Normalize a date serial to the 1900 date system; return null outside the years 1 to 9999."""
    days = serial + F.when(
        F.col("from_1904"), (_EXCEL_EPOCH_1904 - _EXCEL_EPOCH).days
    ).otherwise(0)
    upper_bound = (date.max - _EXCEL_EPOCH).days + 1 - 0.5 / _SECONDS_PER_DAY
    return F.when((days >= (date.min - _EXCEL_EPOCH).days) & (days < upper_bound), days)


def _serial_to_date(serial: Column) -> Column:
    return F.date_add(F.lit(_EXCEL_EPOCH), _days_since_excel_epoch(serial).cast("int"))


def _serial_to_timestamp(serial: Column) -> Column:
    seconds = F.round(_days_since_excel_epoch(serial) * _SECONDS_PER_DAY).cast("long")
    return F.lit(_EXCEL_EPOCH).cast(TIMESTAMP) + seconds * F.expr("INTERVAL 1 SECOND")
