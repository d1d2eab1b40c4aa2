"""Lossless reading and writing of CSV files with a header row.

A null is written as an empty field and an empty string as a pair of quotes. Leading and trailing
whitespace, quotes, backslashes and line breaks are preserved. Arrays, maps and structs are
serialized as JSON, and binary values as Base64.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

from tillhouse.operators.frames import quote_identifier
from tillhouse.runtime.paths import SharedPath
from tillhouse.schemas import TEXT, build_schema

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable, so cap the rows per file to bound the size of a read task.
_ROWS_PER_FILE = 1_000_000

# In a single-column table an empty field would be a blank line, which CSV readers skip. Strings
# matching this marker, with any number of leading backslashes, are escaped with an extra backslash.
_NULL_MARKER = r"\N"
_NULL_MARKER_LOOKAHEAD = r"(?=\\+N\z)"

_NESTED_TYPES = (ArrayType, MapType, StructType)


def write_csv(df: DataFrame, folder: str) -> None:
    """Write `df` to a directory of CSV files, overwriting any existing output."""
    null_value = _NULL_MARKER if len(df.columns) == 1 else ""
    csv_df = df.select(
        *(_serialize_field(field).alias(field.name) for field in df.schema)
    )
    csv_df = _replace_in_single_string_column(
        csv_df, rf"\A{_NULL_MARKER_LOOKAHEAD}", r"\\"
    )
    writer = csv_df.write.options(
        **_CSV_OPTIONS, nullValue=null_value, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(SharedPath(df.sparkSession, folder).replaceable(), mode="overwrite")


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a mismatched header or malformed value."""
    # Spark distinguishes `""` from an empty field only when `nullValue` is non-empty.
    null_value = _NULL_MARKER if len(schema) == 1 else uuid4().hex
    serialized_cols = [
        f.name for f in schema if isinstance(f.dataType, (*_NESTED_TYPES, BinaryType))
    ]
    csv_df = spark.read.options(
        **_CSV_OPTIONS,
        nullValue=null_value,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(folder, build_schema(schema, **dict.fromkeys(serialized_cols, TEXT)))
    csv_df = _replace_in_single_string_column(
        csv_df, rf"\A\\{_NULL_MARKER_LOOKAHEAD}", ""
    )
    return csv_df.select(
        *(_deserialize_field(field).alias(field.name) for field in schema)
    )


def _replace_in_single_string_column(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    if [dtype for _, dtype in df.dtypes] != ["string"]:
        return df
    return df.select(F.regexp_replace(df[0], pattern, replacement).alias(*df.columns))


def _serialize_field(field: StructField) -> Column:
    value = F.col(quote_identifier(field.name))
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.to_json(value)
    return F.base64(value) if isinstance(field.dataType, BinaryType) else value


def _deserialize_field(field: StructField) -> Column:
    value = F.col(quote_identifier(field.name))
    if isinstance(field.dataType, _NESTED_TYPES):
        return F.from_json(value, field.dataType)
    return F.unbase64(value) if isinstance(field.dataType, BinaryType) else value
