"""CSV datasets: one dialect for writing and reading, strict typing and header checks.

Snapshots and change batches are CSV with a header. Writer and reader share
one dialect: quotes doubled inside quoted values, spaces kept, nulls as empty
fields and empty text as a pair of quotes, times written to the microsecond. Typed reads take every field as text first and convert it
with explicit rules, so a value that does not fit its type becomes null instead
of being guessed at, and ``3.0`` in an integer column (as some writers emit
for integer columns holding nulls) still reads as 3.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tidemark.functions.times import parse_event_time

MICROS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": MICROS,
    "timestampFormat": MICROS,
}
# An empty field is null and a quoted empty field is empty text, as the writer puts them. Spark's
# reader takes every value equal to its null text as null, so that must be a text no file holds.
READ_OPTIONS = {
    "header": "true",
    "nullValue": "\x00null",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
ROWS_PER_FILE = 500_000
# Whole numbers, optionally written with a point and zeros (16.0).
INTEGER_TEXT = r"^-?[0-9]+([.]0+)?\z"
_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


class HeaderMismatch(ValueError):
    """A CSV header does not name the declared columns in order."""


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV dataset with a header in the shared dialect.

    No file has more than ``ROWS_PER_FILE`` rows: values may hold newlines, so a file is read by one task.
    """
    df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_text_fields(spark: SparkSession, paths, names: Sequence[str], multi_line: bool = True,
                     check_header: bool = True, nested: bool = False) -> DataFrame:
    """Read CSV files with every field as text, columns named ``names``.

    With ``check_header`` every file's header must name ``names`` in order,
    else the read fails. ``multi_line`` allows newlines inside quoted values
    (each file is then read by one task; datasets written by Spark have one
    file per task, so reads stay parallel). ``nested`` reads all folders below, too.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names])
    reader = (spark.read.schema(schema).options(**READ_OPTIONS)
              .option("multiLine", str(multi_line).lower())
              .option("recursiveFileLookup", str(nested).lower())
              .option("enforceSchema", "false" if check_header else "true"))
    return reader.csv(paths if isinstance(paths, str) else list(paths))


def typed_value(text: Column, field: StructField) -> Column:
    """Convert one text field to its declared type; values that do not fit give null."""
    dtype = field.dataType
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, _INTEGRAL):
        # A text of that form has at most one point, followed only by zeros, so
        # the part before the first point is the integer; plain string cutting
        # is cheaper than a second regular expression per value.
        whole = F.substring_index(text, ".", 1)
        return F.when(text.rlike(INTEGER_TEXT), whole.try_cast(dtype))
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return parse_event_time(text, keep_fraction=True).cast(dtype)
    return text.try_cast(dtype)


def apply_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Convert text columns named as in ``schema`` to its types; other columns pass through."""
    names = set(schema.fieldNames())
    typed = [typed_value(F.col(f.name), f).alias(f.name) for f in schema.fields]
    return df.select(*typed, *[c for c in df.columns if c not in names])


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names in the header of a CSV dataset (read from its first line only)."""
    return spark.read.options(**READ_OPTIONS).option("multiLine", "true").csv(path).columns


def first_mismatch(header: Sequence[str], expected: Sequence[str]) -> str | None:
    """The first expected column whose header position differs (exact names); None if all agree."""
    for i, name in enumerate(expected):
        if i >= len(header) or header[i] != name:
            return name
    return None if len(header) == len(expected) else "<extra columns>"


def scan_csv_typed(spark: SparkSession, path, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read a CSV dataset with a fixed schema; the header must name its columns in order.

    A mismatch raises ``HeaderMismatch`` before any row is read (and Spark
    checks every file again while reading). Values that do not fit their type
    become null.
    """
    paths = [path] if isinstance(path, str) else list(path)
    expected = schema.fieldNames()
    for p in paths[:1]:
        found = header_of(spark, p)
        bad = first_mismatch(found, expected)
        if bad is not None:
            raise HeaderMismatch(f"{p}: header {found} does not match schema {expected} at {bad}")
    text = read_text_fields(spark, paths, expected, multi_line=multi_line)
    return apply_types(text, schema)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV dataset with a header and infer column types from the values.

    Whole numbers become integers, times become timestamps (without a time
    zone), everything else text with its spaces kept. Inference reads the data
    once more; prefer ``scan_csv_typed`` for large or recurring loads.
    """
    df = (spark.read.options(**READ_OPTIONS).option("multiLine", "true").option("inferSchema", "true")
          .csv(path))
    return df.select(*[F.col(f.name).cast("timestamp_ntz").alias(f.name) if isinstance(f.dataType, TimestampType)
                       else F.col(f.name) for f in df.schema.fields])
