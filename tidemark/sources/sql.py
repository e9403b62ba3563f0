"""SQL sources: stored query templates run with bound parameters, and JDBC tables.

Stored queries live in ``sources/queries/<name>.sql``. Parameters are bound as
values (``:name``), so a value holding quotes or SQL text matches nothing and
runs nothing. DataFrames passed as keyword arguments are referenced in the
template as ``{name}``.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_query(name: str) -> str:
    text = resources.files("tidemark").joinpath("sources", "queries", f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def run_stored_query(spark: SparkSession, name: str, params: dict, **frames: DataFrame) -> DataFrame:
    """Run a stored query template with bound parameters over the given DataFrames."""
    return spark.sql(stored_query(name), args=params, **frames)


def scan_sql_table(spark: SparkSession, url: str, table: str, split_column: str, splits: int,
                   properties: dict | None = None) -> DataFrame:
    """Read a whole JDBC table in ``splits`` parallel range splits on a numeric column.

    The split bounds come from a ``min``/``max`` query the database answers.
    Spark's JDBC reader sends rows below the lower bound, and rows whose split
    value is null, to the first split and rows above the upper bound to the
    last, so every row is read exactly once whatever the split count.
    """
    props = dict(properties or {})
    bounds_query = f"(SELECT MIN({split_column}) AS lo, MAX({split_column}) AS hi FROM {table}) b"
    bounds = spark.read.jdbc(url, bounds_query, properties=props).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None or splits <= 1 or lo == hi:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=split_column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=splits, properties=props)


def append_sql_table(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append rows to a JDBC table, binding columns by name, without deduplication.

    The DataFrame's columns are reordered to the table's column order first,
    so a DataFrame with the same columns in another order appends correctly.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    existing = spark.read.jdbc(url, f"(SELECT * FROM {table} WHERE 1 = 0) t", properties=props).columns
    by_name = {c.lower(): c for c in df.columns}
    ordered = df.select(*[F.col(by_name[c.lower()]).alias(c) for c in existing])
    ordered.write.jdbc(url, table, mode="append", properties=props)
