"""Parts of a lake table: ranges of a whole-number column, each in a folder of its own."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PART = "_part"


@dataclass(frozen=True)
class Ranges:
    """A table cut into ranges of ``width`` values of a column; rows without a value are a part of their own."""

    column: str
    width: int
    schema: StructType

    def number(self) -> Column:
        """The number of a row's range, rounded down for negative values too."""
        value = f"CAST(`{self.column}` AS BIGINT)"
        return F.expr(f"({value} - pmod({value}, {self.width})) div {self.width}")


def choose_ranges(df: DataFrame, column: str, parts: int) -> Ranges:
    """Ranges that cut the column's present values into about ``parts`` parts."""
    least, greatest = df.agg(F.min(column), F.max(column)).first()
    return Ranges(column, 1 if least is None else max(1, -(-(greatest - least + 1) // parts)), df.schema)


def write_parts(df: DataFrame, ranges: Ranges, path: str, in_order: bool = False) -> None:
    """Write each row into its part's folder; a part with many rows is written by several tasks.

    Rows are brought together by part first, unless they are to be written by the tasks that hold them (``in_order``).
    """
    numbered = df.select(*ranges.schema.names).withColumn(PART, ranges.number())
    (numbered if in_order else numbered.hint("rebalance", PART)).write.partitionBy(PART).mode("errorifexists").parquet(path)


def view_over(schema: StructType, table_root: str, folders: Sequence[str]) -> str:
    """SQL that reads the folders as one table."""
    if not folders:
        return "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema) + " WHERE false"
    columns = ", ".join(f"`{name}`" for name in schema.names)
    return f"SELECT {columns} FROM parquet.`{table_root}/{{{','.join(folders)}}}`"
