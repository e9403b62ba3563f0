"""Declared schemas and keys of the match-statistics tables.

The schema files in ``schemas/`` are Spark JSON schemas, one per table, as the
bronze layer declares them. ``lobby_stats_source`` keeps the operational
database's text times; ``lobby_stats`` is the typed lake copy.
"""

from __future__ import annotations

import json
from importlib import resources

from pyspark.sql.types import StringType, StructField, StructType

# Composite key of a match row: one player in one match.
MATCH_KEYS = ("idLobbyGame", "idPlayer")
# Change-log columns: the change code and the landed file each change came from.
OP_COL = "Op"
FILE_COL = "sourceFile"
BATCH_TIME_COL = "batchTime"
# The part file a change was read from: files may be added to a landed batch later.
PART_FILE_COL = "partFile"
# Order column of a change: the source row's creation time.
TIME_COL = "dtCreatedAt"

SOURCE_TABLES = ("lobby_stats_source", "players", "medals", "player_medals")


def load_schema(name: str) -> StructType:
    """Load a declared table schema from the package's JSON schema files."""
    text = resources.files("tidemark").joinpath("schemas", f"{name}.json").read_text()
    return StructType.fromJson(json.loads(text))


def schema_from_file(path: str) -> StructType:
    """Load a Spark JSON schema from a file path."""
    with open(path) as fh:
        return StructType.fromJson(json.load(fh))


def bronze_schema() -> StructType:
    return load_schema("lobby_stats")


def change_schema(table_schema: StructType | None = None, op_col: str = OP_COL) -> StructType:
    """The table schema plus a last change-code column (a new struct, the input is untouched)."""
    base = table_schema if table_schema is not None else bronze_schema()
    return StructType(list(base.fields) + [StructField(op_col, StringType(), True)])


def bronze_columns() -> list[str]:
    return bronze_schema().fieldNames()
