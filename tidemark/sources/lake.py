"""Lake tables: Parquet data in numbered version folders, registered in the catalog.

A table's folder holds ``v000001/``, ``v000002/``... A version is complete once its
``_version.json`` exists, which is written after everything else: the rows and the
record of the change batches they hold. The catalog is then switched to it, so readers
see the old table or the new one, never a partial write. A run stopped before that
leaves a folder that is never read and never reused.

The session catalog may forget a table (a new session without a persistent
metastore). ``register_existing`` registers the newest complete version again,
so nothing already merged is lost.

A table has one of three layouts, recorded in ``_layout.json`` beside the versions:

* **parts** (``part_by``): ranges of a numeric column, one folder each. A version lists
  its parts, most of which lie in earlier versions' folders: a merge writes only the
  parts that change (``rewrite_parts``). The catalog holds a view over these folders.
* **buckets** (``bucket_by``): hash buckets of the key; each version holds the whole
  table, and a merge on the key reads it without a shuffle.
* neither: each version holds the whole table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import storage
from tidemark.sources.parts import PART, Ranges, choose_ranges, view_over, write_parts

_VERSION = re.compile(r"^v(\d{6})$")
LAYOUT_FILE = "_layout.json"
VERSION_FILE = "_version.json"
VERSION_PROPERTY = "tidemark.version"
# Version folders that this process has written: the only ones it may delete.
written_here: set[str] = set()


def _layout_path(table_root: str) -> str:
    return f"{table_root}/{LAYOUT_FILE}"


def read_layout(spark: SparkSession, table_root: str) -> tuple[list[str], int]:
    """Bucket columns and bucket count of a table (empty and 0 when not bucketed)."""
    path = _layout_path(table_root)
    if not storage.exists(spark, path):
        return [], 0
    layout = json.loads(storage.read_text(spark, path))
    return list(layout.get("bucket_by", [])), int(layout.get("buckets", 0))


def read_ranges(spark: SparkSession, table_root: str) -> Ranges | None:
    """How the table is cut into parts; None if it isn't."""
    path = _layout_path(table_root)
    layout = json.loads(storage.read_text(spark, path)) if storage.exists(spark, path) else {}
    return Ranges(layout["part_by"], int(layout["width"]), StructType.fromJson(layout["schema"])) if "part_by" in layout else None


def _write_layout(spark: SparkSession, table_root: str, layout: dict) -> None:
    storage.mkdirs(spark, table_root)
    storage.write_text(spark, _layout_path(table_root), json.dumps(layout))


def write_version(df: DataFrame, path: str, bucket_by: Sequence[str] = (), buckets: int = 0,
                  clustered: bool = False) -> None:
    """Write one complete version folder, hash-bucketed on ``bucket_by`` when given.

    Each writing task writes one file per bucket it holds, so unless the rows
    are already clustered by bucket (``clustered``: every partition holds one
    bucket, as a merge over a bucketed table produces) they are first
    rebalanced on the bucket columns into the bucket count. Rebalancing keeps a
    bucket's rows together but lets adaptive execution split a bucket that
    holds a large share of the rows over several tasks (several files of that
    bucket) instead of one.
    """
    if not bucket_by:
        df.write.mode("errorifexists").parquet(path)
        return
    if not clustered:
        df = df.hint("rebalance", buckets, *bucket_by)
    spark = df.sparkSession
    scratch = f"`default`.`tidemark_write_{uuid.uuid4().hex}`"
    df.write.format("parquet").bucketBy(buckets, *bucket_by).option("path", path).saveAsTable(scratch)
    # The scratch entry only carried the bucket spec for the write; its files are the version.
    spark.sql(f"DROP TABLE {scratch}")


def _register(spark: SparkSession, namespace: str, table: str, path: str, schema, bucket_by: Sequence[str],
              buckets: int) -> None:
    name = qualified(namespace, table)
    if not bucket_by:
        spark.catalog.createTable(name, path=path, source="parquet")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    keys = ", ".join(f"`{c}`" for c in bucket_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) INTO {buckets} BUCKETS "
              f"LOCATION '{path}'")


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{where}")


def qualified(namespace: str, table: str) -> str:
    return f"`{namespace}`.`{table}`"


def versions(spark: SparkSession, table_root: str) -> list[tuple[int, str, bool]]:
    """(number, path, complete) of every version folder, oldest first."""
    found = []
    for name in storage.list_dirs(spark, table_root):
        m = _VERSION.match(name)
        if m:
            path = f"{table_root}/{name}"
            found.append((int(m.group(1)), path, storage.exists(spark, f"{path}/{VERSION_FILE}")))
    return sorted(found)


def latest_complete(spark: SparkSession, table_root: str) -> str | None:
    done = [path for _, path, complete in versions(spark, table_root) if complete]
    return done[-1] if done else None


def next_version_path(spark: SparkSession, table_root: str) -> str:
    """A fresh version folder, numbered after every existing one (complete or not)."""
    numbers = [n for n, _, _ in versions(spark, table_root)]
    path = f"{table_root}/v{(max(numbers) + 1 if numbers else 1):06d}"
    written_here.add(path)
    return path


def register_existing(spark: SparkSession, namespace: str, table: str, table_root: str) -> bool:
    """Register the newest complete version when the catalog lacks the table; True if it exists now."""
    name = qualified(namespace, table)
    if spark.catalog.tableExists(f"{namespace}.{table}"):
        return True
    path = latest_complete(spark, table_root)
    if path is None:
        return False
    ensure_namespace(spark, namespace)
    if read_ranges(spark, table_root):
        switch_to(spark, namespace, table, path)
        return True
    bucket_by, buckets = read_layout(spark, table_root)
    _register(spark, namespace, table, path, spark.read.parquet(path).schema, bucket_by, buckets)
    return True


def create_table_if_absent(df: DataFrame, namespace: str, table: str, table_root: str,
                           bucket_by: Sequence[str] = (), buckets: int | None = None, part_by: str | None = None,
                           parts: int | None = None, in_place: bool = False) -> bool:
    """Ensure the namespace, then save ``df`` as the table only if it does not exist yet.

    An existing table, in the catalog or as complete files under
    ``table_root``, is left untouched (and registered again if the catalog
    forgot it). With ``bucket_by`` the table is hash-bucketed on those columns
    into ``buckets`` buckets (default: the session's shuffle partitions). With
    ``part_by`` it is cut into about ``parts`` ranges of equal width of that whole-number
    column (same default); later rows may add ranges. With ``in_place`` each task writes the rows
    it holds into their parts: that may give a file for each part and task, but a large table
    isn't shuffled. Every later version keeps the layout. Returns True when the table was created.
    """
    spark = df.sparkSession
    ensure_namespace(spark, namespace)
    if register_existing(spark, namespace, table, table_root):
        return False
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if part_by and not storage.exists(spark, _layout_path(table_root)):
        ranges = choose_ranges(df, part_by, parts or default)
        _write_layout(spark, table_root, {"part_by": part_by, "width": ranges.width, "schema": df.schema.jsonValue()})
    if part_by:
        rewrite_parts(spark, namespace, table, table_root, None, lambda _: df, in_order=in_place)
        return True
    if bucket_by:
        buckets = buckets or default
        if not storage.exists(spark, _layout_path(table_root)):
            _write_layout(spark, table_root, {"bucket_by": list(bucket_by), "buckets": buckets})
    path = next_version_path(spark, table_root)
    write_version(df, path, bucket_by, buckets or 0)
    mark_complete(spark, path)
    _register(spark, namespace, table, path, df.schema, bucket_by, buckets or 0)
    return True


def save_table(df: DataFrame, namespace: str, table: str, table_root: str, **layout) -> DataFrame:
    """Create the table with these rows, or replace the rows it has with a new version; returns the table."""
    if not create_table_if_absent(df, namespace, table, table_root, **layout):
        publish_version(df, namespace, table, table_root)
    return df.sparkSession.table(qualified(namespace, table))


def publish_version(df: DataFrame, namespace: str, table: str, table_root: str, clustered: bool = False,
                    merged_now: DataFrame | None = None) -> str:
    """Write ``df`` as the table's next version (in the table's layout), then switch the catalog to it.

    ``merged_now`` names the change batches it holds beyond those of the current version.
    """
    spark = df.sparkSession
    if read_ranges(spark, table_root):
        return rewrite_parts(spark, namespace, table, table_root, None, lambda _: df, merged_now)
    path = next_version_path(spark, table_root)
    bucket_by, buckets = read_layout(spark, table_root)
    write_version(df, path, bucket_by, buckets, clustered)
    finish_version(spark, namespace, table, path, merged_now)
    return path


def rewrite_parts(spark: SparkSession, namespace: str, table: str, table_root: str, touched: DataFrame | None,
                  rewrite: Callable[[DataFrame], DataFrame], merged_now: DataFrame | None = None,
                  in_order: bool = False) -> str:
    """Publish a version in which some parts hold other rows; all other parts keep their files.

    ``touched`` holds values of the column that cuts the table into parts: the parts
    they fall into are read, put through ``rewrite`` and written anew (None: all parts).
    The new rows must belong to these parts. ``in_order``: each task already holds rows of few parts.
    """
    ranges = read_ranges(spark, table_root)
    exists = spark.catalog.tableExists(f"{namespace}.{table}")
    kept = parts_of(spark, current_location(spark, namespace, table)) if exists else {}
    names = set(kept) if touched is None else part_names(touched, ranges)
    read = [kept.pop(name) for name in sorted(names) if name in kept]
    path = next_version_path(spark, table_root)
    write_parts(rewrite(read_folders(spark, table_root, ranges, read)), ranges, path, in_order)
    version = path.rsplit("/", 1)[1]
    new = {name.partition("=")[2]: f"{version}/{name}" for name in storage.list_dirs(spark, path) if name.startswith(f"{PART}=")}
    finish_version(spark, namespace, table, path, merged_now, kept | new)
    return path


def folder_of(file_path: Column) -> Column:
    """The folder of a part's file, relative to the table's: the last two folders of its path, cut without a pattern."""
    return F.url_decode(F.substring_index(F.substring_index(file_path, "/", -3), "/", 2))


def part_names(rows: DataFrame, ranges: Ranges) -> set[str]:
    """The parts that the rows fall into: one name per part reaches the driver."""
    return {r[0] for r in rows.select(F.coalesce(ranges.number().cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__"))).distinct().collect()}


def read_folders(spark: SparkSession, table_root: str, ranges: Ranges, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], ranges.schema)
    return spark.read.schema(ranges.schema).parquet(*[f"{table_root}/{folder}" for folder in folders])


def read_parts_with(spark: SparkSession, namespace: str, table: str, table_root: str, touched: DataFrame) -> DataFrame:
    """The rows of the current version's parts that the values in ``touched`` fall into."""
    ranges = read_ranges(spark, table_root)
    parts = parts_of(spark, current_location(spark, namespace, table))
    return read_folders(spark, table_root, ranges, [parts[name] for name in sorted(part_names(touched, ranges)) if name in parts])


# Readers of a version skip names that start with an underscore.
MERGED_BATCHES = "_merged_batches"


def record_batches(names: DataFrame, path: str) -> None:
    """Write the names of the batches that a version holds into its folder."""
    names.distinct().write.mode("errorifexists").parquet(f"{path}/{MERGED_BATCHES}")


def batches_in(spark: SparkSession, path: str) -> DataFrame | None:
    """The names of the batches merged into a version; None if it has no record."""
    record = f"{path}/{MERGED_BATCHES}"
    return spark.read.parquet(record) if storage.exists(spark, record) else None


def merged_batches(spark: SparkSession, namespace: str, table: str) -> DataFrame | None:
    return batches_in(spark, current_location(spark, namespace, table))


def mark_complete(spark: SparkSession, path: str, parts: dict[str, str] | None = None) -> None:
    """Write the version's own file, with the folders of its parts if it has any: the last step of a version."""
    storage.write_text(spark, f"{path}/_writing", json.dumps({"parts": parts}))
    storage.rename(spark, f"{path}/_writing", f"{path}/{VERSION_FILE}")


def parts_of(spark: SparkSession, path: str) -> dict[str, str]:
    """The folders of a version's parts, relative to the table's folder."""
    return json.loads(storage.read_text(spark, f"{path}/{VERSION_FILE}"))["parts"] or {}


def finish_version(spark: SparkSession, namespace: str, table: str, path: str, merged_now: DataFrame | None = None,
                   parts: dict[str, str] | None = None) -> None:
    """Record the batches that the written version holds, mark it complete, and switch the catalog to it."""
    exists = spark.catalog.tableExists(f"{namespace}.{table}")
    earlier = merged_batches(spark, namespace, table) if exists else None
    if merged_now is not None and earlier is not None:
        merged_now = merged_now.union(earlier)
    if merged_now is not None or earlier is not None:
        record_batches(earlier if merged_now is None else merged_now, path)
    mark_complete(spark, path, parts)
    switch_to(spark, namespace, table, path)


def switch_to(spark: SparkSession, namespace: str, table: str, path: str) -> None:
    """Point the catalog at a complete version."""
    name, table_root = qualified(namespace, table), path.rstrip("/").rsplit("/", 1)[0]
    ranges = read_ranges(spark, table_root)
    if ranges:
        spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{VERSION_PROPERTY}' = '{path}') AS "
                  + view_over(ranges.schema, table_root, sorted(parts_of(spark, path).values())))
        return
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")


def current_location(spark: SparkSession, namespace: str, table: str) -> str:
    """The version folder that the catalog points at."""
    name = qualified(namespace, table)
    found = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    if found.get("Type") == "VIEW":
        return spark.sql(f"SHOW TBLPROPERTIES {name} ('{VERSION_PROPERTY}')").first()["value"]
    return found["Location"]
