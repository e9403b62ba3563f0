"""Jobs that write the lake: extraction, change-log merges, bootstrap and snapshots.

Each job takes explicit locations (a lake root, a namespace and table) and
returns a small summary; the merged or landed data stays in storage.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.times import parse_event_time, text_time_after_prefilter
from tidemark.operators.changes import all_present, any_null, latest_changes, latest_per_key, tag_changes, valid_batches
from tidemark.operators.merge import CDC, actions_from_batches, actions_from_changes, apply_actions, apply_actions_in_order, changing_keys
from tidemark.sources import batches, lake, storage
from tidemark.sources.csv import apply_types, first_mismatch, header_of, read_text_fields
from tidemark.sources.files import landed_mark, list_files
from tidemark.sources.parts import PART
from tidemark.session import materialize
from tidemark.tables import BATCH_TIME_COL, FILE_COL, MATCH_KEYS, OP_COL, PART_FILE_COL, TIME_COL, load_schema


@dataclass
class MergeResult:
    version: str
    set_aside: int
    changes_applied: int
    extra: dict = field(default_factory=dict)


def set_rows_aside(spark: SparkSession, table_root: str, rows: DataFrame) -> int:
    """Write rows with a null key part beside the table (for inspection) and count them."""
    path = f"{table_root}/_set_aside/{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).count()


def file_names(changes: DataFrame) -> DataFrame:
    """The files that changes were read from: part files where they are known, else whole batches."""
    name = PART_FILE_COL if PART_FILE_COL in changes.columns else FILE_COL
    return changes.select(F.col(name).alias(FILE_COL))


def without_files(changes: DataFrame, done: DataFrame | None) -> DataFrame:
    """The changes from files that ``done`` doesn't name."""
    if done is None:
        return changes
    name = PART_FILE_COL if PART_FILE_COL in changes.columns else FILE_COL
    return changes.join(done.select(F.col(FILE_COL).alias(name)), name, "left_anti")


def merge_into_lake(spark: SparkSession, namespace: str, table: str, table_root: str, actions: DataFrame,
                    set_aside: int, merged_now: DataFrame | None = None, keys=MATCH_KEYS) -> MergeResult:
    """Materialise the action table, merge it into the current version and publish the result.

    In a table cut into parts, the keys that change are found first, and only the parts
    that hold them are written anew. ``merged_now`` names the files
    this merge applies; they join the record inside the new version, so that one switch
    publishes the rows and the record together.
    """
    actions = materialize(actions, "actions")
    ranges = lake.read_ranges(spark, table_root)
    changed = actions
    if ranges:
        rows = lake.read_parts_with(spark, namespace, table, table_root, actions)
        changed = materialize(changing_keys(rows, actions, keys), "changing-keys")
    count = changed.count()
    if count == 0 and (merged_now is None or without_files(merged_now, lake.merged_batches(spark, namespace, table)).isEmpty()):
        # Nothing to merge: keep the current version.
        return MergeResult(lake.current_location(spark, namespace, table), set_aside, 0)
    if ranges:
        # Actions in other parts change nothing, and must not meet a table without their rows.
        parts = changed.select(ranges.number().alias(PART)).distinct()
        here = actions.withColumn(PART, ranges.number()).join(F.broadcast(parts), PART, "left_semi").drop(PART)
        in_order = [ranges.column, *[key for key in keys if key != ranges.column]]
        path = lake.rewrite_parts(spark, namespace, table, table_root, changed,
                                  lambda rows: apply_actions_in_order(rows, here, in_order), merged_now, True)
        return MergeResult(path, set_aside, count)
    _, buckets = lake.read_layout(spark, table_root)
    merged = apply_actions(spark.table(lake.qualified(namespace, table)), actions, keys, partitions=buckets or None)
    path = lake.publish_version(merged, namespace, table, table_root, clustered=True, merged_now=merged_now)
    return MergeResult(path, set_aside, count)


def apply_change_log(spark: SparkSession, namespace: str, table: str, table_root: str, changes: DataFrame,
                     mode: str = CDC) -> MergeResult:
    """Reduce the whole change log to the latest change per key and merge it into the lake table.

    Only files named as batch times count. Changes with a null key part are
    set aside (written beside the table and counted), never merged. The latest
    change per key is the greatest time (nulls last), then the latest batch.
    The new table is written as a new version, which also names the files merged, and
    the catalog switched to it; a rerun after a stop, or a second run, gives the same table.
    """
    lake.register_existing(spark, namespace, table, table_root)
    valid = valid_batches(changes)
    set_aside = set_rows_aside(spark, table_root, valid.where(any_null(MATCH_KEYS)))
    latest = latest_changes(valid.where(all_present(MATCH_KEYS)))
    columns = spark.table(lake.qualified(namespace, table)).columns
    actions = actions_from_changes(latest, MATCH_KEYS, columns, OP_COL, mode)
    return merge_into_lake(spark, namespace, table, table_root, actions, set_aside, file_names(valid))


def replay_change_batches(spark: SparkSession, namespace: str, table: str, table_root: str,
                          changes: DataFrame) -> MergeResult:
    """Merge the landed batches after the recorded progress as if merged one by one in batch order.

    Each batch is reduced to its latest change per key and the batches are
    folded per key in ascending batch time (see ``actions_from_batches``), which
    equals one merge per batch but costs a single pass. The new version names the
    files merged so far, so a restart continues after them, and a batch that lands
    late under an older label, or files that are added to a merged one, still count.
    """
    lake.register_existing(spark, namespace, table, table_root)
    valid = without_files(valid_batches(changes), lake.merged_batches(spark, namespace, table))
    keyed = valid.where(all_present(MATCH_KEYS))
    per_batch = latest_per_key(keyed, [*MATCH_KEYS, BATCH_TIME_COL], [TIME_COL])
    columns = spark.table(lake.qualified(namespace, table)).columns
    actions = actions_from_batches(per_batch, MATCH_KEYS, columns, OP_COL, BATCH_TIME_COL)
    last = valid.agg(F.max(BATCH_TIME_COL).alias("last")).first()["last"]
    set_aside = set_rows_aside(spark, table_root, valid.where(any_null(MATCH_KEYS)))
    result = merge_into_lake(spark, namespace, table, table_root, actions, set_aside, file_names(valid))
    result.extra["last_batch"] = last
    return result


def extract_increment(spark: SparkSession, source: DataFrame, listing: DataFrame, root: str,
                      table: str = "lobby_stats_source", initial_mark=None) -> batches.LandedBatch | None:
    """Land the source rows newer than the high-water mark as one batch of inserts.

    The mark is the greatest batch time among the listed change files of the
    table (stray names ignored); with none, ``initial_mark``; without it, every
    row with a time. Row times are the text times parsed strictly and cut to
    whole seconds; null or unparsable times are never extracted. Rows keep
    their columns unchanged and get ``Op = 'I'``. Returns None when nothing new.
    """
    mark = landed_mark(listing, batches.change_folder(table)).first()["mark"]
    if mark is None:
        mark = initial_mark
    row_time = parse_event_time(F.col(TIME_COL))
    if mark is not None:
        rows = source.where(text_time_after_prefilter(F.col(TIME_COL), mark)).where(
            row_time > F.lit(mark).cast("timestamp_ntz"))
    else:
        rows = source.where(row_time.isNotNull())
    return batches.write_change_batch(tag_changes(rows), root, table, parse_event_time(F.col(TIME_COL)))


def lake_listing(spark: SparkSession, root: str, known: DataFrame | None = None,
                 prefix: str = batches.CDC + "/") -> DataFrame:
    """Files under ``prefix`` of the lake root (the change folders by default), plus a supplied listing."""
    own = list_files(spark, root, prefix)
    return own if known is None else known.select("path", "size", "modifiedAt").unionByName(own)


def bronze_schema_for(table: str) -> StructType:
    """Declared bronze schema of a source table: its own types, text times typed."""
    return load_schema("lobby_stats" if table == "lobby_stats_source" else table)


def snapshot_tables(spark: SparkSession, source_namespace: str, root: str) -> DataFrame:
    """Snapshot every table of the source namespace to ``raw/full-load/<table>/`` and list them.

    Returns one row per table read back from its snapshot with the table's
    own schema: name, folder, row count and the sum of its first column.
    """
    names = sorted(t.name for t in spark.catalog.listTables(source_namespace))
    for name in names:
        batches.write_snapshot(spark.table(lake.qualified(source_namespace, name)), root, name)
    landed = list_files(spark, root, batches.FULL_LOAD)
    landed_tables = {r["t"] for r in landed.select(
        F.regexp_extract("path", r"^raw/full-load/([^/]+)/", 1).alias("t")).distinct().collect()}
    parts = []
    for name in names:
        if name not in landed_tables:
            continue
        schema = spark.table(lake.qualified(source_namespace, name)).schema
        back = batches.read_snapshot(spark, root, name, schema)
        parts.append(back.agg(F.lit(name).alias("table_name"), F.lit(batches.snapshot_folder(name)).alias("path"),
                              F.count(F.lit(1)).alias("row_count"),
                              F.sum(F.col(schema.fieldNames()[0]).cast("decimal(38,0)")).alias("key_sum")))
    return _union(spark, parts, "table_name string, path string, row_count bigint, key_sum decimal(38,0)")


def _union(spark, parts, schema):
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class MissingSchema(ValueError):
    """A snapshot folder has no declared schema."""


def bootstrap_tables(spark: SparkSession, root: str, namespace: str, lake_tables_root: str,
                     schemas: dict[str, StructType], bucket_by: dict | None = None,
                     multi_line: bool = True, part_by: dict[str, str] | None = None) -> DataFrame:
    """Create a typed lake table from each snapshot folder, unless the table exists.

    Every folder's schema is checked (present, and header matching) before
    anything is written; a folder without a schema fails the run. Tables
    already in the namespace are left untouched. Tables named in ``bucket_by``
    are bucketed on those key columns, tables named in ``part_by`` are cut into parts by
    that column (merges then write only the parts that change). Without ``multi_line``
    large files are split over tasks, but no value may hold a newline. Returns per folder:
    name, whether it was created, and its row count and first-column sum.
    """
    folders = storage.list_dirs(spark, f"{root.rstrip('/')}/{batches.FULL_LOAD}")
    missing = [f for f in folders if f not in schemas]
    if missing:
        raise MissingSchema(f"no schema for snapshot folders {missing}")
    for name in folders:
        found = header_of(spark, f"{root.rstrip('/')}/{batches.snapshot_folder(name)}")
        bad = first_mismatch(found, schemas[name].fieldNames())
        if bad is not None:
            raise ValueError(f"snapshot {name}: header {found} does not match its schema at {bad}")
    lake.ensure_namespace(spark, namespace)
    parts = []
    for name in folders:
        df = batches.read_snapshot(spark, root, name, schemas[name], multi_line)
        created = lake.create_table_if_absent(df, namespace, name, f"{lake_tables_root}/{name}",
                                              bucket_by=(bucket_by or {}).get(name, ()), part_by=(part_by or {}).get(name))
        stored = spark.table(lake.qualified(namespace, name))
        first = stored.columns[0]
        parts.append(stored.agg(F.lit(name).alias("table_name"), F.lit(created).alias("created"),
                                F.count(F.lit(1)).alias("row_count"),
                                F.sum(F.col(first).cast("decimal(38,0)")).alias("key_sum")))
    return _union(spark, parts, "table_name string, created boolean, row_count bigint, key_sum decimal(38,0)")


def validate_headers(spark: SparkSession, root: str, schemas: dict[str, StructType]) -> DataFrame:
    """Per snapshot folder: whether its header names its schema's columns in order, and the first mismatch."""
    rows = []
    for folder, schema in schemas.items():
        found = header_of(spark, f"{root.rstrip('/')}/{batches.snapshot_folder(folder)}")
        bad = first_mismatch(found, schema.fieldNames())
        rows.append((folder, bad is None, bad))
    return spark.createDataFrame(rows, "folder string, ok boolean, first_mismatch string")


def bulk_load_csv(spark: SparkSession, files: dict[str, str], namespace: str, location: str,
                  schemas: dict[str, StructType], multi_line: bool = True) -> DataFrame:
    """Create each declared table if absent and append its CSV dataset, binding columns by header name.

    Integer text such as ``3.0`` loads as 3; values that do not fit their type
    load as null; every row is appended, repeats included. Without ``multi_line``
    large files are split over tasks, but no value may hold a newline. Returns per table
    its row count and first-column sum after the load.
    """
    lake.ensure_namespace(spark, namespace, location)
    parts = []
    for name, path in files.items():
        schema = schemas[name]
        target = lake.qualified(namespace, name)
        if not spark.catalog.tableExists(f"{namespace}.{name}"):
            spark.catalog.createTable(target, path=f"{location}/{name}", source="parquet", schema=schema)
        header = header_of(spark, path)
        text = read_text_fields(spark, path, header, multi_line)
        by_name = {c.lower(): c for c in header}
        missing = [c for c in schema.fieldNames() if c.lower() not in by_name]
        if missing:
            raise ValueError(f"{path}: header lacks columns {missing}")
        typed = apply_types(text.select(*[F.col(by_name[c.lower()]).alias(c) for c in schema.fieldNames()]), schema)
        typed.select(*spark.table(target).columns).write.insertInto(target)  # binds by position
        stored = spark.table(target)
        parts.append(stored.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                                F.sum(F.col(schema.fieldNames()[0]).cast("decimal(38,0)")).alias("key_sum")))
    return _union(spark, parts, "table_name string, row_count bigint, key_sum decimal(38,0)")


def compact_log(spark: SparkSession, changes: DataFrame, out_root: str) -> tuple[str, DataFrame]:
    """Write the log compacted to one latest change per key, then record the batches it covers.

    Later merges read the compacted log plus the batches it doesn't name. Covered batches are retired by the
    manifest, written only after the compacted data is complete; no batch file
    is removed.
    """
    from tidemark.plans.merging import compacted_log

    version = lake.next_version_path(spark, out_root)
    compacted = compacted_log(changes)
    compacted.write.mode("errorifexists").parquet(version)
    lake.record_batches(file_names(valid_batches(changes)), version)
    covered = valid_batches(changes).agg(F.max(BATCH_TIME_COL).alias("covered_through")).first()[0]
    manifest = spark.createDataFrame([(version, str(covered) if covered is not None else None)],
                                     "version string, covered_through string")
    manifest.coalesce(1).write.mode("append").json(f"{out_root}/_manifest")
    return version, spark.read.parquet(version)




def extract_new_match_rows(spark: SparkSession, tables_dir: str, initial_mark=None) -> DataFrame:
    """Land the source rows newer than the landed mark as one batch of inserts; return its rows.

    The mark comes from the landed-file listing ``landed_files`` together with
    whatever this lake root already holds. The batch is written under a fresh
    run folder of the lake root.
    """
    from tidemark.session import fresh_run_root, read_table

    root = fresh_run_root(spark, "extract")
    source = read_table(spark, tables_dir, "lobby_stats_source")
    listing = lake_listing(spark, root, read_table(spark, tables_dir, "landed_files"))
    landed = extract_increment(spark, source, listing, root, initial_mark=initial_mark)
    return landed_rows(spark, root, landed, source.schema)


def landed_rows(spark: SparkSession, root: str, landed, schema: StructType) -> DataFrame:
    """Rows of a landed batch read back with the table schema plus ``Op``; empty when nothing landed."""
    full = StructType(list(schema.fields)).add(OP_COL, "string")
    if landed is None:
        return spark.createDataFrame([], full)
    text = read_text_fields(spark, f"{root.rstrip('/')}/{landed.path}", full.fieldNames())
    return apply_types(text, full)


def write_change_batch(spark: SparkSession, tables_dir: str, day: str = "2024-06-10") -> DataFrame:
    """Land one day's change rows (without their file column) as a batch; report label, path and rows."""
    from tidemark.session import fresh_run_root, read_table

    start = F.lit(day).cast("timestamp_ntz")
    changes = read_table(spark, tables_dir, "lobby_stats_changes").drop(FILE_COL)
    rows = changes.where((F.col(TIME_COL) >= start) & (F.col(TIME_COL) < start + F.expr("INTERVAL 1 DAY")))
    landed = batches.write_change_batch(rows, fresh_run_root(spark, "batch"), "lobby_stats_source",
                                        F.col(TIME_COL))
    out = [] if landed is None else [(landed.label, landed.path, landed.row_count)]
    return spark.createDataFrame(out, "label string, path string, row_count bigint")


def compacted_coverage(spark: SparkSession, compacted_root: str):
    """(version path, covered-through time) of the newest compaction; (None, None) if there is none."""
    manifest = f"{compacted_root}/_manifest"
    if not storage.exists(spark, manifest):
        return None, None
    newest = spark.read.json(manifest).orderBy(F.col("version").desc()).first()
    covered = newest["covered_through"]
    return newest["version"], (None if covered is None else F.lit(covered).cast("timestamp_ntz"))


def apply_compacted_and_recent(spark: SparkSession, namespace: str, table: str, table_root: str,
                               compacted_root: str, recent: DataFrame, mode: str = CDC) -> MergeResult:
    """Merge the newest compacted log plus the batches landed after it, instead of the whole log.

    Batches in ``recent`` that the compaction covers are dropped by name, so one
    that landed later under an older label still counts. The latest change per key over both equals the latest
    over the whole log, so the merged table is the same as ``apply_change_log``
    on every batch.
    """
    lake.register_existing(spark, namespace, table, table_root)
    version, _ = compacted_coverage(spark, compacted_root)
    covered = None if version is None else lake.batches_in(spark, version)
    valid = without_files(valid_batches(recent), covered)
    merged_now = file_names(valid) if covered is None else file_names(valid).union(covered)
    set_aside = set_rows_aside(spark, table_root, valid.where(any_null(MATCH_KEYS)))
    columns = spark.table(lake.qualified(namespace, table)).columns
    candidates = valid.where(all_present(MATCH_KEYS)).select(*columns, OP_COL, BATCH_TIME_COL)
    if version is not None:
        candidates = spark.read.parquet(version).select(*columns, OP_COL, BATCH_TIME_COL).unionByName(candidates)
    actions = actions_from_changes(latest_changes(candidates), MATCH_KEYS, columns, OP_COL, mode)
    return merge_into_lake(spark, namespace, table, table_root, actions, set_aside, merged_now)
