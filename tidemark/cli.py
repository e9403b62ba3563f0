"""Command line for the lake jobs: ``python -m tidemark <job> ...`` (or via spark-submit).

Each job prints a one-line JSON summary. The session comes from the
environment (``spark-submit`` settings), with the settings the jobs rely on
applied on top.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from tidemark.session import DEFAULT_CONF, ensure_checkpoint_dir

SESSION_SETTINGS = ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                    "spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.adaptive.skewJoin.enabled")


SPLIT_HELP = "read large CSV files in several tasks; no value may hold a newline"


def session() -> SparkSession:
    spark = SparkSession.builder.appName("tidemark").getOrCreate()
    for key in SESSION_SETTINGS:
        spark.conf.set(key, DEFAULT_CONF[key])
    ensure_checkpoint_dir(spark)
    return spark


def _pairs(values, sep="="):
    return dict(v.split(sep, 1) for v in values or [])


def run(argv: list[str] | None = None, spark: SparkSession | None = None) -> dict:
    from tidemark.operators.merge import CDC, UPSERT
    from tidemark.plans import lake as jobs
    from tidemark.plans.resample import resample_into
    from tidemark.sources import batches, lake
    from tidemark.tables import load_schema, schema_from_file

    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("snapshot", help="write a CSV snapshot of every table of a source namespace")
    p.add_argument("--source-namespace", required=True)
    p.add_argument("--root", required=True)

    p = sub.add_parser("bootstrap", help="create typed lake tables from snapshot folders, once")
    p.add_argument("--root", required=True)
    p.add_argument("--namespace", required=True)
    p.add_argument("--tables-root", required=True)
    p.add_argument("--bucket", action="append", help="table=col1,col2 to bucket a table on its key")
    p.add_argument("--part", action="append", help="table=column to cut a table into parts, so that merges write only some")
    p.add_argument("--split-files", action="store_true", help=SPLIT_HELP)

    p = sub.add_parser("extract", help="land source rows after the high-water mark as a batch of inserts")
    p.add_argument("--source-table", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--table", default="lobby_stats_source")
    p.add_argument("--initial-mark")

    p = sub.add_parser("apply", help="merge the landed change log into a lake table")
    p.add_argument("--root", required=True)
    p.add_argument("--table", default="lobby_stats_source", help="name of the change folder")
    p.add_argument("--namespace", required=True)
    p.add_argument("--lake-table", required=True)
    p.add_argument("--table-root", required=True)
    p.add_argument("--mode", choices=[CDC, UPSERT], default=CDC)
    p.add_argument("--replay", action="store_true", help="merge batch by batch after the recorded progress")
    p.add_argument("--split-files", action="store_true", help=SPLIT_HELP)

    p = sub.add_parser("resample", help="append resampled copies of n players' rows to a table")
    p.add_argument("--table", required=True)
    p.add_argument("-n", type=int, default=100)
    p.add_argument("--seed", type=int, required=True)
    p.add_argument("--now", required=True)

    p = sub.add_parser("bulk-load", help="append CSV datasets to declared tables (name=path)")
    p.add_argument("--namespace", required=True)
    p.add_argument("--location", required=True)
    p.add_argument("--schema", action="append", help="name=schema.json; default: the bundled schema of that name")
    p.add_argument("--split-files", action="store_true", help=SPLIT_HELP)
    p.add_argument("files", nargs="+")

    args = parser.parse_args(argv)
    spark = spark or session()

    if args.job == "snapshot":
        rows = jobs.snapshot_tables(spark, args.source_namespace, args.root).collect()
        return {"tables": [r.asDict() | {"key_sum": str(r["key_sum"])} for r in rows]}
    if args.job == "bootstrap":
        folders = jobs.storage.list_dirs(spark, f"{args.root.rstrip('/')}/{batches.FULL_LOAD}")
        schemas = {name: jobs.bronze_schema_for(name) for name in folders}
        buckets = {t: tuple(c.split(",")) for t, c in _pairs(args.bucket).items()}
        rows = jobs.bootstrap_tables(spark, args.root, args.namespace, args.tables_root, schemas, buckets,
                                     multi_line=not args.split_files, part_by=_pairs(args.part)).collect()
        return {"tables": [{"table_name": r["table_name"], "created": r["created"], "row_count": r["row_count"]}
                           for r in rows]}
    if args.job == "extract":
        listing = jobs.lake_listing(spark, args.root, prefix=batches.change_folder(args.table))
        landed = jobs.extract_increment(spark, spark.table(args.source_table), listing, args.root, args.table,
                                        args.initial_mark)
        return {"landed": None if landed is None else landed.__dict__}
    if args.job == "apply":
        # The change batches carry the lake table's columns; read them with its types.
        lake.register_existing(spark, args.namespace, args.lake_table, args.table_root)
        schema = spark.table(lake.qualified(args.namespace, args.lake_table)).schema
        log = batches.scan_change_log(spark, args.root, args.table, schema, multi_line=not args.split_files)
        if args.replay:
            result = jobs.replay_change_batches(spark, args.namespace, args.lake_table, args.table_root, log)
        else:
            result = jobs.apply_change_log(spark, args.namespace, args.lake_table, args.table_root, log, args.mode)
        return {"version": result.version, "set_aside": result.set_aside, "changes": result.changes_applied}
    if args.job == "resample":
        rows = resample_into(spark, args.table, args.n, args.seed, args.now)
        return {"appended": rows.count()}
    files = _pairs(args.files)
    given = _pairs(args.schema)
    schemas = {name: schema_from_file(given[name]) if name in given else load_schema(name) for name in files}
    rows = jobs.bulk_load_csv(spark, files, args.namespace, args.location, schemas,
                              multi_line=not args.split_files).collect()
    return {"tables": [{"table_name": r["table_name"], "row_count": r["row_count"]} for r in rows]}


def main(argv: list[str] | None = None) -> None:
    print(json.dumps(run(argv), default=str))


if __name__ == "__main__":
    main(sys.argv[1:])
