"""Session helpers: the settings the jobs rely on and where they may write."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.storage import remove_own

# Settings every job expects. Times are wall-clock values without a zone
# (TIMESTAMP_NTZ); UTC keeps the few zone-aware built-ins neutral.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the latest change per key) lives in RocksDB,
    # off the JVM heap, so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}

LAKE_ROOT_CONF = "tidemark.lake.root"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidemark",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names in spark.checkpoint.dir.

    On a cluster the setting must point at shared storage. Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="tidemark-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def lake_root(spark: SparkSession) -> str:
    """Root folder of the lake: ``tidemark.lake.root`` or a folder under the checkpoint dir."""
    configured = spark.conf.get(LAKE_ROOT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/tidemark-lake"


def fresh_run_root(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of a job, under the lake root."""
    return f"{lake_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def run_namespace(run_root: str) -> str:
    """The catalog namespace for the tables of one run, named like its folder."""
    return run_root.rsplit("/", 1)[1].replace("-", "_")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` in a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))


def _write_once(df: DataFrame, label: str) -> str:
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/tidemark-{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage (a lost executor recomputes from the written files,
    not from the whole plan) and, unlike an RDD checkpoint, computes the input
    once. The files belong to this run and live with the other checkpoints.
    """
    return df.sparkSession.read.parquet(_write_once(df, label))


def release_shuffles(spark: SparkSession) -> None:
    """Have Spark remove the shuffle files of finished work now.

    It does so once the driver's garbage collector finds that nothing refers to
    them, which may take half an hour on its own.
    """
    spark.sparkContext._jvm.System.gc()


@contextmanager
def scratch_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``materialize``, for a large table that only the block reads: its files are removed at the end."""
    path = _write_once(df, label)
    release_shuffles(df.sparkSession)
    try:
        yield df.sparkSession.read.parquet(path)
    finally:
        remove_own(df.sparkSession, path)
        release_shuffles(df.sparkSession)
