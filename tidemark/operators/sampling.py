"""Repeatable sampling, key expansion and gap-free id numbering.

Random choices come from a seeded hash of row values (``seeded_uniform``),
never from ``rand()``, so a seed gives the same sample on any partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.hashing import seeded_uniform
from tidemark.operators.changes import all_present
from tidemark.session import materialize

def distinct_keys(df: DataFrame, required: Sequence[str], key: str) -> DataFrame:
    """Each ``key`` value once, from rows where every ``required`` column is present."""
    return df.where(all_present(required)).select(key).distinct()


def number_rows(df: DataFrame, order: Sequence[Column], out: str, start_after=0,
                partitions: int | None = None) -> DataFrame:
    """Number rows ``start_after + 1, +2, ...`` without gaps in the given order.

    A window without partitioning would pull every row into one task. Instead
    rows are range-partitioned on the order (plus a per-row tie-break, so a hot
    order value still spreads over several ranges) and sorted within
    partitions; each row records its range and its position there, and the rows
    are written once (``materialize``) so both stay fixed however the rest is
    recomputed. Per-range counts (one row per range) give each range its
    offset. Rows that tie on the whole order may take their numbers in any order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    ordered = list(order) + [F.col("_spread").asc()]
    ranged = (df.withColumn("_spread", spread)
              .repartitionByRange(n, *ordered)
              .sortWithinPartitions(*ordered)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = materialize(ranged, "ranges")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = ranged.join(F.broadcast(offsets), "_part").withColumn(
        out, start.cast("bigint") + F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1))
    return numbered.drop("_spread", "_part", "_pos", "_first", "_offset")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), for any size of ``k``."""
    if k <= 0:
        return df.limit(0)
    return number_rows(df, order, "_n").where(F.col("_n") <= k).drop("_n")


def sample_keys(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, keys)`` distinct keys, uniformly without replacement.

    Ranking every key by a seeded hash and taking the ``n`` smallest gives
    each key the same chance and the same answer on any partitioning.
    """
    ranked = keys.select(key).withColumn("_u", seeded_uniform(seed, F.col(key)))
    return top_k(ranked, [F.col("_u").asc(), F.col(key).asc_nulls_first()], n).drop("_u")


def sample_row_per_key(df: DataFrame, key: str, seed: int) -> DataFrame:
    """One row per non-null ``key``, chosen uniformly among that key's rows.

    Identical rows are first collapsed with their count (a map-side combined
    aggregation). Each distinct row then draws ``ln(u) / count`` with ``u``
    from a seeded hash of the seed and the row; the greatest draw per key wins,
    which picks a row with probability proportional to its count, that is,
    uniformly over the original rows.
    """
    columns = df.columns
    weighted = df.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_w"))
    u = (seeded_uniform(seed, *columns) * float(1 << 53) + F.lit(0.5)) / float(1 << 53)
    scored = weighted.withColumn("_score", F.log(u) / F.col("_w"))
    window = Window.partitionBy(key).orderBy(
        F.col("_score").desc(), *[F.col(c).asc_nulls_first() for c in columns])
    return (scored.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1)
            .select(*columns))


def expand_keys(keys: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` for each chosen key; a key without rows appears once, other columns null.

    The match rows are found with an inner join, which adaptive execution can
    split when one key holds a large share of the rows; keys without rows come
    from an anti join against the distinct keys of ``df``.
    """
    chosen = keys.select(key).where(F.col(key).isNotNull()).distinct()
    matched = df.join(chosen, key, "inner").select(*df.columns)
    present = df.select(key).where(F.col(key).isNotNull()).distinct()
    missing = chosen.join(present, key, "left_anti")
    empty = missing.select(*[F.col(c) if c == key else F.lit(None).cast(df.schema[c].dataType).alias(c)
                             for c in df.columns])
    return matched.unionByName(empty)


def with_max_id(df: DataFrame, existing: DataFrame, id_col: str, out: str) -> DataFrame:
    """Attach the greatest ``id_col`` of ``existing`` (nulls ignored) to every row of ``df``.

    The maximum is an uncorrelated scalar subquery: Spark computes it once
    (a map-side combined aggregate) and uses it as a constant.
    """
    return df.withColumn(out, existing.agg(F.max(id_col)).scalar())


def max_id(existing: DataFrame, id_col: str) -> DataFrame:
    """One row, one column ``_max``: the greatest id, 0 when there is none."""
    return existing.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_max"))


def assign_next_ids(df: DataFrame, existing: DataFrame, id_col: str, order: Sequence[Column],
                    out: str | None = None) -> DataFrame:
    """Number rows ``max+1, max+2, ...`` after the greatest existing id, in ``order``.

    The greatest id is one scalar aggregate; it is collected as a single value,
    and the numbering itself is distributed (``number_rows``). Ids are computed
    as bigint, so an overflow raises instead of wrapping.
    """
    top = max_id(existing, id_col).first()["_max"]
    return number_rows(df, order, out or id_col, start_after=int(top))
