"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node that isn't the smallest of its component.

    ``links`` has the columns u and v. Alternates two steps, each an aggregation
    and a join: link every node's larger neighbours, then its smaller ones, to its
    smallest neighbour. Links then end as stars around the smallest nodes after a
    number of rounds that grows with the logarithm of the graph's size.
    """
    current = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    while True:
        both = current.union(current.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        current = (both.join(least, "u").where("v > u")
                   .select(F.col("v").alias("u"), F.least("m", "u").alias("v")).distinct())
        least = current.groupBy("u").agg(F.min("v").alias("m"))
        down = current.join(least, "u")
        current = (down.select("u", F.col("m").alias("v"))
                   .union(down.where("v <> m").select("v", "m")).distinct())
        current = materialize(current, "components")
        state = current.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
