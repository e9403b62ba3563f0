"""Near-duplicate documents: an exact Jaccard join on word shingles that reuses answers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.setjoin import TokenOrder, frequent_tokens, may_match, prefixes, similar
from tidemark.llm.words import (
    distinct_sets, find_words, fingerprints, frees_memory, hash_words, read_texts, shingles, small_batches,
)
from tidemark.session import materialize, read_table

LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[65:91] += 32  # A-Z to a-z


def document_tokens(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and token of every word shingle of a batch of texts, A-Z lower-cased."""
    texts = read_texts(column)
    texts.data = LETTERS[texts.data]
    words = find_words(texts)
    return shingles(hash_words(texts.data, words), words.bounds, width)


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """(doc_id, n, a, b): size and 128-bit fingerprint of each document's shingle set."""

    @frees_memory
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = distinct_sets(*document_tokens(batch["text"], width), batch.num_rows)
            a, b = fingerprints(sets)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sets.size.astype(np.int64)), pa.array(a), pa.array(b)],
                ["doc_id", "n", "a", "b"])

    return documents.mapInArrow(measure, "doc_id long, n long, a long, b long")


def prefix_lists(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(token, doc_id, n, position): the inverted index over the rarest shingles of each document."""

    order = documents.sparkSession.sparkContext.broadcast(TokenOrder(
        frequent_tokens(documents, lambda batch: document_tokens(batch["text"], width)[1])))

    @frees_memory
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            first = prefixes(*document_tokens(batch["text"], width), batch.num_rows, percent, order.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.token.astype(np.int64)), batch["doc_id"].take(pa.array(first.group)),
                 pa.array(first.size[first.group].astype(np.int32)), pa.array(first.position.astype(np.int32))],
                ["token", "doc_id", "n", "position"])

    return documents.mapInArrow(index, "token long, doc_id long, n int, position int")


def verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (u, v) of documents whose shingle sets are similar enough."""

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "left"):
            sides = []
            for name in ("left", "right"):
                sets = distinct_sets(*document_tokens(batch[name], width), batch.num_rows)
                sides.append(np.split(sets.token, np.cumsum(sets.size)[:-1]))
            keep = np.fromiter((similar(x, y, percent) for x, y in zip(*sides)), bool, batch.num_rows)
            yield batch.select(["u", "v"]).filter(pa.array(keep))

    texts = documents.select("doc_id", "text")
    return (pairs.join(texts.toDF("u", "left"), "u").join(texts.toDF("v", "right"), "v")
            .mapInArrow(compare, "u long, v long"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id.

    Two documents link when their sets of distinct ``width``-word shingles have a
    Jaccard similarity of ``percent`` or more; component_id is the smallest doc_id
    that links reach. Words are runs of characters other than white space, A-Z
    lower-cased; a text with fewer words than ``width`` is one shingle.

    Each list of the inverted index is ordered by position. Every document of a
    list is compared with the list's first, the most central one. Documents that
    this puts in one component have each other's answers and are skipped; the
    others are compared with the rest of the list. The filters on length and
    position skip pairs that can't match. Copies are linked by fingerprint and
    compared once.

    Odd input: a null or blank text has no shingles and links with nothing. Rows
    with one doc_id count as one document with several texts. A row without
    doc_id links with nothing and has no component. Other columns are ignored.
    """
    whole = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = materialize(shingle_sets(whole, width), "shingle-sets")
    known = whole.where("doc_id IS NOT NULL AND text IS NOT NULL")

    copies = sets.where("n > 0 AND doc_id IS NOT NULL")
    firsts = copies.groupBy("a", "b").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    same = materialize(copies.join(firsts, ["a", "b"]).where("doc_id <> first")
                       .select(F.col("doc_id").alias("u"), F.col("first").alias("v")).distinct(), "copies")

    by_position = Window.partitionBy("token").orderBy("position", "n", "doc_id")
    lists = materialize(
        prefix_lists(known, width, percent)
        .withColumn("pivot", F.first(F.struct("doc_id", "n", "position")).over(by_position))
        .where("doc_id <> pivot.doc_id"), "lists")

    to_first = _of_firsts(lists.where(_near("n", "position", "pivot.n", "pivot.position", percent))
                          .select(F.col("doc_id").alias("u"), F.col("pivot.doc_id").alias("v")), same)
    texts = materialize(known.join(to_first.select(F.explode(F.array("u", "v")).alias("doc_id")).distinct(),
                                   "doc_id", "left_semi"), "texts")
    links = materialize(verified(to_first, texts, width, percent), "links").union(same)

    found = connected_components(links)
    placed = (lists.drop("pivot").join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    mixed = materialize(placed.join(mixed, "token"), "mixed-lists")
    most = mixed.groupBy("token", "component").count().groupBy("token").agg(
        F.max_by("component", F.struct("count", "component")).alias("most"))
    mixed = mixed.join(most, "token")
    apart = mixed.where("component <> most").alias("x").join(mixed.alias("y"), "token").where(
        (F.col("x.component") != F.col("y.component"))
        & ((F.col("y.component") == F.col("y.most")) | (F.col("x.doc_id") < F.col("y.doc_id")))
        & _near("x.n", "x.position", "y.n", "y.position", percent))
    rest = _of_firsts(apart.select(F.col("x.doc_id").alias("u"), F.col("y.doc_id").alias("v")), same)
    more = materialize(verified(rest, known, width, percent), "more-links")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    return (sets.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")))


def _near(n: str, position: str, other_n: str, other_position: str, percent: int):
    return may_match(F.col(n), F.col(position), F.col(other_n), F.col(other_position), percent)


def _of_firsts(pairs: DataFrame, same: DataFrame) -> DataFrame:
    """Distinct pairs (u, v) in which the first of each group of copies stands for the group."""
    for side in ("u", "v"):
        first = same.select(F.col("u").alias(side), F.col("v").alias("first"))
        pairs = pairs.distinct().join(first, side, "left").withColumn(side, F.coalesce("first", side)).drop("first")
    return pairs.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of near-duplicate documents over the whole documents table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
