"""Line dedup: later lines that match an earlier line of the corpus are removed."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ngram_join import LETTERS
from tidemark.llm.setjoin import TokenOrder, frequent_tokens, may_match, prefixes, similar
from tidemark.llm.words import (
    STEP, Lines, distinct_sets, find_lines, find_words, frees_memory, hash_words, read_texts, scramble, shingles, small_batches,
)
from tidemark.session import materialize, read_table

WIDTH = 5
PERCENT = 80
WANTED_BITS = 1 << 26  # 8 MB to each task


def line_tokens(column: pa.Array, width: int) -> tuple[Lines, np.ndarray, np.ndarray]:
    """The lines of a batch of texts, and line and token of each word shingle, A-Z lower-cased.

    Lines with fewer words than ``width`` have no tokens.
    """
    texts = read_texts(column)
    texts.data = LETTERS[texts.data]
    words, lines = find_words(texts), find_lines(texts)
    bounds = np.append(np.searchsorted(words.start, lines.start), len(words.start))
    line, token = shingles(hash_words(texts.data, words), bounds, width)
    long = np.diff(bounds)[line] >= width
    return lines, line[long], token[long]


def line_lists(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """(token, doc_id, line, n, position): the inverted index over the rarest shingles of each line."""
    order = documents.sparkSession.sparkContext.broadcast(TokenOrder(
        frequent_tokens(documents, lambda batch: line_tokens(batch["text"], width)[2])))

    @frees_memory
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            lines, line, token = line_tokens(batch["text"], width)
            first = prefixes(line, token, len(lines.text), percent, order.value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.token.astype(np.int64)), batch["doc_id"].take(pa.array(lines.text[first.group])),
                 pa.array(lines.number[first.group].astype(np.int32)), pa.array(first.size[first.group].astype(np.int32)),
                 pa.array(first.position.astype(np.int32))], ["token", "doc_id", "line", "n", "position"])

    return documents.mapInArrow(index, "token long, doc_id long, line int, n int, position int")


def bit_of(doc_id: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The place of a line in the bitmap of wanted lines."""
    return (scramble(doc_id.astype(np.uint64) * np.uint64(STEP) + line.astype(np.uint64)) % np.uint64(WANTED_BITS)).astype(np.int64)


def line_texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(doc_id, line, text) of the wanted lines (doc_id, line), and of a few others.

    A bitmap of fixed size says which lines to read, so that the documents
    themselves aren't shuffled. The more lines are wanted, the more others pass.
    """

    @frees_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.unique(bit_of(batch["doc_id"].to_numpy(), batch["line"].to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(bits + 1)], ["bit"])  # SQL bitmaps count from 1

    marked = (wanted.mapInArrow(mark, "bit long")
              .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros((WANTED_BITS >> 15, 4096), np.uint8)
    for bucket, bits in marked:
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    sent = documents.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @frees_memory
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = read_texts(batch["text"])
            lines, ids = find_lines(texts), batch["doc_id"].to_numpy()
            bit = bit_of(ids[lines.text], lines.number)
            found = np.flatnonzero(sent.value[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            data = texts.data.tobytes()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[lines.text[found]]), pa.array(lines.number[found].astype(np.int32)),
                 pa.array([data[a:b].decode() for a, b in zip(lines.start[found], lines.end[found])], pa.string())],
                ["doc_id", "line", "text"])

    return documents.mapInArrow(read, "doc_id long, line int, text string")


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, line, sum, same) of the lines u that match their earlier line v.

    ``sum`` is the checksum of the line's text, ``same`` says that both sets are equal.
    """

    @frees_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "left"):
            sides = []
            for name in ("left", "right"):
                found, line, token = line_tokens(batch[name], width)
                sets = distinct_sets(line, token, len(found.text))
                sides.append(np.split(sets.token, np.cumsum(sets.size)[:-1]))
            same = np.fromiter((len(x) == len(y) and bool((x == y).all()) for x, y in zip(*sides)), bool, batch.num_rows)
            keep = np.fromiter((e or similar(x, y, percent) for e, x, y in zip(same, *sides)), bool, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["line"], batch["sum"], pa.array(same)], ["doc_id", "line", "sum", "same"]).filter(pa.array(keep))

    left = texts.select(F.struct("doc_id", "line").alias("u"), F.col("text").alias("left"))
    right = texts.select(F.struct("doc_id", "line").alias("v"), F.col("text").alias("right"))
    return (pairs.join(left, "u").join(right, "v").select("u.doc_id", "u.line", F.crc32("left").alias("sum"), "left", "right")
            .mapInArrow(compare, "doc_id long, line int, sum long, same boolean"))


def repeated_lines(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """(doc_id, line, sum) of every line that matches an earlier one, in the order of doc_id and line.

    An exact set-similarity join: each line is listed under its rarest shingles and
    compared with the earliest line of each list. Lines that don't match that one
    are then compared with the others before them, less those equal to it. The
    filters on length and position skip pairs that can't match.
    """
    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    in_order = Window.partitionBy("token").orderBy("doc_id", "line")
    lists = materialize(
        line_lists(known, width, percent)
        .withColumn("v", F.first(F.struct("doc_id", "line", "n", "position")).over(in_order))
        .where("doc_id <> v.doc_id OR line <> v.line"), "line-lists")

    def near(a: str, b: str):
        return may_match(F.col(f"{a}n"), F.col(f"{a}position"), F.col(f"{b}n"), F.col(f"{b}position"), percent)

    sides = [F.struct("doc_id", "line").alias("u"), F.struct("v.doc_id", "v.line").alias("v")]
    to_first = materialize(lists.where(near("", "v.")).select(*sides).distinct(), "line-pairs")
    texts = materialize(line_texts(known, to_first.select(F.explode(F.array("u", "v")).alias("x")).select("x.*")), "line-texts")
    matched = materialize(verified(to_first, texts, width, percent), "line-matches")

    others = lists.drop("v").join(matched.where("same").select("doc_id", "line").distinct(), ["doc_id", "line"], "left_anti")
    open_lines = others.join(matched.select("doc_id", "line").distinct(), ["doc_id", "line"], "left_anti")
    rest = materialize(
        open_lines.alias("x").join(others.alias("y"), "token")
        .where((F.struct("y.doc_id", "y.line") < F.struct("x.doc_id", "x.line")) & near("x.", "y."))
        .select(F.struct("x.doc_id", "x.line").alias("u"), F.struct("y.doc_id", "y.line").alias("v")).distinct(), "line-pairs")
    if not rest.isEmpty():
        texts = line_texts(known, rest.select(F.explode(F.array("u", "v")).alias("x")).select("x.*"))
        matched = matched.union(verified(rest, materialize(texts, "line-texts"), width, percent))
    return matched.select("doc_id", "line", "sum")


def without_lines(texts: pa.Array, removed: pa.Array) -> pa.Array:
    """The texts without the lines of those numbers and checksums."""
    out = []
    for text, gone in zip(texts.to_pylist(), removed):
        if text is not None and gone.is_valid:
            gone = {(x["line"], x["sum"]) for x in gone.as_py()}
            numbers = {line for line, _ in gone}
            text = "\n".join(line for k, line in enumerate(text.split("\n"))
                             if k not in numbers or (k, zlib.crc32(line.encode())) not in gone)
        out.append(text)
    return pa.array(out, pa.string())


def deduplicate_lines(documents: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The documents without repeated lines, and how many went in ``lines_removed``.

    A line goes if an earlier line, in the order of doc_id and line, has a similar
    set of distinct ``width``-word shingles: a Jaccard similarity of ``percent`` or
    more. Lines with fewer words than ``width`` always stay.

    Odd input: a null text stays null. Rows without doc_id keep their lines and
    aren't compared. Rows that share a doc_id are versions of one document: their
    lines with one number aren't compared with each other. An input column
    ``lines_removed`` is replaced; all others are kept.
    """
    documents = documents.drop("lines_removed")
    removed = (repeated_lines(documents, width, percent).groupBy("doc_id")
               .agg(F.collect_set(F.struct("line", "sum")).alias("removed")))
    whole = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    kept = {c: F.col("row")[c].alias(c) for c in documents.columns}
    kept["text"] = F.arrow_udf(without_lines, "string")(F.col("row.text"), F.col("removed")).alias("text")
    return whole.join(removed, "doc_id", "left").select(
        *kept.values(), F.coalesce(F.size("removed"), F.lit(0)).alias("lines_removed"))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the documents table without the lines that repeat earlier ones."""
    return deduplicate_lines(read_table(spark, tables_dir, "documents")).select("doc_id", "text", "lines_removed")
