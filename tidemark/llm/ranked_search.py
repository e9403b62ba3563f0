"""Ranked search of a set of items, such as benchmark questions, over all documents, by dense matrix products.

A score is a sum of whole numbers: an item's weights of its terms times their
impacts in a document. Items are taken in tiles with a compact vocabulary of their
own, documents in tiles of impacts over that vocabulary, and each pair of tiles is
one matrix product in double precision. A product spans at most ``VOCABULARY_TILE``
terms; a weight is below 2**16 and an impact below 2**20, so that all partial sums
stay below 2**53 and are exact. The products are added up as 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.bitmaps import BITS, has_bit, mark_bits
from tidemark.llm.bm25 import read_postings
from tidemark.llm.words import frees_memory, small_batches
from tidemark.session import materialize, read_table

ITEM_TILE, DOCUMENT_TILE, VOCABULARY_TILE = 256, 512, 4096
TILE_TERMS = 1 << 14  # terms of an item tile, unless one item alone has more
PASS_TERMS = 1 << 22  # terms of the items that go to all tasks at once: 64 MB
LENGTH_SHARE = 90  # percent of a document's length that counts against it


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): each item's terms once; rows with the same id are one item."""

    @frees_memory
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = read_postings(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["item_id"].take(pa.array(found.row)), pa.array(found.term)], ["item_id", "term"])

    known = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id IS NOT NULL AND text IS NOT NULL")
    return known.mapInArrow(split, "item_id long, term long").distinct()


def document_postings(documents: DataFrame, terms: DataFrame) -> DataFrame:
    """(doc_id, words, terms, times): how often each document has the wanted terms, and its number of words.

    A bitmap of fixed size picks the wanted terms, with a few others.
    """
    bitmap = documents.sparkSession.sparkContext.broadcast(mark_bits(terms, F.pmod("term", F.lit(BITS))))

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = read_postings(batch["text"])
            wanted = has_bit(bitmap.value, found.term % BITS)
            ends = pa.array(np.searchsorted(found.row[wanted], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found.words),
                 pa.ListArray.from_arrays(ends, pa.array(found.term[wanted])),
                 pa.ListArray.from_arrays(ends, pa.array(found.times[wanted].astype(np.int32)))],
                ["doc_id", "words", "terms", "times"])

    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    return known.mapInArrow(count, "doc_id long, words long, terms array<long>, times array<int>")


@dataclass
class ItemTile:
    """Some items, the sorted terms that any of them has, and the weights of each item's terms by number."""

    ids: np.ndarray
    vocabulary: np.ndarray
    item: np.ndarray
    column: np.ndarray
    weight: np.ndarray

    def matrix(self) -> np.ndarray:
        out = np.zeros((len(self.ids), len(self.vocabulary)))
        out[self.item, self.column] = self.weight
        return out


def item_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[ItemTile]:
    """Tiles of at most ``ITEM_TILE`` items and ``TILE_TERMS`` terms, or of one larger item."""
    order = np.argsort(item, kind="stable")
    item, term, weight = item[order], term[order], weight[order]
    starts = np.flatnonzero(np.append(True, item[1:] != item[:-1])[:len(item)])
    ends = np.append(starts[1:], len(item))
    tiles, at = [], 0
    while at < len(starts):
        to = int(np.searchsorted(ends, starts[at] + TILE_TERMS, "right"))
        to = min(max(to, at + 1), at + ITEM_TILE)
        part = slice(starts[at], ends[to - 1])
        ids, row = np.unique(item[part], return_inverse=True)
        vocabulary, column = np.unique(term[part], return_inverse=True)
        tiles.append(ItemTile(ids, vocabulary, row, column, weight[part]))
        at = to
    return tiles


def impacts(times: np.ndarray, words: np.ndarray, documents: int, all_words: int) -> np.ndarray:
    """What one occurrence count adds per weight: it levels off, and later in long documents."""
    factor = LENGTH_SHARE * documents
    if int(words.max(initial=0)) * factor >= 1 << 63:
        words = words.astype(object)
    length = 100 - LENGTH_SHARE + (words * factor // all_words).astype(np.int64)
    times = times.astype(np.int64)
    return 1_000_000_000 * times // (1000 * times + 8 * length)


class Best:
    """The best documents of each item of a tile so far; equal scores rank by ascending document id."""

    def __init__(self, items: int, k: int):
        self.scores = np.zeros((items, k), np.int64)
        self.documents = np.full((items, k), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        """Take in a tile of scores (items x documents): all that reach an item's last kept score, ties too."""
        items, k = self.scores.shape
        item, at = np.nonzero(scores >= np.maximum(self.scores[:, -1:], 1))
        if not len(item):
            return
        item = np.concatenate([np.repeat(np.arange(items), k), item])
        score = np.concatenate([self.scores.ravel(), scores[item[items * k:], at]])
        document = np.concatenate([self.documents.ravel(), documents[at]])
        order = np.lexsort((document, -score, item))
        first = np.searchsorted(item[order], np.arange(items))
        kept = order[first[:, None] + np.arange(k)]
        self.scores, self.documents = score[kept], document[kept]


def score_tile(tile: ItemTile, matrix: np.ndarray, best: Best, ids: np.ndarray, row: np.ndarray, term: np.ndarray,
               impact: np.ndarray) -> None:
    """Score all documents of a batch for the tile's items."""
    column = np.minimum(np.searchsorted(tile.vocabulary, term), len(tile.vocabulary) - 1)
    known = tile.vocabulary[column] == term
    row, column, impact = row[known], column[known], impact[known]
    for low in range(0, len(ids), DOCUMENT_TILE):
        documents = ids[low:low + DOCUMENT_TILE]
        part = slice(*np.searchsorted(row, [low, low + len(documents)]))
        scores = np.zeros((len(tile.ids), len(documents)), np.int64)
        for left in range(0, len(tile.vocabulary), VOCABULARY_TILE):
            weights = matrix[:, left:left + VOCABULARY_TILE]
            here = (column[part] >= left) & (column[part] < left + VOCABULARY_TILE)
            held = np.zeros((len(documents), weights.shape[1]))
            held[row[part][here] - low, column[part][here] - left] = impact[part][here]
            scores += (weights @ held.T).astype(np.int64)
        best.add(scores, documents)


def best_of_partitions(postings: DataFrame, tiles: list[ItemTile], documents: int, all_words: int, k: int) -> DataFrame:
    """(item_id, doc_id, score): every partition's best documents for each item."""
    sent = postings.sparkSession.sparkContext.broadcast(tiles)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(len(tile.ids), k) for tile in sent.value]
        for batch in batches:
            ids, sizes = batch["doc_id"].to_numpy(), batch["terms"].value_lengths().to_numpy()
            row = np.repeat(np.arange(len(ids)), sizes)
            impact = impacts(batch["times"].flatten().to_numpy(), batch["words"].to_numpy()[row], documents, all_words)
            for tile, kept in zip(sent.value, best):
                score_tile(tile, tile.matrix(), kept, ids, row, batch["terms"].flatten().to_numpy(), impact)
        for tile, kept in zip(sent.value, best):
            item, place = np.nonzero(kept.scores)
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile.ids[item]), pa.array(kept.documents[item, place]), pa.array(kept.scores[item, place])],
                ["item_id", "doc_id", "score"])

    return postings.where("size(terms) > 0").mapInArrow(run, "item_id long, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Each item's ``k`` best documents: item_id, rank (from 1), doc_id, score (a whole number above 0).

    ``items`` has the columns item_id and text. Terms are runs of letters, digits and
    characters beyond ASCII, with A-Z lower-cased. A term that few documents have
    weighs more; repeating it in a document adds less and less, and less in long
    documents. Texts are tokenized once; the items are then searched in groups of
    bounded size. Equal scores rank by ascending doc_id.

    Odd input: null and blank texts, and rows without doc_id or item_id, give no rows.
    Rows with the same item_id are one item with the terms of all. A repeated document
    counts, and is ranked, as often as it occurs. Other columns are ignored.
    """
    spark = documents.sparkSession
    terms = materialize(item_terms(items), "item-terms")
    postings = materialize(document_postings(documents, terms.select("term").distinct()), "postings")
    total = postings.agg(F.count_if(F.col("words") > 0).alias("documents"), F.sum("words").alias("words")).first()
    holders = postings.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * total["documents"] + 2) / (2 * F.col("holders") + 1))).cast("long")
    weighed = materialize(terms.join(holders, "term").select("item_id", "term", weight.alias("weight")).where("weight > 0"), "weights")
    groups = -(-weighed.count() // PASS_TERMS)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for group in range(groups):
        part = weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).toArrow()
        tiles = item_tiles(*(part[name].to_numpy() for name in ("item_id", "term", "weight")))
        found = found.union(best_of_partitions(postings, tiles, total["documents"], total["words"], k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
