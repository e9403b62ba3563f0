"""Exact top-k text search: BM25 over sharded inverted indexes with block-max pruning."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import TOKEN_MASK, find_words, frees_memory, hash_words, read_texts, small_batches
from tidemark.session import materialize, read_table

K1, B = 1.2, 0.75
SHARD_DOCUMENTS = 8192
BLOCK = 512  # documents that share their upper bounds
DENSE_TERMS = 512  # a shard's most frequent terms are kept as columns
QUERY_BATCH = 512
QUERY_TERMS = 4_000_000  # terms of the queries that go to all shards at once: 32 MB
FIRST_PART = 16  # one document in so many is searched first, to bound the others' search

FOUND = "query long, query_id long, doc_id long, score double"

# Bytes as the index sees them: A-Z lower-cased; ASCII signs separate words.
INDEXED = np.arange(256, dtype=np.uint8)
INDEXED[:48] = INDEXED[58:65] = INDEXED[91:97] = INDEXED[123:128] = 32
INDEXED[65:91] += 32


@dataclass
class Postings:
    """Distinct terms of each document: row, term and number of occurrences, sorted by row and term; words by row."""

    row: np.ndarray
    term: np.ndarray
    times: np.ndarray
    words: np.ndarray


def read_postings(column: pa.Array) -> Postings:
    texts = read_texts(column)
    texts.data = INDEXED[texts.data]
    words = find_words(texts)
    term = (hash_words(texts.data, words) & TOKEN_MASK).astype(np.int64)
    row = np.repeat(np.arange(len(column)), np.diff(words.bounds))
    by_term = np.argsort(term)
    order = by_term[np.argsort(row[by_term].astype(np.uint16 if len(column) <= 1 << 16 else np.int64), kind="stable")]
    row, term = row[order], term[order]
    first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (term[1:] != term[:-1]))[:len(row)])
    return Postings(row[first], term[first], np.diff(np.append(first, len(row))), np.diff(words.bounds))


def term_counts(documents: DataFrame) -> DataFrame:
    """(term, documents, words): documents with each term; the row without term counts all documents and words."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = read_postings(batch["text"])
            term, n = np.unique(found.term, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *term], pa.int64()), pa.array([batch.num_rows, *n], pa.int64()),
                 pa.array([int(found.words.sum()), *[0] * len(n)], pa.int64())], ["term", "documents", "words"])

    return (documents.select("text").mapInArrow(count, "term long, documents long, words long")
            .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")))


def query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, terms): the distinct terms of each query."""

    @frees_memory
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = read_postings(batch["text"])
            ends = np.searchsorted(found.row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch["query_id"], pa.ListArray.from_arrays(ends, found.term)], ["query_id", "terms"])

    return queries.mapInArrow(split, "query_id long, terms array<long>")


@dataclass
class Queries:
    """Queries for all shards: their ids, the sorted terms any of them has with their weights, and each one's terms by number.

    ``least`` are scores that each query's k best documents reach at least.
    """

    ids: np.ndarray
    vocabulary: np.ndarray
    weight: np.ndarray
    ends: np.ndarray
    terms: np.ndarray
    mean_words: float
    least: np.ndarray


def expand(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of all ranges in turn."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class Shard:
    """An inverted index over some documents, with the greatest impact of each term in each block of documents."""

    def __init__(self, ids: np.ndarray, found: Postings, queries: Queries):
        self.ids, self.queries = ids, queries
        at = np.minimum(np.searchsorted(queries.vocabulary, found.term), len(queries.vocabulary) - 1)
        asked = queries.vocabulary[at] == found.term
        row, term, times = found.row[asked], at[asked], found.times[asked]
        scale = K1 * (1 - B + B * found.words / queries.mean_words)
        impact = queries.weight[term] * times * (K1 + 1) / (times + scale[row])
        self.row_ends, self.row_terms, self.row_impacts = np.searchsorted(row, np.arange(len(ids) + 1)), term, impact

        self.blocks = -(-len(ids) // BLOCK)
        frequent = np.argsort(-np.bincount(term, minlength=len(queries.vocabulary)), kind="stable")[:DENSE_TERMS]
        self.column = np.full(len(queries.vocabulary), -1)
        self.column[frequent] = np.arange(len(frequent))
        dense = self.column[term] >= 0
        self.dense = np.zeros((self.blocks * BLOCK, len(frequent)), np.float32)
        self.dense[row[dense], self.column[term[dense]]] = impact[dense]
        self.dense_top = self.dense.reshape(self.blocks, BLOCK, -1).max(axis=1)

        row, term, impact = row[~dense], term[~dense], impact[~dense].astype(np.float32)
        order = np.lexsort((term, row // BLOCK))
        self.row, self.term, self.impact = row[order], term[order], impact[order]
        block = self.row // BLOCK
        self.ends = np.searchsorted(block, np.arange(self.blocks + 1))
        first = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (self.term[1:] != self.term[:-1]))[:len(block)])
        self.top_block, self.top_term = block[first], self.term[first]
        self.top_impact = np.maximum.reduceat(self.impact, first) if len(first) else self.impact

    def search(self, low: int, high: int, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each of the queries low to high: its number, and rows and scores of its best k documents."""
        q, size = self.queries, high - low
        terms = q.terms[q.ends[low]:q.ends[high]]
        query = np.repeat(np.arange(size), np.diff(q.ends[low:high + 1]))
        dense = self.column[terms] >= 0
        asked = np.zeros((size, self.dense.shape[1]), np.float32)
        asked[query[dense], self.column[terms[dense]]] = 1
        by_term = np.argsort(terms[~dense], kind="stable")
        listed = query[~dense][by_term]
        lists = np.searchsorted(terms[~dense][by_term], np.arange(len(q.vocabulary) + 1))

        def summed(at: np.ndarray, term: np.ndarray, impact: np.ndarray, width: int) -> np.ndarray:
            """For each query and each of ``width`` places: the impacts of the postings there that have one of its terms."""
            sizes = lists[term + 1] - lists[term]
            cell = listed[expand(lists[term], sizes)] * width + np.repeat(at, sizes)
            return np.bincount(cell, np.repeat(impact, sizes), size * width).reshape(size, width).astype(np.float32)

        bound = asked @ self.dense_top.T + summed(self.top_block, self.top_term, self.top_impact, self.blocks)
        scores = np.full((size, self.blocks * BLOCK), -1, np.float32)
        slack = 1e-3  # more than single precision loses
        best = np.repeat(np.maximum(0, q.least[low:high, None] - slack).astype(np.float32), k, axis=1)
        for block in np.argsort(-bound.sum(axis=0)):
            open_queries = np.flatnonzero(bound[:, block] + slack > best[:, 0])
            if not len(open_queries):
                continue
            rows = slice(block * BLOCK, (block + 1) * BLOCK)
            at = slice(self.ends[block], self.ends[block + 1])
            found = asked[open_queries] @ self.dense[rows].T
            found += summed(self.row[at] - block * BLOCK, self.term[at], self.impact[at], BLOCK)[open_queries]
            scores[open_queries, rows] = found
            best[open_queries] = np.partition(np.hstack([best[open_queries], found]), BLOCK, axis=1)[:, BLOCK:]
        scores[:, len(self.ids):] = -1
        near_best = scores >= np.maximum(best[:, :1] - slack, slack)
        for number in np.flatnonzero(near_best.any(axis=1)):
            rows = np.flatnonzero(near_best[number])
            exact = self.score(rows, q.terms[q.ends[low + number]:q.ends[low + number + 1]])
            order = np.lexsort((self.ids[rows], -exact))[:k]
            yield low + number, rows[order], exact[order]

    def score(self, rows: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """BM25 scores in double precision, to 9 decimals: equal texts score alike in every shard."""
        sizes = self.row_ends[rows + 1] - self.row_ends[rows]
        at = expand(self.row_ends[rows], sizes)
        asked = np.zeros(len(self.queries.vocabulary), bool)
        asked[terms] = True
        return np.bincount(np.repeat(np.arange(len(rows)), sizes), np.where(asked[self.row_terms[at]], self.row_impacts[at], 0), len(rows)).round(9)


def search(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of each query: query_id, rank (from 1), doc_id, score.

    ``queries`` has the columns query_id and text; a query counts each of its words
    once. Terms are weighed by their document counts over the whole table. Every
    input partition is indexed in shards; a shard skips a block of documents when
    the greatest impacts of the query's terms in it can't reach the query's k-th
    best score so far. A 16th of the documents is searched first: a query's k-th best
    score there bounds its search in all others, so that few shards return documents for
    it. The shards' best documents are then merged. Queries go to the shards in groups of
    bounded size. Equal scores rank by doc_id.

    Odd input: null and blank texts, rows without doc_id or query_id, and queries
    without a word in common with any document give no rows. Repeated documents are
    found repeatedly; repeated query ids are searched as one query each time. Other
    columns are ignored.
    """
    known = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    counts = materialize(term_counts(known), "term-counts")
    total = counts.where("term IS NULL").first()
    asked = materialize(query_terms(queries.select(F.col("query_id").cast("long").alias("query_id"), "text")
                                    .where("query_id IS NOT NULL AND text IS NOT NULL").distinct()), "query-terms")
    groups = -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // QUERY_TERMS)
    found = documents.sparkSession.createDataFrame([], FOUND)
    for group in range(groups if total else 0):
        part = asked.where(F.pmod(F.xxhash64("query_id", "terms"), F.lit(groups)) == group)
        used = part.select(F.explode("terms").alias("term")).distinct()
        found = found.union(search_shards(known, part, counts.join(used, "term"), total, k))
    return best_documents(found, k).select("query_id", "rank", "doc_id", "score")


def best_documents(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def search_shards(documents: DataFrame, asked: DataFrame, counts: DataFrame, total, k: int) -> DataFrame:
    """(query, query_id, doc_id, score): each shard's best documents for one group of queries."""
    terms, table = counts.select("term", "documents").toArrow(), asked.toArrow().combine_chunks()
    order = np.argsort(terms["term"].to_numpy())
    vocabulary, n = terms["term"].to_numpy()[order], terms["documents"].to_numpy()[order]
    lists = table["terms"].combine_chunks() if table.num_rows else pa.array([], pa.list_(pa.int64()))
    asked_terms, sizes = lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()
    values = np.searchsorted(vocabulary, asked_terms)
    known = vocabulary[np.minimum(values, len(vocabulary) - 1)] == asked_terms if len(vocabulary) else np.zeros(len(values), bool)
    query = np.repeat(np.arange(len(sizes)), sizes)[known]
    ends, values = np.searchsorted(query, np.arange(len(sizes) + 1)), values[known]
    if not len(vocabulary):
        return documents.sparkSession.createDataFrame([], FOUND)
    weight = np.log(1 + (total["documents"] - n + 0.5) / (n + 0.5))
    queries = Queries(table["query_id"].to_numpy(), vocabulary, weight, ends, values, total["words"] / total["documents"], np.zeros(len(sizes)))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_PART)) == 0
    shards = -(-total["documents"] // (FIRST_PART * SHARD_DOCUMENTS))  # few and full: each returns k documents for a query
    first = materialize(best_documents(search_part(documents.where(part).repartition(shards), queries, k), k), "first-documents")
    last = first.where(F.col("rank") == k).select("query", "score").toArrow()  # one row for each query of the group at most
    queries.least[last["query"].to_numpy()] = last["score"].to_numpy()
    return first.drop("rank").union(search_part(documents.where(~part), queries, k))


def search_part(documents: DataFrame, asked: Queries, k: int) -> DataFrame:
    """(query, query_id, doc_id, score): each shard's documents that may be among a query's best."""
    sent = documents.sparkSession.sparkContext.broadcast(asked)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        for batch in batches:
            for at in range(0, batch.num_rows, SHARD_DOCUMENTS):
                part = batch.slice(at, SHARD_DOCUMENTS)
                ids = part["doc_id"].to_numpy()
                shard = Shard(ids, read_postings(part["text"]), queries)
                for low in range(0, len(queries.ids), QUERY_BATCH):
                    hits = list(shard.search(low, min(low + QUERY_BATCH, len(queries.ids)), k))
                    if hits:
                        number = np.repeat([h[0] for h in hits], [len(h[1]) for h in hits])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(number), pa.array(queries.ids[number]), pa.array(ids[np.concatenate([h[1] for h in hits])]),
                             pa.array(np.concatenate([h[2] for h in hits]))], ["query", "query_id", "doc_id", "score"])

    return documents.mapInArrow(run, FOUND)


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches in the documents table for every document whose id is divisible by 50."""
    documents = read_table(spark, tables_dir, "documents")
    queries = documents.where("doc_id % 50 = 0").select(F.col("doc_id").alias("query_id"), "text")
    return search(documents, queries)
