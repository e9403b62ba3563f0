"""Item search against whole-number scores of all documents, worked out one by one; all texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS, ODD, documents, prose
from tidemark.llm import ranked_search
from tidemark.llm.ranked_search import Best, benchmark_matches, rank_documents
from tidemark.session import read_table

ITEMS = "item_id long, text string"


def terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))


def best(rows, items, k):
    counts = [(i, terms(t)) for i, t in rows if i is not None and terms(t)]
    holders = Counter(w for _, c in counts for w in c)
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    for item in {i for i, _ in items}:
        asked = {w for i, t in items if i == item for w in terms(t)}
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 8 * m))
                        for w in asked if w in c)
            if score:
                scores.append((-score, i))
        yield from ((item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def found(df):
    return Counter(tuple(r) for r in df.select("item_id", "rank", "doc_id", "score").collect())


def test_ranks_match_brute_force(spark, monkeypatch):
    rows = [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(ODD)]
    rows += [(100 + k, prose(k % 150, 5 + k % 90)) for k in range(300)] + [(999, "Ünder-7th É_x É"), (998, "ünder É")]
    items = [(1, "seven river stones"), (1, "north"), (2, prose(3, 80)), (3, "unseen"), (4, ""), (5, "É 7TH"), (6, prose(9, 900)),
             (2, prose(3, 80))]
    tables = documents(spark, rows).withColumn("score", F.lit("own")), spark.createDataFrame([*items, (7, None), (None, "river")], ITEMS)
    want = Counter(best(rows, items, 7))
    assert found(rank_documents(*tables, k=7)) == want
    # Several tiles of each kind and several groups of items give the same.
    for name, size in (("ITEM_TILE", 2), ("DOCUMENT_TILE", 7), ("VOCABULARY_TILE", 3), ("TILE_TERMS", 20), ("PASS_TERMS", 40)):
        monkeypatch.setattr(ranked_search, name, size)
    assert found(rank_documents(*tables, k=7)) == want


def test_benchmark_ranks_match_brute_force(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = [tuple(r) for r in read_table(spark, tables, "documents").select("doc_id", "text").collect()]
    items = [tuple(r) for r in read_table(spark, tables, "benchmark").select("item_id", "text").collect()]
    assert found(benchmark_matches(spark, tables)) == Counter(best(rows, items, 10))


def test_ties_beyond_the_last_place_keep_the_smallest_ids():
    kept = Best(1, 2)
    kept.add(np.array([[5, 5, 5]]), np.array([9, 8, 7]))
    kept.add(np.array([[5, 4, 6]]), np.array([1, 0, 50]))
    assert kept.scores.tolist() == [[6, 5]] and kept.documents.tolist() == [[50, 1]]


def test_empty_tables(spark):
    items = spark.createDataFrame([(1, "river")], ITEMS)
    assert rank_documents(spark.createDataFrame([], DOCUMENTS), items).count() == 0
    assert rank_documents(documents(spark, ["river"]), items.limit(0)).count() == 0
    assert rank_documents(documents(spark, [None, "", "--"]), items).count() == 0
