"""Text search against scores of all documents."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.llm.support import DOCUMENTS, ODD, documents, prose
from tidemark.llm.bm25 import Queries, Shard, read_postings, search


def terms(text):
    return Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower()))


def best(rows, queries, k):
    counts = [(i, terms(t)) for i, t in rows if i is not None and t is not None]
    df = Counter(w for _, c in counts for w in c)
    mean = sum(sum(c.values()) for _, c in counts) / len(counts)
    for q, text in queries:
        scores = []
        for i, c in counts:
            scale = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(math.log(1 + (len(counts) - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + scale)
                        for w in terms(text) if w in c)
            if score:
                scores.append((-round(score, 6), i))
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1))


def test_ranks_match_brute_force(spark):
    rows = [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(ODD)]
    rows += [(100 + k, prose(k % 150, 5 + k % 90)) for k in range(300)]
    queries = [(1, "seven river stones"), (2, prose(3, 8)), (3, "unseen"), (4, ""), (5, prose(77, 82))]
    asked = spark.createDataFrame([*queries, (6, None)], "query_id long, text string")
    found = search(documents(spark, rows).withColumn("score", F.lit("own")), asked, k=7)
    assert Counter((r.query_id, r["rank"], r.doc_id, round(r.score, 6)) for r in found.collect()) == Counter(best(rows, queries, 7))


def test_empty_tables(spark):
    queries = spark.createDataFrame([(1, "river")], "query_id long, text string")
    assert search(spark.createDataFrame([], DOCUMENTS), queries).count() == 0
    assert search(documents(spark, ["river"]), queries.limit(0)).count() == 0


def test_bounds_are_few_beside_the_postings_they_may_save():
    texts = [" ".join(f"w{(7 * k + j * j) % 5000}" for j in range(100)) for k in range(1024)]
    found = read_postings(pa.array(texts))
    terms = np.unique(found.term)
    one = Queries(np.array([1]), terms, np.ones(len(terms)), np.array([0, len(terms)]), np.arange(len(terms)), 100.0, np.zeros(1))
    shard = Shard(np.arange(len(texts)), found, one)
    assert 0 < 3 * len(shard.top_term) < len(shard.term)
