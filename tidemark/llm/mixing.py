"""Mixing: documents sampled so that their tokens match weights for source, language and topic."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import by_slices, find_words, frees_memory, hash_words, read_texts, small_batches
from tidemark.session import materialize, read_table

BUCKETS = 512
MIXED_BY = ("source", "lang", "topic")


def word_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, log counts of its words in hash buckets; and its number of words."""
    texts = read_texts(column)
    words = find_words(texts)
    sizes = np.diff(words.bounds)
    at = np.repeat(np.arange(len(sizes)), sizes) * BUCKETS + (hash_words(texts.data, words) % np.uint64(BUCKETS)).astype(np.int64)
    return np.log1p(np.bincount(at, minlength=len(sizes) * BUCKETS).reshape(-1, BUCKETS)).astype(np.float32), sizes


def text_vectors(documents: DataFrame) -> DataFrame:
    """(v): the word counts of every text with words, as the bytes of BUCKETS 32-bit numbers."""

    @frees_memory
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            counts, sizes = word_counts(batch["text"])
            counts = np.ascontiguousarray(counts[sizes > 0])
            fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * BUCKETS), len(counts), [None, pa.py_buffer(counts)])
            yield pa.RecordBatch.from_arrays([fixed.cast(pa.binary())], ["v"])

    return documents.select("text").mapInArrow(vectors, "v binary")


def read_vectors(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(-1, BUCKETS)


def add_up(vectors: DataFrame, function: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of the whole numbers that the function gives for each batch of vectors; ``size`` numbers reach the driver."""

    @frees_memory
    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += function(read_vectors(batch["v"])).ravel()
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "n"])

    found = vectors.mapInArrow(part, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["at"].to_numpy()] = found["n"].to_numpy()
    return out


def fit_topics(documents: DataFrame, topics: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Bucket weights and topic centres, by spherical k-means over all documents, from distinct texts as first centres."""
    vectors = materialize(text_vectors(documents), "topic-vectors").withColumn("h", F.xxhash64("v"))
    first = [r.h for r in vectors.select("h").distinct().orderBy("h").limit(topics).collect()]
    centres = np.zeros((topics, BUCKETS), np.float32)
    if not first:
        return np.ones(BUCKETS, np.float32), centres
    chosen = vectors.where(F.col("h").isin(first)).groupBy("h").agg(F.min("v").alias("v")).orderBy("h").toArrow()
    vectors = vectors.select("v")
    having = add_up(vectors, lambda x: np.append((x > 0).sum(axis=0), len(x)), BUCKETS + 1)
    weights = np.log((1 + having[-1]) / (1 + having[:-1])).astype(np.float32)
    centres[:len(chosen)] = _unit(read_vectors(chosen["v"]) * weights)
    for _ in range(rounds):

        def sums(x: np.ndarray, centres: np.ndarray = centres) -> np.ndarray:
            x = _unit(x * weights)
            nearest, whole = (x @ centres.T).argmax(axis=1), np.rint(x * (1 << 20)).astype(np.int64)  # adds up alike in any order
            return np.stack([whole[nearest == k].sum(axis=0) for k in range(topics)])

        found = add_up(vectors, sums, topics * BUCKETS).reshape(topics, BUCKETS)
        centres = np.where(found.any(axis=1, keepdims=True), _unit(found), centres).astype(np.float32)
    return weights, centres


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def with_topics(documents: DataFrame, topics: int = 8) -> DataFrame:
    """The documents with their number of words and a topic learnt from all of them."""
    weights, centres = fit_topics(documents, topics)
    turned = (weights[:, None] * centres.T).astype(np.float32)

    names = pa.array([f"topic {k}" for k in range(topics)])
    kind = pa.struct([("words", pa.int64()), ("topic", pa.string())])

    def describe(column: pa.Array) -> pa.Array:
        counts, sizes = word_counts(column)
        topic = names.take(pa.array((counts @ turned).argmax(axis=1)))
        return pa.StructArray.from_arrays([pa.array(sizes.astype(np.int64)), topic], fields=list(kind))

    described = F.arrow_udf(lambda x: by_slices(describe, x, kind), "struct<words: long, topic: string>")
    found = F.col("words and topic")
    return (documents.withColumn("words and topic", described("text"))
            .withColumns({"words": found["words"], "topic": found["topic"]}).drop("words and topic"))


def with_share(cells: DataFrame, column: str, targets: dict[str, float] | None, power: float) -> DataFrame:
    """The cells with ``column``'s category as ``<column> key`` and the share of all words it should have.

    Without targets, each category's own share to that power, brought to a sum of 1,
    which lifts small ones. With targets, the categories not named share what is left.
    """
    key, name = f"{column} key", F.col(column)
    if targets is not None:
        names = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair]) if targets else F.lit(None)
        share = F.when(name.isin([*targets]), names[name] if targets else None)
        return cells.withColumns({key: F.when(share.isNotNull(), name), f"{column} share": F.coalesce(
            share, F.lit(max(0.0, 1 - sum(targets.values())))).cast("double")})
    sizes = cells.groupBy(name.alias(key)).agg(F.pow(F.sum("n"), F.lit(power)).alias("raised"))
    whole = sizes.agg(F.sum("raised")).first()[0]
    return cells.join(sizes, name.eqNullSafe(F.col(key))).withColumn(f"{column} share", F.col("raised") / F.lit(whole)).drop("raised")


def rake(cells: DataFrame, keep: float, rounds: int = 30, close: float = 1e-3) -> DataFrame:
    """The cells with their sampling probability ``chance``, by iterative proportional fitting.

    Scales the cells (n words each) along one column after the other until the
    expected words have the target shares. No probability passes 1: a category with
    too few words for its share is kept whole as far as the other targets allow.
    Every step is a grouped sum joined back, so the number of categories has no
    limit. Ends when a round moves no more than ``close`` of all words in or out.
    """
    whole = cells.agg(F.sum("n")).first()[0]
    cells = cells.withColumn("chance", F.lit(keep))
    for _ in range(rounds):
        cells = cells.withColumn("before", F.col("chance"))
        for c in MIXED_BY:
            now = cells.groupBy(F.col(f"{c} key").alias("of")).agg(F.sum(F.col("n") * F.col("chance")).alias("now"))
            factor = F.when(F.col("now") > 0, F.col(f"{c} share") * (keep * whole) / F.col("now")).otherwise(1.0)
            cells = materialize(cells.join(now, F.col(f"{c} key").eqNullSafe(F.col("of")))
                                .withColumn("chance", F.least(F.lit(1.0), F.col("chance") * factor)).drop("of", "now"), "cells")
        if cells.agg(F.sum(F.col("n") * F.abs(F.col("chance") - F.col("before")))).first()[0] <= close * whole:
            break
    return cells.drop("before")


def mix_documents(documents: DataFrame, targets: dict[str, dict[str, float]] | None = None, keep: float = 0.5,
                  power: float = 0.7, seed: int = 0) -> DataFrame:
    """A sample of the documents whose words match target shares by source, language and topic.

    ``targets`` gives shares by column and category; a column without targets takes
    the categories' own shares, softened by ``power``. About ``keep`` of all words
    stay. Adds the columns words, topic (unless there is one) and probability; a
    hash of doc_id, text and ``seed`` decides, so a repeated run keeps the same rows.

    Odd input: null is a category like others, or one of those not named. A null text
    has no words and stays with its cell's probability. Repeated rows stay or go
    together. An empty table stays empty, and without any words every row stays.
    Input columns words and probability are replaced, all others kept.
    """
    given = "topic" in documents.columns
    described = with_topics(documents.withColumnRenamed("topic", "own topic").drop("words", "probability"))
    if given:
        described = described.drop("topic").withColumnRenamed("own topic", "topic")
    cells = materialize(described.groupBy(*MIXED_BY).agg(F.sum("words").alias("n")), "cells")
    if not cells.agg(F.sum("n")).first()[0]:
        return described.withColumn("probability", F.lit(1.0))
    for c in MIXED_BY:
        cells = with_share(cells, c, (targets or {}).get(c), power)
    chances = rake(materialize(cells, "cells"), keep).select(
        *[F.col(c).alias(f"cell {c}") for c in MIXED_BY], F.col("chance").alias("probability"))
    placed = [F.col(c).eqNullSafe(F.col(f"cell {c}")) for c in MIXED_BY]
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return described.join(chances, placed).drop(*[f"cell {c}" for c in MIXED_BY]).where(draw < F.col("probability"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A balanced half of the documents table: ids, categories, words and probabilities."""
    return mix_documents(read_table(spark, tables_dir, "documents")).select("doc_id", *MIXED_BY, "words", "probability")
