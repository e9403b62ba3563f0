"""Language ID: text likelihoods combined with what markup, address and host say."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import by_slices, find_words, frees_memory, hash_words, read_texts, small_batches
from tidemark.session import materialize, read_table

BUCKETS = 1 << 16
LANGUAGES = 100  # languages of one word model; more languages take several models

OPENS = re.compile(r"<(?:(script|style|head)\b|(!--))?", re.IGNORECASE)
CLOSES = {x: re.compile(rf"</{x}\s*>", re.IGNORECASE) for x in ("script", "style", "head")} | {"!--": re.compile("-->")}

# Bytes as the model sees them: A-Z lower-cased; ASCII signs and digits separate words.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[:65] = PLAIN[91:97] = PLAIN[123:128] = 32
PLAIN[65:91] += 32


def without_markup(html: str) -> str:
    """The page without tags, comments, scripts, styles and head; in linear time, however many of them stay open."""
    parts, at, endless = [], 0, set()
    while (found := OPENS.search(html, at)):
        kind = (found[1] or found[2] or "").lower()
        stop = CLOSES[kind].search(html, found.end()) if kind and kind not in endless else None
        if kind and stop is None:
            endless.add(kind)
        end = stop.end() if stop else html.find(">", found.start()) + 1
        if not end:
            break
        parts.append(html[at:found.start()])
        at = end
    return " ".join([*parts, html[at:]])


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word of a batch of texts, and each text's range of words."""
    texts = read_texts(column)
    texts.data = PLAIN[texts.data]
    words = find_words(texts)
    return (hash_words(texts.data, words) % np.uint64(BUCKETS)).astype(np.int64), words.bounds


def known_languages(documents: DataFrame) -> list[str]:
    """Every language that a document has, the most frequent first."""
    return [r[0] for r in documents.where("lang IS NOT NULL AND text IS NOT NULL").groupBy("lang").count()
            .orderBy(F.desc("count"), "lang").collect()]


def train_words(documents: DataFrame, languages: list[str]) -> np.ndarray:
    """The log probability of each word bucket in each of the languages, from all documents in them."""

    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(languages, pa.string())
        for batch in small_batches(batches):
            language = pc.index_in(batch["lang"], value_set=known).fill_null(-1).to_numpy(zero_copy_only=False)
            bucket, bounds = word_buckets(batch["text"])
            at = np.repeat(language, np.diff(bounds)).astype(np.int64)
            cell, n = np.unique((at * BUCKETS + bucket)[at >= 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(n.astype(np.int64))], ["cell", "n"])

    cells = (documents.select("lang", "text").mapInArrow(count, "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toArrow())  # one row for each language and bucket at most
    counts = np.full(max(1, len(languages)) * BUCKETS, 0.1)
    counts[cells["cell"].to_numpy()] += cells["n"].to_numpy()
    counts = counts.reshape(-1, BUCKETS)
    return np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32).copy()


def text_likelihoods(pages: DataFrame, column: str, model: np.ndarray, weighed_words: int) -> DataFrame:
    """The pages with a ``column`` of each language's log likelihood of the visible words.

    Words of one page depend on each other, so a page weighs as ``weighed_words`` words at most.
    """
    table = pages.sparkSession.sparkContext.broadcast(model)

    def likelihoods(html: pa.Array) -> pa.Array:
        texts = [unescape(without_markup(x)) if x else "" for x in html.to_pylist()]
        bucket, bounds = word_buckets(pa.array(texts, pa.string()))
        total = np.zeros((len(bucket) + 1, table.value.shape[1]))
        np.cumsum(table.value[bucket], axis=0, out=total[1:])
        sums = total[bounds[1:]] - total[bounds[:-1]]
        sums *= np.minimum(1, weighed_words / np.maximum(1, np.diff(bounds)))[:, None]
        return pa.array(list(sums), pa.list_(pa.float64()))

    return pages.withColumn(column, F.arrow_udf(lambda x: by_slices(likelihoods, x, pa.list_(pa.float64())), "array<double>")("html"))


def evidence(pages: DataFrame, column: str, languages: int) -> DataFrame:
    """(column, n_column): how many pages with that value have each language by their text."""
    sums = F.array(*[F.count_if(F.col("best") == k) for k in range(languages)])
    return pages.where(F.col(column).isNotNull()).groupBy(column).agg(sums.alias(f"n_{column}"))


def identify_pages(pages: DataFrame, documents: DataFrame, weighed_words: int = 100, strength: float = 5.0) -> DataFrame:
    """Per page: page_id, url, lang, its probability, and the evidence: declared language, address ending and host.

    A word model of ``documents`` (text, lang) gives the likelihood of the visible
    text. Grouped counts over all pages give the likelihood of the declared markup
    language and of the address's ending for each language, and the prior of each
    host, drawn towards its domain's shares, and those towards all pages' shares,
    with a weight of ``strength`` pages. A page's own text doesn't count in its
    host's prior.

    Odd input: a page without text, or without html, rests on the other evidence; a
    page without any takes the most common language. Null or malformed addresses
    have no host. Without labelled documents the language is null. Repeated rows
    are judged alike; other columns are ignored.
    """
    languages = known_languages(documents)
    size = len(languages)
    address = F.lower("url")
    host = F.nullif(F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit(""))
    code = F.regexp_extract(address, r"^[a-z][a-z0-9+.-]*://[^/?#]+/([a-z]{2})(?:[/?#-]|$)", 1)
    seen, models = pages.select("page_id", "url", "html", host.alias("host")), range(0, size, LANGUAGES)
    for low in models:
        seen = text_likelihoods(seen, f"text {low}", train_words(documents, languages[low:low + LANGUAGES]), weighed_words)
    seen = seen.select(
        "page_id", "url", "host", F.concat(F.array().cast("array<double>"), *[F.col(f"text {low}") for low in models]).alias("text"),
        F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)), F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1), F.lit("")).alias("domain"),
        F.when(code != "", F.concat(F.lit("/"), code)).otherwise(F.regexp_extract("host", r"(\.[a-z]+)$", 1)).alias("ending"))
    if not languages:
        return seen.select("page_id", "url", F.lit(None).cast("string").alias("lang"),
                           F.lit(None).cast("double").alias("probability"), "declared", "ending", "host")
    has_text = F.array_max("text") != F.array_min("text")
    seen = materialize(seen.withColumn("best", F.when(has_text | (F.lit(size) == 1), F.array_position("text", F.array_max("text")) - 1)), "pages")

    everywhere = seen.agg(*[F.count_if(F.col("best") == k) for k in range(size)]).first()
    total = sum(everywhere)
    overall = F.array(*[F.lit((n + 1) / (total + size)) for n in everywhere])
    placed = seen
    for column in ("declared", "ending", "host", "domain"):
        placed = placed.join(evidence(seen, column, size), column, "left")

    def counted(column: str, k: Column) -> Column:
        return F.coalesce(F.get(f"n_{column}", k), F.lit(0))

    def likelihood(column: str, k: Column) -> Column:
        """Of the value, given the language; a value seen nowhere else says nothing."""
        in_language = F.get(F.array(*[F.lit(float(n)) for n in everywhere]), k)
        return F.when(F.col(column).isNull(), 0.0).otherwise(F.log((counted(column, k) + 1) / (in_language + F.lit(100.0))))

    def prior(k: Column) -> Column:
        own = F.when(F.col("best") == k, 1).otherwise(0)
        any_own = F.when(F.col("best").isNotNull(), 1).otherwise(0)

        def share(column: str, above: Column) -> Column:
            pages_there = F.aggregate(F.coalesce(f"n_{column}", F.array(F.lit(0).cast("long"))), F.lit(0).cast("long"), lambda a, x: a + x)
            known = F.col(column).isNotNull()
            return F.when(known, (counted(column, k) - own + strength * above) / (pages_there - any_own + strength)).otherwise(above)

        return F.log(share("host", share("domain", F.get(overall, k))))

    scores = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda k: (
        F.get("text", k) + likelihood("declared", k) + likelihood("ending", k) + prior(k)))
    top = F.array_max("scores")
    return placed.withColumn("scores", scores).select(
        "page_id", "url", F.get(F.array(*[F.lit(x) for x in languages]), (F.array_position("scores", top) - 1).cast("int")).alias("lang"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"), "declared", "ending", "host")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every row of the pages table; words learnt from the documents table."""
    return identify_pages(read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "documents"))
