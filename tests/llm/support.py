"""Small tables for the corpus operators; all texts are made up for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = ["the", "of", "and", "stone", "river", "light", "under", "seven", "north", "paper", "glass", "to", "a", "in"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(VOCABULARY) + rng.choice(["", "", "", "er", "ing", ".", ","]) for _ in range(words))


def documents(spark: SparkSession, texts: list, **more) -> DataFrame:
    """A documents table: texts are strings, nulls or (doc_id, text)."""
    rows = [(x[0], x[1]) if isinstance(x, tuple) else (k, x) for k, x in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", f"s{n % 3}", len(t or "")) for n, (i, t) in enumerate(rows)], DOCUMENTS)


ODD = [None, "", " \n\t ", "one", "\n\n", (None, prose(1, 60)), (7, prose(2, 60)), (7, prose(2, 60)), (7, prose(3, 60)),
       (8, prose(4, 30000))]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, whole_if_short: bool = True) -> set[tuple[str, ...]]:
    words = split_words("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    if len(words) < 5:
        return {tuple(words)} if words and whole_if_short else set()
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}


def alike(a: set, b: set) -> bool:
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def edited(text: str, seed: int, edits: int) -> str:
    """The text with some words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
    return " ".join(words)
