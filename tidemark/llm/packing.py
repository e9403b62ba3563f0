"""Packing: tokenized documents cut and laid into training windows of one size."""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import frees_memory
from tidemark.session import read_table

CACHED_WORDS = 1 << 19
PUNCTUATION = string.punctuation.encode()


class WordTokenizer:
    """Token ids of whole texts as little-endian 32-bit numbers, for a vocabulary that drops white space.

    Such a tokenizer treats every run between white space by itself, and the
    punctuation after a letter apart from it. So each distinct word is encoded
    once and looked up afterwards. It also lower-cases, so words that differ in
    A-Z only share an entry. A text that may hold one of the vocabulary's special
    tokens is encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def learn(self, words: set[bytes]) -> None:
        """Enter words that are not known yet."""
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        parts = {w: _stem(w) for w in new}
        missing = [x for x in {*parts.values(), *(w[len(s):] for w, s in parts.items())} if x not in self.words]
        self.words.update(zip(missing, self.encode([x.decode() for x in missing])))
        for word, stem in parts.items():
            self.words[word] = self.words[stem] + self.words[word[len(stem):]]

    def __call__(self, text: str) -> bytes:
        if "<|" in text:
            return self.encode([text])[0]
        words = text.encode().lower().split()
        try:
            return b"".join(map(self.words.__getitem__, words))
        except KeyError:
            self.learn(set(words))
            return b"".join(map(self.words.__getitem__, words))


def _stem(word: bytes) -> bytes:
    """The word without the punctuation at its end, if a letter or digit stands before that."""
    stem = word.rstrip(PUNCTUATION)
    return stem if stem and (stem[-1:].isalnum() or stem.decode()[-1].lower()[-1].isalpha()) else word


class OpenWindows:
    """Open windows found by free space: a segment tree over capacities, true where a window has that much left."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.any = [False] * (2 * self.leaves)
        self.by_space: list[list[int]] = [[] for _ in range(size + 1)]

    def put(self, window: int, space: int) -> None:
        self.by_space[space].append(window)
        at = self.leaves + space
        while at and not self.any[at]:
            self.any[at] = True
            at >>= 1

    def tightest(self, length: int) -> tuple[int, int] | None:
        """Take out the window with the least space that still holds ``length``; its number and space."""
        at = self.leaves + length
        if not self.any[at]:
            while at > 1 and (at & 1 or not self.any[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.any[2 * at] else 2 * at + 1
        space = at - self.leaves
        window = self.by_space[space].pop()
        if not self.by_space[space]:
            self.any[at] = False
            while at > 1 and not (self.any[at] or self.any[at ^ 1]):
                at >>= 1
                self.any[at] = False
        return window, space


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each piece, longest first into the tightest open window, and the number of windows."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_windows, count = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        found = open_windows.tightest(length)
        if found is None:
            found, count = (count, size), count + 1
        window[i], offset[i] = found[0], size - found[1]
        if found[1] > length:
            open_windows.put(found[0], found[1] - length)
    return window, offset, count


PACKED = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(documents: DataFrame, tokenizer_path: str, size: int = 2048, end_id: int = 1,
                   held_tokens: int = 1 << 23) -> DataFrame:
    """One row per piece: its document, place there, sequence, offset there, and ids as little-endian 32-bit numbers.

    A document's ids end with ``end_id``. Full windows are cut off it first and
    are sequences by themselves; what is left is packed best-fit decreasing with
    the rests of the other documents of its input partition, so nothing is
    shuffled. After ``held_tokens`` tokens of rests a task packs what it holds,
    which bounds its memory.

    Odd input: a null or blank text is one piece that holds ``end_id`` alone.
    Repeated rows and rows without doc_id are packed like others. Other columns
    are ignored.
    """

    @frees_memory
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40
        rests, held = [], 0

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            window, offset, count = best_fit_decreasing(np.array([len(r[3]) // 4 for r in rests], np.int64), size)
            rows = [(*r[:2], len(r[3]) // 4, r[2], sequence + int(w), int(o), r[3])
                    for r, w, o in zip(rests, window, offset)]
            sequence += count
            return _batch(rows)

        for batch in batches:
            full = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + end
                total = len(ids) // 4
                cut = total - total % size
                for start in range(0, cut, size):
                    full.append((doc_id, start, size, total, sequence, 0, ids[4 * start:4 * (start + size)]))
                    sequence += 1
                if cut < total:
                    rests.append((doc_id, cut, total, ids[4 * cut:]))
                    held += total - cut
            yield _batch(full)
            if held >= held_tokens:
                yield packed()
                rests, held = [], 0
        if rests:
            yield packed()

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, PACKED)


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for that file, with the words it has met in earlier tasks."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PACKED.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
