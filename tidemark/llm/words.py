"""Words, lines and word shingles of whole Arrow batches, found and hashed with array operations.

Every function works on one batch of texts at once. A text is a range of bytes,
a word a run of bytes other than space and the control characters 9 to 13, and
words, lines and shingles are referred to by position, so no text is copied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa

GAPS = np.zeros(256, bool)
GAPS[[9, 10, 11, 12, 13, 32]] = True

CHUNK_BYTES = 1 << 20
STEP = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
TOKEN_MASK = np.uint64((1 << 63) - 1)  # tokens fit a non-negative bigint


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))


@lru_cache(maxsize=4)
def powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


@dataclass
class Texts:
    """The bytes of a batch of texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray


@dataclass
class Words:
    """Words in text order; those of group i (a text or a line) are at bounds[i]:bounds[i + 1]."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray


def read_texts(column: pa.Array) -> Texts:
    """Bytes and offsets of a text column; a null text is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(raw[ends[0]:ends[-1]], ends - ends[0])


def slices(column: pa.Array, size: int = 1 << 20) -> Iterator[slice]:
    """Ranges of texts of about ``size`` bytes together, or one longer text: the arrays over them stay small."""
    ends = read_texts(column).offsets
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + size, "right")) - 1)
        yield slice(at, to)
        at = to


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        for part in slices(batch[column], size):
            yield batch.slice(part.start, part.stop - part.start)


def free_memory() -> None:
    """Give unused memory back to the machine: Python workers outlive their tasks and keep it otherwise."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()  # NumPy's share


def frees_memory(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """The same function over a partition's batches; when it has ended, and dropped its arrays, their memory is given back."""

    @wraps(function)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        free_memory()

    return run


def by_slices(function: Callable[[pa.Array], pa.Array], column: pa.Array, kind: pa.DataType) -> pa.Array:
    """The function's values for a text column, worked out about a megabyte at a time."""
    parts = [function(column[part]) for part in slices(column)]
    free_memory()
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def find_words(texts: Texts) -> Words:
    data, cuts = texts.data, texts.offsets[1:-1]
    inside = ~GAPS[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    after = cuts[cuts < len(data)]
    first[after] = inside[after]
    before = cuts[cuts > 0] - 1
    last[before] = inside[before]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, texts.offsets))


@dataclass
class Lines:
    """Lines in text order: the text each belongs to, its number there and its byte range."""

    text: np.ndarray
    number: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_lines(texts: Texts) -> Lines:
    """Lines between line feeds; an empty text is one empty line."""
    breaks = np.flatnonzero(texts.data == 10)
    count = len(texts.offsets) - 1
    text = np.concatenate([np.arange(count), np.searchsorted(texts.offsets, breaks, "right") - 1])
    start = np.concatenate([texts.offsets[:-1], breaks + 1])
    order = np.lexsort((start, text))
    text, start = text[order], start[order]
    lines_before = np.searchsorted(text, np.arange(count))
    end = np.append(start[1:] - 1, len(texts.data))
    last = np.append(text[1:] != text[:-1], True)[:len(text)]
    end[last] = texts.offsets[text[last] + 1]
    return Lines(text, np.arange(len(text)) - lines_before[text], start, end)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, from differences of a running polynomial sum."""
    out = np.empty(len(words.start), np.uint64)
    inverse = pow(STEP, -1, 1 << 64)
    at = 0
    while at < len(out):
        low = words.start[at]
        to = max(at + 1, int(np.searchsorted(words.end, low + CHUNK_BYTES, "right")))
        size = int(words.end[to - 1] - low)
        room = max(CHUNK_BYTES, 1 << (size - 1).bit_length())
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(BYTE_CODES[data[low:low + size]] * powers(STEP, room)[:size], out=total[1:])
        start = words.start[at:to] - low
        out[at:to] = (total[words.end[at:to] - low] - total[start]) * powers(inverse, room)[start]
        at = to
    return scramble(out)


def shingles(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Group and 63-bit token of every run of ``width`` words inside a group.

    A group with fewer words, but at least one, gives its whole word sequence as one token.
    """
    factors = powers(0xD6E8FEB86659FD93, width + 1)
    sizes = np.diff(bounds)
    group = np.repeat(np.arange(len(sizes)), sizes)
    runs = max(0, len(hashes) - width + 1)
    total = np.zeros(runs, np.uint64)
    for k in range(width):
        total += hashes[k:k + runs] * factors[k + 1]
    whole = group[:runs] == group[width - 1:] if runs else np.zeros(0, bool)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    rest = sizes[short].astype(np.uint64)
    for k in range(width - 1):
        has = sizes[short] > k
        rest[has] += hashes[bounds[short[has]] + k] * factors[k + 1]
    groups = np.concatenate([group[:runs][whole], short])
    tokens = scramble(np.concatenate([total[whole], rest])) & TOKEN_MASK
    return groups, tokens


@dataclass
class Sets:
    """Distinct tokens by group and order: group, token, position in the group's set, set size by group."""

    group: np.ndarray
    token: np.ndarray
    position: np.ndarray
    size: np.ndarray


def distinct_sets(group: np.ndarray, token: np.ndarray, groups: int) -> Sets:
    """Each group's tokens in ascending order, once each."""
    by_token = np.argsort(token)
    where = group[by_token]
    # Two stable passes over 16 bits each sort by group in linear time.
    by_group = np.argsort((where & 0xFFFF).astype(np.uint16), kind="stable")
    if groups > 0xFFFF:
        by_group = by_group[np.argsort((where[by_group] >> 16).astype(np.uint16), kind="stable")]
    at = by_token[by_group]
    group, token = group[at], token[at]
    new = np.ones(len(group), bool)
    new[1:] = (group[1:] != group[:-1]) | (token[1:] != token[:-1])
    group, token = group[new], token[new]
    size = np.bincount(group, minlength=groups)
    first = np.concatenate([[0], np.cumsum(size)])[:-1]
    return Sets(group, token, np.arange(len(group)) - first[group], size)


def fingerprints(sets: Sets) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of each group's token set, as signed numbers."""
    ends = np.concatenate([[0], np.cumsum(sets.size)])
    out = []
    for salt in (0xA0761D6478BD642F, 0xE7037ED1A0B428DB):
        total = np.zeros(len(sets.token) + 1, np.uint64)
        np.cumsum(scramble(sets.token ^ np.uint64(salt)), out=total[1:])
        out.append(scramble(total[ends[1:]] - total[ends[:-1]]).view(np.int64))
    return out[0], out[1]
