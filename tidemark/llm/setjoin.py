"""Parts of an exact set-similarity join: a global token order and prefix filtering.

Two sets with Jaccard similarity t or more share a token among the first
``n - ceil(t * n) + 1`` tokens of each, in any order that is the same for all
sets. Frequent tokens come last in the order, so that those prefixes hold rare
tokens and few unrelated sets meet.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Sets, frees_memory, small_batches

# The order knows the counts of so many tokens at most: 4 MB to each task, whatever
# the corpus. All others count as rare, which costs time at worst, never a match.
ORDERED_TOKENS = 1 << 18

# Index tokens have 48 bits: the highest is set for frequent tokens, which sort last
# by their rank. Two tokens that share their bits meet in one list at worst; the
# sets themselves are compared in full.
BITS = np.uint64(48)
FREQUENT = np.uint64(1 << 47)
GROUPS = 1 << 16


def frequent_tokens(texts: DataFrame, tokens_of: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The most frequent tokens, from rare to frequent.

    ``tokens_of`` gives a batch's tokens. Tokens found once in a batch aren't
    counted, which leaves little to shuffle.
    """

    @frees_memory
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, size=4 << 20):
            token, count = np.unique(tokens_of(batch), return_counts=True)
            often = count > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(token[often].astype(np.int64)), pa.array(count[often].astype(np.int64))], ["token", "n"])

    top = (texts.mapInArrow(repeated, "token long, n long")
           .groupBy("token").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "token").limit(ORDERED_TOKENS).toArrow())
    return np.asarray(top["token"], dtype=np.uint64)[::-1].copy()


class TokenOrder:
    """Index tokens: one number per token that sorts rare ones first."""

    def __init__(self, frequent: np.ndarray):
        by_token = np.argsort(frequent)
        self.known, self.rank = frequent[by_token], by_token.astype(np.uint64)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[frequent >> np.uint64(41)] = True

    def __call__(self, token: np.ndarray) -> np.ndarray:
        key = token >> np.uint64(16)
        at = np.flatnonzero(self.maybe[token >> np.uint64(41)])
        place = np.searchsorted(self.known, token[at])
        found = self.known[np.minimum(place, len(self.known) - 1)] == token[at] if len(at) else np.zeros(0, bool)
        key[at[found]] = FREQUENT | self.rank[place[found]]
        return key


def prefixes(group: np.ndarray, token: np.ndarray, groups: int, percent: int, order: TokenOrder) -> Sets:
    """The first index tokens of each group's set, as many as that similarity needs.

    The groups must ascend, or number 65,536 at most. ``size`` is the whole set's.
    """
    keys, parts, sizes = order(token), [], []
    for low in range(0, groups, GROUPS):
        at = slice(None) if groups <= GROUPS else slice(*np.searchsorted(group, [low, low + GROUPS]))
        packed = np.sort((group[at] - low).astype(np.uint64) << BITS | keys[at])
        packed = packed[np.append(True, packed[1:] != packed[:-1])[:len(packed)]]
        found = (packed >> BITS).astype(np.int64)
        size = np.bincount(found, minlength=min(GROUPS, groups - low))
        position = np.arange(len(found)) - (np.cumsum(size) - size)[found]
        n = size[found]
        first = position <= n - -(-percent * n // 100)
        parts.append((found[first] + low, packed[first] & ((np.uint64(1) << BITS) - np.uint64(1)), position[first]))
        sizes.append(size)
    if not parts:
        return Sets(group, token, group, np.zeros(0, np.int64))
    return Sets(*(np.concatenate(x) for x in zip(*parts)), np.concatenate(sizes))


def may_match(n: Column, position: Column, other_n: Column, other_position: Column, percent: int) -> Column:
    """Length and positional filters for two sets whose first common token stands at these positions."""
    rest = F.least(n - position, other_n - other_position)
    return ((100 * F.least(n, other_n) >= percent * F.greatest(n, other_n))
            & ((100 + percent) * rest >= percent * (n + other_n)))


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sorted arrays of distinct tokens have that Jaccard similarity."""
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)
