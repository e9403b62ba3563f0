"""Repeatable random numbers derived from row values.

``rand(seed)`` depends on how rows are partitioned; a hash of a seed and the
row's own values does not, so samples are the same on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def seeded_uniform(seed: int, *cols) -> Column:
    """A uniform double in [0, 1) from a seed and columns; nulls are encoded explicitly."""
    parts = [F.lit(int(seed))]
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.extend([col.isNull(), col])
    hashed = F.xxhash64(*parts)
    return hashed.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)
