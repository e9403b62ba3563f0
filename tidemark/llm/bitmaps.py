"""A filter of fixed size for the keys of another table, so that rows without a partner needn't be shuffled."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # 8 MB to each task, however many keys there are


def mark_bits(keys: DataFrame, bit: Column) -> np.ndarray:
    """The filter's bytes, with the bits set that ``bit`` (0 to BITS - 1) gives for the keys."""
    marked = (keys.select((bit + 1).alias("bit"))  # SQL bitmaps count from 1, in buckets of 32,768
              .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect())
    bitmap = np.zeros((BITS >> 15, 4096), np.uint8)
    for bucket, bits in marked:
        bitmap[bucket - 1] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def has_bit(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)


def maybe_in(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is among the keys, and a few others: the more keys, the more of them."""
    bit = F.pmod(F.xxhash64(column), F.lit(BITS))
    sent = rows.sparkSession.sparkContext.broadcast(mark_bits(keys, bit))

    def marked_there(places: pa.Array) -> pa.Array:
        return pa.array(has_bit(sent.value, places.to_numpy(zero_copy_only=False)))

    return rows.where(F.arrow_udf(marked_there, "boolean")(bit))
