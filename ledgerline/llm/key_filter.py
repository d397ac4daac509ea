"""A bit table that tells which 64-bit keys may be in a large set.

Its size is bounded, so it can be broadcast however large the set is. Keys in
the set are always found. Others are found by chance, the more often the larger
the set, so whoever uses it must give right results for them too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BITS, MOST_BITS = 16, 30  # at most 128 MB
PLACES = 16  # per key, while the table may still grow

KeyFilter = tuple[int, np.ndarray]


def build_filter(keys: DataFrame, key: str) -> KeyFilter:
    """From a column of evenly spread hashes; each sets the bit its first bits name."""
    bits = min(MOST_BITS, max(LEAST_BITS, int(PLACES * keys.count()).bit_length()))
    place = F.shiftrightunsigned(key, 64 - bits)
    words = (keys.groupBy(F.shiftright(place, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - bits})"
                                  " & 63 as int))")).alias("set")).toPandas())
    table = np.zeros(1 << (bits - 6), dtype=np.int64)
    table[words["word"]] = words["set"]
    return bits, table.view(np.uint64)


def may_hold(key_filter: KeyFilter, keys: np.ndarray) -> np.ndarray:
    """For each key whether its bit is set."""
    bits, table = key_filter
    place = keys.view(np.uint64) >> np.uint64(64 - bits)
    word = table[(place >> np.uint64(6)).astype(np.int64)]
    return ((word >> (place & np.uint64(63))) & np.uint64(1)).astype(bool)
