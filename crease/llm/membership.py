"""A hashed bitmap of fixed size that tells which keys may be in a set.

It never misses a key of the set and may hold others, so it only thins out rows
before an exact join. Its size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 20


class Membership:
    """Sixty-four million bits, one for each hash of a key."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words

    def holds(self, keys: np.ndarray) -> np.ndarray:
        keys = keys.view(np.uint64)
        word = self.words[keys & np.uint64(WORDS - 1)]
        return ((word >> (keys >> np.uint64(58))) & np.uint64(1)).astype(bool)


def collect_membership(keys: DataFrame) -> Membership:
    """The bitmap of one column of 64-bit hashes: at most eight megabytes, however many keys there are."""
    key = F.col(keys.columns[0])
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(`{keys.columns[0]}`, 58) as int))")
    found = keys.groupBy(key.bitwiseAND(F.lit(WORDS - 1)).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(WORDS, np.uint64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return Membership(words)
