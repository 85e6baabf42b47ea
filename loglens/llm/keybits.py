"""A table of bits that tells tasks which 64-bit keys may matter to them.

Its size is fixed, so it can go to every worker whatever the size of the data. A
key that isn't in the set may share a bit with one that is. It then costs time,
and whoever uses the table drops it later by an exact step.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 4 MB.
BITS = 1 << 25


class KeyBits:
    def __init__(self, keys: DataFrame, column: str):
        """Spark sets the bits; at most ``BITS / 64`` rows of 64 bits come to the driver."""
        spot = f"pmod({column}, {BITS})"
        words = (keys.groupBy(F.expr(f"shiftright({spot}, 6)").alias("at"))
                 .agg(F.expr(f"bit_or(shiftleft(1L, cast({spot} % 64 as int)))").alias("bits")).toPandas())
        bits = np.zeros(BITS // 64, np.int64)
        bits[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
        self.bits = bits.view(np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each unsigned key may be in the set; members always are."""
        spot = keys % np.uint64(BITS)
        return (self.bits[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 > 0
