"""A set of keys of fixed size that executors can ask before a shuffle."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 26


class BitSet:
    """A set of 64-bit keys in a fixed number of bits; it never misses a member."""

    def __init__(self, keys: DataFrame, key: str):
        slot = F.shiftrightunsigned(key, 64 - BITS)
        words = keys.groupBy(F.shiftright(slot, 6).cast("int").alias("word")) \
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - BITS}) & 63 as int))"))
                 .alias("bits")).toArrow()  # at most 2 ** (BITS - 6) rows
        table = np.zeros(1 << (BITS - 6), np.int64)
        table[words["word"].to_numpy()] = words["bits"].to_numpy()
        self._table = keys.sparkSession.sparkContext.broadcast(table)

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.uint64) >> np.uint64(64 - BITS)
        word = self._table.value[(slots >> np.uint64(6)).astype(np.int64)].view(np.uint64)
        return (word >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    def may_have(self, key: str) -> Column:
        """True for every row whose key is a member, and for few others."""
        @F.pandas_udf("boolean")
        def among(keys: pd.Series) -> pd.Series:
            return pd.Series(self.has(keys.to_numpy(np.int64)))

        return among(key)
