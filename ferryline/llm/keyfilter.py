"""A small table of bits that tells most rows without a partner before they are shuffled for a join.

Spark adds such filters by itself, but only to scans of 10 GB or more, and not to computed keys.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits in a table, as a power of two: 16 MB, whatever the number of keys.
TABLE_BITS = 27


def likely_among(keys: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Test of 64-bit hashes against those in the only column of `keys`, which may repeat.

    It is true for each key, and by chance for others: for one in a hundred at a million keys, for
    half of them at 90 million. Beyond that it saves less and less, so a join must always follow.
    """
    place = F.shiftrightunsigned(F.col(keys.columns[0]), 64 - TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place").bitwiseAND(F.lit(63)).cast("int"))
    rows = (keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).cast("int").alias("word"))
            .agg(F.bit_or(bit).alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[rows["word"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)

    def likely(hashes: np.ndarray) -> np.ndarray:
        places = hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
        return (table[places >> np.uint64(6)] >> (places & np.uint64(63)) & np.uint64(1)).astype(bool)

    return likely


def with_likely_partner(rows: DataFrame, key: str, likely: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """The rows whose hash in column `key` passes a test made by `likely_among`."""
    @F.pandas_udf("boolean")
    def among(hashes: pd.Series) -> pd.Series:
        return pd.Series(likely(hashes.to_numpy()))

    return rows.where(among(key))
