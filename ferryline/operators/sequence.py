"""Ordered scans over long sequences without putting a whole sequence in one task.

Questions like "the previous record of this key" or "the greatest timestamp seen so far
in this partition" are window functions over a sequence. A plain
``Window.partitionBy(key)`` sends each sequence to a single task, and a hot key, or a
log partition, can hold a large share of all rows. These helpers cut every sequence
into buckets by a column that never decreases along the order (an offset range, a time
slice), run the window inside each bucket, and carry state across bucket boundaries
through a small table with one row per bucket. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_seq_bucket"


def _with_bucket(df: DataFrame, bucket: Column) -> DataFrame:
    return df.withColumn(_B, bucket)


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                  cols: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><c>`` holding column ``c`` of the row just before, per ``keys`` in
    ``order`` (which must be unique within a key), and ``<prefix>exists``.

    ``bucket`` must not decrease along ``order`` within a key.
    """
    keys, order, cols = list(keys), list(order), list(cols)
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    d = d.select("*", F.row_number().over(w).alias("_seq_rn"),
                 *[F.lag(c).over(w).alias(prefix + c) for c in cols])
    last = (d.groupBy(*keys, _B)
            .agg(F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("v_" + c) for c in cols])).alias("_last")))
    wb = Window.partitionBy(*keys).orderBy(_B)
    carry = last.select(*keys, _B, F.lag("_last").over(wb).alias("_carry"))
    d = d.join(carry, on=keys + [_B], how="left")
    first = F.col("_seq_rn") == 1
    out = d.select(
        *[c for c in df.columns],
        *[F.when(first, F.col("_carry")["v_" + c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in cols],
        (~first | F.col("_carry").isNotNull()).alias(prefix + "exists"),
    )
    return out


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              cols: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``<prefix><c>`` holding column ``c`` of the row just after, per ``keys`` in
    ``order``, and ``<prefix>exists``. Same bucket rule as ``with_previous``."""
    keys, order, cols = list(keys), list(order), list(cols)
    d = _with_bucket(df, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*[F.col(c).desc() for c in order])
    d = d.select("*", F.row_number().over(w).alias("_seq_rn"),
                 *[F.lag(c).over(w).alias(prefix + c) for c in cols])
    first = (d.groupBy(*keys, _B)
             .agg(F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias("v_" + c) for c in cols])).alias("_first")))
    wb = Window.partitionBy(*keys).orderBy(F.col(_B).desc())
    carry = first.select(*keys, _B, F.lag("_first").over(wb).alias("_carry"))
    d = d.join(carry, on=keys + [_B], how="left")
    last = F.col("_seq_rn") == 1
    return d.select(
        *[c for c in df.columns],
        *[F.when(last, F.col("_carry")["v_" + c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in cols],
        (~last | F.col("_carry").isNotNull()).alias(prefix + "exists"),
    )


def with_running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                     value: str, out: str, inclusive: bool = False) -> DataFrame:
    """Add ``out``: the greatest ``value`` over the rows before each row (and the row
    itself when ``inclusive``), per ``keys`` in ``order``. Null when there is none."""
    keys, order = list(keys), list(order)
    d = _with_bucket(df, bucket)
    upper = 0 if inclusive else -1
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    d = d.withColumn("_seq_in", F.max(value).over(w))
    per_bucket = d.groupBy(*keys, _B).agg(F.max(value).alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _B, F.max("_bmax").over(wb).alias("_carry"))
    d = d.join(carry, on=keys + [_B], how="left")
    return d.select(*df.columns, F.greatest(F.col("_seq_in"), F.col("_carry")).alias(out))
