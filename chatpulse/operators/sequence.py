"""Order-dependent look-backs that stay parallel under hot keys.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to
one task; a key holding a third of the data would then serialise the job.
These helpers split each key's sequence into blocks (an hour of time, a range
of offsets), evaluate the window inside each ``(key, block)`` and carry the
value across blocks through a per-block summary, which has one row per block
and is small.  The results are exactly those of the single window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                   value: str, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order``.

    ``block`` names a column that is non-decreasing along ``order`` within a
    key (for example the hour of a timestamp ordered first).  Keys must not
    be null.  The first row of a key gets null.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*_cols(order))
    local = df.withColumn(out, F.lag(value).over(inside))
    order_struct = F.struct(*_cols(order))
    summary = (df.groupBy(*keys, block)
               .agg(F.max_by(F.col(value), order_struct).alias("_block_last")))
    across = Window.partitionBy(*keys).orderBy(block)
    carry = summary.select(*keys, block, F.lag("_block_last").over(across).alias("_carry"))
    first_in_block = F.row_number().over(inside) == 1
    return (local.withColumn("_first", first_in_block)
            .join(carry, on=[*keys, block], how="left")
            .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
            .drop("_first", "_carry"))


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                       value: str, out: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same key.

    Rows are taken in ``order``; ``block`` must be non-decreasing along it.
    The first row of a key gets null.
    """
    inside = (Window.partitionBy(*keys, block).orderBy(*_cols(order))
              .rowsBetween(Window.unboundedPreceding, -1))
    local = df.withColumn(out, F.max(value).over(inside))
    summary = df.groupBy(*keys, block).agg(F.max(value).alias("_block_max"))
    across = (Window.partitionBy(*keys).orderBy(block)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, block, F.max("_block_max").over(across).alias("_carry"))
    return (local.join(carry, on=[*keys, block], how="left")
            .withColumn(out, F.greatest(F.col(out), F.col("_carry")))
            .drop("_carry"))


def sequence_number(df: DataFrame, keys: Sequence[str], order: Sequence[str], block: str,
                    out: str) -> DataFrame:
    """Add ``out``: 1-based position of each row within its key in ``order``.

    Positions are numbered inside each ``(key, block)`` and shifted by the row
    count of the key's earlier blocks, so no task ever holds a whole key.
    """
    inside = Window.partitionBy(*keys, block).orderBy(*_cols(order))
    local = df.withColumn(out, F.row_number().over(inside))
    summary = df.groupBy(*keys, block).agg(F.count(F.lit(1)).alias("_block_rows"))
    across = (Window.partitionBy(*keys).orderBy(block)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, block,
                           F.coalesce(F.sum("_block_rows").over(across), F.lit(0)).alias("_carry"))
    return (local.join(carry, on=[*keys, block], how="left")
            .withColumn(out, (F.col(out) + F.col("_carry")).cast("long"))
            .drop("_carry"))


def may_have_neighbours(df: DataFrame, keys: Sequence[str], apart_us: int, out: str) -> DataFrame:
    """Add ``out``: false if no other row of the same key has a ``ts`` less than ``apart_us`` before or after.

    Times are compared within blocks of a hundred times that length, and rows
    at a block's ends always count as having neighbours.
    """
    block_us, at, apart = 100 * apart_us, F.unix_micros("ts"), F.lit(apart_us)
    inside = Window.partitionBy(*keys, "_span").orderBy("ts")
    place = F.pmod(at, F.lit(block_us))
    near = F.coalesce(at - F.unix_micros(F.lag("ts").over(inside)) < apart, F.lit(False))
    near_next = F.coalesce(F.unix_micros(F.lead("ts").over(inside)) - at < apart, F.lit(False))
    return (df.withColumn("_span", F.floor(at / F.lit(block_us)))
            .withColumn(out, near | near_next | (place < apart) | (place > F.lit(block_us) - apart)).drop("_span"))
