"""Exact integer means.

Means of viewer counts are taken from the integer sum and count, so the
floored and the half-to-even rounded means never suffer from binary
floating-point error, however many snapshots a group holds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_ratio(total: Column, count: Column) -> Column:
    """floor(total / count) for integers, count > 0."""
    q = F.floor(total / count)  # approximate, then corrected below
    exact = total - q.cast("long") * count
    return (F.when(exact < 0, q - 1).when(exact >= count, q + 1).otherwise(q)).cast("long")


def half_even_ratio(total: Column, count: Column) -> Column:
    """total / count rounded to the nearest integer, halves to even, count > 0."""
    q = floor_ratio(total, count)
    twice_rest = (total - q * count) * 2
    return (F.when(twice_rest > count, q + 1)
            .when((twice_rest == count) & (F.pmod(q, F.lit(2)) == 1), q + 1)
            .otherwise(q)).cast("long")
