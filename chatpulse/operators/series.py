"""Trailing dashboard series with a dense slot per bucket.

Each series covers the ``n`` consecutive UTC buckets ending with the one
that holds ``as_of``.  A spine of exactly ``n`` buckets (built with
``spark.range``, so its size is fixed by ``n``) is left-joined to the
aggregated values; an empty bucket reads ``-1``, never 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.time import (US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, WEEKDAY_LABELS,
                                      dt_text, floor_us, parse_as_of, truncate, ts_literal)
from chatpulse.operators.rollups import time_range_filter

EMPTY = -1


def series_range(as_of, unit_us: int, n: int) -> tuple[int, int]:
    """(first bucket start, end) of the ``n`` buckets ending with ``as_of``'s."""
    last = floor_us(parse_as_of(as_of), unit_us)
    return last - (n - 1) * unit_us, last + unit_us


def densify(values: DataFrame, as_of, unit_us: int, n: int, slot_mod: int,
            fill: int = EMPTY) -> DataFrame:
    """One row per bucket: ``(slot, bucket_start, count)``, ``fill`` where empty.

    ``values`` has ``bucket_start`` and ``count`` with at most ``n`` rows.
    """
    first, _ = series_range(as_of, unit_us, n)
    spark = values.sparkSession
    spine = spark.range(n).select(
        F.timestamp_micros(F.lit(first) + F.col("id") * F.lit(unit_us)).alias("bucket_start"))
    slot = F.pmod(F.floor(F.unix_micros("bucket_start") / F.lit(unit_us)), F.lit(slot_mod))
    return (spine.join(values, "bucket_start", "left")
            .select(slot.cast("int").alias("slot"), "bucket_start",
                    F.coalesce(F.col("count").cast("long"), F.lit(fill).cast("long")).alias("count"))
            .orderBy("bucket_start"))


def _bucketed(rows: DataFrame, as_of, unit_us: int, n: int, measure) -> DataFrame:
    first, end = series_range(as_of, unit_us, n)
    return (time_range_filter(rows, first, end)
            .groupBy(truncate("ts", unit_us).alias("bucket_start"))
            .agg(measure.alias("count")))


def chat_minute_series(facts: DataFrame, as_of, n: int = 60) -> DataFrame:
    """Chat facts over all channels per minute for the last ``n`` minutes."""
    values = _bucketed(facts, as_of, US_PER_MINUTE, n, F.count(F.lit(1)))
    return densify(values, as_of, US_PER_MINUTE, n, 60)


def viewer_minute_series(popular: DataFrame, as_of, n: int = 60) -> DataFrame:
    """Summed viewers of popular snapshots per minute for the last ``n`` minutes."""
    values = _bucketed(popular, as_of, US_PER_MINUTE, n, F.sum("viewers"))
    return densify(values, as_of, US_PER_MINUTE, n, 60)


def rollup_series(rollup: DataFrame, as_of, unit_us: int, n: int, slot_mod: int) -> DataFrame:
    """Sum over entities of a stored rollup with ``dt``, ``hours``, maybe ``minutes``, and ``count``.

    Only the ``dt`` values of the range are read.
    """
    first, end = series_range(as_of, unit_us, n)
    dts = sorted({dt_text(first + i * unit_us) for i in range(n)})
    bucket_us = (F.unix_date(F.to_date(F.col("dt"))).cast("long") * F.lit(US_PER_DAY)
                 + F.col("hours").cast("long") * F.lit(US_PER_HOUR))
    if "minutes" in rollup.columns:
        bucket_us = bucket_us + F.col("minutes").cast("long") * F.lit(US_PER_MINUTE)
    values = (rollup.where(F.col("dt").isin(dts))
              .select(F.timestamp_micros(bucket_us).alias("bucket_start"), "count")
              .where((F.col("bucket_start") >= ts_literal(first))
                     & (F.col("bucket_start") < ts_literal(end)))
              .groupBy("bucket_start").agg(F.sum("count").alias("count")))
    return densify(values, as_of, unit_us, n, slot_mod)


def minute_series(minute_rollup: DataFrame, as_of, n: int = 60) -> DataFrame:
    """Sum over entities of a per-minute rollup for the last ``n`` minutes."""
    return rollup_series(minute_rollup, as_of, US_PER_MINUTE, n, 60)


def hour_series(hour_rollup: DataFrame, as_of, n: int = 24) -> DataFrame:
    """Sum over entities of an hourly rollup for the last ``n`` clock hours.

    ``hour_rollup`` has chat counts or floored viewer means.
    """
    return rollup_series(hour_rollup, as_of, US_PER_HOUR, n, 24)


def weekday_series(day_rollup: DataFrame, as_of, n: int = 7) -> DataFrame:
    """Sum over entities of a daily rollup for the ``n`` dates ending ``as_of``'s date.

    Rows are presented Monday to Sunday with ``slot`` 0-6 and ``label``.
    """
    first, _ = series_range(as_of, US_PER_DAY, n)
    dts = [dt_text(first + i * US_PER_DAY) for i in range(n)]
    values = (day_rollup.where(F.col("dt").isin(dts))
              .groupBy("dt").agg(F.sum("count").alias("count")))
    spark = day_rollup.sparkSession
    spine = spark.range(n).select(
        F.date_from_unix_date((F.lit(first // US_PER_DAY) + F.col("id")).cast("int"))
        .cast("string").alias("dt"))
    weekday = F.weekday(F.to_date("dt"))
    labels = F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), weekday + 1)
    return (spine.join(values, "dt", "left")
            .select(weekday.cast("int").alias("slot"), labels.alias("label"), "dt",
                    F.coalesce(F.col("count").cast("long"), F.lit(EMPTY).cast("long")).alias("count"))
            .orderBy("slot"))

