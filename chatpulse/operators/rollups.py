"""Minute, hour and day rollups of chat and viewer snapshots.

Chat rollups count chat facts per bucket and entity (channel or user);
viewer rollups take the floored mean of popular-snapshot viewers per bucket
and channel.  Slices select one bucket by literal equality on the bucket
columns, which prunes ``dt``/``hours`` partitions of a stored archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.numeric import floor_ratio, half_even_ratio
from chatpulse.functions.time import (US_PER_DAY, US_PER_HOUR, US_PER_MINUTE, dt_text, floor_us,
                                      hour_text, parse_as_of, ts_literal)

GRAINS = {
    "minute": ["dt", "hours", "minutes"],
    "hour": ["dt", "hours"],
    "day": ["dt"],
}
GRAIN_US = {"minute": US_PER_MINUTE, "hour": US_PER_HOUR, "day": US_PER_DAY}
ENTITIES = ("channel", "username")


def bucket_columns(grain: str) -> list[str]:
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {sorted(GRAINS)}")
    return GRAINS[grain]


def chat_counts(facts: DataFrame, grain: str, entity: str) -> DataFrame:
    """Chat facts per bucket and entity; a null entity is its own group."""
    if entity not in ENTITIES:
        raise ValueError(f"unknown entity {entity!r}")
    keys = bucket_columns(grain) + [entity]
    return facts.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def viewer_means(popular: DataFrame, grain: str) -> DataFrame:
    """Floored mean viewers per bucket and channel over popular snapshots."""
    keys = bucket_columns(grain) + ["channel"]
    return (popular.groupBy(*keys)
            .agg(F.sum("viewers").alias("_sum"), F.count("viewers").alias("_n"))
            .select(*keys, floor_ratio(F.col("_sum"), F.col("_n")).alias("count")))


def slice_values(grain: str, as_of, lag_minutes: int = 5) -> dict:
    """Bucket values of the slice a scheduled run processes.

    minute: the one minute holding ``as_of - lag_minutes``; hour: the clock
    hour before the one holding ``as_of``; day: the UTC day before.
    """
    us = parse_as_of(as_of)
    if grain == "minute":
        start = floor_us(us - lag_minutes * US_PER_MINUTE, US_PER_MINUTE)
    elif grain == "hour":
        start = floor_us(us - US_PER_HOUR, US_PER_HOUR)
    elif grain == "day":
        start = floor_us(us - US_PER_DAY, US_PER_DAY)
    else:
        bucket_columns(grain)
    values = {"dt": dt_text(start)}
    if grain in ("minute", "hour"):
        values["hours"] = (start // US_PER_HOUR) % 24
    if grain == "minute":
        values["minutes"] = (start // US_PER_MINUTE) % 60
    return {"start_us": start, "end_us": start + GRAIN_US[grain], "buckets": values}


def slice_filter(df: DataFrame, buckets: dict) -> DataFrame:
    """Keep rows of one bucket by literal equality on its columns."""
    cond = None
    for name, value in buckets.items():
        c = F.col(name) == F.lit(value)
        cond = c if cond is None else cond & c
    return df.where(cond)


def within_hours(rows: DataFrame) -> Column:
    """A filter for the hours that ``rows`` fall in, in literals, so a scan opens only those partitions."""
    days = rows.groupBy("dt").agg(F.collect_set("hours").alias("hours")).where("dt is not null").collect()
    return reduce(lambda found, day: found | ((F.col("dt") == day["dt"]) & F.col("hours").isin(day["hours"])),
                  days, F.lit(False))


def time_range_filter(df: DataFrame, start_us: int, end_us: int, ts: str = "ts") -> DataFrame:
    """Keep rows with ``start <= ts < end``; pushed to the Parquet scan."""
    return df.where((F.col(ts) >= ts_literal(start_us)) & (F.col(ts) < ts_literal(end_us)))


def as_rollup_rows(df: DataFrame, rollup: str, grain: str, entity: str) -> DataFrame:
    """Rename to the stored layout ``(rollup, dt, hours, minutes, name, count)``."""
    hours = F.col("hours") if grain in ("minute", "hour") else F.lit(None).cast("int")
    minutes = F.col("minutes") if grain == "minute" else F.lit(None).cast("int")
    return df.select(F.lit(rollup).alias("rollup"), "dt", hours.alias("hours"),
                     minutes.alias("minutes"), F.col(entity).alias("name"),
                     F.col("count").cast("long").alias("count"))


def epoch_hour_bounds(as_of) -> tuple[int, int, str]:
    """The whole UTC hour before the one holding ``as_of``: (start, end, label)."""
    us = parse_as_of(as_of)
    start = floor_us(us, US_PER_HOUR) - US_PER_HOUR
    return start, start + US_PER_HOUR, hour_text(start)


def engaged_report(facts: DataFrame, as_of, entity: str) -> DataFrame:
    """Messages per entity in the previous epoch hour, highest first."""
    start, end, label = epoch_hour_bounds(as_of)
    counts = (time_range_filter(facts, start, end).groupBy(entity)
              .agg(F.count(F.lit(1)).alias("num_messages")))
    return (counts.select(F.lit(label).alias("hour"), entity, "num_messages")
            .orderBy(F.col("num_messages").desc(), F.col(entity).asc_nulls_last()))


def popular_report(popular: DataFrame, as_of) -> DataFrame:
    """Mean viewers per channel in the previous epoch hour, half-to-even, highest first."""
    start, end, label = epoch_hour_bounds(as_of)
    means = (time_range_filter(popular, start, end).groupBy("channel")
             .agg(F.sum("viewers").alias("_sum"), F.count("viewers").alias("_n"))
             .select("channel",
                     half_even_ratio(F.col("_sum"), F.col("_n")).cast("double").alias("avg_viewers")))
    return (means.select(F.lit(label).alias("hour"), "channel", "avg_viewers")
            .orderBy(F.col("avg_viewers").desc(), F.col("channel").asc_nulls_last()))


def chat_minute_counts_both(facts: DataFrame) -> DataFrame:
    """Minute counts per channel and per user in one pass (grouping sets).

    Rows with ``entity = 'channel'`` hold channel counts, ``'username'`` user
    counts; ``name`` is the channel or username.  One scan and one shuffle
    serve both, and coarser grains are sums of these rows.
    """
    keys = GRAINS["minute"]
    grouped = facts.groupingSets([[*keys, "channel"], [*keys, "username"]], *keys,
                                 "channel", "username")
    counts = grouped.agg(F.count(F.lit(1)).alias("count"),
                         F.grouping("channel").alias("_no_channel"))
    return counts.select(
        *keys,
        F.when(F.col("_no_channel") == 0, F.lit("channel")).otherwise(F.lit("username"))
        .alias("entity"),
        F.when(F.col("_no_channel") == 0, F.col("channel")).otherwise(F.col("username"))
        .alias("name"),
        F.col("count").cast("long").alias("count"))


def coarser_counts(minute_counts: DataFrame, grain: str) -> DataFrame:
    """Hour or day counts as sums of minute counts (``entity, name`` kept)."""
    keys = bucket_columns(grain)
    return (minute_counts.groupBy(*keys, "entity", "name")
            .agg(F.sum("count").cast("long").alias("count")))


def viewer_minute_sums(popular: DataFrame) -> DataFrame:
    """Per minute and channel the viewer sum and snapshot count, for exact coarser means."""
    keys = GRAINS["minute"] + ["channel"]
    return popular.groupBy(*keys).agg(F.sum("viewers").alias("_sum"),
                                      F.count("viewers").alias("_n"))


def viewer_means_from_sums(sums: DataFrame, grain: str) -> DataFrame:
    keys = bucket_columns(grain) + ["channel"]
    return (sums.groupBy(*keys).agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
            .select(*keys, floor_ratio(F.col("_sum"), F.col("_n")).alias("count")))
