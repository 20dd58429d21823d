"""Counts that late chat has made stale.

An hour's rollup runs once, when the hour has ended: as soon as its topic
partition brings a record of a later hour.  Chat that arrives after that is
missing from the stored counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.time import US_PER_HOUR
from chatpulse.operators.chat import OFFSET_BLOCK
from chatpulse.operators.rollups import ENTITIES, GRAINS, within_hours
from chatpulse.operators.sequence import running_max_before
from chatpulse.sources.sinks import overwrite_partitions, read_stored


def mark_missed(facts: DataFrame, offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """``facts`` with ``missed``: a record of a later hour came earlier in the same topic partition."""
    rows = facts.withColumns({"_hour": F.floor(F.unix_micros("ts") / F.lit(US_PER_HOUR)),
                              "_block": F.floor(F.col("offset") / F.lit(offset_block))})
    rows = running_max_before(rows, ["partition"], ["offset"], "_block", "_hour", "_latest")
    return (rows.withColumn("missed", F.coalesce(F.col("_latest") > F.col("_hour"), F.lit(False)))
            .drop("_hour", "_block", "_latest"))


def hour_counts(marked: DataFrame) -> DataFrame:
    """``(entity, dt, hours, name, missed, count)``: per hour, all chat of each channel and of each user, and the missed part."""
    keys = GRAINS["hour"]
    grouped = (marked.groupingSets([[*keys, name] for name in ENTITIES], *keys, *ENTITIES)
               .agg(F.sum(F.col("missed").cast("long")).alias("missed"), F.count(F.lit(1)).alias("count"),
                    F.grouping("channel").alias("_by_user")))
    by_user = F.col("_by_user") == 1
    return grouped.select(F.when(by_user, "username").otherwise("channel").alias("entity"), *keys,
                          F.when(by_user, F.col("username")).otherwise(F.col("channel")).alias("name"), "missed", "count")


def store_missing_hours(counts: DataFrame, path: str) -> None:
    """Store the hours that the table at ``path`` lacks; ``counts`` has ``dt``, ``hours``, a name and ``count``."""
    hours = GRAINS["hour"]
    done = read_stored(counts.sparkSession, path, counts.schema).select(*hours).distinct()
    overwrite_partitions(counts.join(done, hours, "left_anti").select(*counts.columns), path, hours)


def correct_counts(counts: DataFrame, path: str) -> None:
    """Replace or add single keys in the table at ``path``; all other rows keep their counts.

    Only hours in which a count differs are written again.
    """
    stored = read_stored(counts.sparkSession, path, counts.schema)
    wrong = counts.subtract(stored.where(within_hours(counts))).persist()
    if not wrong.isEmpty():
        keys = [name for name in counts.columns if name != "count"]
        versions = stored.where(within_hours(wrong)).withColumn("_version", F.lit(0)).unionByName(wrong.withColumn("_version", F.lit(1)))
        merged = versions.groupBy(*keys).agg(F.max_by("count", "_version").alias("count"))
        overwrite_partitions(merged.select(*counts.columns), path, GRAINS["hour"])
    wrong.unpersist()
