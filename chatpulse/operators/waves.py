"""Waves of copied text: stretches of time in which one text kept being repeated.

Two messages in the same span of ``gap`` length are always less than ``gap``
apart.  So messages are first counted per text and span, and only the spans'
first and last times decide where a wave ends.  A text that everybody copies
has one small row per span there, not one per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.time import US_PER_SECOND
from chatpulse.operators.moderation import materialised
from chatpulse.operators.sequence import may_have_neighbours


def run_starts(sent: DataFrame, keys: list[str], gap_us: int) -> DataFrame:
    """``keys`` and ``_span`` with ``_start`` and ``_size`` of the run that the span belongs to."""
    spans = sent.groupBy(*keys, "_span").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"),
                                             F.sum("_n").alias("_n"))
    by_time = Window.partitionBy(*keys).orderBy("_span")
    before = F.lag("_last").over(by_time)
    opens = F.when(before.isNull() | (F.col("_first") - before >= F.lit(gap_us)), F.col("_first"))
    return (spans.withColumn("_opens", opens).withColumn("_start", F.max("_opens").over(by_time))
            .withColumn("_size", F.sum("_n").over(Window.partitionBy(*keys, "_start")))
            .select(*keys, "_span", "_start", "_size"))


def repeated_text_waves(facts: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """Longest runs of at least two messages with the same exact text, each less than the gap after the one before.

    ``facts`` need ``ts``, ``message``, ``username`` and ``channel``.
    """
    gap_us = int(round(gap_seconds * US_PER_SECOND))
    at = F.unix_micros("ts")
    sent = (materialised(facts.where(F.col("message").isNotNull()).select("ts", "message", "username", "channel"))
            .select("message", F.floor(at / F.lit(gap_us)).alias("_span"), "username", "channel",
                    at.alias("_first"), at.alias("_last"), F.lit(1).alias("_n")))
    waves = run_starts(sent, ["message"], gap_us).where(F.col("_size") > 1).drop("_size")
    return (sent.join(waves, ["message", "_span"]).groupBy("message", "_start")
            .agg(F.max("_last").alias("_end"), F.sum("_n").alias("messages"),
                 F.count_distinct("username").alias("users"), F.count_distinct("channel").alias("channels"))
            .select("message", F.timestamp_micros("_start").alias("start_ts"), F.timestamp_micros("_end").alias("end_ts"),
                    "messages", "users", "channels"))


def shown_once(facts: DataFrame, gap_seconds: float = 60) -> DataFrame:
    """The first message of every run of one text in one channel, with the run's messages and people.

    ``facts`` have no null username, channel or message.  In a run each
    message comes less than the gap after the one before, whoever sent it.
    Most messages are a run of their own, and only the others are grouped,
    once for finding the runs and for counting what is in them.
    """
    gap_us = int(round(gap_seconds * US_PER_SECOND))
    at, keys = F.unix_micros("ts"), ["channel", "message"]
    marked = materialised(may_have_neighbours(
        facts.select("partition", "offset", "ts", "channel", "username", "message"), keys, gap_us, "_near"))
    one = F.lit(1).cast("long")
    alone = marked.where("not _near").drop("_near").withColumns({"copies": one, "users": one})
    sent = materialised(
        marked.where("_near").groupBy(*keys, F.floor(at / F.lit(gap_us)).alias("_span"), "username")
        .agg(F.min(F.struct("ts", "partition", "offset", "username")).alias("_shown"),
             F.min(at).alias("_first"), F.max(at).alias("_last"), F.count(F.lit(1)).alias("_n")))
    runs = (sent.join(run_starts(sent, keys, gap_us), [*keys, "_span"]).groupBy(*keys, "_start")
            .agg(F.min("_shown").alias("_shown"), F.sum("_n").alias("copies"), F.count_distinct("username").alias("users"))
            .select("_shown.partition", "_shown.offset", "_shown.ts", "channel", "_shown.username", "message", "copies", "users"))
    return alone.unionByName(runs)
