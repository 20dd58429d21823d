"""Highlights: stretches in which a channel's chat runs far above its own recent pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.time import US_PER_MINUTE
from chatpulse.operators.moderation import materialised

#: Minutes whose mean is a channel's recent pace.
PACE_MINUTES = 60


def hot_minutes(facts: DataFrame, factor: float, min_messages: int) -> DataFrame:
    """``channel``, ``_minute`` and ``_start``, the first minute of the highlight it belongs to.

    Windows run over one row per channel and minute, never over its messages.
    """
    by_time = Window.partitionBy("channel").orderBy("_minute")
    pace = F.coalesce(F.sum("_n").over(by_time.rangeBetween(-PACE_MINUTES, -1)), F.lit(0))
    hot = (facts.groupBy("channel", "_minute").agg(F.count(F.lit(1)).alias("_n")).withColumn("_pace", pace)
           .where((F.col("_n") >= min_messages) & (F.col("_n") * PACE_MINUTES >= F.col("_pace") * F.lit(factor))))
    run = F.col("_minute") - F.row_number().over(by_time)
    return (hot.withColumn("_run", run)
            .select("channel", "_minute", F.min("_minute").over(Window.partitionBy("channel", "_run")).alias("_start")))


def chat_highlights(facts: DataFrame, factor: float = 3, min_messages: int = 10) -> DataFrame:
    """Longest runs of hot minutes, with their messages, chatters and most frequent text.

    A minute is hot if it has at least ``min_messages`` messages and
    ``factor`` times the mean of the hour before.  Silent minutes count as 0,
    also those before a channel's first message.
    """
    facts = materialised(facts.where(F.col("channel").isNotNull()).select(
        "channel", "username", "message", F.floor(F.unix_micros("ts") / F.lit(US_PER_MINUTE)).alias("_minute")))
    key = ["channel", "_start"]
    sent = materialised(facts.join(hot_minutes(facts, factor, min_messages), ["channel", "_minute"])
                        .groupBy(*key, "username", "message")
                        .agg(F.count(F.lit(1)).alias("_n"), F.max("_minute").alias("_end")))
    people = sent.groupBy(*key).agg(F.max("_end").alias("_end"), F.sum("_n").alias("messages"),
                                    F.count_distinct("username").alias("chatters"))
    top = (sent.where(F.col("message").isNotNull()).groupBy(*key, "message").agg(F.sum("_n").alias("_n"))
           .groupBy(*key).agg(F.min(F.struct(-F.col("_n"), "message"))["message"].alias("top_message")))
    return (people.join(top, key, "left")
            .select("channel", F.timestamp_micros(F.col("_start") * US_PER_MINUTE).alias("start_ts"),
                    (F.col("_end") - F.col("_start") + 1).alias("minutes"), "messages", "chatters", "top_message"))
