"""Where chatters go and whether they come back.

Channels and usernames compare exactly, case and ``#`` included.  Facts
without a username or channel are left out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.time import US_PER_SECOND, dt_of
from chatpulse.operators.moderation import ORDER, block_length_us, materialised
from chatpulse.operators.sequence import previous_value


def audience_flow(facts: DataFrame, gap_seconds: float = 3600) -> DataFrame:
    """Per day and pair of channels, how often people moved on from one to the other, and how many did.

    A move is a message less than the gap after the same user's previous one,
    which went to another channel.  It counts on the later message's day.
    """
    rows = materialised(facts.where(F.col("username").isNotNull() & F.col("channel").isNotNull())
                        .select("username", "channel", "partition", "offset", F.unix_micros("ts").alias("_ts_us")))
    rows = (rows.withColumn("_block", F.floor(F.col("_ts_us") / F.lit(block_length_us())))
            .withColumn("_sent", F.struct("_ts_us", "channel")))
    moved = ((F.col("_before.channel") != F.col("channel"))
             & (F.col("_ts_us") - F.col("_before._ts_us") < F.lit(int(round(gap_seconds * US_PER_SECOND)))))
    return (previous_value(rows, ["username"], ORDER, "_block", "_sent", "_before").where(moved)
            .groupBy(dt_of(F.timestamp_micros("_ts_us")).alias("dt"), F.col("_before.channel").alias("from_channel"),
                     F.col("channel").alias("to_channel"), "username").agg(F.count(F.lit(1)).alias("_moves"))
            .groupBy("dt", "from_channel", "to_channel")
            .agg(F.sum("_moves").alias("moves"), F.count(F.lit(1)).alias("chatters")))


def chatter_retention(facts: DataFrame, days: Sequence[str]) -> DataFrame:
    """Per channel and first day, how many of the people who first chatted there that day did so on each later day.

    ``days`` are the days to report on, as ``yyyy-MM-dd``: a calendar, which
    stays short however much chat there is.
    """
    present = (facts.where(F.col("username").isNotNull() & F.col("channel").isNotNull())
               .select("channel", "username", "dt").distinct()
               .withColumn("first_dt", F.min("dt").over(Window.partitionBy("channel", "username"))))
    by_day = F.map_from_entries(F.collect_list(F.struct("dt", "chatters")))
    cohorts = (present.groupBy("channel", "first_dt", "dt").agg(F.count(F.lit(1)).alias("chatters"))
               .groupBy("channel", "first_dt").agg(by_day.alias("_by_day")))
    calendar = F.array(*[F.lit(day) for day in sorted(days)]).cast("array<string>")
    return (cohorts.withColumn("dt", F.explode(F.filter(calendar, lambda day: day >= F.col("first_dt"))))
            .select("channel", "first_dt", "dt", F.col("_by_day")[F.col("first_dt")].alias("new_chatters"),
                    F.coalesce(F.try_element_at("_by_day", F.col("dt")), F.lit(0)).cast("long").alias("chatters")))
