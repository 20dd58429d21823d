"""Engagement (people chatting) next to popularity (viewers).

Chat channels carry a leading ``#`` and listing channels do not; one ``#``
is removed from chat channels before the two are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.irc import channel_without_hash

HOUR_KEYS = ["dt", "hours", "channel"]
# Sketch size for estimated distinct chatters: 2^14 registers, about 0.8% relative
# error, so a 5% per-row bound sits near six standard errors.
HLL_LG_K = 14


def chatters_by_channel_hour(facts: DataFrame) -> DataFrame:
    """Distinct non-null usernames and messages per channel and hour."""
    return (facts.groupBy(*HOUR_KEYS)
            .agg(F.count_distinct("username").alias("chatters"),
                 F.count(F.lit(1)).alias("messages"))
            .select(*HOUR_KEYS, F.col("chatters").cast("long"), F.col("messages").cast("long")))


def approx_chatters_by_channel_hour(facts: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """As ``chatters_by_channel_hour`` with chatters estimated by an HLL sketch.

    The sketch is exact while a group is small and mergeable across
    partitions and micro-batches, so the aggregation keeps its map-side
    partial step and never shuffles the usernames themselves.
    """
    return (facts.groupBy(*HOUR_KEYS)
            .agg(F.hll_sketch_agg("username", lg_k).alias("_sketch"),
                 F.count(F.lit(1)).alias("messages"))
            .select(*HOUR_KEYS, F.hll_sketch_estimate("_sketch").cast("long").alias("chatters"),
                    F.col("messages").cast("long")))


def popularity_vs_engagement(live_by_hour: DataFrame, chatters: DataFrame) -> DataFrame:
    """Hourly mean viewers next to chat messages and chatters, per matched channel.

    ``chatters`` names channels without ``#``, as listings do.
    """
    chat = chatters.where(F.col("channel").isNotNull()).select(*HOUR_KEYS, "messages", "chatters")
    live = live_by_hour.select("dt", "hours", "channel", F.col("count").alias("avg_viewers"))
    return (live.join(chat, HOUR_KEYS)
            .select(*HOUR_KEYS, F.col("avg_viewers").cast("long"), "messages", "chatters"))


def engagement_correlation(live_by_day: DataFrame, facts: DataFrame) -> DataFrame:
    """Per day, Pearson correlation across channels of mean viewers and chatters.

    Null when fewer than two channels match or either measure is constant.
    """
    daily = (facts.where(F.col("channel").isNotNull())
             .groupBy("dt", channel_without_hash("channel").alias("channel"))
             .agg(F.count_distinct("username").alias("chatters")))
    joined = (live_by_day.select("dt", "channel", F.col("count").cast("double").alias("v"))
              .join(daily.select("dt", "channel", F.col("chatters").cast("double").alias("c")),
                    ["dt", "channel"]))
    stats = joined.groupBy("dt").agg(
        F.count(F.lit(1)).alias("channels"),
        F.covar_pop("v", "c").alias("_cov"),
        F.stddev_pop("v").alias("_sv"), F.stddev_pop("c").alias("_sc"),
        F.min("v").alias("_v0"), F.max("v").alias("_v1"),
        F.min("c").alias("_c0"), F.max("c").alias("_c1"))
    defined = ((F.col("channels") >= 2) & (F.col("_v0") < F.col("_v1"))
               & (F.col("_c0") < F.col("_c1")))
    corr = F.when(defined, F.try_divide(F.col("_cov"), F.col("_sv") * F.col("_sc")))
    return stats.select("dt", F.col("channels").cast("long"), corr.cast("double").alias("correlation"))
