"""Chat written while a broadcast was on air.

A chat fact belongs to the latest poll at or before it, and there to the
popular snapshots of its channel.  Poll times are the same for all channels,
so facts find their poll through a table of minutes, which stays as small as
the history has minutes and polls: no channel's chat meets in one task.
Facts are then counted per poll, channel and user before they are joined with
snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.irc import channel_without_hash
from chatpulse.functions.numeric import floor_ratio
from chatpulse.functions.time import US_PER_MINUTE, day_number
from chatpulse.operators.sequence import previous_value


def _minute(us: F.Column) -> F.Column:
    return F.floor(us / F.lit(US_PER_MINUTE))


def with_latest_poll(facts: DataFrame, polls: DataFrame) -> DataFrame:
    """``facts`` with ``poll_ts``, the latest of the ``polls`` (distinct ``ts``) at or before each; none earlier, no row.

    Every minute has the list of polls that were the latest at some time in
    it.  All facts after the last poll's minute use that minute's list.
    """
    last_us = polls.agg(F.max(F.unix_micros("ts"))).first()[0]
    if last_us is None:
        return facts.withColumn("poll_ts", F.lit(None).cast("timestamp")).where(F.lit(False))
    times = polls.select(F.unix_micros("ts").alias("_until"), day_number("ts").alias("_day"))
    spans = (previous_value(times, [], ["_until"], "_day", "_until", "_from").where(F.col("_from").isNotNull())
             .select("_from", "_until").union(polls.sparkSession.range(1).select(F.lit(last_us), F.lit(last_us))))
    minutes = (spans.select("_from", F.explode(F.sequence(_minute(F.col("_from")), _minute(F.col("_until")))).alias("_minute"))
               .groupBy("_minute").agg(F.collect_set("_from").alias("_polls")))
    at = F.unix_micros("ts")
    return (facts.withColumn("_minute", F.least(_minute(at), _minute(F.lit(last_us)))).join(minutes, "_minute")
            .withColumn("poll_ts", F.timestamp_micros(F.array_max(F.filter("_polls", lambda poll: poll <= at))))
            .where(F.col("poll_ts").isNotNull()).drop("_minute", "_polls"))


def chat_by_poll(facts: DataFrame, polls: DataFrame) -> DataFrame:
    """Messages per poll, channel (without ``#``) and user."""
    named = facts.where(F.col("channel").isNotNull()).select("ts", channel_without_hash("channel").alias("channel"), "username")
    return (with_latest_poll(named, polls).groupBy(F.col("poll_ts").alias("ts"), "channel", "username")
            .agg(F.count(F.lit(1)).alias("messages")))


def _audience(chat: DataFrame, keys: list[str]) -> DataFrame:
    """Messages and distinct named users per key, counted by user first."""
    users = chat.groupBy(*keys, "username").agg(F.sum("messages").alias("messages"))
    return users.groupBy(*keys).agg(F.sum("messages").alias("messages"), F.count("username").alias("chatters"))


def broadcast_report(popular: DataFrame, polls: DataFrame, facts: DataFrame) -> DataFrame:
    """One row per broadcast and channel: air time seen, viewers, followers gained, messages and chatters."""
    known = F.when(F.col("followers").isNotNull(), F.col("ts"))
    shown = popular.groupBy("id", "channel").agg(
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"), F.count(F.lit(1)).alias("polls"),
        F.max("viewers").alias("peak_viewers"), F.sum("viewers").alias("_viewers"),
        (F.max_by("followers", known) - F.min_by("followers", known)).alias("followers_gained"))
    on_air = popular.select("ts", "id", "channel").join(chat_by_poll(facts, polls), ["ts", "channel"])
    return (shown.join(_audience(on_air, ["id", "channel"]), ["id", "channel"], "left")
            .select("id", "channel", "first_seen", "last_seen", "polls", "peak_viewers",
                    floor_ratio(F.col("_viewers"), F.col("polls")).alias("avg_viewers"), "followers_gained",
                    F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("chatters", F.lit(0)).alias("chatters")))


def game_engagement_by_day(popular: DataFrame, polls: DataFrame, facts: DataFrame) -> DataFrame:
    """Per day and game: channels, mean viewers over all polls of the day, and the chat while channels showed the game.

    ``polls`` has ``ts`` and its stored day ``dt``.  A channel listed twice in
    a poll under one game counts its chat once there.
    """
    keys = ["dt", "game"]
    shown = popular.groupBy(*keys).agg(F.count_distinct("channel").alias("channels"), F.sum("viewers").alias("_viewers"))
    per_day = polls.groupBy("dt").agg(F.count_distinct("ts").alias("_polls"))
    playing = popular.select("ts", "channel", *keys).distinct()
    chat = _audience(playing.join(chat_by_poll(facts, polls.select("ts").distinct()), ["ts", "channel"]), keys)
    chat = chat.select(F.col("dt").alias("_dt"), F.col("game").alias("_game"), "messages", "chatters")
    return (shown.join(per_day, "dt")
            .join(chat, (F.col("dt") == F.col("_dt")) & F.col("game").eqNullSafe(F.col("_game")), "left")
            .select(*keys, "channels", floor_ratio(F.col("_viewers"), F.col("_polls")).alias("avg_viewers"),
                    F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("chatters", F.lit(0)).alias("chatters")))
