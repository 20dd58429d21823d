"""Whole-history rollups, older epoch-hour reports and engagement measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.functions.irc import channel_without_hash
from chatpulse.operators import broadcasts
from chatpulse.operators import engagement as eng
from chatpulse.operators import rollups as ro
from chatpulse.operators.snapshots import popular_snapshots
from chatpulse.plans.chat import facts
from chatpulse.session import use_utc
from chatpulse.sources import tables

DEFAULT_REPORT_AS_OF = "2025-03-05 21:20:00"
HOUR_CHAT = ["dt", "hours", "channel", "username"]


def popular(spark: SparkSession, root: str, min_viewers: int = 10_000) -> DataFrame:
    """Stored snapshots at or above the popularity threshold, once per poll and stream."""
    use_utc(spark)
    return popular_snapshots(tables.live_snapshots(spark, root), min_viewers)


def chat_channel_by_minute(spark, root):
    """Chat messages per channel per UTC minute."""
    rows = facts(spark, root, ["dt", "hours", "minutes", "channel"])
    return ro.chat_counts(rows, "minute", "channel")


def chat_channel_by_hour(spark, root):
    """Chat messages per channel per UTC clock hour."""
    return ro.chat_counts(facts(spark, root, ["dt", "hours", "channel"]), "hour", "channel")


def chat_channel_by_day(spark, root):
    """Chat messages per channel per UTC day."""
    return ro.chat_counts(facts(spark, root, ["dt", "channel"]), "day", "channel")


def chat_username_by_minute(spark, root):
    """Chat messages per user (across channels) per UTC minute."""
    rows = facts(spark, root, ["dt", "hours", "minutes", "username"])
    return ro.chat_counts(rows, "minute", "username")


def chat_username_by_hour(spark, root):
    """Chat messages per user (across channels) per UTC clock hour."""
    return ro.chat_counts(facts(spark, root, ["dt", "hours", "username"]), "hour", "username")


def chat_username_by_day(spark, root):
    """Chat messages per user (across channels) per UTC day."""
    return ro.chat_counts(facts(spark, root, ["dt", "username"]), "day", "username")


def live_channel_by_minute(spark, root):
    """Floored mean viewers per popular channel per minute."""
    return ro.viewer_means(popular(spark, root), "minute")


def live_channel_by_hour(spark, root):
    """Floored mean viewers per popular channel per clock hour."""
    return ro.viewer_means(popular(spark, root), "hour")


def live_channel_by_day(spark, root):
    """Floored mean viewers per popular channel per day (from raw snapshots)."""
    return ro.viewer_means(popular(spark, root), "day")


def engaged_channel_report(spark, root, as_of=DEFAULT_REPORT_AS_OF):
    """Messages per channel in the previous epoch hour, highest first."""
    return ro.engaged_report(facts(spark, root, ["channel"]), as_of, "channel")


def engaged_user_report(spark, root, as_of=DEFAULT_REPORT_AS_OF):
    """Messages per user in the previous epoch hour, highest first."""
    return ro.engaged_report(facts(spark, root, ["username"]), as_of, "username")


def popular_channel_report(spark, root, as_of=DEFAULT_REPORT_AS_OF):
    """Half-to-even mean viewers per popular channel in the previous epoch hour."""
    return ro.popular_report(popular(spark, root), as_of)


def chatters_by_channel_hour(spark, root):
    """Distinct chatters and messages per channel and hour."""
    return eng.chatters_by_channel_hour(facts(spark, root, HOUR_CHAT))


def approx_chatters_by_channel_hour(spark, root):
    """Estimated distinct chatters (HLL sketch) and exact messages per channel and hour."""
    return eng.approx_chatters_by_channel_hour(facts(spark, root, HOUR_CHAT))


def popularity_vs_engagement(spark, root):
    """Hourly mean viewers next to messages and chatters of the same channel and hour."""
    chat = facts(spark, root, HOUR_CHAT).withColumn("channel", channel_without_hash("channel"))
    return eng.popularity_vs_engagement(ro.viewer_means(popular(spark, root), "hour"),
                                        eng.chatters_by_channel_hour(chat))


def engagement_correlation(spark, root):
    """Per day, the correlation across channels of mean viewers and daily chatters."""
    return eng.engagement_correlation(ro.viewer_means(popular(spark, root), "day"),
                                      facts(spark, root, ["dt", "channel", "username"]))


def broadcast_report(spark, root):
    """Per broadcast: air time seen, viewers, followers gained, and the chat written while it was on."""
    polls = tables.live_snapshots(spark, root).select("ts").distinct()
    return broadcasts.broadcast_report(popular(spark, root), polls, facts(spark, root, ["channel", "username"]))


def game_engagement_by_day(spark, root):
    """Per day and game: mean viewers next to the chat written while channels showed it."""
    polls = tables.live_snapshots(spark, root).select("ts", "dt").distinct()
    return broadcasts.game_engagement_by_day(popular(spark, root), polls, facts(spark, root, ["channel", "username"]))
