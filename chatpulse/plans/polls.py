"""Queries over landed poll responses and stored snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import membership as mb
from chatpulse.operators import snapshots as sn
from chatpulse.plans.rollups import popular
from chatpulse.session import use_utc
from chatpulse.sources import tables


def _polls(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.stream_polls(spark, root)


def poll_streams(spark, root):
    """One row per listed stream of each poll with its listing position."""
    return sn.poll_streams(_polls(spark, root))


def snapshot_flatten(spark, root):
    """Poll responses flattened into the 24-column snapshot layout."""
    return sn.snapshot_flatten(_polls(spark, root))


def popular_snapshots(spark, root, min_viewers: int = 10_000):
    """Stored snapshots at or above the popularity threshold, once per (ts, id)."""
    return popular(spark, root, min_viewers)


def poll_summary(spark, root):
    """Per poll: number of popular streams and their channels in listing order."""
    return sn.poll_summary(_polls(spark, root))


def top_live_streams(spark, root, n: int = 100):
    """Each poll's streams ranked by viewers, top ``n``."""
    return sn.top_live_streams(_polls(spark, root), n)


def tracked_channels(spark, root, n: int = 10, min_viewers: int = 10_000):
    """Per poll, the set of channels whose chat is followed."""
    return sn.tracked_channels(_polls(spark, root), n, min_viewers)


def _membership_inputs(spark, root):
    polls = _polls(spark, root)
    return sn.tracked_channels(polls), mb.poll_sequence(polls)


def channels_kept(spark, root):
    """Channels in the tracked set of both a poll and its predecessor."""
    return mb.channels_kept(*_membership_inputs(spark, root))


def channels_left(spark, root):
    """Channels that dropped out of the tracked set at a poll."""
    return mb.channels_left(*_membership_inputs(spark, root))


def channels_joined(spark, root):
    """Channels that entered the tracked set at a poll."""
    return mb.channels_joined(*_membership_inputs(spark, root))


def membership_changes(spark, root):
    """Per poll, the comma-joined JOIN and PART channel lists."""
    return mb.membership_changes(*_membership_inputs(spark, root))


def tracked_channel_spells(spark, root):
    """Per channel, the runs of consecutive polls during which it was followed."""
    return mb.tracked_channel_spells(*_membership_inputs(spark, root))
