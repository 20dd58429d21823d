"""Poll responses and viewer snapshots.

A poll response is one row holding the listed streams as an array (at most
100 elements).  Everything decided within one poll - threshold, listing
order, ranking, the tracked set - is computed on the array itself with
higher-order functions, so it needs no shuffle; only the removal of polls
landed twice shuffles, on the poll time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.time import dt_of, hour_of, minute_of
from chatpulse.sources.schemas import SNAPSHOT_COLUMNS

POPULAR_MIN_VIEWERS = 10_000
TRACKED_CHANNELS = 10

_CHANNEL_FIELDS = ["display_name", "status", "description", "logo", "language",
                   "broadcaster_language", "followers", "views", "updated_at", "partner",
                   "mature", "private_video", "privacy_options_enabled"]
_STREAM_FIELDS = ["broadcast_platform", "created_at", "game", "average_fps", "viewers"]


def distinct_polls(polls: DataFrame) -> DataFrame:
    """Polls landed twice are identical rows with the same ts; keep one."""
    return polls.dropDuplicates(["ts"])


def _popular(streams: Column, min_viewers: int) -> Column:
    return F.filter(streams, lambda s: s["viewers"] >= F.lit(min_viewers))


def slim_polls(polls: DataFrame) -> DataFrame:
    """Polls with each stream cut to ``(id, viewers, channel)`` before any shuffle."""
    return polls.select("ts", F.transform("streams", lambda s: F.struct(
        s["id"].alias("id"), s["viewers"].alias("viewers"),
        s["channel"]["name"].alias("channel"))).alias("streams"))


def poll_streams(polls: DataFrame) -> DataFrame:
    """One row per listed stream: ``(ts, pos, id, viewers, channel)``."""
    return (distinct_polls(slim_polls(polls))
            .select("ts", F.posexplode("streams").alias("pos", "s"))
            .select("ts", F.col("pos").cast("int").alias("pos"), "s.id", "s.viewers", "s.channel"))


def last_listing_per_id(streams: Column) -> Column:
    """The streams of one poll with each id kept once, at its last listing.

    Done inside the row: the array is reversed and an element is kept when
    its id first occurs at its own position (quadratic in the listing, which
    holds at most about 100 streams).
    """
    reverse = F.reverse(streams)
    ids = F.transform(reverse, lambda s: s["id"])
    return F.filter(reverse, lambda s, i: F.array_position(ids, s["id"]) == i + 1)


def snapshot_flatten(polls: DataFrame) -> DataFrame:
    """The 24-column snapshot layout, one row per ``(ts, id)`` of each poll.

    If a poll lists an id twice the later element wins, as a keyed store
    overwrites earlier writes.  Only the removal of polls landed twice
    shuffles; the rest is row-local.
    """
    exploded = (distinct_polls(polls)
                .select("ts", F.explode(last_listing_per_id(F.col("streams"))).alias("s")))
    fields = {name: F.col("s")[name] for name in _STREAM_FIELDS}
    fields.update({name: F.col("s")["channel"][name] for name in _CHANNEL_FIELDS})
    fields["channel"] = F.col("s")["channel"]["name"]
    fields["id"] = F.col("s")["id"].cast("string")
    ts = F.col("ts")
    fields.update({"hours": hour_of(ts), "minutes": minute_of(ts), "dt": dt_of(ts)})
    return exploded.select("ts", *[c.alias(n) for n, c in fields.items()]).select(
        *SNAPSHOT_COLUMNS)


def popular_snapshots(snapshots: DataFrame, min_viewers: int = POPULAR_MIN_VIEWERS) -> DataFrame:
    """Snapshots with ``viewers >= min_viewers``, once per ``(ts, id)``."""
    return (snapshots.where(F.col("viewers") >= F.lit(min_viewers))
            .dropDuplicates(["ts", "id"]))


def poll_summary(polls: DataFrame, min_viewers: int = POPULAR_MIN_VIEWERS) -> DataFrame:
    """Per non-failed poll: number of popular streams and their channels in listing order."""
    popular = _popular(F.col("streams"), min_viewers)
    return (distinct_polls(slim_polls(polls))
            .where(F.col("streams").isNotNull())
            .select("ts", F.size(popular).cast("long").alias("n_streams"),
                    F.array_join(F.transform(popular, lambda s: s["channel"]), ",")
                    .alias("channels")))


def _by_viewers(left: Column, right: Column) -> Column:
    """Comparator: viewers descending, then channel name, then id ascending."""
    lv, rv = left["viewers"], right["viewers"]
    lc, rc = left["channel"], right["channel"]
    li, ri = left["id"], right["id"]
    return (F.when(lv > rv, -1).when(lv < rv, 1)
            .when(lc < rc, -1).when(lc > rc, 1)
            .when(li < ri, -1).when(li > ri, 1)
            .otherwise(0))


def top_live_streams(polls: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` most-watched streams of each poll, ranked within the poll.

    Listing order is ignored: the array is sorted by viewers (ties by
    channel, then id) inside each row and cut to ``n``.
    """
    ranked = F.slice(F.array_sort("streams", _by_viewers), 1, n)
    return (distinct_polls(slim_polls(polls))
            .select("ts", F.posexplode(ranked).alias("pos", "s"))
            .select("ts", (F.col("pos") + 1).cast("int").alias("rank"),
                    "s.id", "s.channel", "s.viewers"))


def tracked_sets(polls: DataFrame, n: int = TRACKED_CHANNELS,
                 min_viewers: int = POPULAR_MIN_VIEWERS) -> DataFrame:
    """``(ts, channels)`` of each poll that didn't fail: the first ``n`` popular channels in listing order."""
    first_n = F.slice(_popular(F.col("streams"), min_viewers), 1, n)
    names = F.array_distinct(F.transform(first_n, lambda s: s["channel"]))
    return (distinct_polls(slim_polls(polls))
            .where(F.col("streams").isNotNull())
            .select("ts", names.alias("channels")))


def tracked_channels(polls: DataFrame, n: int = TRACKED_CHANNELS,
                     min_viewers: int = POPULAR_MIN_VIEWERS) -> DataFrame:
    """Per poll, the set of channels whose chat is followed, a row each."""
    return tracked_sets(polls, n, min_viewers).select("ts", F.explode("channels").alias("channel"))
