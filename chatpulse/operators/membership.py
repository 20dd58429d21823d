"""Which channels' chat is followed, poll by poll.

The poll sequence is the distinct times of polls that returned a listing (a
failed poll keeps the previous set and is skipped; an empty listing counts,
with an empty set).  Each poll's predecessor is found with a look-back that
is blocked by day, so the sequence never has to sit in a single task.  Set
differences between consecutive polls are joins on ``(ts, channel)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.irc import channel_with_hash
from chatpulse.functions.time import day_number
from chatpulse.operators.sequence import previous_value, sequence_number
from chatpulse.operators.snapshots import distinct_polls, slim_polls


def poll_sequence(polls: DataFrame) -> DataFrame:
    """``(ts, prev_ts, idx)`` for every poll with a listing, in time order."""
    seq = (distinct_polls(slim_polls(polls)).where(F.col("streams").isNotNull())
           .select("ts").withColumn("_day", day_number("ts")))
    seq = previous_value(seq, [], ["ts"], "_day", "ts", "prev_ts")
    seq = sequence_number(seq, [], ["ts"], "_day", "idx")
    return seq.select("ts", "prev_ts", "idx")


def previous_sets(tracked: DataFrame, sequence: DataFrame) -> DataFrame:
    """The tracked set of each poll's predecessor, keyed by the poll's own ts."""
    links = sequence.where(F.col("prev_ts").isNotNull()).select(
        F.col("ts").alias("_next_ts"), F.col("prev_ts").alias("ts"))
    return (tracked.join(links, "ts")
            .select(F.col("_next_ts").alias("ts"), "channel"))


def channels_kept(tracked: DataFrame, sequence: DataFrame) -> DataFrame:
    prev = previous_sets(tracked, sequence)
    return tracked.join(prev, ["ts", "channel"], "left_semi")


def channels_left(tracked: DataFrame, sequence: DataFrame) -> DataFrame:
    prev = previous_sets(tracked, sequence)
    return prev.join(tracked, ["ts", "channel"], "left_anti")


def channels_joined(tracked: DataFrame, sequence: DataFrame) -> DataFrame:
    prev = previous_sets(tracked, sequence)
    return tracked.join(prev, ["ts", "channel"], "left_anti")


def membership_changes(tracked: DataFrame, sequence: DataFrame) -> DataFrame:
    """Per poll, the sorted ``#a,#b`` lists to JOIN and to PART; empty lists omitted."""
    joins = channels_joined(tracked, sequence).withColumn("action", F.lit("JOIN"))
    parts = channels_left(tracked, sequence).withColumn("action", F.lit("PART"))
    return (joins.unionByName(parts)
            .groupBy("ts", "action")
            .agg(F.array_join(F.array_sort(F.collect_list(channel_with_hash("channel"))), ",")
                 .alias("channels")))


def tracked_channel_spells(tracked: DataFrame, sequence: DataFrame) -> DataFrame:
    """Maximal runs of consecutive polls during which each channel was followed.

    Gaps-and-islands: a channel's polls at sequence positions ``idx`` form one
    run while ``idx - (position among the channel's polls)`` stays constant.
    """
    with_idx = (tracked.join(sequence.select("ts", "idx"), "ts")
                .withColumn("_day", day_number("ts")))
    numbered = sequence_number(with_idx, ["channel"], ["idx"], "_day", "_nth")
    runs = (numbered.withColumn("_island", F.col("idx") - F.col("_nth"))
            .groupBy("channel", "_island")
            .agg(F.min("ts").alias("joined_ts"), F.max("idx").alias("_last"),
                 F.count(F.lit(1)).alias("polls")))
    after = sequence.select((F.col("idx") - 1).alias("_last"), F.col("ts").alias("left_ts"))
    return (runs.join(after, "_last", "left")
            .select("channel", "joined_ts", "left_ts", F.col("polls").cast("long").alias("polls")))
