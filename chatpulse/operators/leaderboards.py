"""Top-n leaderboards over hourly rollups.

The previous-hour leaderboard reads one hour slice and uses a global
``orderBy().limit(n)``, which Spark runs as a distributed top-k
(``TakeOrderedAndProject``) instead of a full sort.  The every-hour
leaderboards rank within ``(dt, hours)``; Spark's ``WindowGroupLimit``
trims each task's candidates to ``n`` per hour before the shuffle, so a
busy hour never sends all of its channels to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatpulse.functions.irc import channel_without_hash
from chatpulse.operators.rollups import slice_filter, slice_values


def _shown(df: DataFrame, entity: str, strip_hash: bool) -> DataFrame:
    shown = channel_without_hash(entity) if strip_hash else F.col(entity)
    return df.where(F.col(entity).isNotNull()).withColumn("_shown", shown)


def previous_hour_top(hour_rollup: DataFrame, as_of, entity: str, n: int = 10,
                      strip_hash: bool = False) -> DataFrame:
    """Rank 1..n of the hour before ``as_of``'s by count, ties by shown name.

    Only that hour is read; older hours never fill in.
    """
    buckets = slice_values("hour", as_of)["buckets"]
    rows = _shown(slice_filter(hour_rollup, buckets), entity, strip_hash)
    top = rows.orderBy(F.col("count").desc(), F.col("_shown").asc(), F.col(entity).asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("_shown").asc(),
                                              F.col(entity).asc()))
    return (top.select(rank.cast("int").alias("rank"), F.col("_shown").alias(entity),
                       F.col("count").cast("long").alias("count"))
            .orderBy("rank"))


def hourly_top(hour_rollup: DataFrame, entity: str, n: int = 10,
               strip_hash: bool = False) -> DataFrame:
    """The top ``n`` of every ``(dt, hours)`` in the rollup."""
    rows = _shown(hour_rollup, entity, strip_hash)
    w = (Window.partitionBy("dt", "hours")
         .orderBy(F.col("count").desc(), F.col("_shown").asc(), F.col(entity).asc()))
    return (rows.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("dt", "hours", F.col("rank").cast("int").alias("rank"),
                    F.col("_shown").alias(entity), F.col("count").cast("long").alias("count")))
