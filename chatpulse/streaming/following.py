"""Follow the most watched channels live: poll by poll, which chats to join and which to leave.

Every poll's set of channels is stored once, by day.  Commands come from
comparing a poll's set with that of the poll before it, so a micro-batch works
out those of the days from its earliest new poll on again.  A poll that lands
late thereby corrects its own commands and those of the next poll, and a
micro-batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.irc import channel_with_hash
from chatpulse.functions.time import day_number, dt_of
from chatpulse.operators.sequence import previous_value
from chatpulse.operators.snapshots import TRACKED_CHANNELS, tracked_sets
from chatpulse.sources.sinks import append_new_keys, overwrite_partitions, read_stored

SETS = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("channels", T.ArrayType(T.StringType())),
                     T.StructField("dt", T.StringType())])
CHANGES = T.StructType([T.StructField("ts", T.TimestampType()), T.StructField("JOIN", T.StringType()),
                        T.StructField("PART", T.StringType()), T.StructField("dt", T.StringType())])


def set_changes(sets: DataFrame) -> DataFrame:
    """Per poll, the channels to ``JOIN`` and to ``PART`` as ``#a,#b``; the first poll joins all of its own."""
    before = previous_value(sets.withColumn("_day", day_number("ts")), [], ["ts"], "_day", "channels", "_before")
    before = before.withColumn("_before", F.coalesce("_before", F.array().cast("array<string>")))

    def listed(these: str, not_those: str) -> F.Column:
        return F.array_join(F.array_sort(F.transform(F.array_except(these, not_those), channel_with_hash)), ",")

    return before.select("ts", listed("channels", "_before").alias("JOIN"), listed("_before", "channels").alias("PART"), "dt")


def follow_batch(polls: DataFrame, path: str, n: int = TRACKED_CHANNELS) -> None:
    """Store the polls' sets, the commands that change with them, and the current set."""
    spark = polls.sparkSession
    new = tracked_sets(polls, n).withColumn("dt", dt_of("ts"))
    first_day = new.agg(F.min("dt")).first()[0]
    if first_day is None:
        return
    append_new_keys(new, f"{path}/sets", ["ts", "dt"], ["dt"], SETS)
    sets = read_stored(spark, f"{path}/sets", SETS)
    last_before = sets.where(F.col("dt") < first_day).agg(F.max("dt")).first()[0]
    changes = set_changes(sets.where(F.col("dt") >= (last_before or first_day))).where(F.col("dt") >= first_day)
    overwrite_partitions(changes, f"{path}/changes", ["dt"])
    newest = sets.where(F.col("dt") == sets.agg(F.max("dt")).first()[0]).orderBy(F.col("ts").desc()).limit(1)
    newest.select("ts", "channels").write.mode("overwrite").parquet(f"{path}/current")


def start_following(polls: DataFrame, path: str, n: int = TRACKED_CHANNELS, trigger_seconds: int | None = 60):
    """Keep the followed channels at ``path`` up to date with a stream of polls."""
    writer = (polls.writeStream.foreachBatch(lambda batch, _: follow_batch(batch, path, n))
              .option("checkpointLocation", f"{path}/_checkpoint"))
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def commands(spark: SparkSession, path: str) -> DataFrame:
    """``(ts, action, channels)``: the commands as they stand."""
    changes = read_stored(spark, f"{path}/changes", CHANGES)
    return (changes.select("ts", F.explode(F.create_map(F.lit("JOIN"), "JOIN", F.lit("PART"), "PART")).alias("action", "channels"))
            .where(F.col("channels") != ""))
