"""Streaming chat job: archive every chat fact and keep running minute counts.

Each micro-batch goes through ``foreachBatch``:

1. decode the records into chat facts (one per topic position in the batch);
2. drop positions already archived by an earlier batch - replayed copies
   share position and timestamp, so only the archive partitions ``(dt,
   hours)`` the batch touches, and only its offset range per topic
   partition, are read;
3. append the new facts to the Parquet archive (partitioned by ``dt,
   hours``), tagged with the batch id;
4. for each keyed minute table (per channel, per user, estimated chatters per
   channel), add the batch's counts to the latest stored count of each key
   and write the result under the batch id.  The table is a log where the
   latest batch wins per key; rewriting a batch id replaces that batch, and
   compaction leaves one row per key (see ``counts``).

Spark's checkpoint makes the source exactly-once; the batch-id bookkeeping
makes the sinks idempotent, so a batch replayed after a failure (or a
record landed twice) changes nothing, and no record is dropped for being
late.  The alternative - Spark's own streaming deduplication - would keep
every topic position ever seen in its state store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.operators.chat import chat_facts
from chatpulse.operators.engagement import HLL_LG_K
from chatpulse.operators.rollups import within_hours
from chatpulse.sources.sinks import read_stored
from chatpulse.sources.schemas import CHAT_FACT_COLUMNS
from chatpulse.streaming.counts import compact, counts_schema, latest_per_key, read_counts, write_batch_log

MINUTE_KEYS = ["dt", "hours", "minutes"]

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("dt", T.StringType()),
    T.StructField("hours", T.IntegerType()),
])


@dataclass(frozen=True)
class ChatStreamPaths:
    """Output folders of the streaming chat job under one root."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    def counts(self, entity: str) -> str:
        return f"{self.root}/{entity}_minute"

    @property
    def chatters(self) -> str:
        return f"{self.root}/chatters_minute"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def archive_batch(facts: DataFrame, batch_id: int, paths: ChatStreamPaths) -> DataFrame:
    """Append the batch's new facts to the archive; return the facts new to this batch.

    Facts already archived by another batch id are not new; facts archived by
    an earlier attempt of this same batch id are new but not written again.
    """
    spark = facts.sparkSession
    facts = facts.persist()
    # One (lo, hi) offset range per topic partition: the list is as long as the
    # topic has partitions, a fixed setting, and the predicate prunes row groups.
    bounds = (facts.groupBy("partition")
              .agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")).collect())
    if not bounds:
        facts.unpersist()
        return facts
    in_range = None
    for b in bounds:
        term = ((F.col("partition") == F.lit(b["partition"]))
                & F.col("offset").between(b["lo"], b["hi"]))
        in_range = term if in_range is None else in_range | term
    stored = (read_stored(spark, paths.archive, ARCHIVE_SCHEMA)
              .where(within_hours(facts)).where(in_range)
              .select("partition", "offset", "batch_id"))
    new = to_write = facts
    if not stored.isEmpty():  # else joining would shuffle the whole batch for nothing
        other = stored.where(F.col("batch_id") != batch_id).select("partition", "offset")
        mine = stored.where(F.col("batch_id") == batch_id).select("partition", "offset")
        new = facts.join(other, ["partition", "offset"], "left_anti").persist()
        to_write = new.join(mine, ["partition", "offset"], "left_anti")
    archived = (to_write.withColumn("batch_id", F.lit(batch_id).cast("long"))
                .select(*ARCHIVE_SCHEMA.fieldNames()))
    (archived.hint("rebalance", "dt", "hours")
     .write.mode("append").partitionBy("dt", "hours").parquet(paths.archive))
    if new is not facts:
        facts.unpersist()
    return new


def update_counts(new: DataFrame, touched: Column, batch_id: int, path: str, entity: str) -> None:
    """Write ``latest count + batch count`` for every key the batch touches, all ``touched`` hours."""
    spark = new.sparkSession
    keys = MINUTE_KEYS + [entity]
    delta = new.groupBy(*keys).agg(F.count(F.lit(1)).alias("_delta"))
    prior_log = (read_counts(spark, path, counts_schema(entity))
                 .where(touched).where(F.col("batch_id") < batch_id))
    prior = latest_per_key(prior_log, keys, ["count"])
    merged = (_null_safe_join(delta.alias("d"), prior.alias("p"), keys, "left")
              .select(*[F.col(f"d.{k}").alias(k) for k in keys],
                      (F.coalesce(F.col("p.count"), F.lit(0)) + F.col("d._delta"))
                      .cast("long").alias("count")))
    write_batch_log(merged.withColumn("batch_id", F.lit(batch_id).cast("long")),
                    path, counts_schema(entity))


def update_chatters(new: DataFrame, touched: Column, batch_id: int, path: str) -> None:
    """Merge the batch's HLL sketches of usernames into the latest sketch per key."""
    spark = new.sparkSession
    keys = MINUTE_KEYS + ["channel"]
    delta = new.groupBy(*keys).agg(
        F.hll_sketch_agg("username", HLL_LG_K).alias("_sketch"),
        F.count(F.lit(1)).alias("_delta"))
    prior_log = (read_counts(spark, path, counts_schema("channel", sketch=True))
                 .where(touched).where(F.col("batch_id") < batch_id))
    prior = latest_per_key(prior_log, keys, ["count", "sketch"])
    merged = _null_safe_join(delta.alias("d"), prior.alias("p"), keys, "left").select(
        *[F.col(f"d.{k}").alias(k) for k in keys],
        (F.coalesce(F.col("p.count"), F.lit(0)) + F.col("d._delta")).cast("long").alias("count"),
        F.when(F.col("p.sketch").isNull(), F.col("d._sketch"))
        .otherwise(F.hll_union(F.col("p.sketch"), F.col("d._sketch"))).alias("sketch"))
    write_batch_log(merged.withColumn("batch_id", F.lit(batch_id).cast("long")),
                    path, counts_schema("channel", sketch=True))


def process_batch(records: DataFrame, batch_id: int, paths: ChatStreamPaths,
                  entities=("channel", "username"), chatters: bool = False, compact_every: int | None = None) -> None:
    """The ``foreachBatch`` body: archive, then update every keyed minute table."""
    if compact_every and batch_id and batch_id % compact_every == 0:
        compact_counts(records.sparkSession, paths.root, entities, chatters, before=batch_id)
    new = archive_batch(chat_facts(records), batch_id, paths)
    try:
        touched = within_hours(new)
        for entity in entities:
            update_counts(new, touched, batch_id, paths.counts(entity), entity)
        if chatters:
            update_chatters(new, touched, batch_id, paths.chatters)
    finally:
        new.unpersist()


def compact_counts(spark: SparkSession, root: str, entities=("channel", "username"), chatters: bool = False,
                   before: int | None = None) -> None:
    """Store each key of the running counts once; see ``counts.compact``."""
    paths = ChatStreamPaths(root)
    for entity in entities:
        compact(spark, paths.counts(entity), counts_schema(entity), before)
    if chatters:
        compact(spark, paths.chatters, counts_schema("channel", sketch=True), before)


def start_chat_stream(records: DataFrame, root: str, *, trigger_seconds: int | None = 60,
                      entities=("channel", "username"), chatters: bool = False,
                      name: str = "chat", compact_every: int | None = None):
    """Start the archive-and-count query; ``trigger_seconds=None`` processes what is
    available and stops (a backfill or a test run).  With ``compact_every``, the
    counts are compacted before each so many micro-batches."""
    paths = ChatStreamPaths(root)
    writer = (records.writeStream
              .foreachBatch(lambda df, bid: process_batch(df, bid, paths, entities, chatters, compact_every))
              .option("checkpointLocation", paths.checkpoint(name)))
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def archive_scan(spark: SparkSession, root: str) -> DataFrame:
    """The archived chat facts (declared schema; ``dt``/``hours`` prune partitions)."""
    return read_stored(spark, ChatStreamPaths(root).archive, ARCHIVE_SCHEMA).select(
        *CHAT_FACT_COLUMNS)


def minute_counts(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """The keyed minute table: the latest count per ``(dt, hours, minutes, entity)``."""
    log = read_counts(spark, ChatStreamPaths(root).counts(entity), counts_schema(entity))
    keys = MINUTE_KEYS + [entity]
    return latest_per_key(log, keys, ["count"]).select(*keys, "count")


def stored_counts(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Every row of the keyed minute table as it lies in storage, superseded ones included."""
    return read_stored(spark, ChatStreamPaths(root).counts(entity), counts_schema(entity))


def minute_chatters(spark: SparkSession, root: str) -> DataFrame:
    """Latest estimated chatters and exact messages per channel and minute."""
    log = read_counts(spark, ChatStreamPaths(root).chatters,
                      counts_schema("channel", sketch=True))
    keys = MINUTE_KEYS + ["channel"]
    latest = latest_per_key(log, keys, ["count", "sketch"])
    return latest.select(*keys, F.hll_sketch_estimate("sketch").cast("long").alias("chatters"),
                         F.col("count").alias("messages"))

