"""Streaming spam checks: the batch checks, run again from the earliest new message on.

Each micro-batch is archived like in the chat job.  A record may be hours
late, and may then change flags of later messages, so every check reads the
archive from a little before the earliest new message, flags the messages
from there on, and replaces all flags from that time on:

* rate limit - reads two windows further back.  A user's window was open if
  it began there after a pause, or is among the stored ones, which are those
  of messages with another one nearby;
* repeated text - reads one horizon further back.

Flags are a log by micro-batch.  ``_batches`` has the time from which each
micro-batch replaces the earlier ones, and ``read_flags`` returns what stands.
On input in time order nothing is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.operators.chat import chat_facts
from chatpulse.operators.moderation import (RATE_MAX_MESSAGES, RATE_WINDOW_MS, in_company, mark_repeats, materialised,
                                            over_limit, rate_windows)
from chatpulse.sources.sinks import read_stored
from chatpulse.streaming.chat_stream import ARCHIVE_SCHEMA, ChatStreamPaths, archive_batch


def _schema(**types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in types.items()])


_MESSAGE = {"partition": T.IntegerType(), "offset": T.LongType(), "ts": T.TimestampType(),
            "username": T.StringType(), "channel": T.StringType()}
RATE_FLAGS = _schema(**_MESSAGE, window_start=T.TimestampType())
REPEAT_FLAGS = _schema(**_MESSAGE, message=T.StringType(), prev_ts=T.TimestampType())
WINDOWS = _schema(username=T.StringType(), _start_us=T.LongType())
BATCHES = _schema(since_us=T.LongType())


class FlagStream(NamedTuple):
    """A check of streamed records: ``flagged(facts, since_us, path, batch_id)`` flags facts from ``reach_us`` before ``since_us`` on."""

    records: DataFrame
    schema: T.StructType
    reach_us: int
    flagged: Callable[[DataFrame, int, str, int], DataFrame]


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _standing(spark: SparkSession, root: str, path: str, schema: T.StructType, time_us: Column, before: int | None = None) -> DataFrame:
    """Rows of a log that no later micro-batch replaced, as of the micro-batch ``before``."""
    batches, log = (read_stored(spark, folder, T.StructType([*fields, T.StructField("batch_id", T.LongType())]))
                    for folder, fields in ((f"{root}/_batches", BATCHES), (path, schema)))
    if before is not None:
        batches = batches.where(F.col("batch_id") < before)
    later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    until = batches.select("batch_id", F.min("since_us").over(later).alias("_until"))
    return log.join(until, "batch_id").where(F.col("_until").isNull() | (time_us < F.col("_until"))).select(*schema.fieldNames())


def read_flags(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The flags that stand after all micro-batches so far."""
    return _standing(spark, path, path, schema, F.unix_micros("ts"))


def rate_limit_stream(records: DataFrame, window_ms: int = RATE_WINDOW_MS,
                      max_messages: int = RATE_MAX_MESSAGES, delay: str | None = None) -> FlagStream:
    """Streaming flags ``(partition, offset, ts, username, channel, window_start)``.

    Late records always count; ``delay`` is accepted for older callers and has no effect.
    """
    window_us = window_ms * 1000

    def flagged(facts: DataFrame, since_us: int, path: str, batch_id: int) -> DataFrame:
        start, at = F.col("_start_us"), F.unix_micros("ts")
        before = facts.where(at < since_us).where(F.col("username").isNotNull())
        last = F.lag(at).over(Window.partitionBy("username").orderBy("ts"))
        after_pause = before.withColumn("_start_us", F.when(last.isNull() | (at - last >= window_us), at)).select("username", "_start_us")
        opened = (_standing(facts.sparkSession, path, f"{path}/_windows", WINDOWS, start, batch_id).union(after_pause)
                  .where((start > since_us - window_us) & (start < since_us)).groupBy("username").agg(F.max(start).alias("_open")))
        near = materialised(in_company(facts, window_us))
        earlier = near.where(at < since_us).join(opened, "username").where(at >= F.col("_open")).select(*near.columns)
        windows = materialised(rate_windows(materialised(earlier.union(near.where(at >= since_us))), window_ms, 0))
        _write_batch(windows.where(start >= since_us).select("username", "_start_us").distinct(), f"{path}/_windows", batch_id)
        return over_limit(windows, max_messages)

    return FlagStream(records, RATE_FLAGS, 2 * window_us, flagged)


def duplicate_message_stream(records: DataFrame, horizon_seconds: int = 3600,
                             delay: str | None = None) -> FlagStream:
    """Streaming repeats: text seen from anyone less than ``horizon`` before.

    Late records always count; ``delay`` is accepted for older callers and has no effect.
    """
    return FlagStream(records, REPEAT_FLAGS, horizon_seconds * 1_000_000,
                      lambda facts, since_us, path, batch_id: mark_repeats(
                          facts.select("partition", "offset", "ts", "username", "channel", "message"), horizon_seconds).where("repeated"))


def _flag_batch(spark: SparkSession, checks: dict[str, FlagStream], batch: DataFrame, batch_id: int, archive: str) -> None:
    paths = ChatStreamPaths(archive)
    new = archive_batch(chat_facts(batch), batch_id, paths)
    since_us = new.agg(F.min(F.unix_micros("ts"))).first()[0]
    new.unpersist()
    if since_us is not None:
        for path, flags in checks.items():
            _flag_since(spark, flags, since_us, batch_id, path, paths)


def _flag_since(spark: SparkSession, flags: FlagStream, since_us: int, batch_id: int, path: str, paths: ChatStreamPaths) -> None:
    first_us = since_us - flags.reach_us
    day = (datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=first_us)).strftime("%Y-%m-%d")
    facts = (read_stored(spark, paths.archive, ARCHIVE_SCHEMA).where(F.col("dt") >= day)
             .where(F.col("ts") >= F.timestamp_micros(F.lit(first_us))))
    found = flags.flagged(facts, since_us, path, batch_id).where(F.unix_micros("ts") >= since_us)
    _write_batch(found.select(*flags.schema.fieldNames()), path, batch_id)
    _write_batch(spark.range(1).select(F.lit(since_us).cast("long").alias("since_us")), f"{path}/_batches", batch_id)


def start_flag_sink(flags: FlagStream, path: str, checkpoint: str,
                    trigger_seconds: int | None = 60):
    """Keep the flags at ``path`` up to date; a micro-batch that runs again replaces its own rows."""
    return start_flag_sinks({path: flags}, f"{path}/_chat", checkpoint, trigger_seconds)


def start_flag_sinks(checks: dict[str, FlagStream], archive: str, checkpoint: str,
                     trigger_seconds: int | None = 60):
    """Keep the flags of several checks of the same records up to date, each at its path; the chat is archived once."""
    records = next(iter(checks.values())).records
    spark = records.sparkSession
    writer = (records.writeStream
              .foreachBatch(lambda batch, batch_id: _flag_batch(spark, checks, batch, batch_id, archive))
              .option("checkpointLocation", checkpoint))
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
