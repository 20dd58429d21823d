"""Streaming queries run to completion over the landed chat topic.

Each function streams ``{root}/chat_topic.parquet`` with the file source
(``availableNow``), so the same code that follows a live topic processes
everything landed so far, then returns what the job stored.  Outputs and
checkpoints live under ``out`` (by default below ``spark.checkpoint.dir``);
a second run resumes from the checkpoint and adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatpulse.session import shared_dir, use_utc
from chatpulse.sources.schemas import STREAM_POLLS
from chatpulse.sources.tables import table_path
from chatpulse.streaming import chat_stream as cs
from chatpulse.streaming import following, spam, windowed
from chatpulse.streaming.sources import file_stream


def _records(spark: SparkSession, root: str, max_files_per_trigger=None) -> DataFrame:
    use_utc(spark)
    return file_stream(spark, table_path(root, "chat_topic"), max_files_per_trigger)


def _out(spark, job, root, out):
    return out or shared_dir(spark, job, root)


def chat_stream_job(spark, root, out=None) -> DataFrame:
    """Archive every chat fact and keep running minute counts per channel and user."""
    path = _out(spark, "chat_stream", root, out)
    cs.start_chat_stream(_records(spark, root), path, trigger_seconds=None).awaitTermination()
    return cs.archive_scan(spark, path)


def _minute_counts(spark, root, out, entity, delay):
    if delay is None:
        path = _out(spark, f"stream_{entity}_minute", root, out)
        cs.start_chat_stream(_records(spark, root), path, trigger_seconds=None,
                             entities=(entity,), name=f"{entity}_minute").awaitTermination()
        return cs.minute_counts(spark, path, entity)
    path = _out(spark, f"stream_{entity}_minute_windowed", root, out)
    windowed.start_windowed_counts(_records(spark, root), entity, delay, f"{path}/counts",
                                   f"{path}/_checkpoint", trigger_seconds=None).awaitTermination()
    return windowed.latest_windowed_counts(spark, f"{path}/counts", entity)


def stream_channel_minute(spark, root, out=None, delay=None) -> DataFrame:
    """Running chat messages per channel per minute; ``delay`` turns on a watermark."""
    return _minute_counts(spark, root, out, "channel", delay)


def stream_username_minute(spark, root, out=None, delay=None) -> DataFrame:
    """Running chat messages per user per minute; ``delay`` turns on a watermark."""
    return _minute_counts(spark, root, out, "username", delay)


def stream_approx_chatters(spark, root, out=None) -> DataFrame:
    """Streaming estimate of distinct chatters (and exact messages) per channel and minute."""
    path = _out(spark, "stream_chatters", root, out)
    cs.start_chat_stream(_records(spark, root), path, trigger_seconds=None, entities=(),
                         chatters=True, name="chatters").awaitTermination()
    return cs.minute_chatters(spark, path)


def _run_flags(spark, flags: spam.FlagStream, path: str) -> DataFrame:
    spam.start_flag_sink(flags, f"{path}/flags", f"{path}/_checkpoint",
                         trigger_seconds=None).awaitTermination()
    return spam.read_flags(spark, f"{path}/flags", flags.schema)


def rate_limit_stream(spark, root, out=None, delay: str | None = None) -> DataFrame:
    """Streaming rate-limit flags over the chat topic."""
    path = _out(spark, "rate_limit_flags", root, out)
    return _run_flags(spark, spam.rate_limit_stream(_records(spark, root), delay=delay), path)


def duplicate_message_stream(spark, root, out=None, horizon_seconds: int = 3600,
                             delay: str | None = None) -> DataFrame:
    """Streaming repeated-text flags with a horizon."""
    path = _out(spark, "repeated_text_flags", root, out)
    flags = spam.duplicate_message_stream(_records(spark, root), horizon_seconds, delay)
    return _run_flags(spark, flags, path)


def spam_monitor_job(spark, root, out=None, horizon_seconds: int = 3600,
                     delay: str | None = None) -> DataFrame:
    """Both spam checks from one topic, which is read and archived once; returns all flags."""
    path = _out(spark, "spam_flags", root, out)
    records = _records(spark, root)
    rate = spam.rate_limit_stream(records, delay=delay)
    repeat = spam.duplicate_message_stream(records, horizon_seconds, delay)
    spam.start_flag_sinks({f"{path}/rate_limit": rate, f"{path}/repeated": repeat}, f"{path}/_chat", f"{path}/_checkpoint",
                          trigger_seconds=None).awaitTermination()
    frames = [
        spam.read_flags(spark, f"{path}/rate_limit", rate.schema).select(
            F.lit("rate_limit").alias("check"), "partition", "offset", "ts", "username",
            "channel", F.col("window_start").alias("since")),
        spam.read_flags(spark, f"{path}/repeated", repeat.schema).select(
            F.lit("repeated").alias("check"), "partition", "offset", "ts", "username",
            "channel", F.col("prev_ts").alias("since")),
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def count_compaction_job(spark, root, out=None) -> DataFrame:
    """Keep running minute counts per channel and user, and leave one stored row per key.

    Returns the rows as they are stored, with no choice among versions.
    """
    path = _out(spark, "count_compaction", root, out)
    cs.start_chat_stream(_records(spark, root), path, trigger_seconds=None).awaitTermination()
    cs.compact_counts(spark, path)
    return reduce(lambda a, b: a.unionByName(b), [
        cs.stored_counts(spark, path, entity).select(
            F.lit(f"chat_{entity}_minute").alias("rollup"), *cs.MINUTE_KEYS, F.col(entity).alias("name"), "count")
        for entity in ("channel", "username")])


def follow_channels_job(spark, root, out=None) -> DataFrame:
    """Follow the most watched channels through the stream of polls; returns the JOIN and PART commands."""
    use_utc(spark)
    path = _out(spark, "follow_channels", root, out)
    polls = file_stream(spark, table_path(root, "stream_polls"), schema=STREAM_POLLS)
    following.start_following(polls, path, trigger_seconds=None).awaitTermination()
    return following.commands(spark, path)
