"""Batch jobs: collector, poller, scheduled rollups, reports and dashboard.

Each job reads the landed tables under ``root``, writes its tables under
``out`` (by default a stable folder below the shared ``spark.checkpoint.dir``)
and returns the rows it stored.  Reruns are idempotent: rollups and reports
overwrite exactly the partitions they recompute, snapshots and tracked sets
append only keys not stored yet.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.irc import DEFAULT_HOSTS
from chatpulse.functions.time import US_PER_DAY, US_PER_HOUR, dt_of, parse_as_of
from chatpulse.operators import irc as irc_ops
from chatpulse.operators import leaderboards as lb
from chatpulse.operators import rollups as ro
from chatpulse.operators import series as se
from chatpulse.operators import snapshots as sn
from chatpulse.operators.moderation import materialised
from chatpulse.plans.chat import facts
from chatpulse.plans.rollups import popular
from chatpulse.session import shared_dir, use_utc
from chatpulse.sources import schemas, tables
from chatpulse.sources.sinks import (append_new_keys, overwrite_bucket, overwrite_partitions,
                                     overwrite_table, publish_records, read_stored)

# Fact columns the rollups and dashboard panels read.
ROLLUP_FACTS = ["dt", "hours", "minutes", "channel", "username"]

def _out(spark: SparkSession, job: str, root: str, out: str | None) -> str:
    return out or shared_dir(spark, job, root)


def _union(frames) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _stored_rollup_schema(grain: str, entity_col: str) -> T.StructType:
    fields = [T.StructField("dt", T.StringType())]
    if grain in ("minute", "hour"):
        fields.append(T.StructField("hours", T.IntegerType()))
    if grain == "minute":
        fields.append(T.StructField("minutes", T.IntegerType()))
    fields += [T.StructField(entity_col, T.StringType()), T.StructField("count", T.LongType())]
    return T.StructType(fields)


def _store_rollup(df: DataFrame, path: str, grain: str) -> None:
    overwrite_table(df, path, ro.bucket_columns(grain))


def _read_rollup(spark, path, grain, entity_col, rollup, buckets=None) -> DataFrame:
    stored = read_stored(spark, path, _stored_rollup_schema(grain, entity_col),
                         side_by_side=ro.bucket_columns(grain)[:-1])
    if buckets:
        stored = ro.slice_filter(stored, buckets)
    return ro.as_rollup_rows(stored, rollup, grain, entity_col)


def _store_line_kinds(lines: DataFrame, path: str) -> None:
    """Nearly all lines are messages, so partitions are split by size rather than by kind."""
    (lines.hint("rebalance", "kind").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("kind").parquet(path))


# Scheduled rollups ---------------------------------------------------------

ROLLUP_TABLES = (("chat_channel", "channel"), ("chat_username", "username"),
                 ("live_channel", "channel"))


def rollup_job(chat_facts: DataFrame, snapshots: DataFrame, grain: str, as_of, out: str,
               lag_minutes: int = 5) -> DataFrame:
    """Compute and store the three rollups of one slice; return the stored slice.

    ``chat_facts`` may be the chat archive (partitioned by ``dt, hours``) or
    decoded topic records; ``snapshots`` the stored snapshot table.  The
    slice is selected by literal equality on the bucket columns, which
    prunes archive partitions, and each rollup table is partitioned by its
    full bucket so overwriting the slice replaces exactly it.
    """
    ro.bucket_columns(grain)
    slice_ = ro.slice_values(grain, as_of, lag_minutes)
    buckets = slice_["buckets"]
    chat_slice = ro.slice_filter(
        ro.time_range_filter(chat_facts, slice_["start_us"], slice_["end_us"]), buckets)
    # Copies are equal, so the slice can be cut before they are removed, in the scan.
    pop_slice = sn.popular_snapshots(ro.slice_filter(snapshots, buckets))
    outputs = {
        "chat_channel": ro.chat_counts(chat_slice, grain, "channel"),
        "chat_username": ro.chat_counts(chat_slice, grain, "username"),
        "live_channel": ro.viewer_means(pop_slice, grain),
    }
    spark = chat_facts.sparkSession
    for name, df in outputs.items():
        overwrite_bucket(df, f"{out}/{name}_by_{grain}", buckets)
    return _union([_read_rollup(spark, f"{out}/{name}_by_{grain}", grain, entity, name, buckets)
                   for name, entity in ROLLUP_TABLES])


def rollup_minute_job(spark, root, as_of="2025-03-05 21:05:30", out=None):
    """Rollups of the one minute five minutes before ``as_of``."""
    use_utc(spark)
    snapshots = tables.live_snapshots(spark, root)
    return rollup_job(facts(spark, root, ROLLUP_FACTS), snapshots, "minute", as_of,
                      _out(spark, "rollups", root, out))


def rollup_hour_job(spark, root, as_of="2025-03-06 00:30:00", out=None):
    """Rollups of the clock hour before ``as_of``'s."""
    use_utc(spark)
    snapshots = tables.live_snapshots(spark, root)
    return rollup_job(facts(spark, root, ROLLUP_FACTS), snapshots, "hour", as_of,
                      _out(spark, "rollups", root, out))


def rollup_day_job(spark, root, as_of="2025-03-06 12:00:00", out=None):
    """Rollups of the UTC day before ``as_of``'s."""
    use_utc(spark)
    snapshots = tables.live_snapshots(spark, root)
    return rollup_job(facts(spark, root, ROLLUP_FACTS), snapshots, "day", as_of,
                      _out(spark, "rollups", root, out))


def rollup_backfill(chat_facts: DataFrame, snapshots: DataFrame, out: str) -> DataFrame:
    """Rebuild all nine rollup tables over the whole history.

    Chat facts are scanned and shuffled once: minute counts per channel and
    per user come from one grouping-sets aggregation, and hour and day counts
    are sums of those.  Viewer means at every grain come from per-minute
    viewer sums and counts, so they stay exact.
    """
    spark = chat_facts.sparkSession
    minute = ro.chat_minute_counts_both(chat_facts).persist(StorageLevel.MEMORY_AND_DISK)
    sums = ro.viewer_minute_sums(sn.popular_snapshots(snapshots)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        for grain in ("minute", "hour", "day"):
            counts = minute if grain == "minute" else ro.coarser_counts(minute, grain)
            for entity in ("channel", "username"):
                table = counts.where(F.col("entity") == entity).select(
                    *ro.bucket_columns(grain), F.col("name").alias(entity), "count")
                _store_rollup(table, f"{out}/chat_{entity}_by_{grain}", grain)
            _store_rollup(ro.viewer_means_from_sums(sums, grain),
                          f"{out}/live_channel_by_{grain}", grain)
    finally:
        minute.unpersist()
        sums.unpersist()
    frames = []
    for grain in ("minute", "hour", "day"):
        for name, entity in ROLLUP_TABLES:
            table = f"{name.split('_')[0]}_{entity}_by_{grain}"
            frames.append(_read_rollup(spark, f"{out}/{table}", grain, entity, table))
    return _union(frames)


def rollup_backfill_job(spark, root, out=None):
    """Rebuild the nine minute/hour/day rollup tables over the whole history."""
    use_utc(spark)
    return rollup_backfill(facts(spark, root, ROLLUP_FACTS), tables.live_snapshots(spark, root),
                           _out(spark, "rollup_backfill", root, out))


# Older epoch-hour reports ---------------------------------------------------

REPORT_SCHEMA = T.StructType([
    T.StructField("hour", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def epoch_hour_reports(chat_facts: DataFrame, popular_rows: DataFrame, as_of, out: str) -> DataFrame:
    """Write the three previous-epoch-hour reports, each to its own table."""
    spark = chat_facts.sparkSession
    reports = {
        "engaged_channel": ro.engaged_report(chat_facts, as_of, "channel")
        .select("hour", F.col("channel").alias("name"), F.col("num_messages").cast("double").alias("value")),
        "engaged_user": ro.engaged_report(chat_facts, as_of, "username")
        .select("hour", F.col("username").alias("name"), F.col("num_messages").cast("double").alias("value")),
        "popular_channel": ro.popular_report(popular_rows, as_of)
        .select("hour", F.col("channel").alias("name"), F.col("avg_viewers").alias("value")),
    }
    label = ro.epoch_hour_bounds(as_of)[2]
    frames = []
    for name, df in reports.items():
        overwrite_bucket(df, f"{out}/{name}", {"hour": label})
        stored = read_stored(spark, f"{out}/{name}", REPORT_SCHEMA).where(F.col("hour") == label)
        frames.append(stored.select(F.lit(name).alias("report"), "hour", "name", "value"))
    return _union(frames)


def epoch_hour_report_job(spark, root, as_of="2025-03-05 21:20:00", out=None):
    """The engaged-channel, engaged-user and popular-channel reports of one epoch hour."""
    return epoch_hour_reports(facts(spark, root, ["channel", "username"]), popular(spark, root), as_of,
                              _out(spark, "epoch_hour_reports", root, out))


# Dashboard -------------------------------------------------------------------

def panel_rows(as_of, chat_minutes: DataFrame, viewer_minutes: DataFrame, hour_chat: DataFrame, hour_users: DataFrame,
               hour_live: DataFrame, day_chat: DataFrame, day_live: DataFrame) -> DataFrame:
    """The nine panels from two finished minute series and five hour and day rollups."""
    def timeline(name, df):
        return df.select(F.lit(name).alias("panel"), F.col("slot").alias("position"),
                         F.date_format("bucket_start", "yyyy-MM-dd HH:mm").alias("label"),
                         F.col("count").alias("value"))

    def week(name, df):
        return df.select(F.lit(name).alias("panel"), F.col("slot").alias("position"),
                         "label", F.col("count").alias("value"))

    def board(name, df, col):
        return df.select(F.lit(name).alias("panel"), F.col("rank").alias("position"),
                         F.col(col).alias("label"), F.col("count").alias("value"))

    return _union([
        timeline("chat_minute", chat_minutes),
        timeline("viewer_minute", viewer_minutes),
        timeline("chat_hour", se.hour_series(hour_chat, as_of)),
        timeline("viewer_hour", se.hour_series(hour_live, as_of)),
        week("chat_weekday", se.weekday_series(day_chat, as_of)),
        week("viewer_weekday", se.weekday_series(day_live, as_of)),
        board("top_popular_channels", lb.previous_hour_top(hour_live, as_of, "channel", 10),
              "channel"),
        board("top_engaged_channels",
              lb.previous_hour_top(hour_chat, as_of, "channel", 10, strip_hash=True), "channel"),
        board("top_engaged_users", lb.previous_hour_top(hour_users, as_of, "username", 10),
              "username"),
    ]).select("panel", F.col("position").cast("int"), "label", F.col("value").cast("long"))


def dashboard_panels(chat_facts: DataFrame, popular_rows: DataFrame, as_of) -> DataFrame:
    """The nine panel datasets of one ``as_of`` as ``(panel, position, label, value)``.

    The week of chat that the panels share is decoded once.  Its range, and
    those of the snapshot panels, reach the Parquet scans.
    """
    def last(df, unit_us, n):
        first, end = se.series_range(as_of, unit_us, n)
        return ro.time_range_filter(df, first, end)

    day_chat = materialised(last(chat_facts, US_PER_DAY, 7))
    day_live = last(popular_rows, US_PER_DAY, 7)
    hour_chat = ro.chat_counts(last(day_chat, US_PER_HOUR, 25), "hour", "channel")
    hour_users = ro.chat_counts(last(day_chat, US_PER_HOUR, 25), "hour", "username")
    hour_live = ro.viewer_means(last(popular_rows, US_PER_HOUR, 25), "hour")

    return panel_rows(as_of, se.chat_minute_series(day_chat, as_of), se.viewer_minute_series(popular_rows, as_of),
                      hour_chat, hour_users, hour_live, ro.chat_counts(day_chat, "day", "channel"), ro.viewer_means(day_live, "day"))


DASHBOARD_SCHEMA = T.StructType([
    T.StructField("panel", T.StringType()), T.StructField("position", T.IntegerType()),
    T.StructField("label", T.StringType()), T.StructField("value", T.LongType()),
    T.StructField("as_of", T.StringType()),
])


def store_panels(panels: DataFrame, path: str, as_of) -> DataFrame:
    """Replace the stored panels of one ``as_of`` and return them."""
    label = str(parse_as_of(as_of))
    overwrite_partitions(panels.withColumn("as_of", F.lit(label)), path, ["as_of"])
    return (read_stored(panels.sparkSession, path, DASHBOARD_SCHEMA).where(F.col("as_of") == label)
            .drop("as_of"))


def dashboard_job(spark, root, as_of="2025-03-05 22:10:00", out=None):
    """Refresh the nine dashboard panels for one ``as_of`` and store them for the page."""
    use_utc(spark)
    path = _out(spark, "dashboard", root, out)
    panels = dashboard_panels(facts(spark, root, ROLLUP_FACTS), popular(spark, root), as_of)
    return store_panels(panels, path, as_of)


# Collector and poller --------------------------------------------------------

def chat_collector(lines: DataFrame, out: str, hosts=DEFAULT_HOSTS, fmt: str = "parquet",
                   options: dict | None = None) -> DataFrame:
    """Classify raw lines, keep channel messages and publish them as JSON records.

    The line kinds are stored by kind; the messages are published as keyless
    records (one run's set replaces the previous run's) and returned.
    """
    _store_line_kinds(irc_ops.line_kinds(lines, hosts), f"{out}/line_kinds")
    messages = irc_ops.irc_messages(lines, hosts)
    publish_records(irc_ops.payload_records(messages), path=f"{out}/published",
                    fmt=fmt, options=options)
    return messages


def chat_collector_job(spark, root, out=None):
    """Raw line log to published JSON chat records; returns the message rows."""
    use_utc(spark)
    return chat_collector(tables.chat_log(spark, root), _out(spark, "collector", root, out))


TRACKED_SCHEMA = T.StructType([T.StructField("ts", T.TimestampType()),
                               T.StructField("channel", T.StringType()),
                               T.StructField("dt", T.StringType())])
SUMMARY_SCHEMA = T.StructType([T.StructField("ts", T.TimestampType()),
                               T.StructField("n_streams", T.LongType()),
                               T.StructField("channels", T.StringType()),
                               T.StructField("dt", T.StringType())])


def snapshot_poller(polls: DataFrame, out: str, min_viewers: int = sn.POPULAR_MIN_VIEWERS,
                    n: int = sn.TRACKED_CHANNELS) -> DataFrame:
    """Store popular snapshots, tracked sets and poll summaries; return stored snapshots."""
    spark = polls.sparkSession
    snaps = sn.popular_snapshots(sn.snapshot_flatten(polls), min_viewers)
    append_new_keys(snaps, f"{out}/live_channel", ["ts", "id", "dt"], ["dt"],
                    schemas.LIVE_SNAPSHOTS)
    tracked = sn.tracked_channels(polls, n, min_viewers).withColumn("dt", dt_of("ts"))
    append_new_keys(tracked, f"{out}/tracked_channels", ["ts", "channel", "dt"], ["dt"],
                    TRACKED_SCHEMA)
    summary = sn.poll_summary(polls, min_viewers).withColumn("dt", dt_of("ts"))
    append_new_keys(summary, f"{out}/poll_summary", ["ts", "dt"], ["dt"], SUMMARY_SCHEMA)
    return read_stored(spark, f"{out}/live_channel", schemas.LIVE_SNAPSHOTS).select(
        *schemas.SNAPSHOT_COLUMNS)


def snapshot_poller_job(spark, root, out=None):
    """Landed poll responses to the stored popular-snapshot table and tracked sets."""
    use_utc(spark)
    return snapshot_poller(tables.stream_polls(spark, root), _out(spark, "poller", root, out))
