"""Jobs that work on stored tables: the chat archive, running counts and rollups.

They take over where the streaming job and the scheduled rollups leave off,
and read raw topic records only through the streaming job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatpulse.functions.time import US_PER_HOUR, dt_text, parse_as_of
from chatpulse.operators import late_counts as late
from chatpulse.operators import rollups as ro
from chatpulse.operators import series as se
from chatpulse.operators.moderation import materialised
from chatpulse.operators.snapshots import popular_snapshots
from chatpulse.plans.chat import facts
from chatpulse.plans.jobs import panel_rows, rollup_job, store_panels
from chatpulse.session import shared_dir, use_utc
from chatpulse.sources import schemas, tables
from chatpulse.sources.sinks import append_new_keys, overwrite_partitions, read_stored
from chatpulse.sources.tables import table_path
from chatpulse.streaming import chat_stream as cs
from chatpulse.streaming.sources import file_stream

#: One row per finished slice, with the rows it was computed from; a day has the hour -1.
LEDGER = T.StructType([T.StructField("hours", T.IntegerType()), T.StructField("chat_rows", T.LongType()),
                       T.StructField("live_rows", T.LongType()), T.StructField("dt", T.StringType())])
WHOLE_DAY = -1


def archive_chat(spark: SparkSession, root: str, out: str, entities=()) -> DataFrame:
    """Bring the chat archive below ``out`` up to date with the landed topic, and read it."""
    records = file_stream(spark, table_path(root, "chat_topic"))
    cs.start_chat_stream(records, out, trigger_seconds=None, entities=entities).awaitTermination()
    return cs.archive_scan(spark, out)


def archive_rollup_hour_job(spark, root, as_of="2025-03-06 00:30:00", out=None):
    """Rollups of the clock hour before ``as_of``'s, read from that hour's folder of the chat archive."""
    use_utc(spark)
    out = out or shared_dir(spark, "archive_rollups", root)
    return rollup_job(archive_chat(spark, root, f"{out}/chat"), tables.live_snapshots(spark, root), "hour", as_of, out)


def rollup_repair_job(spark, root, out=None):
    """Correct the stored hour counts that miss late chat, and list them with what was missed.

    Hours without stored counts get those that the schedule would have left:
    chat that had arrived when the hour ended.  Then only the keys that late
    chat belongs to are replaced or added.
    """
    use_utc(spark)
    out = out or shared_dir(spark, "rollup_repair", root)
    counts = materialised(late.hour_counts(late.mark_missed(facts(spark, root, ["dt", "hours", *ro.ENTITIES]))))
    for entity in ro.ENTITIES:
        path, own = f"{out}/chat_{entity}_by_hour", counts.where(F.col("entity") == entity)
        keys = ["dt", "hours", F.col("name").alias(entity)]
        in_time = own.where("count > missed").select(*keys, (F.col("count") - F.col("missed")).alias("count"))
        late.store_missing_hours(in_time, path)
        late.correct_counts(own.where("missed > 0").select(*keys, "count"), path)
    return (counts.where("missed > 0")
            .select(F.concat(F.lit("chat_"), "entity").alias("rollup"), "dt", "hours", "name", "missed", "count"))


def _slices(archive: DataFrame, popular: DataFrame, as_of) -> DataFrame:
    """All hours and days with rows that ended by ``as_of``, and their numbers of rows."""
    hours = (archive.select("dt", "hours", F.lit(1).alias("chat"), F.lit(0).alias("live"))
             .unionByName(popular.select("dt", "hours", F.lit(0).alias("chat"), F.lit(1).alias("live")))
             .groupBy("dt", "hours").agg(F.sum("chat").alias("chat_rows"), F.sum("live").alias("live_rows")))
    now = parse_as_of(as_of)
    today, hour = dt_text(now), now // US_PER_HOUR % 24
    days = (hours.where(F.col("dt") < today).groupBy("dt")
            .agg(F.sum("chat_rows").alias("chat_rows"), F.sum("live_rows").alias("live_rows"))
            .withColumn("hours", F.lit(WHOLE_DAY)))
    return (hours.where((F.col("dt") < today) | ((F.col("dt") == today) & (F.col("hours") < hour))).unionByName(days)
            .select(*LEDGER.fieldNames()))


def refresh_rollups(archive: DataFrame, popular: DataFrame, as_of, out: str) -> None:
    """Compute the hour and day rollups that are due by ``as_of`` and missing or stale.

    A ledger has the number of rows behind every finished slice.  A slice is
    stale when its folder has more rows by now.  The ledger is written last,
    so a stopped run computes its slices again.
    """
    spark, ledger = archive.sparkSession, f"{out}/finished_slices"
    due = _slices(archive, popular, as_of)
    stale = materialised(due.join(read_stored(spark, ledger, LEDGER), LEDGER.fieldNames(), "left_anti"))
    if stale.isEmpty():
        return
    for grain, slices in (("hour", stale.where(F.col("hours") != WHOLE_DAY)), ("day", stale.where(F.col("hours") == WHOLE_DAY))):
        days = [r["dt"] for r in slices.select("dt").distinct().collect()]
        within = ro.within_hours(slices) if grain == "hour" else F.col("dt").isin(days)
        for name, table in (("chat_channel", ro.chat_counts(archive.where(within), grain, "channel")),
                            ("chat_username", ro.chat_counts(archive.where(within), grain, "username")),
                            ("live_channel", ro.viewer_means(popular.where(within), grain))):
            overwrite_partitions(table, f"{out}/{name}_by_{grain}", ro.bucket_columns(grain))
    finished = read_stored(spark, ledger, LEDGER).join(stale.select("dt", "hours"), ["dt", "hours"], "left_anti")
    touched = finished.join(stale.select("dt").distinct(), "dt", "left_semi").select(*LEDGER.fieldNames())
    overwrite_partitions(touched.unionByName(stale), ledger, ["dt"])


def _rollup(spark: SparkSession, out: str, name: str, grain: str, as_of) -> DataFrame:
    """A stored rollup up to the last bucket that ended by ``as_of``."""
    entity = name.split("_")[1]
    fields = [T.StructField(entity, T.StringType()), T.StructField("count", T.LongType()), T.StructField("dt", T.StringType())]
    if grain == "hour":
        fields.append(T.StructField("hours", T.IntegerType()))
    now = parse_as_of(as_of)
    today = F.lit(dt_text(now))
    ended = F.col("dt") < today
    if grain == "hour":
        ended = ended | ((F.col("dt") == today) & (F.col("hours") < now // US_PER_HOUR % 24))
    return read_stored(spark, f"{out}/{name}_by_{grain}", T.StructType(fields)).where(ended)


def stored_dashboard_job(spark, root, as_of="2025-03-05 22:10:00", out=None):
    """Refresh the nine dashboard panels from stored tables and store them for the page.

    The hour and the day that hold ``as_of`` have no rollup yet and read -1.
    """
    use_utc(spark)
    out = out or shared_dir(spark, "stored_dashboard", root)
    archive = archive_chat(spark, root, f"{out}/chat", entities=("channel",))
    append_new_keys(popular_snapshots(tables.live_snapshots(spark, root)), f"{out}/live_channel", ["ts", "id", "dt"], ["dt"],
                    schemas.LIVE_SNAPSHOTS)
    popular = read_stored(spark, f"{out}/live_channel", schemas.LIVE_SNAPSHOTS)
    refresh_rollups(archive, popular, as_of, out)
    hours = [_rollup(spark, out, name, "hour", as_of) for name in ("chat_channel", "chat_username", "live_channel")]
    days = [_rollup(spark, out, name, "day", as_of) for name in ("chat_channel", "live_channel")]
    panels = panel_rows(as_of, se.minute_series(cs.minute_counts(spark, f"{out}/chat", "channel"), as_of),
                        se.viewer_minute_series(popular, as_of), *hours, *days)
    return store_panels(panels, f"{out}/panels", as_of)
