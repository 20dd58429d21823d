"""Watermarked running minute counts (Spark's own stateful aggregation).

With an allowed lateness ``delay`` the counts group by a real one-minute
event-time window, so Spark evicts a minute's state once the watermark has
passed it and drops records that arrive for a closed minute.  Duplicates of
a topic position are removed within the same watermark.  Each trigger emits
the counts that changed (update mode); the sink keeps the latest per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.time import dt_of, hour_of, minute_of
from chatpulse.operators.chat import decode_records
from chatpulse.streaming.chat_stream import MINUTE_KEYS
from chatpulse.streaming.counts import counts_schema, latest_per_key, read_counts, write_batch_log


def chat_watermark(records: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Decoded chat facts with an event-time watermark of ``delay`` on ``ts``.

    Topic positions seen twice within the watermark are dropped.
    """
    return (decode_records(records)
            .withWatermark("ts", delay)
            .dropDuplicatesWithinWatermark(["partition", "offset"]))


def windowed_minute_counts(records: DataFrame, entity: str, delay: str) -> DataFrame:
    """Streaming ``(dt, hours, minutes, entity, count)`` with watermark ``delay``."""
    facts = chat_watermark(records, delay)
    counts = facts.groupBy(F.window("ts", "1 minute").alias("w"), entity).agg(
        F.count(F.lit(1)).alias("count"))
    start = F.col("w.start")
    return counts.select(dt_of(start).alias("dt"), hour_of(start).alias("hours"),
                         minute_of(start).alias("minutes"), entity,
                         F.col("count").cast("long").alias("count"))


def start_windowed_counts(records: DataFrame, entity: str, delay: str, path: str,
                          checkpoint: str, trigger_seconds: int | None = 60):
    """Run ``windowed_minute_counts`` in update mode into a keyed log at ``path``."""
    def sink(df, batch_id):
        write_batch_log(df.withColumn("batch_id", F.lit(batch_id).cast("long")), path, counts_schema(entity))

    writer = (windowed_minute_counts(records, entity, delay).writeStream
              .outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if trigger_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def latest_windowed_counts(spark, path: str, entity: str) -> DataFrame:
    log = read_counts(spark, path, counts_schema(entity))
    keys = MINUTE_KEYS + [entity]
    return latest_per_key(log, keys, ["count"]).select(*keys, "count")
