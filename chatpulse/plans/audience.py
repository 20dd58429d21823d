"""What channel owners ask of their chat: who stays, who moves on, what stood out, and a version one can read."""

from __future__ import annotations

from pyspark.sql import types as T

from chatpulse.functions.time import dt_of
from chatpulse.operators import audience, highlights, waves
from chatpulse.operators import moderation as mo
from chatpulse.operators.chat import POSITION
from chatpulse.plans.chat import facts
from chatpulse.session import shared_dir
from chatpulse.sources import tables
from chatpulse.sources.sinks import overwrite_sorted, read_stored

READABLE_CHAT = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("ts", T.TimestampType()),
    T.StructField("channel", T.StringType()), T.StructField("username", T.StringType()), T.StructField("message", T.StringType()),
    T.StructField("copies", T.LongType()), T.StructField("users", T.LongType()), T.StructField("dt", T.StringType())])


def audience_flow(spark, root, gap_seconds: float = 3600):
    """Per day, how many people moved on from one channel's chat to another's."""
    return audience.audience_flow(facts(spark, root, ["username", "channel"]), gap_seconds)


def chatter_retention(spark, root):
    """Of the people who first chatted in a channel on a day, how many chat there again on each later day."""
    days = tables.chat_topic(spark, root).select(dt_of("timestamp").alias("dt")).distinct().collect()
    return audience.chatter_retention(facts(spark, root, ["dt", "channel", "username"]), [day.dt for day in days])


def chat_highlights(spark, root, factor: float = 3, min_messages: int = 10):
    """Stretches in which a channel's chat ran far above its own recent pace, and what people wrote."""
    return highlights.chat_highlights(facts(spark, root, ["channel", "username", "message"]), factor, min_messages)


def readable_chat_job(spark, root, gap_seconds: float = 60, out=None):
    """Store chat without floods and with copied text shown once, so that one channel's day can be read alone."""
    path = out or shared_dir(spark, "readable_chat", root)
    sent = mo.materialised(facts(spark, root, ["username", "channel", "message"]))
    complete = sent.dropna(subset=["username", "channel", "message"])
    flagged = mo.materialised(mo.rate_limit_offenders(sent).select(*POSITION))
    calm = complete.join(flagged, POSITION, "left_anti")
    shown = waves.shown_once(calm, gap_seconds).withColumn("dt", dt_of("ts"))
    overwrite_sorted(shown, path, "dt", ["channel", "ts"])
    return read_stored(spark, path, READABLE_CHAT).drop("dt")
