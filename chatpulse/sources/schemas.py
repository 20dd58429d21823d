"""Declared schemas of every input and stored table.

Tables are always read with these schemas, never inferred, so a file with an
unexpected layout fails fast instead of silently changing types.
"""

from pyspark.sql import types as T

# Chat records as landed from the message topic.
CHAT_TOPIC = T.StructType([
    T.StructField("offset", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
])

# Raw lines read by the chat collector's socket.
CHAT_LOG = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

# JSON payload of one chat record.
CHAT_PAYLOAD = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("message", T.StringType()),
])

# Channel object nested in each listed stream of a poll response.
POLL_CHANNEL = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("logo", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("broadcaster_language", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("partner", T.BooleanType()),
    T.StructField("mature", T.BooleanType()),
    T.StructField("private_video", T.BooleanType()),
    T.StructField("privacy_options_enabled", T.BooleanType()),
])

POLL_STREAM = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("viewers", T.LongType()),
    T.StructField("game", T.StringType()),
    T.StructField("broadcast_platform", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("average_fps", T.DoubleType()),
    T.StructField("channel", POLL_CHANNEL),
])

# One landed response of the most-watched live streams listing.
STREAM_POLLS = T.StructType([
    T.StructField("ts", T.TimestampType()),
    T.StructField("streams", T.ArrayType(POLL_STREAM)),
])

# Stored viewer snapshot: one row per listed stream per poll (24 columns).
SNAPSHOT_COLUMNS = [
    "hours", "minutes", "ts", "dt", "broadcast_platform", "created_at", "game", "status",
    "updated_at", "privacy_options_enabled", "logo", "partner", "display_name", "followers",
    "broadcaster_language", "private_video", "description", "views", "channel", "language",
    "mature", "average_fps", "id", "viewers",
]

LIVE_SNAPSHOTS = T.StructType([
    T.StructField("hours", T.IntegerType()),
    T.StructField("minutes", T.IntegerType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("dt", T.StringType()),
    T.StructField("broadcast_platform", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("game", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("privacy_options_enabled", T.BooleanType()),
    T.StructField("logo", T.StringType()),
    T.StructField("partner", T.BooleanType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("followers", T.LongType()),
    T.StructField("broadcaster_language", T.StringType()),
    T.StructField("private_video", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("language", T.StringType()),
    T.StructField("mature", T.BooleanType()),
    T.StructField("average_fps", T.DoubleType()),
    T.StructField("id", T.StringType()),
    T.StructField("viewers", T.LongType()),
])

# Decoded chat fact, the common input of every chat query.
CHAT_FACT_COLUMNS = ["partition", "offset", "ts", "username", "channel", "message",
                     "dt", "hours", "minutes"]

# Rollup rows as stored: bucket columns, entity and one measure named count.
ROLLUP_COLUMNS = ["rollup", "dt", "hours", "minutes", "name", "count"]

TABLE_SCHEMAS = {
    "chat_topic": CHAT_TOPIC,
    "chat_log": CHAT_LOG,
    "stream_polls": STREAM_POLLS,
    "live_snapshots": LIVE_SNAPSHOTS,
}
