"""From landed chat records to chat facts.

A chat fact is one distinct topic position ``(partition, offset)`` with its
record time and decoded payload.  Replayed landings share the position and
are identical, so they count once; producer retries have new offsets and
stay separate.  Bad and late records are kept (with null fields where the
payload does not decode) so every count covers the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.payload import bad_record_reason, decode_payload, parsed_payload
from chatpulse.functions.time import US_PER_SECOND
from chatpulse.functions.time import time_buckets
from chatpulse.operators.sequence import running_max_before
from chatpulse.sources.schemas import CHAT_FACT_COLUMNS

POSITION = ["partition", "offset"]
# Offsets per block when walking a topic partition in offset order.
OFFSET_BLOCK = 1 << 16


def dedup_records(records: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``.

    Replayed copies are identical rows, so a plain ``distinct()`` removes them
    with a hash aggregate (no sort of the binary payloads).
    """
    return records.distinct()


def decode_records(records: DataFrame) -> DataFrame:
    """Decode every record row (no deduplication) into chat-fact columns.

    The JSON text is parsed once into a column; the fields are read from it.
    """
    payload = decode_payload("value", F.col("_parsed"))
    decoded = records.withColumn("_parsed", parsed_payload("value")).select(
        "partition", "offset", F.col("timestamp").alias("ts"),
        payload["username"].alias("username"),
        payload["channel"].alias("channel"),
        payload["message"].alias("message"))
    return time_buckets(decoded, "ts")


def chat_facts(records: DataFrame, columns=None) -> DataFrame:
    """Chat facts: decoded records, one per distinct topic position.

    With ``columns``, only those fact columns (plus position and time) are
    kept and deduplicated with a plain ``distinct()``: copies are identical,
    so this is exact, and it runs as a hash aggregate on narrow rows instead
    of the sort-based aggregate ``dropDuplicates`` needs for string payloads.

    Decoding is narrow and runs before the deduplication shuffle, so when a
    caller needs only a few fact columns the shuffle carries only those.
    Copies of a position are identical, so the record time is part of the
    deduplication key: a time-range filter above (dashboards, slices) then
    passes through the aggregation down to the Parquet scan.
    """
    decoded = decode_records(records)
    if columns is not None:
        keep = POSITION + ["ts"] + [c for c in columns if c not in POSITION + ["ts"]]
        return decoded.select(*keep).distinct()
    return decoded.dropDuplicates(POSITION + ["ts"]).select(*CHAT_FACT_COLUMNS)


def bad_records(records: DataFrame) -> DataFrame:
    """Records that give no complete chat fact, with the reason."""
    reason = bad_record_reason("value", F.col("_parsed"))
    return (records.withColumn("_parsed", parsed_payload("value"))
            .select("partition", "offset", "timestamp", "value", reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .distinct())


def late_records(records: DataFrame, delay_seconds: float = 60.0,
                 offset_block: int = OFFSET_BLOCK) -> DataFrame:
    """Records more than ``delay`` behind their partition's event-time high mark.

    The high mark of a record is the greatest timestamp among records with a
    lower offset in the same partition.  A topic partition can hold a large
    share of all records, so the running maximum is computed per block of
    offsets and carried across blocks.
    """
    delay_us = int(round(delay_seconds * US_PER_SECOND))
    positions = (records.select("partition", "offset", "timestamp")
                 .dropDuplicates(POSITION)
                 .withColumn("_ts_us", F.unix_micros("timestamp"))
                 .withColumn("_block", F.floor(F.col("offset") / F.lit(offset_block))))
    marked = running_max_before(positions, ["partition"], ["offset"], "_block",
                                "_ts_us", "_max_us")
    lateness_us = F.col("_max_us") - F.col("_ts_us")
    return (marked.where(lateness_us > F.lit(delay_us))
            .select("partition", "offset", "timestamp",
                    F.timestamp_micros("_max_us").alias("max_earlier_ts"),
                    F.floor(lateness_us / F.lit(1000)).cast("long").alias("lateness_ms")))
