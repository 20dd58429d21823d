"""Queries over landed chat records and raw collector lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatpulse.operators import chat as chat_ops
from chatpulse.operators import irc as irc_ops
from chatpulse.session import use_utc
from chatpulse.sources import tables


def facts(spark: SparkSession, root: str, columns=None) -> DataFrame:
    """Chat facts of the landed topic: the base of every chat query.

    ``columns`` narrows the facts to what a query reads (see ``chat_facts``).
    """
    use_utc(spark)
    return chat_ops.chat_facts(tables.chat_topic(spark, root), columns)


def chat_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decode landed chat records into chat facts with UTC day, hour and minute."""
    return facts(spark, root)


def chat_record_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Landed chat records with replayed copies removed (one per topic position)."""
    use_utc(spark)
    return chat_ops.dedup_records(tables.chat_topic(spark, root))


def chat_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that do not decode into a complete chat fact, with the reason."""
    use_utc(spark)
    return chat_ops.bad_records(tables.chat_topic(spark, root))


def late_chat_records(spark: SparkSession, root: str, delay_seconds: float = 60.0) -> DataFrame:
    """Records more than ``delay`` behind their topic partition's event-time high mark."""
    use_utc(spark)
    return chat_ops.late_records(tables.chat_topic(spark, root), delay_seconds)


def chat_commands(spark: SparkSession, root: str, commands=irc_ops.DEFAULT_COMMANDS) -> DataFrame:
    """Chat facts whose message is exactly one of the bot commands."""
    return irc_ops.chat_commands(facts(spark, root, ["channel", "username", "message"]),
                                 commands)


def irc_messages(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed channel messages extracted from the raw line log."""
    use_utc(spark)
    return irc_ops.irc_messages(tables.chat_log(spark, root))


def irc_line_kinds(spark: SparkSession, root: str) -> DataFrame:
    """Every raw line tagged message, ping, connected, login_failed or other."""
    use_utc(spark)
    return irc_ops.line_kinds(tables.chat_log(spark, root))


def chat_payload_encode(spark: SparkSession, root: str) -> DataFrame:
    """Extracted messages encoded as keyless JSON topic records."""
    return irc_ops.payload_records(irc_messages(spark, root))
