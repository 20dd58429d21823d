"""Raw chat-server lines: classification, message extraction, publishing.

Every line is handled on its own with JVM regular expressions; one line
per row, so a read holding two lines (an inner CRLF) is never a message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatpulse.functions.irc import (DEFAULT_HOSTS, connected_pattern, login_failed_lines,
                                     message_pattern, stripped)
from chatpulse.functions.payload import encode_payload

MESSAGE = "message"
PING = "ping"
CONNECTED = "connected"
LOGIN_FAILED = "login_failed"
OTHER = "other"
DEFAULT_COMMANDS = ("!join",)


def line_kinds(lines: DataFrame, hosts=DEFAULT_HOSTS) -> DataFrame:
    """Tag each line: message, ping, connected, login_failed or other."""
    line = stripped("line")
    kind = (F.when(line.rlike(message_pattern(hosts)), F.lit(MESSAGE))
            .when(line.startswith("PING"), F.lit(PING))
            .when(line.rlike(connected_pattern()), F.lit(CONNECTED))
            .when(line.isin(login_failed_lines(hosts)), F.lit(LOGIN_FAILED))
            .otherwise(F.lit(OTHER)))
    return lines.select("seq", "ts", kind.alias("kind"))


def irc_messages(lines: DataFrame, hosts=DEFAULT_HOSTS) -> DataFrame:
    """Well-formed channel messages: ``(seq, ts, username, channel, message)``.

    The channel keeps its ``#``; the text is kept exactly, so a later
    `` PRIVMSG #x :`` inside it stays part of the text.
    """
    pattern = message_pattern(hosts)
    line = stripped("line")
    return (lines.select("seq", "ts", line.alias("_line"))
            .where(F.col("_line").rlike(pattern))
            .select("seq", "ts",
                    F.regexp_extract("_line", pattern, 1).alias("username"),
                    F.concat(F.lit("#"), F.regexp_extract("_line", pattern, 2)).alias("channel"),
                    F.regexp_extract("_line", pattern, 3).alias("message")))


def payload_records(messages: DataFrame) -> DataFrame:
    """Keyless topic records ``(seq, ts, value)`` with the JSON payload."""
    return messages.select("seq", "ts", encode_payload().alias("value"))


def chat_commands(facts: DataFrame, commands=DEFAULT_COMMANDS) -> DataFrame:
    """Chat facts whose whole message equals one of ``commands`` (case-sensitive)."""
    return (facts.where(F.col("message").isin(list(commands)))
            .select("partition", "offset", "ts", "channel", "username", "message"))
