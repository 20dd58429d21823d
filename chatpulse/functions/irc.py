"""Patterns for raw chat-server lines.

A line is first stripped of trailing spaces, tabs, CR and LF.  A channel
message then reads ``:nick!user@host.<suffix> PRIVMSG #channel :text`` with
ASCII word characters in the names and a non-empty text without line breaks.
Patterns end in ``\\z`` (end of input): Java's ``$`` would also match before
a final line terminator such as U+2028, which belongs to the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Host suffixes of chat servers whose lines are accepted: the live chat server and the test server.
DEFAULT_HOSTS = ("tmi.twitch.tv", "testserver.local")

_WORD = "[A-Za-z0-9_]+"


def stripped(line="line") -> Column:
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(col, r"[ \t\r\n]+\z", "")


def _host_alternation(hosts) -> str:
    return "|".join(re.escape(h) for h in hosts)


def message_pattern(hosts=DEFAULT_HOSTS) -> str:
    """Anchored pattern with groups nick, channel name and text."""
    return (rf"\A:({_WORD})!{_WORD}@{_WORD}\.(?:{_host_alternation(hosts)})"
            rf" PRIVMSG #({_WORD}) :([^\r\n]+)\z")


def connected_pattern() -> str:
    """The server's welcome (numeric 001) reply."""
    return r"\A:[^\r\n]+ 001 [^\r\n]+ :connected to TMI\z"


def login_failed_lines(hosts=DEFAULT_HOSTS) -> list[str]:
    """The exact failed-login notices, one per accepted host."""
    return [f":{h} NOTICE * :Login unsuccessful" for h in hosts]


def channel_without_hash(channel="channel") -> Column:
    """Chat channels carry a leading ``#``; listings do not.  Remove one."""
    col = F.col(channel) if isinstance(channel, str) else channel
    return F.regexp_replace(col, r"\A#", "")


def channel_with_hash(channel="channel") -> Column:
    col = F.col(channel) if isinstance(channel, str) else channel
    return F.concat(F.lit("#"), col)
