"""Hand-built rows for the corner cases of each operator.

All names, messages and lines below are made up for the tests.
"""

import json
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from chatpulse.operators import chat as chat_ops
from chatpulse.operators import irc as irc_ops
from chatpulse.operators import leaderboards as lb
from chatpulse.operators import membership as mb
from chatpulse.operators import rollups as ro
from chatpulse.operators import series as se
from chatpulse.operators import snapshots as sn
from chatpulse.operators.sequence import may_have_neighbours
from chatpulse.sources.schemas import CHAT_LOG, CHAT_TOPIC, LIVE_SNAPSHOTS, STREAM_POLLS
from tests import brute

UTC = timezone.utc
T0 = datetime(2025, 3, 3, 10, 0, 0, tzinfo=UTC)


def records(spark, items):
    """items: (offset, ms after T0, value bytes or payload dict, partition)."""
    rows = []
    for off, ms, value, part in items:
        if isinstance(value, dict):
            value = json.dumps(value).encode("utf-8")
        rows.append((off, part, T0 + timedelta(milliseconds=ms), value, "chat_messages"))
    return spark.createDataFrame(rows, CHAT_TOPIC)


def chat(user, text, channel="#a"):
    return {"channel": channel, "username": user, "message": text}


def test_decode_odd_payloads(spark):
    df = records(spark, [
        (1, 0, b"{bad", 0), (2, 0, b"", 0), (3, 0, None, 0), (4, 0, b"[]", 0),
        (5, 0, b"\xef\xbb\xbf{}", 0), (6, 0, b'{"username":7,"x":1}', 0),
        (7, 0, b"null", 0), (8, 0, chat("al", "  hi\t"), 0),
        (9, 0, b'{"channel":"#a","username":"b","message":"caf\\u00e9 \\ud83d\\ude00"}', 0),
        (10, 0, b'{"channel":"#a","username":"b","message":"x"} trailing', 0),
    ])
    facts = {r["offset"]: (r["username"], r["channel"], r["message"])
             for r in chat_ops.chat_facts(df).collect()}
    assert facts[1] == facts[2] == facts[3] == facts[4] == facts[5] == facts[7] == (None,) * 3
    assert facts[6] == ("7", None, None)
    assert facts[8] == ("al", "#a", "  hi\t")
    assert facts[9] == ("b", "#a", "café 😀")
    assert facts[10] == (None, None, None)
    reasons = {r["offset"]: r["reason"] for r in chat_ops.bad_records(df).collect()}
    assert reasons == {1: "not_json_object", 2: "not_json_object", 3: "null_value",
                       4: "not_json_object", 5: "not_json_object", 6: "missing_field",
                       7: "not_json_object", 10: "not_json_object"}


@pytest.mark.parametrize("text", [
    '{"channel": "#a", "username": "u", "message": "m"}{"y": 1}',
    '{"channel": "#a", "username": "u", "message": "m"} junk }',
    '{"channel": "#a", "username": "u", "message": "m"}, "z": {}',
    '{"channel": "#a", "username": NaN, "message": "m"}',
    '{"channel": "#a", "username": "u", "message": "m"}]',
    '{"channel": "#a", "username": "u", "message": "m"}] junk',
    '{"channel": "#a", "username": "u", "message": "m"},"q":1',
    '{"channel": "#a", "username": "u", "message": "}"}]',
    '{"channel": "#a", "username": "u", "message": "m"}],"b":[1',
    '[{"channel": "#a", "username": "u", "message": "m"}]',
])
def test_text_beyond_one_object_is_no_record(spark, text):
    from chatpulse.functions.payload import bad_record_reason, decode_payload

    row = spark.createDataFrame([(text,)], "value string").select(
        decode_payload().alias("p"), bad_record_reason().alias("why")).first()
    assert tuple(row.p) == (None, None, None) and row.why == "not_json_object"


@pytest.mark.parametrize("text", [
    '{"channel": "#a", "username": "u", "message": "m"} \r\n\t ',
    ' {"channel": "#a", "username": "u", "message": "m", "more": {"x": [{}]}}',
    '{"message": "m", "username": "u", "channel": "#a", "more": "}] }"}',
])
def test_one_object_with_braces_and_space_is_a_record(spark, text):
    from chatpulse.functions.payload import bad_record_reason, decode_payload

    row = spark.createDataFrame([(text,)], "value string").select(
        decode_payload().alias("p"), bad_record_reason().alias("why")).first()
    assert tuple(row.p) == ("u", "#a", "m") and row.why is None


def test_replays_count_once_and_retries_twice(spark):
    df = records(spark, [(1, 0, chat("al", "x"), 0), (1, 0, chat("al", "x"), 0),
                         (2, 0, chat("al", "x"), 0)])
    counts = ro.chat_counts(chat_ops.chat_facts(df), "minute", "channel").collect()
    assert [(r["channel"], r["count"]) for r in counts] == [("#a", 2)]


def test_late_records_exactly_delay_is_not_late(spark):
    df = records(spark, [(1, 120_000, chat("a", "x"), 0), (2, 60_000, chat("a", "x"), 0),
                         (3, 59_999, chat("a", "x"), 0), (4, 0, chat("a", "x"), 1),
                         (5, 130_000, chat("a", "x"), 0)])
    late = {(r["partition"], r["offset"]): r["lateness_ms"]
            for r in chat_ops.late_records(df).collect()}
    assert late == {(0, 3): 60_001}
    # Blocks of two offsets still give the same answer.
    late_small = {(r["partition"], r["offset"]): r["lateness_ms"]
                  for r in chat_ops.late_records(df, offset_block=2).collect()}
    assert late_small == late


IRC_LINES = [
    (":al!al@al.testserver.local PRIVMSG #a :hi :)\r\n", "message", ("al", "#a", "hi :)")),
    (":al!al@al.testserver.local PRIVMSG #a :x PRIVMSG #b :y", "message",
     ("al", "#a", "x PRIVMSG #b :y")),
    (":al!al@al.testserver.local PRIVMSG #a :  café \U0001F600 a b", "message",
     ("al", "#a", "  café \U0001F600 a b")),
    (":al!al@al.testserver.local PRIVMSG #a :   ", "other", None),
    (":al!al@al.example.org PRIVMSG #a :hi", "other", None),
    ("@color=red :al!al@al.testserver.local PRIVMSG #a :hi", "other", None),
    (":al!al@al.testserver.local PRIVMSG #a-b :hi", "other", None),
    (":al!al@al.testserver.local PRIVMSG #a :one\r\n:bo!bo@bo.testserver.local PRIVMSG #a :two",
     "other", None),
    (":al!al@al.tmi.twitch.tv PRIVMSG #a :hi", "message", ("al", "#a", "hi")),
    (":tmi.twitch.tv NOTICE * :Login unsuccessful\r\n", "login_failed", None),
    ("PING :testserver.local", "ping", None),
    (":testserver.local 001 al :connected to TMI", "connected", None),
    (":testserver.local NOTICE * :Login unsuccessful\r\n", "login_failed", None),
    (":al!al@al.testserver.local JOIN #a", "other", None),
]


def test_irc_lines(spark):
    rows = [(i, T0, line) for i, (line, _, _) in enumerate(IRC_LINES)]
    df = spark.createDataFrame(rows, CHAT_LOG)
    kinds = {r["seq"]: r["kind"] for r in irc_ops.line_kinds(df).collect()}
    assert kinds == {i: k for i, (_, k, _) in enumerate(IRC_LINES)}
    msgs = {r["seq"]: (r["username"], r["channel"], r["message"])
            for r in irc_ops.irc_messages(df).collect()}
    assert msgs == {i: m for i, (_, _, m) in enumerate(IRC_LINES) if m}
    for i, (line, _, _) in enumerate(IRC_LINES):
        assert brute.line_kind(line) == kinds[i]


def test_chat_commands_case_and_whole_text(spark):
    df = records(spark, [(1, 0, chat("a", "!join"), 0), (2, 0, chat("a", "!JOIN"), 0),
                         (3, 0, chat("a", "!join now"), 0), (4, 0, chat("a", " !join"), 0)])
    got = [r["offset"] for r in irc_ops.chat_commands(chat_ops.chat_facts(df)).collect()]
    assert got == [1]


def snapshots(spark, items):
    """items: (minute offset from T0, channel, viewers, id)."""
    rows = []
    for minute, channel, viewers, sid in items:
        ts = T0 + timedelta(minutes=minute)
        row = {c: None for c in LIVE_SNAPSHOTS.fieldNames()}
        row.update(ts=ts, dt=ts.strftime("%Y-%m-%d"), hours=ts.hour, minutes=ts.minute,
                   channel=channel, viewers=viewers, id=str(sid))
        rows.append(row)
    return spark.createDataFrame(rows, LIVE_SNAPSHOTS)


def test_threshold_and_roundings(spark):
    df = snapshots(spark, [(0, "a", 9_999, 1), (0, "b", 10_000, 2), (0, "c", 10_001, 3),
                           (0, "c", 10_001, 3), (1, "c", 10_002, 3),
                           (2, "d", 10_000, 4), (3, "d", 10_001, 4)])
    popular = sn.popular_snapshots(df)
    assert popular.count() == 5
    hour = {r["channel"]: r["count"] for r in ro.viewer_means(popular, "hour").collect()}
    assert hour == {"b": 10_000, "c": 10_001, "d": 10_000}
    report = {r["channel"]: r["avg_viewers"]
              for r in ro.popular_report(popular, "2025-03-03 11:30:00").collect()}
    assert report == {"b": 10_000.0, "c": 10_002.0, "d": 10_000.0}


def test_day_mean_from_raw_snapshots(spark):
    df = snapshots(spark, [(0, "a", 10_000, 1), (1, "a", 10_000, 1), (60, "a", 40_000, 1)])
    day = ro.viewer_means(sn.popular_snapshots(df), "day").collect()
    assert [(r["channel"], r["count"]) for r in day] == [("a", 20_000)]


def test_slices(spark):
    assert ro.slice_values("minute", "2024-01-01 00:03:00")["buckets"] == {
        "dt": "2023-12-31", "hours": 23, "minutes": 58}
    assert ro.slice_values("hour", "2024-01-01 00:03:00")["buckets"] == {
        "dt": "2023-12-31", "hours": 23}
    assert ro.slice_values("day", "2024-01-01 00:03:00")["buckets"] == {"dt": "2023-12-31"}
    for as_of in ("2024-01-01 10:00:00", "2024-01-01 10:59:59"):
        assert ro.epoch_hour_bounds(as_of)[2] == "2024-01-01 09:00:00"
    with pytest.raises(ValueError):
        ro.slice_values("week", "2024-01-01 00:03:00")


def test_previous_hour_only(spark):
    rows = [("2025-03-03", 9, "#a", 5), ("2025-03-03", 9, "#b", 5),
            ("2025-03-03", 8, "#a", 9), ("2025-03-03", 8, "#c", 7)]
    df = spark.createDataFrame(rows, "dt string, hours int, channel string, count long")
    got = lb.previous_hour_top(df, "2025-03-03 10:05:00", "channel", 10, strip_hash=True).collect()
    assert [(r["rank"], r["channel"], r["count"]) for r in got] == [(1, "a", 5), (2, "b", 5)]


def test_minute_series_gaps(spark):
    df = records(spark, [(1, -90 * 60_000, chat("a", "x"), 0), (2, -30 * 60_000, chat("a", "x"), 0),
                         (3, -30 * 60_000 + 10, chat("a", "x"), 0),
                         (4, -60_000 + 5, chat("a", "x"), 0), (5, -60_000 + 6, chat("a", "x"), 0),
                         (6, -60_000 + 7, chat("a", "x"), 0)])
    out = se.chat_minute_series(chat_ops.chat_facts(df), "2025-03-03 10:05:00").collect()
    assert len(out) == 60
    counts = {r["slot"]: r["count"] for r in out}
    assert counts[30] == 2 and counts[59] == 3
    assert all(v == -1 for k, v in counts.items() if k not in (30, 59))


def test_weekday_series_bounds(spark):
    rows = [("2024-01-08", "#a", 3), ("2024-01-09", "#a", 4), ("2024-01-16", "#a", 5)]
    df = spark.createDataFrame(rows, "dt string, channel string, count long")
    out = se.weekday_series(df, "2024-01-15 12:00:00").collect()
    assert [r["label"] for r in out] == ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]
    assert {r["label"]: r["count"] for r in out} == {
        "Mon": -1, "Tue": 4, "Wed": -1, "Thu": -1, "Fri": -1, "Sat": -1, "Sun": -1}


def polls(spark, sets):
    rows = []
    for i, names in enumerate(sets):
        ts = T0 + timedelta(minutes=i)
        if names is None:
            rows.append({"ts": ts, "streams": None})
            continue
        streams = [{"id": j, "viewers": 50_000 - j, "game": None, "broadcast_platform": "live",
                    "created_at": None, "average_fps": None,
                    "channel": {"name": n, "display_name": None, "status": None,
                                "description": None, "logo": None, "language": None,
                                "broadcaster_language": None, "followers": None, "views": None,
                                "updated_at": None, "partner": None, "mature": None,
                                "private_video": None, "privacy_options_enabled": None}}
                   for j, n in enumerate(names)]
        rows.append({"ts": ts, "streams": streams})
    return spark.createDataFrame(rows + rows[:1], STREAM_POLLS)


def test_membership_example(spark):
    df = polls(spark, [["a", "b"], ["b", "c"], None, ["b", "c", "d"], []])
    tracked, seq = sn.tracked_channels(df), mb.poll_sequence(df)

    def by_minute(frame):
        out = {}
        for r in frame.collect():
            minute = int((r["ts"].replace(tzinfo=UTC) - T0).total_seconds() // 60)
            out.setdefault(minute, set()).add(r["channel"])
        return out

    assert by_minute(mb.channels_joined(tracked, seq)) == {0: {"a", "b"}, 1: {"c"}, 3: {"d"}}
    assert by_minute(mb.channels_kept(tracked, seq)) == {1: {"b"}, 3: {"b", "c"}}
    assert by_minute(mb.channels_left(tracked, seq)) == {1: {"a"}, 4: {"b", "c", "d"}}
    changes = {(int((r["ts"].replace(tzinfo=UTC) - T0).total_seconds() // 60), r["action"]):
               r["channels"] for r in mb.membership_changes(tracked, seq).collect()}
    assert changes == {(0, "JOIN"): "#a,#b", (1, "JOIN"): "#c", (1, "PART"): "#a",
                       (3, "JOIN"): "#d", (4, "PART"): "#b,#c,#d"}
    spells = sorted((r["channel"], r["polls"], r["left_ts"] is None)
                    for r in mb.tracked_channel_spells(tracked, seq).collect())
    assert spells == [("a", 1, False), ("b", 3, False), ("c", 2, False), ("d", 1, False)]


RATE_CASES = [
    ([0, 1, 2, 3, 4, 5, 5999, 6000], [5, 5999]),
    ([5000, 5500, 5900, 6100, 6500, 7000], [7000]),
    ([0, 5000, 5100, 5200, 5300, 6000, 6100], []),
]


def brute_facts(items):
    out = []
    for off, ms, value, part in items:
        ts = T0 + timedelta(milliseconds=ms)
        out.append({"partition": part, "offset": off, "ts": ts, "username": value["username"],
                    "channel": value["channel"], "message": value["message"]})
    return out


def test_flatten_keeps_last_listing_of_an_id(spark):
    def stream(sid, viewers, name):
        return {"id": sid, "viewers": viewers, "game": None, "broadcast_platform": None,
                "created_at": None, "average_fps": None,
                "channel": {"name": name, "display_name": None, "status": None,
                            "description": None, "logo": None, "language": None,
                            "broadcaster_language": None, "followers": None, "views": None,
                            "updated_at": None, "partner": None, "mature": None,
                            "private_video": None, "privacy_options_enabled": None}}

    rows = [{"ts": T0, "streams": [stream(7, 20_000, "a"), stream(8, 15_000, "b"),
                                   stream(7, 12_000, "c")]},
            {"ts": T0 + timedelta(minutes=1), "streams": []},
            {"ts": T0 + timedelta(minutes=2), "streams": None}]
    flat = sn.snapshot_flatten(spark.createDataFrame(rows, STREAM_POLLS)).collect()
    assert sorted((r["id"], r["viewers"], r["channel"]) for r in flat) == [
        ("7", 12_000, "c"), ("8", 15_000, "b")]


def test_only_messages_with_neighbours_are_followed_up(spark):
    """Made-up times: far apart, close together, and on both sides of a block's end."""
    seconds = [100, 200, 203, 300, 599, 601, 700]
    facts = spark.createDataFrame([("ann", s) for s in seconds] + [("bob", 101)], "username string, s long").withColumn(
        "ts", F.timestamp_seconds("s"))
    found = may_have_neighbours(facts, ["username"], 6_000_000, "near").where("near")
    assert sorted(r["s"] for r in found.collect()) == [200, 203, 599, 601]
