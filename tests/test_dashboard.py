from collections import defaultdict
from datetime import timedelta

import pytest

from chatpulse.plans import dashboard
from tests import brute
from tests.conftest import norm

SERIES_AS_OF = ["2025-03-05 21:07:30", "2025-03-03 00:20:00", "2025-03-10 00:30:00"]
WEEK_AS_OF = ["2025-03-09 12:00:00", "2025-03-05 00:00:00"]
BOARD_AS_OF = ["2025-03-05 22:10:00", "2025-03-03 00:10:00"]
LABELS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def _series(values, as_of, unit, n, slot_of):
    last = brute.parse(as_of)
    if unit == timedelta(minutes=1):
        last = last.replace(second=0, microsecond=0)
    else:
        last = last.replace(minute=0, second=0, microsecond=0)
    out = []
    for i in range(n):
        b = last - (n - 1 - i) * unit
        out.append((slot_of(b), norm(b), values.get(b, -1)))
    return out


def _got(df):
    return [(r["slot"], norm(r["bucket_start"]), r["count"]) for r in df.collect()]


@pytest.mark.parametrize("as_of", SERIES_AS_OF)
def test_minute_series(spark, root, as_of):
    chat, view = defaultdict(int), defaultdict(int)
    for f in brute.facts(root):
        chat[f["ts"].replace(second=0, microsecond=0)] += 1
    for r in brute.popular(root):
        view[r["ts"].replace(second=0, microsecond=0)] += r["viewers"]
    one = timedelta(minutes=1)
    assert _got(dashboard.chat_minute_series(spark, root, as_of)) == _series(
        chat, as_of, one, 60, lambda b: b.minute)
    assert _got(dashboard.viewer_minute_series(spark, root, as_of)) == _series(
        view, as_of, one, 60, lambda b: b.minute)


@pytest.mark.parametrize("as_of", SERIES_AS_OF)
def test_hour_series(spark, root, as_of):
    chat, view = defaultdict(int), defaultdict(int)
    for f in brute.facts(root):
        chat[brute.floor_hour(f["ts"])] += 1
    for r in brute.viewer_means(brute.popular(root), "hour"):
        b = brute.parse(r["dt"] + " 00:00:00") + timedelta(hours=r["hours"])
        view[b] += r["count"]
    one = timedelta(hours=1)
    assert _got(dashboard.chat_hour_series(spark, root, as_of)) == _series(
        chat, as_of, one, 24, lambda b: b.hour)
    assert _got(dashboard.viewer_hour_series(spark, root, as_of)) == _series(
        view, as_of, one, 24, lambda b: b.hour)


@pytest.mark.parametrize("as_of", WEEK_AS_OF)
def test_weekday_series(spark, root, as_of):
    chat, view = defaultdict(int), defaultdict(int)
    for f in brute.facts(root):
        chat[f["dt"]] += 1
    for r in brute.viewer_means(brute.popular(root), "day"):
        view[r["dt"]] += r["count"]
    d = brute.parse(as_of).date()
    for fn, values in ((dashboard.chat_weekday_series, chat),
                       (dashboard.viewer_weekday_series, view)):
        want = []
        for i in range(7):
            day = d - timedelta(days=6 - i)
            want.append((day.weekday(), LABELS[day.weekday()], day.isoformat(),
                         values.get(day.isoformat(), -1)))
        want.sort()
        got = [(r["slot"], r["label"], r["dt"], r["count"]) for r in fn(spark, root, as_of).collect()]
        assert got == want


def _top(rows, name_of, n=10):
    ranked = sorted(rows, key=lambda r: (-r[1], name_of(r[0]), r[0]))[:n]
    return [(i + 1, name_of(k), c) for i, (k, c) in enumerate(ranked)]


@pytest.mark.parametrize("as_of", BOARD_AS_OF)
def test_previous_hour_leaderboards(spark, root, as_of):
    hour = brute.previous_hour(as_of)
    dt, h = hour.strftime("%Y-%m-%d"), hour.hour
    fs = brute.facts(root)
    ch = [(r["channel"], r["count"]) for r in brute.counts(fs, "hour", "channel")
          if r["dt"] == dt and r["hours"] == h and r["channel"] is not None]
    us = [(r["username"], r["count"]) for r in brute.counts(fs, "hour", "username")
          if r["dt"] == dt and r["hours"] == h and r["username"] is not None]
    lv = [(r["channel"], r["count"]) for r in brute.viewer_means(brute.popular(root), "hour")
          if r["dt"] == dt and r["hours"] == h]
    def strip(c):
        return c[1:] if c.startswith("#") else c

    def ident(c):
        return c

    cases = [(dashboard.top_engaged_channels, ch, strip, "channel"),
             (dashboard.top_engaged_users, us, ident, "username"),
             (dashboard.top_popular_channels, lv, ident, "channel")]
    for fn, rows, name_of, col in cases:
        got = [(r["rank"], r[col], r["count"]) for r in fn(spark, root, as_of).collect()]
        assert got == _top(rows, name_of)


def test_hourly_leaderboards_equal_previous_hour_boards(spark, root):
    board = dashboard.hourly_channel_leaderboard(spark, root).where(
        "dt = '2025-03-05' and hours = 21").orderBy("rank")
    prev = dashboard.top_engaged_channels(spark, root, "2025-03-05 22:10:00")
    assert ([(r["rank"], r["channel"], r["count"]) for r in board.collect()]
            == [(r["rank"], r["channel"], r["count"]) for r in prev.collect()])
    for fn in (dashboard.hourly_user_leaderboard, dashboard.hourly_popular_leaderboard,
               dashboard.hourly_channel_leaderboard):
        df = fn(spark, root)
        assert df.groupBy("dt", "hours").count().where("count > 10").count() == 0
        assert df.groupBy("dt", "hours", "rank").count().where("count > 1").count() == 0
