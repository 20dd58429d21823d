from collections import defaultdict

import pytest

from chatpulse.plans import rollups
from tests import brute
from tests.conftest import same_rows

AS_OF = "2025-03-05 21:20:00"


@pytest.mark.parametrize("grain", ["minute", "hour", "day"])
@pytest.mark.parametrize("entity", ["channel", "username"])
def test_chat_counts(spark, root, grain, entity):
    fn = getattr(rollups, f"chat_{entity}_by_{grain}")
    same_rows(fn(spark, root), brute.counts(brute.facts(root), grain, entity))


@pytest.mark.parametrize("grain", ["minute", "hour", "day"])
def test_viewer_means(spark, root, grain):
    fn = getattr(rollups, f"live_channel_by_{grain}")
    same_rows(fn(spark, root), brute.viewer_means(brute.popular(root), grain))


def test_counts_agree_across_grains(spark, root):
    minute = defaultdict(int)
    for r in rollups.chat_channel_by_minute(spark, root).collect():
        minute[(r["dt"], r["hours"], r["channel"])] += r["count"]
    hour = {(r["dt"], r["hours"], r["channel"]): r["count"]
            for r in rollups.chat_channel_by_hour(spark, root).collect()}
    assert dict(minute) == hour
    total = rollups.chat_username_by_day(spark, root).groupBy().sum("count").first()[0]
    assert total == rollups.facts(spark, root).count()


def _report_rows(fs, entity, as_of):
    start = brute.floor_hour(brute.parse(as_of)) - brute.timedelta(hours=1)
    end = start + brute.timedelta(hours=1)
    c = defaultdict(int)
    for f in fs:
        if start <= f["ts"] < end:
            c[f[entity]] += 1
    label = start.strftime("%Y-%m-%d %H:%M:%S")
    return [{"hour": label, entity: k, "num_messages": v} for k, v in c.items()]


@pytest.mark.parametrize("entity", ["channel", "username"])
def test_engaged_reports(spark, root, entity):
    fn = rollups.engaged_channel_report if entity == "channel" else rollups.engaged_user_report
    df = fn(spark, root, as_of=AS_OF)
    same_rows(df, _report_rows(brute.facts(root), entity, AS_OF))
    got = [(r["num_messages"], r[entity]) for r in df.collect()]
    assert got == sorted(got, key=lambda x: (-x[0], x[1] is None, x[1] or ""))


def test_popular_report(spark, root):
    for as_of in (AS_OF, "2025-03-03 01:10:00"):
        start = brute.floor_hour(brute.parse(as_of)) - brute.timedelta(hours=1)
        end = start + brute.timedelta(hours=1)
        g = defaultdict(list)
        for r in brute.popular(root):
            if start <= r["ts"] < end:
                g[r["channel"]].append(r["viewers"])
        want = [{"hour": start.strftime("%Y-%m-%d %H:%M:%S"), "channel": k,
                 "avg_viewers": brute.half_even(sum(v), len(v))} for k, v in g.items()]
        same_rows(rollups.popular_channel_report(spark, root, as_of=as_of), want)


def _chatters(fs):
    g = defaultdict(lambda: [set(), 0])
    for f in fs:
        k = (f["dt"], f["hours"], f["channel"])
        if f["username"] is not None:
            g[k][0].add(f["username"])
        g[k][1] += 1
    return {k: (len(v[0]), v[1]) for k, v in g.items()}


def test_chatters_exact(spark, root):
    want = [dict(zip(["dt", "hours", "channel"], k), chatters=c, messages=m)
            for k, (c, m) in _chatters(brute.facts(root)).items()]
    same_rows(rollups.chatters_by_channel_hour(spark, root), want)


def test_approx_chatters_within_bound(spark, root):
    exact = _chatters(brute.facts(root))
    got = rollups.approx_chatters_by_channel_hour(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        c, m = exact[(r["dt"], r["hours"], r["channel"])]
        assert r["messages"] == m
        assert abs(r["chatters"] - c) <= max(2, 0.05 * c)
        assert (r["chatters"] == 0) == (c == 0)


def test_popularity_vs_engagement(spark, root):
    live = {(r["dt"], r["hours"], r["channel"]): r["count"]
            for r in brute.viewer_means(brute.popular(root), "hour")}
    chat = {}
    for (dt, h, ch), v in _chatters(brute.facts(root)).items():
        if ch is not None:
            chat[(dt, h, ch[1:] if ch.startswith("#") else ch)] = v
    want = [{"dt": k[0], "hours": k[1], "channel": k[2], "avg_viewers": live[k],
             "messages": chat[k][1], "chatters": chat[k][0]} for k in live if k in chat]
    same_rows(rollups.popularity_vs_engagement(spark, root), want)


def test_engagement_correlation(spark, root):
    live = {(r["dt"], r["channel"]): r["count"]
            for r in brute.viewer_means(brute.popular(root), "day")}
    users = defaultdict(set)
    for f in brute.facts(root):
        if f["channel"] is not None:
            ch = f["channel"][1:] if f["channel"].startswith("#") else f["channel"]
            users[(f["dt"], ch)]
            if f["username"] is not None:
                users[(f["dt"], ch)].add(f["username"])
    per_day = defaultdict(list)
    for k, v in live.items():
        if k in users:
            per_day[k[0]].append((v, len(users[k])))
    want = {dt: (len(p), brute.pearson([a for a, _ in p], [b for _, b in p]))
            for dt, p in per_day.items()}
    got = {r["dt"]: (r["channels"], r["correlation"])
           for r in rollups.engagement_correlation(spark, root).collect()}
    assert set(got) == set(want)
    for dt, (n, c) in want.items():
        assert got[dt][0] == n
        if c is None:
            assert got[dt][1] is None
        else:
            assert got[dt][1] == pytest.approx(c, abs=1e-9)
