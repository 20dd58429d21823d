"""Plain-Python versions of the queries, written row by row for tests.

Each function reads the Parquet tables with pyarrow and follows the query's
definition literally (sequential loops, dictionaries), so it is slow but
easy to check by eye.  Tests compare the Spark queries against these.
"""

from __future__ import annotations

import json
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

UTC = timezone.utc
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def us(ts: datetime) -> int:
    d = ts - EPOCH
    return (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds


def buckets(ts: datetime):
    t = ts.astimezone(UTC)
    return t.strftime("%Y-%m-%d"), t.hour, t.minute


def _as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def decode(value):
    """(username, channel, message, reason)."""
    if value is None:
        return None, None, None, "null_value"
    text = value.decode("utf-8", errors="replace")
    try:
        if text.startswith("﻿"):
            raise ValueError("bom")
        obj = json.loads(text)
    except ValueError:
        return None, None, None, "not_json_object"
    if not isinstance(obj, dict):
        return None, None, None, "not_json_object"
    u, c, m = (_as_text(obj.get(k)) for k in ("username", "channel", "message"))
    reason = None if (u is not None and c is not None and m is not None) else "missing_field"
    return u, c, m, reason


def facts(root):
    seen = {}
    for r in rows(root, "chat_topic"):
        seen.setdefault((r["partition"], r["offset"]), r)
    out = []
    for (p, o), r in seen.items():
        u, c, m, _ = decode(r["value"])
        dt, h, mi = buckets(r["timestamp"])
        out.append({"partition": p, "offset": o, "ts": r["timestamp"], "username": u,
                    "channel": c, "message": m, "dt": dt, "hours": h, "minutes": mi})
    return out


def bad_records(root):
    seen = {}
    for r in rows(root, "chat_topic"):
        seen.setdefault((r["partition"], r["offset"]), r)
    out = []
    for (p, o), r in seen.items():
        reason = decode(r["value"])[3]
        if reason:
            out.append({"partition": p, "offset": o, "timestamp": r["timestamp"],
                        "value": r["value"], "reason": reason})
    return out


def late_records(root, delay_s=60):
    by_part = defaultdict(dict)
    for r in rows(root, "chat_topic"):
        by_part[r["partition"]][r["offset"]] = r["timestamp"]
    out = []
    for p, offs in by_part.items():
        high = None
        for o in sorted(offs):
            t = offs[o]
            if high is not None and us(high) - us(t) > delay_s * 1_000_000:
                out.append({"partition": p, "offset": o, "timestamp": t, "max_earlier_ts": high,
                            "lateness_ms": (us(high) - us(t)) // 1000})
            high = t if high is None or t > high else high
    return out


def counts(fs, grain, entity):
    keys = {"minute": ("dt", "hours", "minutes"), "hour": ("dt", "hours"), "day": ("dt",)}[grain]
    c = Counter(tuple(f[k] for k in keys) + (f[entity],) for f in fs)
    return [dict(zip(keys + (entity, "count"), k + (v,))) for k, v in c.items()]


def popular(root, min_viewers=10_000):
    seen = {}
    for r in rows(root, "live_snapshots"):
        if r["viewers"] >= min_viewers:
            seen.setdefault((r["ts"], r["id"]), r)
    return list(seen.values())


def viewer_means(pop, grain):
    keys = {"minute": ("dt", "hours", "minutes"), "hour": ("dt", "hours"), "day": ("dt",)}[grain]
    g = defaultdict(list)
    for r in pop:
        g[tuple(r[k] for k in keys) + (r["channel"],)].append(r["viewers"])
    return [dict(zip(keys + ("channel", "count"), k + (sum(v) // len(v),))) for k, v in g.items()]


def rate_limit(fs, window_ms=6000, cap=5):
    """(flag rows, final state per user)."""
    named = sorted((f for f in fs if f["username"] is not None),
                   key=lambda f: (us(f["ts"]), f["partition"], f["offset"]))
    state, flagged, flags = {}, Counter(), []
    for f in named:
        t = us(f["ts"]) // 1000
        u = f["username"]
        s = state.get(u)
        if s is None or t - s[0] >= window_ms:
            state[u] = (t, 1)
        elif s[1] < cap:
            state[u] = (s[0], s[1] + 1)
        else:
            flagged[u] += 1
            flags.append({"partition": f["partition"], "offset": f["offset"], "ts": f["ts"],
                          "username": u, "channel": f["channel"], "window_start_ms": s[0]})
    final = [{"username": u, "window_start_ms": s[0], "n": s[1], "flagged": flagged[u]}
             for u, s in state.items()]
    return flags, final


def duplicates(fs, horizon_s=None):
    msgs = sorted((f for f in fs if f["message"] is not None),
                  key=lambda f: (us(f["ts"]), f["partition"], f["offset"]))
    last, out = {}, []
    for f in msgs:
        prev = last.get(f["message"])
        if prev is not None and (horizon_s is None or us(f["ts"]) - us(prev) < horizon_s * 1e6):
            out.append(dict(f, prev_ts=prev))
        last[f["message"]] = f["ts"]
    return out


HOSTS = ("tmi.twitch.tv", "testserver.local")
_W = "[A-Za-z0-9_]+"


def _msg_re(hosts=HOSTS):
    alt = "|".join(re.escape(h) for h in hosts)
    return re.compile(rf":({_W})!{_W}@{_W}\.(?:{alt}) PRIVMSG #({_W}) :([^\r\n]+)")


def strip_line(line):
    return line.rstrip(" \t\r\n")


def irc_messages(root):
    pat = _msg_re()
    out = []
    for r in rows(root, "chat_log"):
        m = pat.fullmatch(strip_line(r["line"]))
        if m:
            out.append({"seq": r["seq"], "ts": r["ts"], "username": m.group(1),
                        "channel": "#" + m.group(2), "message": m.group(3)})
    return out


def line_kind(line):
    s = strip_line(line)
    if _msg_re().fullmatch(s):
        return "message"
    if s.startswith("PING"):
        return "ping"
    if re.fullmatch(r":[^\r\n]+ 001 [^\r\n]+ :connected to TMI", s):
        return "connected"
    if s in [f":{h} NOTICE * :Login unsuccessful" for h in HOSTS]:
        return "login_failed"
    return "other"


def polls(root):
    seen = {}
    for r in rows(root, "stream_polls"):
        seen.setdefault(r["ts"], r)
    return [seen[k] for k in sorted(seen)]


def tracked(root, n=10, min_viewers=10_000):
    out = {}
    for p in polls(root):
        if p["streams"] is None:
            continue
        names = [s["channel"]["name"] for s in p["streams"] if s["viewers"] >= min_viewers][:n]
        out[p["ts"]] = set(names)
    return out


def membership(root):
    """(kept, left, joined, spells) following the poll sequence."""
    sets = tracked(root)
    seq = [p["ts"] for p in polls(root) if p["streams"] is not None]
    kept, left, joined = [], [], []
    prev = None
    for ts in seq:
        cur = sets.get(ts, set())
        if prev is None:
            joined += [(ts, c) for c in cur]
        else:
            kept += [(ts, c) for c in cur & prev]
            left += [(ts, c) for c in prev - cur]
            joined += [(ts, c) for c in cur - prev]
        prev = cur
    spells, open_runs = [], {}
    for i, ts in enumerate(seq):
        cur = sets.get(ts, set())
        for c in cur:
            if c not in open_runs:
                open_runs[c] = [ts, 0]
            open_runs[c][1] += 1
        for c in list(open_runs):
            if c not in cur:
                spells.append((c, open_runs[c][0], ts, open_runs[c][1]))
                del open_runs[c]
    for c, (start, k) in open_runs.items():
        spells.append((c, start, None, k))
    return kept, left, joined, spells


def floor_hour(ts: datetime) -> datetime:
    return ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def parse(as_of: str) -> datetime:
    return datetime.fromisoformat(as_of).replace(tzinfo=UTC)


def previous_hour(as_of: str) -> datetime:
    return floor_hour(parse(as_of)) - timedelta(hours=1)


def half_even(total: int, n: int) -> float:
    q, r = divmod(total, n)
    if 2 * r > n or (2 * r == n and q % 2 == 1):
        q += 1
    return float(q)


def pearson(xs, ys):
    n = len(xs)
    if n < 2 or len(set(xs)) < 2 or len(set(ys)) < 2:
        return None
    mx, my = sum(xs) / n, sum(ys) / n
    cov = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    vx = sum((x - mx) ** 2 for x in xs)
    vy = sum((y - my) ** 2 for y in ys)
    return cov / math.sqrt(vx * vy)


def chat_on_air(root):
    """(fact, its poll's time, the popular snapshots of its channel there) for every chat fact that has some."""
    polls_seen = sorted({r["ts"] for r in rows(root, "live_snapshots")})
    shown = defaultdict(list)
    for s in popular(root):
        shown[s["ts"], s["channel"]].append(s)
    for f in facts(root):
        at = bisect_right(polls_seen, f["ts"])
        if at and f["channel"] is not None:
            found = shown.get((polls_seen[at - 1], f["channel"].removeprefix("#")))
            if found:
                yield f, polls_seen[at - 1], found


def audience(root, key):
    """Distinct facts and named users per ``key(snapshot)``."""
    messages, users = defaultdict(set), defaultdict(set)
    for f, _, found in chat_on_air(root):
        for s in found:
            messages[key(s)].add((f["partition"], f["offset"]))
            if f["username"] is not None:
                users[key(s)].add(f["username"])
    return lambda k: {"messages": len(messages.get(k, ())), "chatters": len(users.get(k, ()))}


def broadcasts(root):
    groups = defaultdict(list)
    for s in popular(root):
        groups[s["id"], s["channel"]].append(s)
    chat = audience(root, lambda s: (s["id"], s["channel"]))
    out = []
    for (i, channel), g in groups.items():
        g.sort(key=lambda s: s["ts"])
        followers = [s["followers"] for s in g if s["followers"] is not None]
        out.append({"id": i, "channel": channel, "first_seen": g[0]["ts"], "last_seen": g[-1]["ts"], "polls": len(g),
                    "peak_viewers": max(s["viewers"] for s in g), "avg_viewers": sum(s["viewers"] for s in g) // len(g),
                    "followers_gained": followers[-1] - followers[0] if followers else None, **chat((i, channel))})
    return out


def games(root):
    groups, per_day = defaultdict(list), defaultdict(set)
    for s in popular(root):
        groups[s["dt"], s["game"]].append(s)
    for r in rows(root, "live_snapshots"):
        per_day[r["dt"]].add(r["ts"])
    chat = audience(root, lambda s: (s["dt"], s["game"]))
    return [{"dt": dt, "game": game, "channels": len({s["channel"] for s in g}),
             "avg_viewers": sum(s["viewers"] for s in g) // len(per_day[dt]), **chat((dt, game))}
            for (dt, game), g in groups.items()]


def waves(fs, gap_s=3600):
    by_text = defaultdict(list)
    for f in fs:
        if f["message"] is not None:
            by_text[f["message"]].append(f)
    out = []
    for text, sent in by_text.items():
        sent.sort(key=lambda f: f["ts"])
        run = []
        for f in [*sent, None]:
            if run and (f is None or us(f["ts"]) - us(run[-1]["ts"]) >= gap_s * 1_000_000):
                if len(run) > 1:
                    out.append({"message": text, "start_ts": run[0]["ts"], "end_ts": run[-1]["ts"], "messages": len(run),
                                "users": len({g["username"] for g in run} - {None}),
                                "channels": len({g["channel"] for g in run} - {None})})
                run = []
            run.append(f)
    return out


def missed_counts(fs):
    """Hour counts per channel and user with the part that came after a record of a later hour."""
    latest, count, missed = {}, Counter(), Counter()
    for f in sorted(fs, key=lambda f: (f["partition"], f["offset"])):
        hour = us(f["ts"]) // 3_600_000_000
        for entity in ("channel", "username"):
            key = (f"chat_{entity}", f["dt"], f["hours"], f[entity])
            count[key] += 1
            missed[key] += latest.get(f["partition"], hour) > hour
        latest[f["partition"]] = max(hour, latest.get(f["partition"], hour))
    return count, missed


def in_order(f):
    return f["ts"], f["partition"], f["offset"]


def flow(fs, gap_s=3600):
    last, moves = {}, defaultdict(list)
    for f in sorted((f for f in fs if f["username"] is not None and f["channel"] is not None), key=in_order):
        before = last.get(f["username"])
        if before and before["channel"] != f["channel"] and us(f["ts"]) - us(before["ts"]) < gap_s * 1_000_000:
            moves[f["dt"], before["channel"], f["channel"]].append(f["username"])
        last[f["username"]] = f
    return [{"dt": d, "from_channel": a, "to_channel": b, "moves": len(who), "chatters": len(set(who))}
            for (d, a, b), who in moves.items()]


def retention(fs):
    days, present = {f["dt"] for f in fs}, defaultdict(set)
    for f in fs:
        if f["username"] is not None and f["channel"] is not None:
            present[f["channel"], f["username"]].add(f["dt"])
    cohorts = defaultdict(list)
    for (channel, _), seen in present.items():
        cohorts[channel, min(seen)].append(seen)
    return [{"channel": c, "first_dt": first, "dt": d, "new_chatters": len(people), "chatters": sum(d in seen for seen in people)}
            for (c, first), people in cohorts.items() for d in days if d >= first]


def highlights(fs, factor=3, least=10):
    by_minute = defaultdict(list)
    for f in fs:
        if f["channel"] is not None:
            by_minute[f["channel"], us(f["ts"]) // 60_000_000].append(f)
    size = lambda c, m: len(by_minute.get((c, m), ()))
    hot = {(c, m) for c, m in by_minute if size(c, m) >= least and 60 * size(c, m) >= factor * sum(size(c, m - k) for k in range(1, 61))}
    out = []
    for c, m in hot:
        if (c, m - 1) not in hot:
            end = m
            while (c, end) in hot:
                end += 1
            sent = [f for k in range(m, end) for f in by_minute[c, k]]
            texts = Counter(f["message"] for f in sent if f["message"] is not None)
            out.append({"channel": c, "start_ts": EPOCH + timedelta(minutes=m), "minutes": end - m, "messages": len(sent),
                        "chatters": len({f["username"] for f in sent} - {None}),
                        "top_message": min(texts, key=lambda t: (-texts[t], t), default=None)})
    return out


def readable(fs, gap_s=60):
    flagged = {(f["partition"], f["offset"]) for f in rate_limit(fs)[0]}
    runs, current = [], {}
    for f in sorted(fs, key=in_order):
        if None in (f["username"], f["channel"], f["message"]) or (f["partition"], f["offset"]) in flagged:
            continue
        key = f["channel"], f["message"]
        if key not in current or us(f["ts"]) - us(current[key][-1]["ts"]) >= gap_s * 1_000_000:
            current[key] = []
            runs.append(current[key])
        current[key].append(f)
    return [{**run[0], "copies": len(run), "users": len({f["username"] for f in run})} for run in runs]
