from chatpulse.plans import polls
from tests import brute
from tests.conftest import same_rows

CHANNEL_FIELDS = ["display_name", "status", "description", "logo", "language",
                  "broadcaster_language", "followers", "views", "updated_at", "partner",
                  "mature", "private_video", "privacy_options_enabled"]


def test_poll_streams(spark, root):
    want = [{"ts": p["ts"], "pos": i, "id": s["id"], "viewers": s["viewers"],
             "channel": s["channel"]["name"]}
            for p in brute.polls(root) for i, s in enumerate(p["streams"] or [])]
    same_rows(polls.poll_streams(spark, root), want)


def test_snapshot_flatten(spark, root):
    want = {}
    for p in brute.polls(root):
        dt, h, m = brute.buckets(p["ts"])
        for s in p["streams"] or []:
            row = {"ts": p["ts"], "dt": dt, "hours": h, "minutes": m, "id": str(s["id"]),
                   "channel": s["channel"]["name"]}
            row.update({k: s[k] for k in ["broadcast_platform", "created_at", "game",
                                          "average_fps", "viewers"]})
            row.update({k: s["channel"][k] for k in CHANNEL_FIELDS})
            want[(p["ts"], row["id"])] = row
    df = polls.snapshot_flatten(spark, root)
    assert len(df.columns) == 24
    same_rows(df, list(want.values()))


def test_popular_snapshots_threshold_and_law(spark, root):
    same_rows(polls.popular_snapshots(spark, root), brute.popular(root))
    assert (polls.popular_snapshots(spark, root, min_viewers=20_000).count()
            <= polls.popular_snapshots(spark, root).count())


def test_poll_summary(spark, root):
    want = []
    for p in brute.polls(root):
        if p["streams"] is None:
            continue
        names = [s["channel"]["name"] for s in p["streams"] if s["viewers"] >= 10_000]
        want.append({"ts": p["ts"], "n_streams": len(names), "channels": ",".join(names)})
    same_rows(polls.poll_summary(spark, root), want)


def test_top_live_streams(spark, root):
    for n in (100, 3):
        want = []
        for p in brute.polls(root):
            ranked = sorted(p["streams"] or [],
                            key=lambda s: (-s["viewers"], s["channel"]["name"], s["id"]))[:n]
            want += [{"ts": p["ts"], "rank": i + 1, "id": s["id"], "channel": s["channel"]["name"],
                      "viewers": s["viewers"]} for i, s in enumerate(ranked)]
        same_rows(polls.top_live_streams(spark, root, n=n), want)


def test_tracked_channels(spark, root):
    want = [{"ts": ts, "channel": c} for ts, cs in brute.tracked(root).items() for c in cs]
    same_rows(polls.tracked_channels(spark, root), want)


def test_membership(spark, root):
    kept, left, joined, spells = brute.membership(root)
    cols = ["ts", "channel"]
    same_rows(polls.channels_kept(spark, root), [dict(zip(cols, r)) for r in kept])
    same_rows(polls.channels_left(spark, root), [dict(zip(cols, r)) for r in left])
    same_rows(polls.channels_joined(spark, root), [dict(zip(cols, r)) for r in joined])
    same_rows(polls.tracked_channel_spells(spark, root),
              [dict(zip(["channel", "joined_ts", "left_ts", "polls"], r)) for r in spells])
    changes = []
    for action, rows in (("JOIN", joined), ("PART", left)):
        by_ts = {}
        for ts, c in rows:
            by_ts.setdefault(ts, []).append("#" + c)
        changes += [{"ts": ts, "action": action, "channels": ",".join(sorted(cs))}
                    for ts, cs in by_ts.items()]
    same_rows(polls.membership_changes(spark, root), changes)
