import os

import pytest
from pyspark.sql import functions as F

from chatpulse.operators.rollups import slice_values
from chatpulse.plans import chat, dashboard, jobs, polls, rollups
from tests.conftest import data_root, same_rows


@pytest.fixture(scope="module")
def root():
    """Jobs write thousands of minute partitions; the small odd tables keep this quick."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def backfill(spark, tmp_path_factory):
    made = {}

    def get(root):
        if root not in made:
            out = str(tmp_path_factory.mktemp("backfill"))
            first = jobs.rollup_backfill_job(spark, root, out=out).count()
            again = jobs.rollup_backfill_job(spark, root, out=out)
            made[root] = (first, again)
        return made[root]
    return get


def test_rollup_backfill_equals_queries_and_reruns_cleanly(spark, root, backfill):
    n, again = backfill(root)
    assert again.count() == n
    for grain in ("minute", "hour", "day"):
        for table, entity in (("chat_channel", "channel"), ("chat_username", "username"),
                              ("live_channel", "channel")):
            name = f"{table}_by_{grain}"
            want = getattr(rollups, name)(spark, root).withColumnRenamed(entity, "name")
            got = again.where(F.col("rollup") == name)
            cols = ["dt", "hours", "minutes"][: {"minute": 3, "hour": 2, "day": 1}[grain]]
            same_rows(got.select(*cols, "name", "count"), want.collect())


@pytest.mark.parametrize("grain,as_of", [("minute", "2025-03-05 21:05:30"),
                                         ("hour", "2025-03-06 00:30:00"),
                                         ("day", "2025-03-06 12:00:00")])
def test_scheduled_rollup_slice_and_rerun(spark, root, tmp_path, backfill, grain, as_of):
    out = str(tmp_path / "rollups")
    fn = getattr(jobs, f"rollup_{grain}_job")
    first = sorted(map(tuple, fn(spark, root, as_of=as_of, out=out).collect()), key=repr)
    second = sorted(map(tuple, fn(spark, root, as_of=as_of, out=out).collect()), key=repr)
    assert first == second
    keys = [r[:5] for r in second]
    assert len(keys) == len(set(keys))
    b = slice_values(grain, as_of)["buckets"]
    cond = F.col("rollup").endswith(f"_by_{grain}")
    for k, v in b.items():
        cond = cond & (F.col(k) == v)
    want = [(r["rollup"].rsplit("_by_", 1)[0],) + tuple(r)[1:]
            for r in backfill(root)[1].where(cond).collect()]
    assert first == sorted(want, key=repr)


def test_rerun_of_an_emptied_slice_leaves_no_rows(spark, root, tmp_path):
    facts, snapshots = chat.facts(spark, root), spark.read.parquet(f"{root}/live_snapshots.parquet")
    run = lambda f, s: jobs.rollup_job(f, s, "day", "2025-03-06 12:00:00", str(tmp_path / "r")).count()
    assert run(facts, snapshots) > 0
    assert run(facts.limit(0), snapshots.limit(0)) == 0


def test_stored_minutes_are_listed_in_one_job(spark, tmp_path):
    """Each hour with many minutes took a listing job of its own."""
    path, limit = str(tmp_path / "minutes"), "spark.sql.sources.parallelPartitionDiscovery.threshold"
    rows = [("2025-03-05" if h else None, h, m, "#a" if m else None, 7) for h in range(4) for m in range(4)]
    schema = jobs._stored_rollup_schema("minute", "channel")
    jobs._store_rollup(spark.createDataFrame(rows, schema), path, "minute")
    spark.conf.set(limit, "3")
    spark.sparkContext.setJobGroup("listing", "")
    try:
        stored = jobs._read_rollup(spark, path, "minute", "channel", "r")
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("listing")) == 1
    finally:
        spark.conf.unset(limit)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    same_rows(stored.drop("rollup"), [dict(zip(stored.columns[1:], row)) for row in rows])


def test_reading_an_empty_or_missing_rollup_gives_no_rows(spark, tmp_path):
    schema = jobs._stored_rollup_schema("minute", "channel")
    jobs._store_rollup(spark.createDataFrame([], schema), str(tmp_path / "empty"), "minute")
    for name in ("empty", "missing"):
        assert jobs._read_rollup(spark, str(tmp_path / name), "minute", "channel", "r").count() == 0


def test_rollup_job_rejects_unknown_grain(spark, root, tmp_path):
    facts = chat.facts(spark, root)
    with pytest.raises(ValueError):
        jobs.rollup_job(facts, facts, "week", "2025-03-05 00:00:00", str(tmp_path))


def test_poller_stores_each_key_once(spark, root, tmp_path):
    out = str(tmp_path / "poller")
    stored = jobs.snapshot_poller_job(spark, root, out=out)
    n = stored.count()
    assert jobs.snapshot_poller_job(spark, root, out=out).count() == n
    want = polls.snapshot_flatten(spark, root).where("viewers >= 10000")
    same_rows(stored, want.collect())
    tracked = spark.read.parquet(f"{out}/tracked_channels").select("ts", "channel")
    same_rows(tracked, polls.tracked_channels(spark, root).collect())


def test_collector_publishes_messages(spark, root, tmp_path):
    out = str(tmp_path / "collector")
    rows = jobs.chat_collector_job(spark, root, out=out)
    same_rows(rows, chat.irc_messages(spark, root).collect())
    jobs.chat_collector_job(spark, root, out=out)
    published = spark.read.parquet(f"{out}/published")
    assert published.count() == rows.count()


def test_report_and_dashboard_jobs(spark, root, tmp_path):
    rep = jobs.epoch_hour_report_job(spark, root, out=str(tmp_path / "rep"))
    assert (rep.where("report = 'engaged_channel'").count()
            == rollups.engaged_channel_report(spark, root).count())
    board = jobs.dashboard_job(spark, root, out=str(tmp_path / "dash"))
    counts = {r["panel"]: r["count"] for r in board.groupBy("panel").count().collect()}
    assert counts["chat_minute"] == 60 and counts["viewer_hour"] == 24
    assert counts["chat_weekday"] == 7
    top = [(r["position"], r["label"], r["value"]) for r in
           board.where("panel = 'top_engaged_channels'").orderBy("position").collect()]
    want = [(r["rank"], r["channel"], r["count"])
            for r in dashboard.top_engaged_channels(spark, root).collect()]
    assert top == want


def test_dashboard_panels_hold_the_rows_of_their_queries(spark, root, tmp_path):
    as_of = dashboard.DEFAULT_BOARD_AS_OF
    stored = {}
    for r in jobs.dashboard_job(spark, root, as_of, out=str(tmp_path / "dash")).collect():
        stored.setdefault(r["panel"], []).append((r["position"], r["label"], r["value"]))
    panels = {"chat_minute": dashboard.chat_minute_series, "chat_hour": dashboard.chat_hour_series,
              "chat_weekday": dashboard.chat_weekday_series}
    for name, query in panels.items():
        assert sorted((p, v) for p, _, v in stored.pop(name)) == sorted(
            (r["slot"], r["count"]) for r in query(spark, root, as_of).collect())
    boards = {"top_engaged_channels": (dashboard.top_engaged_channels, "channel"),
              "top_engaged_users": (dashboard.top_engaged_users, "username"),
              "top_popular_channels": (dashboard.top_popular_channels, "channel")}
    for name, (query, column) in boards.items():
        assert sorted(stored.pop(name, [])) == sorted(
            (r["rank"], r[column], r["count"]) for r in query(spark, root, as_of).collect())
    assert set(stored) == {"viewer_minute", "viewer_hour", "viewer_weekday"}
