import os

import pytest
from pyspark.sql import functions as F

from chatpulse.plans import chat, jobs, rollups, stored, streams
from chatpulse.streaming import chat_stream as cs
from chatpulse.streaming import counts
from chatpulse.streaming.sources import file_stream
from tests import brute
from tests.conftest import data_root, same_rows
from tests.test_streaming import land


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "odd")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def stream(spark, landing, out, **options):
    cs.start_chat_stream(file_stream(spark, landing, max_files_per_trigger=1), out,
                         trigger_seconds=None, **options).awaitTermination()


@pytest.mark.parametrize("stopped_in", [None, "switch_slots", "empty_unused_slots"])
def test_compaction_survives_a_stop_and_counting_goes_on(spark, root, tmp_path, monkeypatch, stopped_in):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(root, landing, parts=3)
    later = f"{tmp_path}/later.parquet"
    os.rename(f"{landing}/part-2.parquet", later)
    stream(spark, landing, out)
    before = rows_of(cs.minute_counts(spark, out, "channel"))
    assert cs.stored_counts(spark, out, "channel").count() > len(before)

    if stopped_in:
        real, calls = getattr(counts, stopped_in), []

        def stop(*args):
            calls.append(args)
            if stopped_in == "switch_slots" or len(calls) == 2:
                raise KeyboardInterrupt
            return real(*args)

        with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
            patched.setattr(counts, stopped_in, stop)
            cs.compact_counts(spark, out)
        assert rows_of(cs.minute_counts(spark, out, "channel")) == before
    for _ in range(2):
        cs.compact_counts(spark, out)
        assert cs.stored_counts(spark, out, "channel").count() == len(before)
        assert rows_of(cs.minute_counts(spark, out, "channel")) == before

    os.rename(later, f"{landing}/part-2.parquet")
    stream(spark, landing, out)
    same_rows(cs.minute_counts(spark, out, "username"), rollups.chat_username_by_minute(spark, root).collect())


def test_stream_compacts_between_its_micro_batches(spark, root, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(root, landing, parts=3)
    stream(spark, landing, out, compact_every=2, chatters=True)
    same_rows(cs.minute_counts(spark, out, "channel"), rollups.chat_channel_by_minute(spark, root).collect())
    assert cs.minute_chatters(spark, out).count() == cs.minute_counts(spark, out, "channel").count()


def test_compacted_counts_are_stored_once(spark, root, tmp_path):
    found = streams.count_compaction_job(spark, root, out=str(tmp_path / "c"))
    for entity in ("channel", "username"):
        want = brute.counts(brute.facts(root), "minute", entity)
        same_rows(found.where(F.col("rollup") == f"chat_{entity}_minute").drop("rollup"),
                  [{**{k: v for k, v in r.items() if k != entity}, "name": r[entity]} for r in want])


def test_repair_corrects_only_what_late_chat_made_stale(spark, root, tmp_path):
    out = str(tmp_path / "r")
    count, missed = brute.missed_counts(brute.facts(root))
    want = [dict(zip(("rollup", "dt", "hours", "name"), k), missed=m, count=count[k]) for k, m in missed.items() if m]
    assert want
    same_rows(stored.rollup_repair_job(spark, root, out=out), want)
    read = spark.read.schema("username string, count long, dt string, hours int")
    table = read.parquet(f"{out}/chat_username_by_hour")
    same_rows(table, rollups.chat_username_by_hour(spark, root).collect(), ["dt", "hours", "username", "count"])

    # A count that isn't stale stays as it is, whatever it says.
    from chatpulse.sources.sinks import overwrite_partitions
    hour = table.where("dt = '2025-03-05' and hours = 20").withColumn("count", F.col("count") + 1000).select(table.columns)
    fresh = {(r["dt"], r["hours"], r["username"]) for r in hour.collect()} - {k[1:] for k, m in missed.items() if m and k[0] == "chat_username"}
    overwrite_partitions(hour, f"{out}/chat_username_by_hour", ["dt", "hours"])
    same_rows(stored.rollup_repair_job(spark, root, out=out), want)
    after = {(r["dt"], r["hours"], r["username"]): r["count"] for r in read.parquet(f"{out}/chat_username_by_hour").collect()}
    assert after == {k[1:]: n + 1000 * (k[1:] in fresh) for k, n in count.items() if k[0] == "chat_username"}


def test_archive_rollup_reads_one_hour_and_sees_late_chat(spark, root, tmp_path):
    as_of, out = "2025-03-05 21:30:00", str(tmp_path / "a")
    want = rows_of(jobs.rollup_hour_job(spark, root, as_of, out=str(tmp_path / "raw")))
    assert want
    for _ in range(2):
        assert rows_of(stored.archive_rollup_hour_job(spark, root, as_of, out=out)) == want
    from chatpulse.operators.rollups import slice_filter
    scan = slice_filter(cs.archive_scan(spark, f"{out}/chat"), {"dt": "2025-03-05", "hours": 20})
    assert {f.split("/dt=")[1].rsplit("/", 1)[0] for f in scan.select("offset").inputFiles()} > {"2025-03-05/hours=20"}
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "(hours" in plan.split("PartitionFilters")[1]


def test_stored_dashboard_shows_the_same_panels_but_for_open_buckets(spark, root, tmp_path):
    out = str(tmp_path / "d")
    for as_of in ("2025-03-05 22:10:00", "2025-03-04 00:00:00", "2025-03-09 23:10:00"):
        want = {(r["panel"], r["position"]): (r["label"], r["value"])
                for r in jobs.dashboard_job(spark, root, as_of, out=str(tmp_path / "raw")).collect()}
        for (panel, position), (label, _) in list(want.items()):
            if panel in ("chat_hour", "viewer_hour") and label == f"{as_of[:13]}:00":
                want[panel, position] = (label, -1)
            if panel in ("chat_weekday", "viewer_weekday") and position == brute.parse(as_of).weekday():
                want[panel, position] = (label, -1)
        got = stored.stored_dashboard_job(spark, root, as_of, out=out)
        assert {(r["panel"], r["position"]): (r["label"], r["value"]) for r in got.collect()} == want


def test_refresh_computes_only_missing_and_stale_slices(spark, root, tmp_path, monkeypatch):
    out, as_of = str(tmp_path / "s"), "2025-03-05 22:10:00"
    facts, popular = chat.facts(spark, root), rollups.popular(spark, root)
    late = F.col("offset") % 3 == 0
    written = []
    real = stored.overwrite_partitions
    monkeypatch.setattr(stored, "overwrite_partitions",
                        lambda df, path, by: (written.append((os.path.basename(path), df.select("dt", *[c for c in by if c != "dt"]).distinct().count())), real(df, path, by)))
    one_hour = (F.col("dt") == "2025-03-04") & (F.col("hours") == 9)
    stored.refresh_rollups(facts.where(~(late & one_hour)), popular, as_of, out)
    written.clear()
    stored.refresh_rollups(facts, popular, as_of, out)
    assert dict(written)["chat_channel_by_hour"] == 1 and dict(written)["chat_channel_by_day"] == 1
    written.clear()
    stored.refresh_rollups(facts, popular, as_of, out)
    assert not written
