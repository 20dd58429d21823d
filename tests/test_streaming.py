import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chatpulse.operators.rollups import chat_counts
from chatpulse.plans import chat, rollups, streams
from chatpulse.streaming import chat_stream as cs
from chatpulse.streaming import windowed
from chatpulse.streaming.sources import file_stream
from tests.conftest import data_root, same_rows


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "odd")


def land(root, folder, parts=3):
    """Split the landed topic into ``parts`` files (in row order) under ``folder``."""
    table = pq.read_table(f"{root}/chat_topic.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i}.parquet")
    return table, step


def test_stream_equals_batch_after_restart_and_replay(spark, root, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    table, step = land(root, landing)

    def run():
        cs.start_chat_stream(file_stream(spark, landing, max_files_per_trigger=1), out,
                             trigger_seconds=None, chatters=True).awaitTermination()

    run()
    # A replayed range lands again as a new file; the restarted job must not count it twice.
    pq.write_table(table.slice(step, step // 2), f"{landing}/part-replay.parquet")
    run()
    same_rows(cs.archive_scan(spark, out), chat.chat_decode(spark, root).collect())
    for entity in ("channel", "username"):
        want = chat_counts(chat.facts(spark, root), "minute", entity)
        same_rows(cs.minute_counts(spark, out, entity), want.collect())
    exact = {(r["dt"], r["hours"], r["minutes"], r["channel"]): (r["c"], r["m"])
             for r in chat.facts(spark, root).groupBy("dt", "hours", "minutes", "channel")
             .agg(F.count_distinct("username").alias("c"), F.count(F.lit(1)).alias("m"))
             .collect()}
    got = cs.minute_chatters(spark, out).collect()
    assert len(got) == len(exact)
    for r in got:
        c, m = exact[(r["dt"], r["hours"], r["minutes"], r["channel"])]
        assert r["messages"] == m
        assert abs(r["chatters"] - c) <= max(2, 0.05 * c)


def test_windowed_counts_never_exceed_exact(spark, root, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(root, landing)
    windowed.start_windowed_counts(file_stream(spark, landing, 1), "channel", "1 minute",
                                   f"{out}/counts", f"{out}/_ck", None).awaitTermination()
    got = {(r["dt"], r["hours"], r["minutes"], r["channel"]): r["count"]
           for r in windowed.latest_windowed_counts(spark, f"{out}/counts", "channel").collect()}
    exact = {(r["dt"], r["hours"], r["minutes"], r["channel"]): r["count"]
             for r in rollups.chat_channel_by_minute(spark, root).collect()}
    assert got and all(v <= exact[k] for k, v in got.items())


def test_spam_monitor_archives_chat_once(spark, root, tmp_path):
    flags = streams.spam_monitor_job(spark, root, out=str(tmp_path))
    assert {r[0] for r in flags.select("check").distinct().collect()} == {"rate_limit", "repeated"}
    assert [p.parent.relative_to(tmp_path).as_posix() for p in tmp_path.rglob("archive")] == ["_chat"]
