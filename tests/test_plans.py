"""Physical plans: filters reach the scan, columns are pruned, top-n stays distributed."""

import contextlib
import io
import os

import pytest

from chatpulse.operators import rollups as ro
from chatpulse.plans import chat, dashboard, rollups
from chatpulse.streaming import chat_stream as cs
from chatpulse.streaming.sources import file_stream
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_time_range_reaches_the_scan(spark, root):
    text = plan(dashboard.chat_minute_series(spark, root))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text
    assert "value" not in text.split("ReadSchema:")[1].splitlines()[0]


def test_only_needed_columns_are_read(spark, root):
    text = plan(rollups.chat_channel_by_hour(spark, root))
    schema = text.split("ReadSchema:")[1].splitlines()[0]
    assert "topic" not in schema
    assert "value" in schema


def test_leaderboards_do_not_sort_everything(spark, root):
    assert "TakeOrderedAndProject" in plan(dashboard.top_engaged_channels(spark, root))
    assert "WindowGroupLimit" in plan(dashboard.hourly_channel_leaderboard(spark, root))


def test_batch_rollups_run_without_python(spark, root):
    for df in (rollups.chat_channel_by_minute(spark, root), rollups.live_channel_by_day(spark, root),
               rollups.chatters_by_channel_hour(spark, root), chat.chat_bad_records(spark, root)):
        text = plan(df)
        assert "Python" not in text and "Pandas" not in text


def test_archive_slices_prune_partitions(spark, root, tmp_path):
    out = str(tmp_path / "chat")
    cs.start_chat_stream(file_stream(spark, f"{root}/chat_topic.parquet"), out,
                         trigger_seconds=None).awaitTermination()
    archive = cs.archive_scan(spark, out)
    sliced = ro.slice_filter(archive, {"dt": "2025-03-05", "hours": 21})
    text = plan(ro.chat_counts(sliced, "hour", "channel"))
    assert "PartitionFilters: [isnotnull(dt" in text and "(dt#" in text


def test_batches_read_only_their_hours_of_the_archive(spark, tmp_path):
    stored = spark.range(48).selectExpr("id as offset", "'2025-03-03' as dt", "cast(id % 24 as int) as hours")
    stored.write.partitionBy("dt", "hours").parquet(str(tmp_path / "archive"))
    archive = spark.read.schema("offset long, dt string, hours int").parquet(str(tmp_path / "archive"))
    batch = spark.createDataFrame([("2025-03-03", 5), ("2025-03-03", 7), ("2025-03-04", 5), (None, None)], "dt string, hours int")
    found = archive.where(cs.within_hours(batch))
    assert {r.hours for r in found.collect()} == {5, 7}
    partition_filters = plan(found).split("PartitionFilters:")[1].split("\n")[0]
    assert "2025-03-03" in partition_filters and "hours" in partition_filters
    assert archive.where(cs.within_hours(batch.limit(0))).count() == 0
