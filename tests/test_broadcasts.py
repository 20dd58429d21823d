from datetime import datetime, timedelta, timezone

import pytest

from chatpulse.operators import broadcasts, waves
from chatpulse.plans import rollups
from tests import brute
from tests.conftest import same_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)


def after(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def test_broadcasts_equal_row_by_row_model(spark, root):
    same_rows(rollups.broadcast_report(spark, root), brute.broadcasts(root))


def test_games_equal_row_by_row_model(spark, root):
    same_rows(rollups.game_engagement_by_day(spark, root), brute.games(root))


@pytest.mark.parametrize("polls,expected", [
    ([0, 10, 4000], {-1: None, 0: 0, 9.9: 0, 10: 10, 11: 10, 3999: 10, 4000: 4000, 9000: 4000}),
    ([5], {0: None, 5: 5, 6: 5}),
    ([], {0: None}),
])
def test_facts_find_the_latest_poll(spark, polls, expected):
    facts = spark.createDataFrame([(after(m),) for m in expected], "ts timestamp")
    times = spark.createDataFrame([(after(m),) for m in polls], "ts timestamp")
    got = {r["ts"]: r["poll_ts"] for r in broadcasts.with_latest_poll(facts, times).collect()}
    assert got == {r[0]: r[1] for r in spark.createDataFrame(
        [(after(m), after(p)) for m, p in expected.items() if p is not None], "ts timestamp, p timestamp").collect()}


def test_wave_ends_exactly_one_gap_after_its_last_message(spark):
    # Made-up chat: three messages less than an hour apart, then one exactly an hour later.
    sent = [(0, "a"), (59, "b"), (118, "a"), (178, "a")]
    facts = spark.createDataFrame([("copy", after(m), u, "#x") for m, u in sent],
                                  "message string, ts timestamp, username string, channel string")
    rows = waves.repeated_text_waves(facts).collect()
    assert [(r["messages"], r["users"], r["channels"]) for r in rows] == [(3, 2, 1)]


def test_waves_read_chat_once(spark, tmp_path):
    # Made-up chat; the null names are people and channels whose record did not say.
    sent = [("copy", after(0), None, "#x"), ("copy", after(0), "a", None), ("copy", after(50), "a", "#x"), ("", after(1), "b", "#x"),
            ("", after(1), "b", "#x"), ("Copy", after(2), "a", "#x"), (None, after(3), "a", "#x"), (None, after(3), "a", "#x")]
    columns = "message string, ts timestamp, username string, channel string"
    spark.createDataFrame(sent, columns).write.parquet(str(tmp_path / "chat"))
    found = waves.repeated_text_waves(spark.read.schema(columns).parquet(str(tmp_path / "chat")))
    assert not any(str(tmp_path) in file for file in found.inputFiles())
    assert sorted((r["message"], r["messages"], r["users"], r["channels"]) for r in found.collect()) == [("", 2, 1, 1), ("copy", 3, 1, 1)]
