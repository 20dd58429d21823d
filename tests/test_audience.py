from datetime import datetime, timedelta, timezone

import pytest

from chatpulse.operators import audience, highlights, waves
from chatpulse.plans import audience as plans
from tests import brute
from tests.conftest import same_rows

NOON = datetime(2025, 3, 3, 12, tzinfo=timezone.utc)
FACTS = "partition int, offset long, ts timestamp, dt string, username string, channel string, message string"


def chat(spark, sent):
    """Made-up chat: (minutes after noon, username, channel, message)."""
    rows = [(0, i, NOON + timedelta(minutes=m), (NOON + timedelta(minutes=m)).strftime("%Y-%m-%d"), *rest) for i, (m, *rest) in enumerate(sent)]
    return spark.createDataFrame(rows, FACTS)


@pytest.mark.parametrize("query,model", [
    (plans.audience_flow, brute.flow), (plans.chatter_retention, brute.retention), (plans.chat_highlights, brute.highlights)])
def test_queries_equal_row_by_row_models(spark, root, query, model):
    same_rows(query(spark, root), model(brute.facts(root)))


def test_more_highlights_equal_row_by_row_model(spark, root):
    found = brute.highlights(brute.facts(root), factor=1.5, least=2)
    assert found
    same_rows(plans.chat_highlights(spark, root, factor=1.5, min_messages=2), found)


def test_readable_chat_is_replaced_by_a_rerun(spark, root, tmp_path):
    expected = brute.readable(brute.facts(root))
    for _ in range(2):
        found = plans.readable_chat_job(spark, root, out=str(tmp_path))
        same_rows(found, expected)
    row = expected[0]
    stored = spark.read.parquet(str(tmp_path)).where(f"dt = '{row['dt']}'").where(f"channel = '{row['channel']}'")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "EqualTo(channel," in plan


def test_readable_chat_reads_messages_without_copies_once(spark):
    sent = [(0, "al", "#a", "x"), (0.5, "bo", "#a", "x"), (0.5, "bo", "#a", "x"), (1.5, "al", "#a", "x"), (0.5, "al", "#b", "x"),
            (7, "al", "#a", ""), (7.9, "al", "#a", ""), (50, "bo", "#a", "X")]
    shown = waves.shown_once(chat(spark, sent))
    plan = shown._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([line for line in plan if "FileScan" in line and "_near" in line]) == 1
    got = sorted((r["channel"], r["message"], r["username"], r["copies"], r["users"]) for r in shown.collect())
    assert got == [("#a", "", "al", 2, 1), ("#a", "X", "bo", 1, 1), ("#a", "x", "al", 1, 1), ("#a", "x", "al", 3, 2), ("#b", "x", "al", 1, 1)]


def test_moves_between_channels(spark):
    facts = chat(spark, [(0, "al", "#a", "x"), (10, "al", "#a", "x"), (20, "al", "#b", "x"), (30, "al", "#a", None), (150, "al", "#c", "x"),
                         (30, None, "#b", "x"), (25, "al", None, "x"), (210, "al", "#d", "x")])
    assert sorted(map(tuple, audience.audience_flow(facts).collect())) == [("2025-03-03", "#a", "#b", 1, 1), ("2025-03-03", "#b", "#a", 1, 1)]


def test_people_come_back_after_a_day(spark):
    facts = chat(spark, [(0, "al", "#a", "x"), (0, "bo", "#a", "x"), (2 * 1440, "al", "#a", "x"), (1440, "al", "#b", "x")])
    days = ["2025-03-05", "2025-03-03", "2025-03-04"]
    got = sorted(map(tuple, audience.chatter_retention(facts, days).where("channel = '#a'").collect()))
    assert [row[2:] for row in got] == [("2025-03-03", 2, 2), ("2025-03-04", 2, 0), ("2025-03-05", 2, 1)]


def test_highlight_across_midnight(spark):
    burst = [(719 + i / 20, f"u{i % 3}", "#a", "b" if i % 2 else "a") for i in range(40)]
    row, = highlights.chat_highlights(chat(spark, burst), factor=1).collect()
    assert (row.minutes, row.messages, row.chatters, row.top_message) == (2, 40, 3, "a")


def test_no_chat(spark):
    none = chat(spark, [])
    for found in (audience.audience_flow(none), audience.chatter_retention(none, []), highlights.chat_highlights(none), waves.shown_once(none)):
        assert found.count() == 0
