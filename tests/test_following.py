import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatpulse.plans import polls, streams
from chatpulse.sources.schemas import STREAM_POLLS
from chatpulse.streaming import following
from chatpulse.streaming.sources import file_stream
from tests.conftest import same_rows


def test_job_issues_the_commands_of_the_whole_history(spark, root, tmp_path):
    for _ in range(2):
        same_rows(streams.follow_channels_job(spark, root, out=str(tmp_path / "f")), polls.membership_changes(spark, root).collect())


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 0, 2)])
def test_late_polls_and_restarts_correct_commands(spark, root, tmp_path, order):
    table = pq.read_table(f"{root}/stream_polls.parquet").sort_by("ts")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    os.makedirs(landing)
    for i, part in enumerate(order):
        # Every fourth poll lands together, and the first ones of each landing come once more with the next.
        rows = table.take(pa.array(range(part, table.num_rows, 4)))
        pq.write_table(pa.concat_tables([rows, table.slice(order[i - 1], 3)]), f"{landing}/part-{i}.parquet")
        stream = file_stream(spark, landing, schema=STREAM_POLLS)
        following.start_following(stream, out, trigger_seconds=None).awaitTermination()
    found = following.commands(spark, out)
    same_rows(found, polls.membership_changes(spark, root).collect())
    followed = set()
    for row in sorted(found.collect(), key=lambda r: (r["ts"], r["action"] == "JOIN")):
        names = set(row["channels"].split(","))
        followed = followed | names if row["action"] == "JOIN" else followed - names
    assert {f"#{name}" for name in spark.read.parquet(f"{out}/current").first()["channels"]} == followed
