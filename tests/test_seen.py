"""Live jobs know the messages that they have taken, without a state row for each."""

from __future__ import annotations

import pytest

from batchgate.conf import FEED_TABLES
from batchgate.sources import tables
from batchgate.streaming import jobs as live_jobs
from batchgate.streaming import tables as live
from batchgate.streaming.seen import SeenMessages
from tests.tables import write_feeds


def test_seen_offsets(spark, scratch):
    """Made-up offsets on both sides of the ends of a bitmap."""
    def messages(*offsets):
        return spark.createDataFrame([("t", 0, o) for o in offsets], "table string, partition_id int, log_offset long")

    seen, first, second = SeenMessages(spark, f"{scratch}/seen"), [0, 1, 9, 32768, 70000], [2, 32769, 70001]
    assert seen.unseen(messages(*first), 1).count() == 5
    seen.add(messages(*first, *first), 1)
    assert sorted(r.log_offset for r in seen.unseen(messages(*first, *second), 2).collect()) == second
    seen.add(messages(*second), 2)
    assert [r.log_offset for r in seen.unseen(messages(*first, *second, 3), 3).collect()] == [3]
    assert sorted(r.log_offset for r in seen.unseen(messages(*first, *second), 2).collect()) == second


@pytest.mark.parametrize("job", ["reports", "accumulator"])
def test_live_jobs_keep_no_state_row_a_message(spark, scratch, job):
    """One lot, made up for the test, whose result was landed twice."""
    result = {"feed": "spc", "key": "A", "value": '{"source":"SPC","result":1}', "seq": 2}
    root = write_feeds(spark, f"{scratch}/in", [{"feed": "status", "key": "A", "value": '{"count":"1","result":"m"}'}, result, result])
    if job == "reports":
        query = live_jobs.start_completion_reports(spark, tables.feed_paths(root), f"{scratch}/out", f"{scratch}/checkpoint")
    else:
        messages = tables.read_feed_streams(spark, {"spc": f"{root}/{FEED_TABLES['spc']}.parquet"})
        query = live.write_updates(live.accumulator_updates(messages), f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    found = (live_jobs.read_reports(spark, f"{scratch}/out") if job == "reports" else live.current_table(spark, f"{scratch}/out"))
    assert [r.check_count for r in found.collect()] == [1]
    assert all(not p["stateOperators"] for p in query.recentProgress)
