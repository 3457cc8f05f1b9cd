"""Hot lots: splitting lots into time chunks never changes an answer."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from batchgate import conf
from batchgate.jobs import JOBS
from batchgate.operators.timeline import REPORT_COLUMNS
from batchgate.plans import quality
from batchgate.plans.common import LotInputs
from batchgate.plans.sql_checks import all_checks
from tests import model
from tests.helpers import duck_rows, normalize_any, spark_rows
from tests.tables import BASE, write_feeds

FOLD_JOBS = ["completion_reports", "accumulator_changelog", "join_changelog", "load_feed_records",
             "status_count_changes", "blocking_status_records", "lot_state_export", "reused_batch_ids",
             "report_revisions", "latest_reports", "retry_effect_on_reports", "unreported_lots"]
TABLES = ["lot_status", "spc_results", "ncn_results", "cpv_results", "lot_reports", "service_commits"]


@pytest.mark.parametrize("name", FOLD_JOBS)
def test_fold_jobs_equal_sql_when_every_lot_is_split(spark, duck, data_dir, monkeypatch, name):
    root = f"{data_dir}/odd"
    monkeypatch.setattr(conf, "HOT_KEY_ROWS", 3)
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    df = JOBS[name](spark, root)
    assert normalize_any(spark_rows(df), df.columns) == normalize_any(duck_rows(duck, all_checks()[name]),
                                                                      df.columns)


def test_one_lot_with_a_third_of_all_messages(spark, duck, scratch, monkeypatch):
    """A made-up hot lot (a third of the rows, statuses changing its count
    along the way) spread over many chunks equals the plain fold."""
    rng = random.Random(7)
    msgs, seq = [], 0
    for lot in range(60):
        key = f"LT{lot:04d}"
        seq += 1
        msgs.append({"feed": "status", "key": key, "value": json.dumps({"count": "3", "result": "OK"}), "seq": seq})
        for src in rng.sample(["SPC", "NCN", "CPV", "SPC"], 3):
            seq += 1
            msgs.append({"feed": src.lower(), "key": key, "seq": seq,
                         "value": json.dumps({"source": src, "result": rng.choice(["PASS", "FAIL", 1.5, None])})})
    hot = []
    for i in range(len(msgs) // 2):
        seq += 1
        if i % 17 == 0:
            hot.append({"feed": "status", "key": "HOT", "seq": seq,
                        "value": json.dumps({"count": str(i // 17 * 17 + 5), "result": f"R{i}"})})
        else:
            src = rng.choice(["SPC", "NCN", "CPV", "AOI"])
            hot.append({"feed": rng.choice(["spc", "ncn", "cpv"]), "key": "HOT", "seq": seq,
                        "value": json.dumps({"source": src, "result": {"i": i}})})
    everything = msgs + hot
    for m in everything:
        m["created_at"] = BASE + dt.timedelta(minutes=m["seq"])
    root = write_feeds(spark, scratch, everything)
    monkeypatch.setattr(conf, "HOT_KEY_ROWS", 10)
    got = spark_rows(JOBS["completion_reports"](spark, root))
    want = model.report_log(model.load_messages(duck, root))
    assert any(r["batch_id"] == "HOT" for r in want)
    assert normalize_any(got, REPORT_COLUMNS) == normalize_any(want, REPORT_COLUMNS)


def test_only_hot_lots_are_cut_and_bursts_too(spark, scratch, monkeypatch):
    """Made-up lots: one sends all its messages within one millisecond, the others a few each."""
    burst = [{"feed": "spc", "key": "HOT", "value": '{"source":"SPC","result":%d}' % i, "seq": i, "created_at": BASE}
             for i in range(400)]
    other = [{"feed": "status", "key": f"LT{i % 9}", "value": '{"count":"1","result":"m"}', "seq": 1000 + i} for i in range(90)]
    root = write_feeds(spark, scratch, burst + other)
    monkeypatch.setattr(conf, "HOT_KEY_ROWS", 50)
    inputs = LotInputs(spark, root)
    [hot] = inputs.hot_lots.table.collect()
    assert hot.key == "HOT" and len(hot["_cuts"]) >= 5
    offsets = [c.log_offset for c in hot["_cuts"]]
    sizes = [b - a for a, b in zip([1000, *offsets], [*offsets, 1400])]
    assert min(sizes) > 0 and max(sizes) <= 100
    counts = [r.check_count for r in inputs.timeline.where("key = 'HOT'").orderBy("log_offset").collect()]
    assert counts == list(range(1, 401))
    plan = inputs.timeline.where("key <> 'HOT'")._jdf.queryExecution().executedPlan().toString()
    # The other lots: one shuffle by message identity and one by lot; the pieces of the hot lot come from their own table.
    rest = plan[:plan.index("_piece")] if "_piece" in plan else plan
    assert len(re.findall(r"Exchange hashpartitioning\(", rest)) == 2


def test_late_messages_with_small_offset_ranges(spark, data_dir):
    root = f"{data_dir}/odd"
    big = spark_rows(quality.late_messages(spark, root))
    small = spark_rows(quality.late_messages(spark, root, offsets_per_chunk=50))
    cols = ["feed", "partition_id", "log_offset", "behind_ms"]
    assert normalize_any(small, cols) == normalize_any(big, cols)
