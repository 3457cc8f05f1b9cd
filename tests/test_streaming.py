"""Live jobs equal their batch twins, for any split of the input into
triggers, across restarts from the checkpoint."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from batchgate.conf import FEED_TABLES
from batchgate.jobs import JOBS
from batchgate.operators.timeline import REPORT_COLUMNS
from batchgate.plans.sql_checks import check_sql
from batchgate.sources import tables
from batchgate.sources.keyed_table import KeyedTable
from batchgate.streaming import jobs as live_jobs
from batchgate.streaming import tables as live
from tests.helpers import duck_rows, normalize_any, spark_rows
from tests.tables import BASE, write_feeds


def _split_feeds(spark, root, scratch, cuts):
    """Copy each feed table into `scratch`/<table>/ as one file per created_at range."""
    bounds = [None, *cuts, None]
    for table in FEED_TABLES.values():
        df = tables.read_table(spark, root, table)
        for i in range(len(bounds) - 1):
            lo, hi = bounds[i], bounds[i + 1]
            part = df
            if lo is not None:
                part = part.where(F.col("created_at") >= F.lit(lo).cast("timestamp"))
            if hi is not None:
                part = part.where(F.col("created_at") < F.lit(hi).cast("timestamp"))
            part.coalesce(1).write.parquet(f"{scratch}/stage/{table}/part{i}")
    return len(bounds) - 1


def _publish(scratch, table, i):
    """Move one prepared part into the folder the stream watches (a new file appears)."""
    import glob
    import os
    import shutil
    os.makedirs(f"{scratch}/feeds/{table}", exist_ok=True)
    for f in glob.glob(f"{scratch}/stage/{table}/part{i}/*.parquet"):
        shutil.copy(f, f"{scratch}/feeds/{table}/part{i}.parquet")


def test_stream_reports_equal_batch_in_one_trigger(spark, data_dir):
    root = f"{data_dir}/odd"
    got = spark_rows(live_jobs.stream_completion_reports(spark, root))
    want = spark_rows(JOBS["completion_reports"](spark, root))
    assert normalize_any(got, REPORT_COLUMNS) == normalize_any(want, REPORT_COLUMNS)


@pytest.mark.parametrize("cuts", [["2026-09-08", "2026-09-15", "2026-09-22"]])
def test_stream_reports_across_triggers_and_restarts(spark, data_dir, scratch, cuts):
    root = f"{data_dir}/sf0.001"
    n = _split_feeds(spark, root, scratch, cuts)
    paths = {f: f"{scratch}/feeds/{t}" for f, t in FEED_TABLES.items()}
    sink, ckpt, quarantine = f"{scratch}/reports", f"{scratch}/ckpt", f"{scratch}/quarantine"
    for i in range(n):
        for t in FEED_TABLES.values():
            _publish(scratch, t, i)
        # each run is a fresh start from the same checkpoint
        live_jobs.start_completion_reports(spark, paths, sink, ckpt, quarantine_sink=quarantine).awaitTermination()
    got = spark_rows(spark.read.parquet(sink))
    want = spark_rows(JOBS["completion_reports"](spark, root))
    assert normalize_any(got, REPORT_COLUMNS) == normalize_any(want, REPORT_COLUMNS)
    bad = spark_rows(spark.read.parquet(quarantine))
    want_bad = spark_rows(JOBS["validate_records"](spark, root))
    cols = ["feed", "key", "partition_id", "log_offset", "reason"]
    assert normalize_any(bad, cols) == normalize_any(want_bad, cols)


def test_live_tables_equal_batch_after_split(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    n = _split_feeds(spark, root, scratch, ["2026-09-10", "2026-09-20"])
    paths = {f: f"{scratch}/feeds/{t}" for f, t in FEED_TABLES.items()}
    for i in range(n):
        for t in FEED_TABLES.values():
            _publish(scratch, t, i)
        env = tables.read_feed_streams(spark, paths)
        live.write_updates(live.progress_updates(env), f"{scratch}/progress", f"{scratch}/ckpt_p").awaitTermination()
        live.write_updates(live.accumulator_updates(tables.read_feed_streams(
            spark, {f: paths[f] for f in ("spc", "ncn", "cpv")})), f"{scratch}/acc", f"{scratch}/ckpt_a"
        ).awaitTermination()
    got = live.current_table(spark, f"{scratch}/progress", "key")
    want = JOBS["batch_progress"](spark, root)
    assert normalize_any(spark_rows(got), want.columns) == normalize_any(spark_rows(want), want.columns)
    got = live.current_table(spark, f"{scratch}/acc", "key")
    want = JOBS["batch_accumulator"](spark, root)
    assert normalize_any(spark_rows(got), want.columns) == normalize_any(spark_rows(want), want.columns)


@pytest.mark.parametrize("name,batch_name", [
    ("stream_latest_status", "latest_status"),
    ("stream_publish_reports", "publish_reports"),
    ("stream_completion_reports_seeded", "completion_reports"),
    ("stream_report_audit", "report_audit"),
    ("stream_upsert_latest_reports", "latest_reports"),
    ("stream_validate_records", "validate_records"),
])
def test_live_job_equals_batch(spark, data_dir, name, batch_name):
    root = f"{data_dir}/sf0.001"
    got = getattr(live_jobs, name)(spark, root)
    want = JOBS[batch_name](spark, root)
    assert normalize_any(spark_rows(got), want.columns) == normalize_any(spark_rows(want), want.columns)


def test_report_audit_records_trigger_metrics(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    sink = f"{scratch}/reports"
    live_jobs.start_completion_reports(spark, tables.feed_paths(root), sink, f"{scratch}/ckpt").awaitTermination()
    q = live_jobs.start_report_audit(spark, sink, f"{scratch}/audit", f"{scratch}/audit_ckpt")
    q.awaitTermination()
    reports = spark.read.parquet(sink)
    metrics = spark.read.parquet(f"{scratch}/audit/_metrics").collect()
    outgoing = spark.read.parquet(f"{scratch}/audit/_outgoing")
    assert sum(m.lots_reported for m in metrics) == reports.select("batch_id").distinct().count()
    assert outgoing.distinct().count() == reports.select("batch_id").distinct().count()
    observed = [p.observedMetrics["report_metrics"] for p in q.recentProgress
                if "report_metrics" in (p.observedMetrics or {})]
    assert sum(int(m["reports"]) for m in observed) == reports.count()


def test_published_messages_and_alerts_survive_restarts(spark, scratch):
    """Lots made up for the test: A completes in time, B too late, C never, and only D's message shows that time has passed."""
    def at(hours):
        return BASE + dt.timedelta(hours=hours)

    one, two = '{"count":"1","result":"m"}', '{"count":"2","result":"m"}'
    result = '{"source":"SPC","result":1}'
    triggers = [
        [("status", "A", one, 0), ("spc", "A", result, 1), ("status", "B", two, 0), ("spc", "B", result, 2), ("spc", "C", result, 3)],
        [("spc", "B", result, 30), ("spc", "D", "not json", 26)],
        [("spc", "C", result, 40), ("spc", "D", result, 60)],
        [("spc", "A", result, 90)],
    ]
    paths = {f: f"{scratch}/feeds/{t}" for f, t in FEED_TABLES.items()}
    for table in FEED_TABLES.values():
        os.makedirs(f"{scratch}/feeds/{table}")
    for n, rows in enumerate(triggers):
        root = write_feeds(spark, f"{scratch}/t{n}", [
            {"feed": f, "key": k, "value": v, "created_at": at(h), "log_offset": n * 100 + i} for i, (f, k, v, h) in enumerate(rows)])
        for table in FEED_TABLES.values():
            for i, file in enumerate(glob.glob(f"{root}/{table}.parquet/*.parquet")):
                shutil.copy(file, f"{scratch}/feeds/{table}/{n}-{i}.parquet")
        env = tables.read_feed_streams(spark, paths)
        live_jobs.start_publish_reports(env, f"{scratch}/p", f"{scratch}/messages", quarantine_sink=f"{scratch}/bad").awaitTermination()
        live_jobs.start_overdue_lots(env, f"{scratch}/alerts", f"{scratch}/o").awaitTermination()
    messages = spark.read.parquet(f"{scratch}/messages").orderBy("key").collect()
    assert [(m.key, m.revision, json.loads(m.value)["checkCount"]) for m in messages] == [("A", 1, "1"), ("B", 1, "2")]
    assert [m.key for m in spark.read.parquet(f"{scratch}/p/outgoing").orderBy("key").collect()] == ["A", "B"]
    assert [m.reason for m in spark.read.parquet(f"{scratch}/bad").collect()] == ["invalid_json"]
    alerts = {a.key: (a.received, a.expected) for a in spark.read.parquet(f"{scratch}/alerts").collect()}
    assert alerts == {"B": (1, 2), "C": (1, None), "D": (1, None)}
    assert spark.read.parquet(f"{scratch}/alerts").count() == 3


def test_overdue_lots_equal_sql(spark, duck, data_dir):
    root = f"{data_dir}/odd"
    for t in FEED_TABLES.values():
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    df = live_jobs.stream_overdue_lots(spark, root)
    assert normalize_any(spark_rows(df), df.columns) == normalize_any(duck_rows(duck, check_sql("stream_overdue_lots")), df.columns)


def test_keyed_table_keeps_the_newest_row(spark, scratch):
    table, want = KeyedTable(spark, f"{scratch}/t", "k", buckets=3), {}
    for version in range(1, 20):
        rows = [(f"k{version * i % 11}", version) for i in range(1, 4)]
        rows = list({k: (k, v) for k, v in rows}.values())
        table.upsert(spark.createDataFrame(rows, "k string, v int"), version)
        table.upsert(spark.createDataFrame([("never", 0)], "k string, v int"), version)
        want |= dict(rows)
        if version == 9:
            then = dict(want)
            assert {r.k: r.v for r in table.read(before=10).collect()} == then
    assert {r.k: r.v for r in KeyedTable(spark, f"{scratch}/t", "k", buckets=3).read().collect()} == want


def test_topic_columns(spark):
    """A made-up row with the columns of the Kafka source."""
    row = spark.createDataFrame([(b"LT1", b"{}", "t", 3, 7, BASE, 0)],
                                "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    assert tables.from_kafka(row).schema.names == tables.MESSAGE_COLUMNS
    assert tables.from_kafka(row).collect() == [("LT1", "{}", "t", 3, 7, BASE, 0)]
