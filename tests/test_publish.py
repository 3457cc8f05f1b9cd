"""Report messages round-trip exactly through the report-topic decoder."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from batchgate.jobs import JOBS
from batchgate.plans import published
from batchgate.sources import tables
from tests.helpers import normalize_any, spark_rows


def test_publish_then_replay_round_trip(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    log = JOBS["completion_reports"](spark, root)
    messages = JOBS["publish_reports"](spark, root)
    # land the messages like the report topic dump (offsets made up) and read them back
    landed = (messages.withColumn("topic", F.lit("qc.lot-reports")).withColumn("partition_id", F.lit(0))
              .withColumn("log_offset", F.monotonically_increasing_id())
              .join(log.select(F.col("batch_id").alias("key"), "revision", "created_at"), ["key", "revision"])
              .withColumn("timestamp_type", F.lit(0)))
    landed.select(*tables.MESSAGE_COLUMNS).write.parquet(f"{scratch}/lot_reports.parquet")
    back = published.replay_reports(spark, scratch)
    cols = ["batch_id", "check_count", "spc_result", "ncn_result", "cpv_result", "mes_result", "event"]
    assert normalize_any(spark_rows(back), cols) == normalize_any(spark_rows(log), cols)
    assert spark_rows(back.where(~F.col("parsed") | (F.col("payload_batch_id") != F.col("batch_id")))) == []


def test_message_shape(spark, data_dir):
    rows = spark_rows(JOBS["publish_reports"](spark, f"{data_dir}/sf0.001"))
    assert rows
    for r in rows:
        obj = json.loads(r["value"])
        assert obj["batch_id"] == r["key"] and obj["event"] == "completed"
        assert isinstance(obj["checkCount"], str) and obj["checkCount"].isdigit()
        assert set(obj) <= {"batch_id", "spcResult", "ncnResult", "cpvResult", "checkCount", "mesResult", "event"}
