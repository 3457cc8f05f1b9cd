"""The last message of each lot, and messages that are decoded once for several uses."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchgate.operators.scan import Step, find_hot_keys, running_fold
from batchgate.plans.common import LotInputs


def test_last_message_of_hot_and_other_lots(spark):
    rows = (spark.range(60).select(
        F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("L"), (F.col("id") % 7).cast("string"))).alias("key"),
        F.lit("t").alias("topic"), F.lit(0).alias("partition_id"), F.col("id").alias("log_offset"),
        F.timestamp_seconds((F.col("id") / 10).cast("int")).alias("created_at")))
    hot = find_hot_keys(rows, rows_per_piece=20)
    assert hot.table is not None
    found = running_fold(rows, hot, Step(sums={"n": F.lit(1)}, ends="final")).where("final").select("key", "log_offset", "n")
    expected = rows.groupBy("key").agg(F.max("log_offset").alias("log_offset"), F.count("*").alias("n"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_kept_messages_are_not_decoded_again(spark, data_dir):
    decoded = LotInputs(spark, f"{data_dir}/sf0.001", keep=True).decoded
    assert all("/messages-" in file for file in decoded.inputFiles())
    assert decoded.count() == LotInputs(spark, f"{data_dir}/sf0.001").decoded.count()
