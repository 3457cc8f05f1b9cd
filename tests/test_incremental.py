"""Scheduled increments and seeded live jobs continue the report log exactly."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from batchgate.conf import FEED_TABLES
from batchgate.jobs import JOBS
from batchgate.operators.timeline import REPORT_COLUMNS
from batchgate.plans import incremental
from batchgate.sources import tables
from batchgate.streaming import jobs as live_jobs
from tests.helpers import normalize_any, spark_rows

BOUNDS = [dt.datetime(2026, 9, 5), dt.datetime(2026, 9, 12, 6), dt.datetime(2026, 9, 19), dt.datetime(2030, 1, 1)]


def test_increments_union_equals_full_log(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    store = f"{scratch}/store"
    for b in BOUNDS:
        incremental.run_increment(spark, root, store, b)
    got = spark_rows(incremental.report_log(spark, store))
    want = spark_rows(JOBS["completion_reports"](spark, root))
    assert normalize_any(got, REPORT_COLUMNS) == normalize_any(want, REPORT_COLUMNS)


def test_failed_run_is_repeated_without_duplicates(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    store = f"{scratch}/store"
    incremental.run_increment(spark, root, store, BOUNDS[0])
    # the second run stops before committing, then runs again
    incremental.run_increment(spark, root, store, BOUNDS[1], commit=False)
    incremental.run_increment(spark, root, store, BOUNDS[1])
    for b in BOUNDS[2:]:
        incremental.run_increment(spark, root, store, b)
    got = spark_rows(incremental.report_log(spark, store))
    want = spark_rows(JOBS["completion_reports"](spark, root))
    assert len(got) == len(want)
    assert normalize_any(got, REPORT_COLUMNS) == normalize_any(want, REPORT_COLUMNS)


def test_live_job_seeded_from_exported_state(spark, data_dir, scratch):
    """Backfill up to a bound, export the state, run the live job on the rest."""
    root = f"{data_dir}/sf0.001"
    cut = dt.datetime(2026, 9, 14)
    store = f"{scratch}/store"
    early = incremental.run_increment(spark, root, store, cut)
    state_path = f"{store}/state/run_id=1"
    paths = {}
    for feed, table in FEED_TABLES.items():
        late = tables.read_table(spark, root, table).where(F.col("created_at") > F.lit(cut).cast("timestamp"))
        late.write.parquet(f"{scratch}/late/{table}")
        paths[feed] = f"{scratch}/late/{table}"
    live_jobs.start_completion_reports(spark, paths, f"{scratch}/live", f"{scratch}/ckpt",
                                       seed_path=state_path).awaitTermination()
    got = spark_rows(early) + spark_rows(spark.read.parquet(f"{scratch}/live"))
    want = spark_rows(JOBS["completion_reports"](spark, root))
    assert normalize_any(got, REPORT_COLUMNS) == normalize_any(want, REPORT_COLUMNS)
