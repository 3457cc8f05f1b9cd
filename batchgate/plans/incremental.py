"""Scheduled batch runs that extend the report log from saved per-lot state.

A store folder holds, per committed run n:

* ``reports/run_id=n`` - the reports found by run n;
* ``state/run_id=n``   - the complete lot-state table after run n;
* ``runs/run_id=n``    - the commit record (upper bound on created_at).

Run n takes the messages with previous bound < created_at <= its bound
(sink copies share created_at, so copies always fall into the same run),
starts each of their lots from the state saved by run n-1, and writes its
reports and the new state, then its commit record.  Readers see committed
runs only.  A run that fails before committing is simply repeated: it gets
the same run id and overwrites its own folders, so nothing is lost or
duplicated.

The new state rewrites the lot-state table once per run (lots untouched by
the run are carried over by an anti-join on the run's lots).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators import timeline
from batchgate.plans.common import LotInputs
from batchgate.plans.completion import lot_state
from batchgate.session import work_folder
from batchgate.sources import tables
from batchgate.streaming.completion import REPORT_SCHEMA

RUN_SCHEMA = "run_id INT, upper_bound_micros BIGINT, committed_at TIMESTAMP"


def committed_runs(spark: SparkSession, store: str) -> list[tuple[int, int]]:
    """(run_id, upper bound in epoch microseconds) of committed runs, oldest first."""
    try:
        rows = spark.read.schema(RUN_SCHEMA).parquet(f"{store}/runs").select("run_id", "upper_bound_micros").collect()
    except Exception as e:  # no run committed yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return []
        raise
    return sorted((r.run_id, r.upper_bound_micros) for r in rows)


def report_log(spark: SparkSession, store: str) -> DataFrame:
    """All reports of committed runs."""
    runs = [r for r, _ in committed_runs(spark, store)]
    paths = [f"{store}/reports/run_id={r}" for r in runs]
    if not paths:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.option("basePath", f"{store}/reports").parquet(*paths).drop("run_id")


def run_increment(spark: SparkSession, root: str, store: str, upper_bound: dt.datetime | int,
                  commit: bool = True) -> DataFrame:
    """Run the next increment up to `upper_bound` (datetime in UTC or epoch
    microseconds) and return its reports (read back from the store)."""
    bound = upper_bound if isinstance(upper_bound, int) else _micros(upper_bound)
    runs = committed_runs(spark, store)
    prev_id, prev_bound = runs[-1] if runs else (0, None)
    if prev_bound is not None and bound <= prev_bound:
        raise ValueError("upper bound must rise from run to run")
    run_id = prev_id + 1

    env = tables.read_feeds(spark, root)
    # Compared with literals, so that files and row groups outside the window are passed over.
    window = F.col("created_at") <= F.timestamp_micros(F.lit(bound))
    if prev_bound is not None:
        window = window & (F.col("created_at") > F.timestamp_micros(F.lit(prev_bound)))
    inputs = LotInputs(spark, root, envelope=env.where(window), keep=True)
    prev_state = spark.read.parquet(f"{store}/state/run_id={prev_id}") if runs else None
    run_keys = inputs.usable.select("key").distinct()
    seeds = prev_state.join(run_keys, "key", "left_semi") if prev_state is not None else None
    steps = work_folder(spark, "timeline")
    timeline.reports_and_states(timeline.lot_timeline(inputs.usable, inputs.hot_lots, seeds=seeds)).write.parquet(steps)
    tl = spark.read.parquet(steps)
    reports = timeline.report_log(tl)
    reports.write.mode("overwrite").parquet(f"{store}/reports/run_id={run_id}")

    run_state = timeline.lot_state_of(tl)
    if prev_state is not None:
        carried = prev_state.join(run_keys, "key", "left_anti")
        new_state = carried.unionByName(run_state)
    else:
        new_state = run_state
    new_state.write.mode("overwrite").parquet(f"{store}/state/run_id={run_id}")
    if commit:
        record = spark.createDataFrame([(run_id, bound, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                                       RUN_SCHEMA)
        record.write.mode("overwrite").parquet(f"{store}/runs/run_id={run_id}")
    return spark.read.parquet(f"{store}/reports/run_id={run_id}")


def _micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return int(ts.timestamp() * 1_000_000)


def incremental_completion_reports(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """The report log built by `runs` scheduled increments over the stored
    feeds (bounds evenly spaced over the data's time span)."""
    lo, hi = (tables.read_feeds(spark, root)
              .agg(F.min(F.unix_micros("created_at")), F.max(F.unix_micros("created_at"))).first())
    store = work_folder(spark, "incremental_completion_reports")
    if lo is None:
        return report_log(spark, store)
    step = max((hi - lo) // runs, 1)
    bounds = [lo + step * i for i in range(1, runs)] + [hi]
    for b in bounds:
        run_increment(spark, root, store, b)
    return report_log(spark, store)


def export_lot_state(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the per-lot state after all stored messages to `path` (the seed
    of a live job, see `streaming.jobs.start_completion_reports`)."""
    lot_state(LotInputs(spark, root)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
