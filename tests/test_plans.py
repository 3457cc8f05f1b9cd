"""Physical plans keep the work on the JVM, prune columns and shuffle little."""

from __future__ import annotations

import re

import pytest

from batchgate.jobs import JOBS


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_batch_jobs_run_no_python(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas", plan)


def test_report_log_scans_prune_and_push_filters(spark, data_dir):
    plan = _plan(JOBS["completion_reports"](spark, f"{data_dir}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 4
    for s in scans:
        assert "timestamp_type" not in s
        assert "isnotnull(key" in s and "isnotnull(value" in s


def test_report_log_shuffles_messages_twice_at_most(spark, data_dir):
    """One exchange de-copies by message identity, one groups lots; nothing else
    moves whole messages when no lot is hot."""
    plan = _plan(JOBS["completion_reports"](spark, f"{data_dir}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 2, exchanges


@pytest.mark.parametrize("name", ["stuck_batches", "reported_then_diverged", "pending_batch_aging", "completion_latency",
                                  "check_turnaround", "report_revisions", "completion_rate_daily"])
def test_lot_tables_read_each_feed_once(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, f"{data_dir}/sf0.001"))
    assert plan.count("FileScan parquet") == 4
