"""Aggregates by lot shuffle and sort messages once, copies included."""

from __future__ import annotations

import pytest

from batchgate.jobs import JOBS


@pytest.mark.parametrize("name", ["batch_progress", "pending_batch_aging", "blocking_status_records"])
def test_messages_are_shuffled_and_sorted_once(spark, data_dir, name):
    plan = JOBS[name](spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Exchange hashpartitioning"), plan.count("- Sort [") + plan.count("+- *Sort [")) == (1, 1), plan
