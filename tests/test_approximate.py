"""Approximate jobs stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from batchgate.jobs import JOBS
from tests.helpers import duck_rows

TABLES = ["lot_status", "spc_results", "ncn_results", "cpv_results", "lot_reports"]


def _views(duck, root):
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_daily_lots_within_error(spark, duck, data_dir, size):
    root = f"{data_dir}/{size}"
    _views(duck, root)
    exact = {(r["d"], r["feed"]): r["n"] for r in duck_rows(duck, """
        SELECT CAST(timezone('UTC', created_at) AS DATE) AS d, feed, count(DISTINCT key) AS n FROM (
            SELECT DISTINCT ON (feed, partition_id, log_offset) * FROM (
                SELECT 'lot_status' AS feed, * FROM lot_status UNION ALL SELECT 'spc_results', * FROM spc_results
                UNION ALL SELECT 'ncn_results', * FROM ncn_results UNION ALL SELECT 'cpv_results', * FROM cpv_results)
            WHERE key IS NOT NULL AND value IS NOT NULL) GROUP BY ALL""")}
    got = {(r.activity_day, r.feed): r.approx_lots for r in JOBS["daily_lots_approx"](spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_latency_quantiles_within_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    lat = JOBS["completion_latency"](spark, root).collect()
    by_day = {}
    for r in lat:
        by_day.setdefault(r.first_report_at.date(), []).append(r.latency_seconds)
    got = {r.report_day: r for r in JOBS["completion_latency_quantiles"](spark, root).collect()}
    assert got.keys() == by_day.keys()
    for day, values in by_day.items():
        values.sort()
        n = len(values)
        assert got[day].lots == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            exact_rank = max(math.ceil(q * n), 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            close_rank = any(abs(rk - exact_rank) <= 0.01 * n for rk in ranks)
            close_value = abs(v - values[exact_rank - 1]) <= 0.05 * abs(values[exact_rank - 1])
            assert close_rank or close_value, (day, q)
