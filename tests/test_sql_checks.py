"""Every job with a SQL statement of its result equals that statement run by DuckDB."""

from __future__ import annotations

import pytest

from batchgate.jobs import JOBS
from batchgate.plans.sql_checks import all_checks
from tests.helpers import duck_rows, normalize_any, spark_rows

TABLES = ["lot_status", "spc_results", "ncn_results", "cpv_results", "lot_reports", "service_commits"]
CHECKS = all_checks()


def _duck_for(duck, root):
    for t in TABLES:
        duck.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS.keys() & JOBS.keys()))
def test_job_equals_sql(spark, duck, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    df = JOBS[name](spark, root)
    got = spark_rows(df)
    want = duck_rows(_duck_for(duck, root), CHECKS[name])
    cols = df.columns
    assert sorted(want[0].keys()) == sorted(cols) if want else True
    assert len(got) == len(want)
    assert normalize_any(got, cols) == normalize_any(want, cols)
