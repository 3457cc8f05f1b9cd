"""The report log equals a plain-Python fold of the same messages."""

from __future__ import annotations

import pytest

from batchgate import conf
from batchgate.operators.timeline import REPORT_COLUMNS
from batchgate.plans import completion
from batchgate.plans.common import LotInputs
from tests import model
from tests.helpers import normalize, spark_rows

JSON_COLS = ("spc_result", "ncn_result", "cpv_result", "mes_result")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_log_matches_fold(spark, duck, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = spark_rows(completion.completion_reports(spark, root))
    want = model.report_log(model.load_messages(duck, root))
    assert len(got) == len(want)
    assert normalize(got, REPORT_COLUMNS, JSON_COLS) == normalize(want, REPORT_COLUMNS, JSON_COLS)


@pytest.mark.parametrize("rows_per_piece, max_hot_keys", [(3, 100_000), (2, 5)])
def test_cutting_hot_lots_gives_the_same_log(spark, data_dir, monkeypatch, rows_per_piece, max_hot_keys):
    """Cutting every lot with more than a few messages changes nothing, whether their table is broadcast or shuffled."""
    root = f"{data_dir}/odd"
    plain = spark_rows(LotInputs(spark, root).reports)
    monkeypatch.setattr(conf, "HOT_KEY_ROWS", rows_per_piece)
    monkeypatch.setattr(conf, "MAX_BROADCAST_HOT_KEYS", max_hot_keys)
    inputs = LotInputs(spark, root)
    assert inputs.hot_lots.table.count() > 5
    assert normalize(spark_rows(inputs.reports), REPORT_COLUMNS, JSON_COLS) == normalize(plain, REPORT_COLUMNS, JSON_COLS)
