"""Hard negatives against scores of all pairs, over vectors made up for the test."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchgate.llm import hard_negatives as module
from batchgate.llm.hard_negatives import hard_negatives, pairs_above

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def plain(rows, anchors):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in kept:
        if a % anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, m) for i, m, w in kept if len(w) == len(v))
        for s, p, _ in [x for x in scores if x[2] == label and x[1] != a][:5]:
            fits = [(t, i) for t, i, m in scores if m != label and 80 * -s <= 100 * -t <= 100 * -s][:5]
            out += [(a, p, k, i, -s, -t) for k, (t, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """A third of the vectors points one way, some are equal, and some are zero or hold no usable numbers."""
    rng = np.random.default_rng(4)
    v = rng.normal(size=(700, 20)) * np.linspace(2, 0.1, 20)
    v[::3] += 3 * v[0]
    v[50:60] = v[50]
    v = v / np.linalg.norm(v, axis=1)[:, None]
    v[100] = 0
    rows = [(i, int(rng.integers(4)), [float(np.float32(c)) for c in x], "x") for i, x in enumerate(v)]
    nan, inf = float("nan"), float("inf")
    return rows + [(1000, None, [1.0] * 20, "x"), (1010, 1, None, "x"), (1020, 1, [None] + [1.0] * 19, "x"), (1030, 1, [nan] * 20, "x"),
                   (1040, 1, [inf] * 20, "x"), (1050, 2, [0.5, 0.5], "x"), (1051, 2, [0.5, 0.25], "x"), (1052, 3, [0.5, 0.2], "x"), (None, 1, [1.0] * 20, "x")]


@pytest.mark.parametrize("pack", [16_384, 40])
def test_negatives_equal_all_pairs(spark, rows, monkeypatch, pack):
    monkeypatch.setattr(module, "PACK", pack)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == plain(rows, 10)


def test_one_row_and_none(spark):
    for rows in ([], [(0, 1, [1.0], "x")]):
        assert hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).count() == 0


def test_thresholds_lose_no_pair():
    rng = np.random.default_rng(1)
    rows, anchors = np.floor(rng.normal(size=(300, 37)) * 50), np.floor(rng.normal(size=(20, 37)) * 50)
    products = rows @ anchors.T
    for share in (0.2, 0.5, 0.9, 1.1, -1.0):
        least = products.max(axis=0) * share
        row, anchor, score = pairs_above(rows, anchors, least)
        found = set(zip(row.tolist(), anchor.tolist()))
        assert found == set(zip(*(x.tolist() for x in np.nonzero(products >= least)))) and (score == products[row, anchor]).all()
