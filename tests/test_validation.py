"""Payload validation: the first failing reason per message, and strict mode."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from batchgate.jobs import JOBS
from batchgate.operators import records
from batchgate.plans.common import LotInputs
from batchgate.plans.reports import json_differs
from tests.tables import write_feeds

# Payloads made up for the test, one per rule and edge case.
CASES = [
    ("spc", "not json", "invalid_json"),
    ("spc", "[1]", "invalid_json"),
    ("spc", '"str"', "invalid_json"),
    ("spc", "", "invalid_json"),
    ("spc", '{"source":"SPC","result":"a"} x', "invalid_json"),
    ("spc", '{"source":"SPC","result":"a"}]}', "invalid_json"),
    ("spc", '{"source":"SPC","result":"a"}}', "invalid_json"),
    ("spc", '{"source":"SPC","result":"PA', "invalid_json"),
    ("spc", '{"result":"a"}', "missing_source"),
    ("spc", '{"source":"SPC"}', "missing_result"),
    ("spc", '{"source":"OTHER"}', None),
    ("spc", '{"source":null}', None),
    ("spc", '{"source":"spc"}', None),
    ("spc", '{"source":3}', None),
    ("spc", '{"source":"SPC","result":{"v":[1]},"x":1}', None),
    ("spc", "{source:'SPC',result:'a'}", "invalid_json"),
    ("spc", ' \n{"source":"SPC","result":"a"}\n ', None),
    ("status", '{"result":"m"}', "bad_count"),
    ("status", '{"count":3,"result":"m"}', "bad_count"),
    ("status", '{"count":" 3","result":"m"}', "bad_count"),
    ("status", '{"count":"3\\n","result":"m"}', "bad_count"),
    ("status", '{"count":"2147483648","result":"m"}', "bad_count"),
    ("status", '{"count":"-2147483648","result":"m"}', None),
    ("status", '{"count":"1.5","result":"m"}', "bad_count"),
    ("status", '{"count":"three","result":"m"}', "bad_count"),
    ("status", '{"count":"+03","result":"m"}', None),
    ("status", '{"count":"3"}', "missing_result"),
    ("status", '{"count":"3","result":null}', None),
    ("spc", '{"source":"SPC","result":NaN}', "invalid_json"),
    ("spc", '{"source":"SPC","result":Infinity}', "invalid_json"),
    ("spc", '{"source":"SPC","result":-INF}', "invalid_json"),
    ("spc", '{"source":"SPC","result":1,"x":{"y":NaN}}', "invalid_json"),
    ("spc", '{"source":"SPC","result":{"a":1,"a":2}}', None),
    ("spc", '{"source":{"a":1,"a":2}}', None),
    ("spc", '{"source":"SPC","result":1e400}', None),
]


def test_reasons(spark, scratch):
    msgs = [{"feed": f, "key": f"K{i}", "value": v, "seq": i + 1} for i, (f, v, _) in enumerate(CASES)]
    root = write_feeds(spark, scratch, msgs)
    got = {r.key: r.reason for r in JOBS["validate_records"](spark, root).collect()}
    want = {f"K{i}": reason for i, (_, _, reason) in enumerate(CASES) if reason}
    assert got == want
    statuses = {r.key: r.expected for r in JOBS["decode_status"](spark, root).collect()}
    assert statuses[f"K{CASES.index(('status', '{\"count\":\"+03\",\"result\":\"m\"}', None))}"] == 3


def test_strict_mode_fails_on_first_unusable(spark, scratch):
    msgs = [{"feed": "spc", "key": "K", "value": "not json"}]
    root = write_feeds(spark, scratch, msgs)
    with pytest.raises(Exception, match="unusable message"):
        records.fail_on_unusable(LotInputs(spark, root).decoded).count()
    with pytest.raises(Exception, match="unusable message"):
        JOBS["completion_reports"](spark, root, strict=True).count()


def test_long_and_deep_payloads_are_usable(spark, scratch):
    """Payloads made up for the test: a long string, deep nesting and a repeated name."""
    results = ['"' + "x" * 21_000_000 + '"', "[" * 1100 + "]" * 1100, '1,"result":2']
    msgs = [{"feed": "spc", "key": f"K{i}", "value": f'{{"source":"SPC","result":{r}}}', "seq": i + 1}
            for i, r in enumerate(results)]
    root = write_feeds(spark, scratch, [*msgs, {"feed": "spc", "key": "T", "value": '{"source":"SPC","result":1}]', "seq": 9}])
    assert [r.key for r in JOBS["validate_records"](spark, root).collect()] == ["T"]
    got = {r.key: r.n for r in JOBS["decode_results"](spark, root).selectExpr("key", "length(result) AS n").collect()}
    assert got == {"K0": 21_000_002, "K1": 2200, "K2": 1}


@pytest.mark.parametrize("result,text", [
    ("1e400", "1e400"), ("10.0000", "10.0000"), ("-1.5E-3", "-1.5E-3"), ('{"a":1,"a":2}', '{"a":1,"a":2}'),
    ("1" * 45, "1" * 45), ('"Infinity"', '"Infinity"'), ('{"b":"1.0 \\" 2.0","c":3e2}', '{"b":"1.0 \\" 2.0","c":3e2}'),
    ("null", "null"), ('""', '""'), ('"1.0"', '"1.0"')])
def test_results_keep_their_text(spark, scratch, result, text):
    """Payloads made up for the test, with numbers and names that a typed reader would change."""
    root = write_feeds(spark, scratch, [
        {"feed": "spc", "key": "K", "value": f'{{"source":"SPC","result":{result},"x":1.0}}', "seq": 1}])
    [r] = JOBS["decode_results"](spark, root).collect()
    assert (r.source, r.result) == ("SPC", text)


def test_numbers_are_equal_by_value(spark):
    same = [("10", "1e1"), ("10", "10.0"), ("0.1", "1E-1"), ('{"a":"x","b":-1500}', '{"b":-1.5e3,"a":"x"}'), (None, None)]
    other = [("10", '"10"'), ('"1.0"', '"1"'), ("null", None), ("1", "2"), ('["1e1"]', '["10"]')]
    rows = spark.createDataFrame(same + other, "a string, b string").select(json_differs(F.col("a"), F.col("b")).alias("d"))
    assert [r.d for r in rows.collect()] == [False] * len(same) + [True] * len(other)


def test_flips_and_delivery_gaps(spark, scratch):
    """Lots made up for the test."""
    sent = [("status", '{"count":"1","result":"m"}'), *(("spc", f'{{"source":"SPC","result":{v}}}')
                                                       for v in ('"FAIL"', '{"verdict":"PASS"}', "3", '"PASS"', '"FAIL"'))]
    root = write_feeds(spark, scratch, [{"feed": f, "key": "A", "value": v, "seq": i} for i, (f, v) in enumerate(sent)])
    [flip] = JOBS["check_result_flips"](spark, root).collect()
    assert (flip.check_name, flip.flips, flip.fail_to_pass, flip.pass_to_fail, flip.lots) == ("SPC", 2, 1, 1, 1)
    [gap] = JOBS["report_delivery_gaps"](spark, root).collect()
    assert (gap.batch_id, gap.reports, gap.missing_revisions, gap.published) == ("A", 1, [1], 0)


def test_lenient_reader_accepts_loose_json(spark, scratch):
    msgs = [
        {"feed": "status", "key": "L", "value": "{count:'1',result:'m'}", "seq": 1},
        {"feed": "spc", "key": "L", "value": "{'source':'SPC','result':'a'}", "seq": 2},
    ]
    root = write_feeds(spark, scratch, msgs)
    assert JOBS["completion_reports"](spark, root).count() == 0
    [r] = JOBS["lenient_completion_reports"](spark, root).collect()
    assert (r.check_count, r.spc_result, r.mes_result) == (1, '"a"', '"m"')
