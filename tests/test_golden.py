"""Hand-built lots covering each completion rule, checked report by report."""

from __future__ import annotations

import json

import pytest

from batchgate.jobs import JOBS
from tests.tables import write_feeds

FEED_OF = {"S": "spc", "N": "ncn", "C": "cpv", "X": "spc", "s": "spc"}
SOURCE_OF = {"S": "SPC", "N": "NCN", "C": "CPV", "X": "OTHER", "s": "spc"}


def parse(script):
    """Tokens: `S:a` result, `S:a@ncn` on another feed, `S:null` JSON null,
    `#3:m` status, `S!` / `#!` null value."""
    msgs = []
    for tok in script.split():
        if tok.startswith("#"):
            value = None if tok == "#!" else json.dumps({"count": tok[1:].split(":")[0], "result": tok.split(":")[1]})
            msgs.append({"feed": "status", "value": value})
            continue
        if tok.endswith("!"):
            msgs.append({"feed": FEED_OF[tok[0]], "value": None})
            continue
        body, _, feed = tok.partition("@")
        letter, result = body.split(":")
        value = {"source": SOURCE_OF[letter], "result": None if result == "null" else result}
        msgs.append({"feed": feed or FEED_OF[letter], "value": json.dumps(value)})
    return [{**m, "key": "LOT1", "seq": i + 1} for i, m in enumerate(msgs)]


def expected(reports):
    """`4=3,a,b,c,m` -> (trigger seq, check_count, slots..., mes)."""
    out = []
    for rep in reports.split():
        seq, rest = rep.split("=")
        count, *vals = rest.split(",")
        conv = [None if v == "-" else ("null" if v == "null" else json.dumps(v)) for v in vals]
        out.append((int(seq), int(count), *conv))
    return out


# Lots made up for the test: (case, messages in order, reports, complete at the end).
GOLDEN = [
    ("status first", "#3:m S:a N:b C:c", "4=3,a,b,c,m", True),
    ("status last", "S:a N:b C:c #3:m", "4=3,a,b,c,m", True),
    ("one result short", "#3:m S:a N:b", "", False),
    ("no status", "S:a N:b C:c", "", False),
    ("zero expected", "#0:m", "", False),
    ("subset of sources", "#2:m S:a C:c", "3=2,a,-,c,m", True),
    ("repeated source", "#3:m S:a S:b N:c", "4=3,b,c,-,m", True),
    ("unknown source counts", "#2:m S:a X:z", "3=2,a,-,-,m", True),
    ("overshoot after completion", "#2:m S:a N:b C:c", "3=2,a,b,-,m", False),
    ("overshoot before status", "S:a N:b C:c #2:m", "", False),
    ("count raised", "#1:m S:a #2:n N:b", "2=1,a,-,-,m 4=2,a,b,-,n", True),
    ("count lowered", "#3:m S:a N:b #2:n", "4=2,a,b,-,n", True),
    ("status sent again", "#1:m S:a #1:m", "2=1,a,-,-,m 3=1,a,-,-,m", True),
    ("null values ignored", "#2:m S:a #! S! N:b", "5=2,a,b,-,m", True),
    ("payload decides the slot", "#1:m S:a@ncn", "2=1,a,-,-,m", True),
    ("source is case-sensitive", "#1:m s:a", "2=1,-,-,-,m", True),
    ("JSON null overwrites", "#2:m S:a S:null", "3=2,null,-,-,m", True),
    ("exact duplicate counts", "#2:m S:a S:a", "3=2,a,-,-,m", True),
]


@pytest.mark.parametrize("case,script,reports,in_snapshot", GOLDEN, ids=[g[0] for g in GOLDEN])
def test_golden(spark, scratch, case, script, reports, in_snapshot):
    root = write_feeds(spark, scratch, parse(script))
    log = JOBS["completion_reports"](spark, root).orderBy("revision").collect()
    got = [(r.log_offset - 1000, r.check_count, r.spc_result, r.ncn_result, r.cpv_result, r.mes_result)
           for r in log]
    assert got == expected(reports)
    assert [r.revision for r in log] == list(range(1, len(log) + 1))
    now = JOBS["complete_now"](spark, root).collect()
    assert (len(now) == 1) == in_snapshot


def test_late_message_within_batch_is_ordered_by_time(spark, scratch):
    """A message produced earlier but landed later still sorts by its producer time."""
    msgs = [
        {"feed": "status", "key": "L", "value": '{"count":"2","result":"m"}', "seq": 1},
        {"feed": "spc", "key": "L", "value": '{"source":"SPC","result":"b"}', "seq": 3, "log_offset": 5},
        {"feed": "spc", "key": "L", "value": '{"source":"SPC","result":"a"}', "seq": 2, "log_offset": 9},
    ]
    root = write_feeds(spark, scratch, msgs)
    [r] = JOBS["completion_reports"](spark, root).collect()
    assert (r.check_count, r.spc_result, r.log_offset) == (2, '"b"', 5)


def test_copies_count_once_and_keys_match_exactly(spark, scratch):
    status = '{"count":"1","result":"m"}'
    result = '{"source":"SPC","result":"a"}'
    msgs = [
        {"feed": "status", "key": "L", "value": status, "seq": 1},
        {"feed": "spc", "key": "L", "value": result, "seq": 2, "log_offset": 7},
        # a sink copy: same partition and offset, equal columns
        {"feed": "spc", "key": "L", "value": result, "seq": 2, "log_offset": 7},
        # other spellings of the lot id are other lots
        {"feed": "spc", "key": "l", "value": result, "seq": 3},
        {"feed": "spc", "key": "L ", "value": result, "seq": 4},
        {"feed": "spc", "key": None, "value": result, "seq": 5},
    ]
    root = write_feeds(spark, scratch, msgs)
    log = JOBS["completion_reports"](spark, root).collect()
    assert [(r.batch_id, r.check_count) for r in log] == [("L", 1)]
    counts = {r.key: r.check_count for r in JOBS["result_counts"](spark, root).collect()}
    assert counts == {"L": 1, "l": 1, "L ": 1}
