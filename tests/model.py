"""A plain-Python model of the completion rules, used as a brute-force check.

It folds each lot's messages one by one, exactly as the rules are stated,
with Python's own JSON parser.  Only suitable for small inputs.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict

FEEDS = {"status": "lot_status", "spc": "spc_results", "ncn": "ncn_results", "cpv": "cpv_results"}
SLOT_OF = {"SPC": "spc_result", "NCN": "ncn_result", "CPV": "cpv_result"}
DIGITS = re.compile(r"[+-]?[0-9]+")


def _reject_constant(name):
    raise ValueError(name)


def strict_object(text):
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def dumps(v):
    return json.dumps(v, ensure_ascii=False)


def classify(feed, value):
    """(reason, decoded) for one non-null message."""
    obj = strict_object(value)
    if obj is None:
        return "invalid_json", None
    if feed == "status":
        count = obj.get("count")
        if not isinstance(count, str) or not DIGITS.fullmatch(count):
            return "bad_count", None
        n = int(count)
        if not -2**31 <= n < 2**31:
            return "bad_count", None
        if "result" not in obj:
            return "missing_result", None
        return None, {"expected": n, "result": dumps(obj["result"])}
    if "source" not in obj:
        return "missing_source", None
    src = obj["source"]
    known = isinstance(src, str) and src in SLOT_OF
    if known and "result" not in obj:
        return "missing_result", None
    source_text = src if isinstance(src, str) else dumps(src)
    return None, {"source": source_text, "slot": SLOT_OF.get(src) if known else None,
                  "result": dumps(obj["result"]) if "result" in obj else None}


def load_messages(con, root):
    """De-copied non-null messages of the four feeds as dicts (duckdb connection)."""
    out = []
    for feed, table in FEEDS.items():
        rows = con.execute(
            f"SELECT DISTINCT ON (partition_id, log_offset) key, value, topic, partition_id, log_offset, "
            f"created_at FROM '{root}/{table}.parquet' WHERE key IS NOT NULL AND value IS NOT NULL").fetchall()
        for key, value, topic, pid, off, ts in rows:
            out.append({"feed": feed, "table": table, "key": key, "value": value, "topic": topic,
                        "partition_id": pid, "log_offset": off, "created_at": ts})
    return out


def order(m):
    return (m["created_at"], m["topic"], m["partition_id"], m["log_offset"])


def report_log(messages):
    """The report log as a list of dicts, by folding each lot's messages."""
    by_key = defaultdict(list)
    for m in messages:
        reason, dec = classify(m["feed"], m["value"])
        if reason is None:
            by_key[m["key"]].append((m, dec))
    reports = []
    for key, items in by_key.items():
        items.sort(key=lambda x: order(x[0]))
        count, slots, status, revision = 0, {}, None, 0
        for m, dec in items:
            if m["feed"] == "status":
                status = dec
            else:
                count += 1
                if dec["slot"]:
                    slots[dec["slot"]] = dec["result"]
            if status is not None and count >= 1 and count == status["expected"]:
                revision += 1
                reports.append({
                    "batch_id": key, "revision": revision, "topic": m["topic"],
                    "partition_id": m["partition_id"], "log_offset": m["log_offset"],
                    "created_at": m["created_at"], "check_count": count,
                    "spc_result": slots.get("spc_result"), "ncn_result": slots.get("ncn_result"),
                    "cpv_result": slots.get("cpv_result"), "mes_result": status["result"],
                    "event": "completed"})
    return reports
