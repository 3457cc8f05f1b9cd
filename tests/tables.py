"""Build small feed tables in a folder, the way the landed dumps look."""

from __future__ import annotations

import datetime as dt

from batchgate.conf import FEED_TABLES, REPORT_TABLE
from batchgate.sources.tables import MESSAGE_SCHEMA

TOPICS = {"status": "mes.lot-status", "spc": "qc.spc-results", "ncn": "qc.ncn-results", "cpv": "qc.cpv-results",
          "report": "qc.lot-reports"}
BASE = dt.datetime(2026, 9, 1, 0, 0, 0)


def write_feeds(spark, folder, messages):
    """messages: dicts with feed, key, value and optional seq / created_at / partition_id / log_offset.

    Every table is written (empty if it has no message)."""
    by_table = {t: [] for t in [*FEED_TABLES.values(), REPORT_TABLE]}
    for i, m in enumerate(messages):
        feed = m["feed"]
        table = FEED_TABLES.get(feed, REPORT_TABLE)
        seq = m.get("seq", i + 1)
        by_table[table].append((
            m.get("key"), m.get("value"), TOPICS[feed], m.get("partition_id", 0), m.get("log_offset", 1000 + seq),
            m.get("created_at", BASE + dt.timedelta(seconds=seq)), 0))
    for table, rows in by_table.items():
        spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return folder
