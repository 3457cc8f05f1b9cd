"""Names shared by every job: feeds, tables, slots and tuning defaults."""

from __future__ import annotations

# Feed name -> landed table name.  The status feed announces how many results
# a lot expects; the three result feeds carry check results.
FEED_TABLES = {
    "status": "lot_status",
    "spc": "spc_results",
    "ncn": "ncn_results",
    "cpv": "cpv_results",
}
RESULT_FEEDS = ("spc", "ncn", "cpv")
STATUS_FEED = "status"
REPORT_TABLE = "lot_reports"

# The check a result table normally carries (used to spot misrouted results).
FEED_CHECK = {"spc": "SPC", "ncn": "NCN", "cpv": "CPV"}

# Report slots: the payload's `source` (matched exactly, case-sensitive) picks
# the slot; the report names the slot fields spcResult, ncnResult, cpvResult.
SLOT_SOURCES = {"spc_result": "SPC", "ncn_result": "NCN", "cpv_result": "CPV"}
SLOT_JSON_FIELDS = {"spc_result": "spcResult", "ncn_result": "ncnResult", "cpv_result": "cpvResult"}

# Constant `event` of every completion report.
REPORT_EVENT = "completed"

# Largest report message the sink must accept (bytes): 200 MiB.
MAX_REPORT_MESSAGE_BYTES = 209_715_200

# Message order inside a lot: producer time, then the message's identity.
ORDER_COLUMNS = ("created_at", "topic", "partition_id", "log_offset")

# Messages of one lot that one task handles.  Lots above this are "hot" and are
# cut into pieces (see operators.scan).
HOT_KEY_ROWS = 2_000_000
# Upper bound on the number of hot lots whose cuts are broadcast; with
# HOT_KEY_ROWS rows each, this covers inputs of 2e11 messages.
MAX_BROADCAST_HOT_KEYS = 100_000
