"""Message order.

Messages carry no sequence number.  Inside a lot they are ordered by producer
time, then by identity (topic, partition, offset), which makes the order total
because a message is identified by (topic, partition_id, log_offset).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchgate.conf import ORDER_COLUMNS


def order_columns() -> list[Column]:
    """Ascending sort columns of the message order."""
    return [F.col(c) for c in ORDER_COLUMNS]


def order_key() -> Column:
    """The message order as one comparable struct (for max_by / min_by)."""
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def epoch_millis(ts: Column | str) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(ts)


def utc_date(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_seconds(F.floor(secs / 3600) * 3600)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed seconds (with microseconds) from `earlier` to `later`."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
