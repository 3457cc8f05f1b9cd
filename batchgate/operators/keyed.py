"""Generic keyed operators behind the lot tables.

Column names, the order and the source-to-slot map are parameters; the
defaults are the feed envelope's.  All aggregates are partially aggregated
on the map side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.conf import REPORT_EVENT, SLOT_SOURCES
from batchgate.functions.order import order_key


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Combine keyed feeds into one; duplicates are kept (every message counts)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), feeds)


def latest_by_key(df: DataFrame, key: str = "key", order: Column | None = None,
                  columns: list[str] | None = None, extra_aggs: list[Column] | None = None) -> DataFrame:
    """The latest whole row per key (a newer row replaces an older one whole),
    plus any `extra_aggs` computed in the same grouped pass."""
    order = order if order is not None else order_key()
    columns = columns or [c for c in df.columns if c != key]
    extra_aggs = extra_aggs or []
    latest = F.max_by(F.struct(*columns), order)
    agg = df.groupBy(key).agg(latest.alias("_r"), *extra_aggs)
    extras = [c for c in agg.columns if c not in (key, "_r")]
    return agg.select(key, *[F.col(f"_r.{c}").alias(c) for c in columns], *extras)


def common_form(key: Column | str) -> Column:
    """What spellings of a lot id share: upper case, without surrounding blanks."""
    return F.upper(F.btrim(key, F.lit(" \t")))


def count_by_key(df: DataFrame, key: str = "key", name: str = "check_count") -> DataFrame:
    """Rows received per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def pivot_latest(df: DataFrame, key: str = "key", value: str = "result", pick: str = "slot_source",
                 slots: dict[str, str] | None = None, order: Column | None = None) -> list[Column]:
    """Aggregate columns: per slot, the latest `value` among rows whose `pick` equals the slot's source.

    Use inside `groupBy(key).agg(...)`; rows of other sources are skipped by
    giving them no order.
    """
    order = order if order is not None else order_key()
    slots = slots or SLOT_SOURCES
    return [F.max_by(F.col(value), F.when(F.col(pick) == src, order)).alias(slot) for slot, src in slots.items()]


def cogroup_aggregate(df: DataFrame, key: str = "key", value: str = "result", pick: str = "slot_source",
                      slots: dict[str, str] | None = None, extra_aggs: list[Column] | None = None) -> DataFrame:
    """Fold merged feeds into one row per key: count, latest value per slot and extras."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("check_count"),
                               *pivot_latest(df, key, value, pick, slots), *(extra_aggs or []))


def completion_gate(df: DataFrame, received: str = "check_count", expected: str = "expected") -> DataFrame:
    """Rows whose received count equals the expected count (at least one received)."""
    return df.where((F.col(received) >= 1) & (F.col(received) == F.col(expected)))


def project_report(df: DataFrame, key: str = "key", slots: dict[str, str] | None = None) -> DataFrame:
    """Shape completing rows as reports: batch_id, revision, trigger, count, slots, status result, event."""
    slots = slots or SLOT_SOURCES
    return df.select(F.col(key).alias("batch_id"), "revision", "topic", "partition_id", "log_offset", "created_at",
                     "check_count", *slots, "mes_result", F.lit(REPORT_EVENT).alias("event"))
