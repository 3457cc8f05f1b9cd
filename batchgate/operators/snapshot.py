"""Per-lot snapshots "as of all data".

All of these are grouped aggregates keyed by lot: Spark aggregates partially
on the map side, so a hot lot is reduced before the shuffle and no task
receives a whole lot.  "Latest" uses `max_by` over the message order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.conf import SLOT_SOURCES
from batchgate.functions.order import order_key
from batchgate.operators import keyed

SLOTS = list(SLOT_SOURCES)


def _results(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("kind") == "result")


def _statuses(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("kind") == "status")


def _latest_slots(messages: DataFrame):
    return keyed.pivot_latest(messages)


def latest_status(messages: DataFrame) -> DataFrame:
    """Current status per lot: the latest usable status replaces earlier ones whole."""
    return keyed.latest_by_key(_statuses(messages),
                               columns=["expected", "result", "created_at", "partition_id", "log_offset"],
                               extra_aggs=[F.count(F.lit(1)).alias("statuses")])


def result_counts(messages: DataFrame) -> DataFrame:
    """Usable results per lot."""
    return keyed.count_by_key(_results(messages))


def latest_result_per_source(messages: DataFrame) -> DataFrame:
    """One column per check with the lot's latest result from that check."""
    res = _results(messages)
    return res.groupBy("key").agg(*_latest_slots(res))


def batch_accumulator(messages: DataFrame) -> DataFrame:
    """Result count, latest result per check and time of the latest result, per lot."""
    return keyed.cogroup_aggregate(_results(messages), extra_aggs=[F.max("created_at").alias("last_at")])


def join_snapshot(messages: DataFrame) -> DataFrame:
    """Current accumulator joined to the current status, for lots with both.

    Both sides come out of one grouped pass over results and statuses
    together (no join, one decode of the payloads); lots missing a side are
    filtered afterwards.
    """
    is_status = F.col("kind") == "status"
    status = F.max_by(F.struct(F.col("expected"), F.col("result").alias("mes_result")),
                      F.when(is_status, order_key()))
    agg = messages.groupBy("key").agg(
        F.count_if(~is_status).alias("check_count"), *_latest_slots(messages), status.alias("s"))
    return (agg.where((F.col("check_count") >= 1) & F.col("s").isNotNull())
            .select("key", "check_count", *SLOTS, "s.expected", "s.mes_result"))


def complete_now(messages: DataFrame) -> DataFrame:
    """Lots whose current count equals their current expected count."""
    return keyed.completion_gate(join_snapshot(messages))


def progress_state(received, expected):
    return (F.when(expected.isNull(), F.lit("no_status"))
            .when(received == 0, F.lit("no_results"))
            .when(received == expected, F.lit("complete"))
            .when(received < expected, F.lit("pending"))
            .otherwise(F.lit("overshot")))


def batch_progress(messages: DataFrame, *more: Column) -> DataFrame:
    """Received against expected per lot, with a progress state and any `more` aggregates.

    One aggregate over both kinds of message (no join): the count of results
    and the latest status's count come out of the same grouped pass.
    """
    is_status = F.col("kind") == "status"
    agg = messages.groupBy("key").agg(
        F.count_if(~is_status).alias("received"),
        F.max_by(F.col("expected"), F.when(is_status, order_key())).alias("expected"), *more)
    return agg.withColumn("state", progress_state(F.col("received"), F.col("expected")))
