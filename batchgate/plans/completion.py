"""Jobs over the four input feeds: decoding, per-lot tables and the report log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.operators import records, snapshot, timeline
from batchgate.operators.scan import Step, running_fold
from batchgate.plans.common import LotInputs

def load_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """The four feeds as one de-copied envelope with a per-lot sequence number.

    `seq` is the 1-based position of a message among all non-null messages of
    its lot across the four feeds, in message order.  Payloads are kept as
    given, usable or not.
    """
    inputs = LotInputs(spark, root)
    env = records.drop_copies(records.drop_null_records(inputs.envelope))
    seq = running_fold(env, inputs.hot_lots, Step(sums={"seq": F.lit(1).cast("long")}))
    return seq.select("feed", "key", "value", "topic", "partition_id", "log_offset", "created_at", "seq")


def decode_results(spark: SparkSession, root: str) -> DataFrame:
    """Usable check results with their source and raw result value."""
    return records.decode_results(LotInputs(spark, root).decoded)


def decode_status(spark: SparkSession, root: str) -> DataFrame:
    """Usable status messages with expected count and status verdict."""
    return records.decode_status(LotInputs(spark, root).decoded)


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    """Every unusable feed message with the first reason it fails."""
    return records.validate_records(LotInputs(spark, root).decoded)


def latest_status(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.latest_status(LotInputs(spark, root).usable)


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.result_counts(LotInputs(spark, root).usable)


def latest_result_per_source(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.latest_result_per_source(LotInputs(spark, root).usable)


def batch_accumulator(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.batch_accumulator(LotInputs(spark, root).usable)


def join_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.join_snapshot(LotInputs(spark, root).usable)


def complete_now(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.complete_now(LotInputs(spark, root).usable)


def batch_progress(spark: SparkSession, root: str) -> DataFrame:
    return snapshot.batch_progress(LotInputs(spark, root).usable_by_lot)


def accumulator_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The lot accumulator after every usable result message."""
    return timeline.accumulator_changelog(LotInputs(spark, root).timeline)


def join_changelog(spark: SparkSession, root: str) -> DataFrame:
    """The accumulator-status join after every usable message where both exist."""
    return timeline.join_changelog(LotInputs(spark, root).timeline)


def completion_reports(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The full report log from stored feeds (flagship job); `strict` fails on the first unusable message."""
    return LotInputs(spark, root, strict=strict).reports


def lenient_completion_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report log when payloads are read by a lenient JSON parser.

    Single-quoted strings, unquoted field names and similar loose syntax are
    accepted as long as the payload is an object; every other rule is that of
    `completion_reports`.
    """
    return LotInputs(spark, root, lenient=True).reports


def lot_state(inputs: LotInputs) -> DataFrame:
    """Per lot, the state after its last usable message (seed of a live job)."""
    return timeline.lot_state_of(inputs.timeline)


def lot_state_export(spark: SparkSession, root: str) -> DataFrame:
    """Per-lot state after all stored messages."""
    return lot_state(LotInputs(spark, root))
