"""Starting the live jobs, and running them once over stored tables.

`start_*` functions take source paths, a sink and a checkpoint folder and
return the running `StreamingQuery`.  The job functions with the signature
``(spark, root) -> DataFrame`` run the live job over the tables under `root`
with an available-now trigger in a fresh folder under the session's
checkpoint folder and return what the sink holds, as a batch DataFrame.
"""

from __future__ import annotations

import calendar
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.conf import FEED_TABLES, RESULT_FEEDS, STATUS_FEED
from batchgate.operators import timeline
from batchgate.plans.common import LotInputs
from batchgate.session import stored, use_rocksdb_state, work_folder, write_once
from batchgate.sources import sinks, tables
from batchgate.streaming import completion
from batchgate.streaming import tables as live
from batchgate.streaming.completion import AVAILABLE_NOW, REPORT_SCHEMA
from batchgate.streaming.overdue import ALERT_SCHEMA, start_overdue_lots


def feed_envelope(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    return tables.read_feed_streams(spark, paths, max_files_per_trigger)


def start_completion_reports(spark: SparkSession, paths: dict[str, str], sink: str, checkpoint: str,
                             quarantine_sink: str | None = None, seed_path: str | None = None,
                             trigger: dict | None = None, max_files_per_trigger: int | None = None,
                             unread: Callable[[DataFrame], DataFrame] = lambda envelope: envelope) -> StreamingQuery:
    """Start the live report feed: each trigger adds its reports to `sink`, in a folder of its own.

    With `quarantine_sink`, unusable messages are set aside there.  `seed_path` names
    a lot-state table (parquet) to start from, and `unread` leaves out the messages
    that this state already counts.
    """
    return completion.start_lot_fold(
        unread(feed_envelope(spark, paths, max_files_per_trigger)), checkpoint,
        lambda reports, number: write_once(reports, f"{sink}/trigger_id={number}"),
        quarantine_sink, spark.read.parquet(seed_path) if seed_path else None, trigger)


def start_publish_reports(envelope: DataFrame, checkpoint: str, folder: str | None = None,
                          servers: str | None = None, topic: str | None = None, quarantine_sink: str | None = None,
                          trigger: dict | None = None) -> StreamingQuery:
    """Publish every completion report of the live feeds as a keyed JSON message.

    `envelope` holds the feeds as a stream, from folders (`sources.tables.read_feed_streams`)
    or topics (`read_kafka_feeds`).  Messages go to `folder`, once each, and to `topic`
    on `servers`, where a trigger cut short may repeat them.  The ids of the lots that
    go out are logged as a table beside the checkpoint.
    """
    def publish(reports: DataFrame, number: int) -> None:
        messages = sinks.encode_reports(reports)
        if folder:
            write_once(messages, f"{folder}/trigger_id={number}")
        if topic:
            sinks.write_report_topic(messages, servers, topic)
        write_once(messages.select("key", "revision"), f"{checkpoint}/outgoing/trigger_id={number}")

    return completion.start_lot_fold(envelope, checkpoint, publish, quarantine_sink, None, trigger)


def start_validate_records(spark: SparkSession, paths: dict[str, str], sink: str, checkpoint: str,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                           ) -> StreamingQuery:
    """Append unusable messages (first failing reason) to `sink` as they arrive."""
    use_rocksdb_state(spark)
    bad = completion.quarantine(feed_envelope(spark, paths, max_files_per_trigger))
    return (bad.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or AVAILABLE_NOW)).start(sink))


def read_report_stream(spark: SparkSession, report_sink: str) -> DataFrame:
    """The report sink of the live report feed, read as a stream."""
    return spark.readStream.schema(REPORT_SCHEMA).parquet(f"{report_sink}/trigger_id=*")


# --- run once over stored tables ---------------------------------------------------------

def _run_reports(spark: SparkSession, root: str, folder: str) -> str:
    sink = f"{folder}/reports"
    start_completion_reports(spark, tables.feed_paths(root), sink, f"{folder}/checkpoint").awaitTermination()
    return sink


def read_reports(spark: SparkSession, sink: str) -> DataFrame:
    """What the live report feed has put into its sink."""
    return spark.read.schema(REPORT_SCHEMA).parquet(sink).drop("trigger_id")


def stream_completion_reports(spark: SparkSession, root: str) -> DataFrame:
    """The live report feed over the stored feeds; returns the appended reports."""
    return read_reports(spark, _run_reports(spark, root, work_folder(spark, "stream_completion_reports")))


def stream_publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """The stored feeds, read as streams and published as report messages in a folder."""
    folder = work_folder(spark, "stream_publish_reports")
    start_publish_reports(feed_envelope(spark, tables.feed_paths(root)), f"{folder}/checkpoint", f"{folder}/messages",
                          quarantine_sink=f"{folder}/quarantine").awaitTermination()
    return spark.read.parquet(f"{folder}/messages").drop("trigger_id")


def stream_overdue_lots(spark: SparkSession, root: str, hours: float = 24) -> DataFrame:
    """Alerts for lots of the stored feeds that were not reported complete in time."""
    folder = work_folder(spark, "stream_overdue_lots")
    start_overdue_lots(feed_envelope(spark, tables.feed_paths(root)), f"{folder}/alerts", f"{folder}/checkpoint",
                       hours).awaitTermination()
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{folder}/alerts").drop("trigger_id")


def stream_completion_reports_seeded(spark: SparkSession, root: str, cutoff: str = "2026-09-15 00:00:00") -> DataFrame:
    """A backfill up to `cutoff` (UTC) and the live job that takes over from it, as one report log."""
    folder = work_folder(spark, "stream_completion_reports_seeded")
    until = F.timestamp_seconds(F.lit(calendar.timegm(time.strptime(cutoff, "%Y-%m-%d %H:%M:%S"))))
    past = LotInputs(spark, root, envelope=tables.read_feeds(spark, root).where(F.col("created_at") <= until))
    backfill = stored(timeline.reports_and_states(past.timeline), "backfill")
    timeline.report_log(backfill).write.parquet(f"{folder}/reports/trigger_id=-1")
    timeline.lot_state_of(backfill).write.parquet(f"{folder}/state")
    start_completion_reports(spark, tables.feed_paths(root), f"{folder}/reports", f"{folder}/checkpoint",
                             f"{folder}/quarantine", f"{folder}/state",
                             unread=lambda envelope: envelope.where(F.col("created_at") > until)).awaitTermination()
    return read_reports(spark, f"{folder}/reports")


def stream_validate_records(spark: SparkSession, root: str) -> DataFrame:
    """The live quarantine over the stored feeds; returns the appended rows."""
    folder = work_folder(spark, "stream_validate_records")
    start_validate_records(spark, tables.feed_paths(root), f"{folder}/quarantine", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/quarantine")


def _run_table(spark: SparkSession, name: str, updates: DataFrame | live.LotTable, key: str, on_batch=None) -> DataFrame:
    folder = work_folder(spark, name)
    live.write_updates(updates, f"{folder}/updates", f"{folder}/checkpoint", on_batch=on_batch, key=key).awaitTermination()
    return live.current_table(spark, f"{folder}/updates", key)


def stream_latest_status(spark: SparkSession, root: str) -> DataFrame:
    env = feed_envelope(spark, tables.feed_paths(root, [STATUS_FEED]))
    return _run_table(spark, "stream_latest_status", live.latest_status_updates(env), "key")


def stream_batch_accumulator(spark: SparkSession, root: str) -> DataFrame:
    env = feed_envelope(spark, tables.feed_paths(root, list(RESULT_FEEDS)))
    return _run_table(spark, "stream_batch_accumulator", live.accumulator_updates(env), "key")


def stream_batch_progress(spark: SparkSession, root: str) -> DataFrame:
    env = feed_envelope(spark, tables.feed_paths(root, list(FEED_TABLES)))
    return _run_table(spark, "stream_batch_progress", live.progress_updates(env), "key")


def start_report_audit(spark: SparkSession, report_sink: str, out: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the per-lot report audit current.

    Per trigger it records, beside the table, the reports emitted and the
    distinct lots reported (`out`/_metrics), and logs the outgoing lot ids
    (`out`/_outgoing); both are written as tables, one folder per trigger.
    """
    reports = read_report_stream(spark, report_sink).observe(
        "report_metrics", F.count(F.lit(1)).alias("reports"))
    updates = live.report_audit_updates(reports)

    def record(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select("batch_id")
        ids.write.mode("overwrite").parquet(f"{out}/_outgoing/trigger_id={batch_id}")
        metrics = ids.agg(F.count(F.lit(1)).alias("lots_reported")).withColumn("trigger_id", F.lit(batch_id))
        metrics.write.mode("overwrite").parquet(f"{out}/_metrics/trigger_id={batch_id}")

    return live.write_updates(updates, f"{out}/updates", checkpoint, trigger, on_batch=record, key="batch_id")


def stream_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Live report audit over the live report feed of the stored feeds."""
    folder = work_folder(spark, "stream_report_audit")
    sink = _run_reports(spark, root, folder)
    start_report_audit(spark, sink, f"{folder}/audit", f"{folder}/audit_checkpoint").awaitTermination()
    return live.current_table(spark, f"{folder}/audit/updates", "batch_id")


def stream_upsert_latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """Latest-report table kept current from the live report feed."""
    folder = work_folder(spark, "stream_upsert_latest_reports")
    sink = _run_reports(spark, root, folder)
    updates = live.latest_report_updates(read_report_stream(spark, sink))
    live.write_updates(updates, f"{folder}/latest", f"{folder}/latest_checkpoint", key="batch_id").awaitTermination()
    return live.current_table(spark, f"{folder}/latest", "batch_id")
