"""Live alerts for lots that are not reported complete in time.

A lot's clock starts with its first usable message.  What counts is the time that
messages carry: a lot is overdue when any message of any lot is newer than its
deadline and no report of the lot was triggered by then.  So an alert needs no
new message of the lot itself.

The state is a keyed table with one row per lot.  Each trigger folds the messages
that its lots received in time, then finds the lots whose deadline has passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.operators import records, timeline
from batchgate.session import stored, temporary_tables, write_once
from batchgate.sources.keyed_table import KeyedTable
from batchgate.streaming.completion import AVAILABLE_NOW, fold_messages, new_messages
from batchgate.streaming.seen import SeenMessages

ALERT_SCHEMA = "key STRING, started_at TIMESTAMP, due_at TIMESTAMP, received BIGINT, expected INT"


def watch_lots(decoded: DataFrame, known: DataFrame | None, hours: float) -> DataFrame:
    """The state of the lots after a trigger's messages, those without new messages included.

    Per lot: its state from messages up to the deadline, `seen_at` (its newest message, usable
    or not), and whether the lot is `settled` by a report in time or an alert.
    """
    usable = F.col("reason").isNull()
    touched = decoded.groupBy("key").agg(F.min(F.when(usable, F.col("created_at"))).alias("new_start"),
                                         F.max("created_at").alias("new_seen"))
    if known is None:
        known = decoded.sparkSession.createDataFrame(
            [], "key string, started_at timestamp, seen_at timestamp, check_count long, expected int, settled boolean")
    lots = stored(known.join(touched, "key", "full_outer").select(
        "key", F.least("started_at", "new_start").alias("started_at"), F.greatest("seen_at", "new_seen").alias("seen_at"),
        F.coalesce("check_count", F.lit(0)).cast("long").alias("check_count"), "expected",
        F.coalesce("settled", F.lit(False)).alias("settled"), F.col("new_start").isNotNull().alias("touched")), "watched-lots")
    due = (F.col("started_at") + F.make_dt_interval(secs=F.lit(hours * 3600))).alias("due_at")
    open_lots = lots.where("touched and not settled").select("key", due)
    in_time = (records.usable(decoded).join(open_lots, "key").where("created_at <= due_at").drop("due_at"))
    none = F.lit(None).cast("string")
    seeds = lots.select("key", "check_count", *(none.alias(s) for s in timeline.SLOTS), "expected", none.alias("mes_result"),
                        F.lit(0).alias("revision"))
    after = timeline.lot_state_of(fold_messages(in_time, seeds)).select(
        "key", F.col("check_count").alias("now_count"), F.col("expected").alias("now_expected"), "revision")
    return lots.join(after, "key", "left").select(
        "key", "started_at", due, "seen_at", F.coalesce("now_count", "check_count").alias("check_count"),
        F.coalesce("now_expected", "expected").alias("expected"),
        (F.col("settled") | F.coalesce(F.col("revision") > 0, F.lit(False))).alias("settled"),
        "touched")


def start_overdue_lots(envelope: DataFrame, sink: str, checkpoint: str, hours: float = 24,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append one alert for each overdue lot to `sink`, also across restarts.

    What earlier triggers counted for a lot stays counted if a late message moves its start.
    """
    tables: list = []

    def handle(batch: DataFrame, number: int) -> None:
        if not tables:
            tables.extend([KeyedTable(batch.sparkSession, f"{checkpoint}/watched"),
                           SeenMessages(batch.sparkSession, f"{checkpoint}/seen")])
        watched, seen = tables
        if watched.has(number + 1):
            return
        with temporary_tables(batch.sparkSession):
            decoded = stored(seen.unseen(batch.drop("value"), number + 1), "live-messages")
            lots = stored(watch_lots(decoded, watched.read(before=number + 1), hours), "watched-lots")
            now = lots.agg(F.max(F.unix_micros("seen_at"))).first()[0]
            overdue = ~F.col("settled") & F.coalesce(F.unix_micros("due_at") < F.lit(now), F.lit(False))
            write_once(lots.where(overdue).select("key", "started_at", "due_at", F.col("check_count").alias("received"),
                                                  "expected"), f"{sink}/trigger_id={number}")
            seen.add(decoded, number + 1)
            changed = lots.where(F.col("touched") | overdue | (F.unix_micros("seen_at") == F.lit(now)))
            watched.upsert(changed.select("key", "started_at", "seen_at", "check_count", "expected",
                                          (F.col("settled") | overdue).alias("settled")), number + 1)

    return (new_messages(envelope).writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/query")
            .trigger(**(trigger or AVAILABLE_NOW)).start())
