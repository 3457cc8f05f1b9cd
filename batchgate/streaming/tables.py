"""Live per-lot tables, and the writers that keep them current.

Tables of messages (`LotTable`) are made of counts and of the last values in message
order, so what a trigger brings is aggregated by itself and added to its lots' rows.
Tables of reports are streaming aggregations in update mode.  `write_updates` puts
the lots that a trigger changed into a keyed table, one version a trigger, so a trigger
repeated after a restart changes nothing and reading costs the size of the table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchgate.conf import SLOT_SOURCES
from batchgate.functions.order import order_key
from batchgate.operators import snapshot, timeline
from batchgate.operators.scan import find_hot_keys
from batchgate.session import stored, temporary_tables, use_rocksdb_state
from batchgate.sources.keyed_table import KeyedTable
from batchgate.streaming.completion import AVAILABLE_NOW, new_messages
from batchgate.streaming.seen import SeenMessages

SLOTS = snapshot.SLOTS


def _is_status() -> Column:
    return F.col("kind") == "status"


@dataclass
class LotTable:
    """One row per lot of a stream of messages.

    Of the `kept` messages, `counts` are added up and `lasts` hold the last value in
    message order; `finish` makes the table's rows from both.
    """

    messages: DataFrame
    kept: Column
    counts: dict[str, Column]
    lasts: dict[str, Column]
    finish: Callable[[DataFrame], DataFrame]

    def of(self, messages: DataFrame) -> DataFrame:
        """Counts, and last values with their place in message order, of the lots of these messages."""
        return messages.groupBy("key").agg(
            *(F.count_if(c).alias(n) for n, c in self.counts.items()),
            *(F.max(F.when(c.isNotNull(), F.struct(order_key().alias("at"), c.alias("is")))).alias(n) for n, c in self.lasts.items()))

    def added(self, known: DataFrame | None, new: DataFrame) -> DataFrame:
        """The new state of the lots in `new`."""
        if known is None:
            return new
        both = known.join(new.select("key"), "key", "left_semi").unionByName(new)
        return both.groupBy("key").agg(*(F.sum(n).alias(n) for n in self.counts), *(F.max(n).alias(n) for n in self.lasts))

    def rows(self, state: DataFrame) -> DataFrame:
        return self.finish(state.withColumns({n: F.col(n)["is"] for n in self.lasts}))


def latest_status_updates(envelope: DataFrame) -> LotTable:
    """Current status per lot: a later status replaces an earlier one."""
    columns = ["expected", "result", "created_at", "partition_id", "log_offset"]
    return LotTable(new_messages(envelope), _is_status(), {"statuses": F.lit(True)}, {"last": F.struct(*columns)},
                    lambda lots: lots.select("key", *(F.col("last")[c].alias(c) for c in columns), "statuses"))


def accumulator_updates(envelope: DataFrame) -> LotTable:
    """Result count, latest result per check and last result time per lot."""
    return LotTable(new_messages(envelope), ~_is_status(), {"check_count": F.lit(True)},
                    {**{s: timeline.slot_value(s) for s in SLOT_SOURCES}, "last_at": F.col("created_at")},
                    lambda lots: lots.select("key", "check_count", *SLOTS, "last_at"))


def progress_updates(envelope: DataFrame) -> LotTable:
    """Received against expected per lot with its state."""
    return LotTable(new_messages(envelope), F.lit(True), {"received": ~_is_status()}, {"expected": F.when(_is_status(), F.col("expected"))},
                    lambda lots: lots.select("key", "received", "expected", snapshot.progress_state(
                        F.col("received"), F.col("expected")).alias("state")))


def report_audit_updates(reports: DataFrame) -> DataFrame:
    """Per-lot report count, first and last report time and last count (update mode)."""
    return reports.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min_by("created_at", "revision").alias("first_at"),
        F.max_by("created_at", "revision").alias("last_at"),
        F.max_by("check_count", "revision").alias("last_check_count"),
    )


def latest_report_updates(reports: DataFrame) -> DataFrame:
    """Latest report per lot (highest revision wins) and reports seen (update mode)."""
    cols = [f.name for f in reports.schema.fields]
    latest = F.max_by(F.struct(*cols), F.col("revision"))
    return (reports.groupBy("batch_id").agg(latest.alias("r"), F.count(F.lit(1)).alias("reports"))
            .select(*[F.col(f"r.{c}").alias(c) for c in cols], "reports"))


def write_updates(updates: DataFrame | LotTable, out: str, checkpoint: str, trigger: dict | None = None,
                  on_batch: Callable[[DataFrame, int], None] | None = None, key: str = "key") -> StreamingQuery:
    """Start a query that puts each trigger's changed rows into the keyed table `out`."""
    tables: list = []

    def changed(batch: DataFrame, number: int) -> DataFrame:
        if isinstance(updates, DataFrame):
            return stored(batch, "live-updates")
        lots, seen = tables[1:]
        messages = stored(seen.unseen(batch.drop("value"), number + 1), "live-messages")
        kept = timeline.usable_by_lot(messages.where(updates.kept), find_hot_keys(messages))
        state = stored(updates.added(lots.read(before=number + 1), stored(updates.of(kept), "live-updates")), "live-updates")
        seen.add(messages, number + 1)
        lots.upsert(state, number + 1)
        return updates.rows(state)

    def sink(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        if not tables:
            tables.extend([KeyedTable(spark, out, key), KeyedTable(spark, f"{checkpoint}/lots"), SeenMessages(spark, f"{checkpoint}/seen")])
        if tables[0].has(number + 1):
            return
        with temporary_tables(spark):
            rows = changed(batch, number)
            if on_batch is not None:
                on_batch(rows, number)
            tables[0].upsert(rows, number + 1)

    if isinstance(updates, DataFrame):
        use_rocksdb_state(updates.sparkSession)
        writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    else:
        writer = updates.messages.writeStream.option("checkpointLocation", f"{checkpoint}/query")
    return writer.foreachBatch(sink).trigger(**(trigger or AVAILABLE_NOW)).start()


def current_table(spark: SparkSession, out: str, key: str = "key") -> DataFrame:
    """The table as of the last trigger."""
    return KeyedTable(spark, out, key).read()
