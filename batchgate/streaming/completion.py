"""The live report feed: completion rules over the four feeds read as streams.

1. Messages with a key and a value are decoded with the expressions of the
   batch jobs.  A table of the offsets taken so far (`streaming.seen`) tells copies
   of messages of earlier triggers (it never expires, nothing is late).  Copies
   within a trigger are dropped by the fold, where they lie side by side, so
   messages are shuffled once, by lot.
2. In each trigger, the state of the lots it touches comes from a keyed table and starts
   their timelines; the fold is that of the batch jobs, so it runs without
   Python and cuts hot lots.
3. The trigger's reports are handed to the sink, unusable messages are set
   aside, and the lots' new state is put into the table as the version of that
   trigger.  A trigger that is repeated after a stop starts from the same
   version as before and writes to the same places, so nothing is lost or
   reported twice.

The state table holds one row per lot, whatever the number of messages, and
lies beside the query's checkpoint.  A saved lot-state table (see
`plans.completion.lot_state`) can be its first version; the live job then
continues where a backfill stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from batchgate.operators import records, timeline
from batchgate.operators.scan import find_hot_keys
from batchgate.session import stored, temporary_tables, write_once
from batchgate.sources.keyed_table import KeyedTable
from batchgate.streaming.seen import SeenMessages

REPORT_SCHEMA = ("batch_id STRING, revision INT, topic STRING, partition_id INT, log_offset BIGINT, created_at TIMESTAMP, "
                 "check_count BIGINT, spc_result STRING, ncn_result STRING, cpv_result STRING, mes_result STRING, event STRING")

AVAILABLE_NOW = {"availableNow": True}


def new_messages(envelope: DataFrame) -> DataFrame:
    """Decoded stream of the messages with a key and a value, copies included."""
    return records.classify_messages(records.drop_null_records(envelope)).drop("timestamp_type")


def quarantine(envelope: DataFrame) -> DataFrame:
    """De-copied stream of unusable messages with their reason (append mode; state: their identities)."""
    return records.validate_records(new_messages(envelope).dropDuplicates(records.IDENTITY))


def fold_messages(messages: DataFrame, known: DataFrame | None) -> DataFrame:
    """Reports and last states in a trigger's usable messages, copied or not, from the `known` state of their lots on."""
    if known is not None:
        known = known.join(messages.select("key").distinct(), "key", "left_semi")
    after = timeline.lot_timeline(messages, find_hot_keys(messages), known, copied=True)
    return stored(timeline.reports_and_states(after), "live-timeline")


def start_lot_fold(envelope: DataFrame, checkpoint: str, publish: Callable[[DataFrame, int], None],
                   quarantine_sink: str | None = None, seeds: DataFrame | None = None,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start a query that hands each trigger's reports to `publish`, with the trigger's number.

    `publish` may be called again for a trigger that was cut short, with the same reports.
    """
    state = f"{checkpoint}/lots"
    if seeds is not None:
        KeyedTable(envelope.sparkSession, state).upsert(seeds, 0)
    tables: list = []

    def handle(batch: DataFrame, number: int) -> None:
        if not tables:
            tables.extend([KeyedTable(batch.sparkSession, state), SeenMessages(batch.sparkSession, f"{checkpoint}/seen")])
        lots, seen = tables
        if lots.has(number + 1):
            return
        with temporary_tables(batch.sparkSession):
            decoded = stored(seen.unseen(batch, number + 1), "live-messages")
            states = fold_messages(records.usable(decoded), lots.read(before=number + 1))
            publish(timeline.report_log(states), number)
            if quarantine_sink:
                write_once(records.validate_records(records.drop_copies(records.unusable(decoded))),
                           f"{quarantine_sink}/trigger_id={number}")
            seen.add(decoded, number + 1)
            lots.upsert(timeline.lot_state_of(states), number + 1)

    return (new_messages(envelope).writeStream.foreachBatch(handle).option("checkpointLocation", f"{checkpoint}/query")
            .trigger(**(trigger or AVAILABLE_NOW)).start())
