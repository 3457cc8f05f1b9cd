"""The per-lot timeline: a lot's state after every usable message.

State after a message, in message order within the lot:

* `check_count` - usable results so far (repeats, producer retries and
  unknown sources each count);
* `spc_result`, `ncn_result`, `cpv_result` - JSON text of the latest result
  whose payload source is exactly SPC / NCN / CPV (NULL if none yet); the
  payload picks the slot, not the topic;
* `expected`, `mes_result` - count and result of the latest usable status;
* `emit` - the message completes the lot: a status exists and
  1 <= check_count == expected;
* `revision` - reports emitted so far, including this message's;
* `final` - no later message of the lot follows.

Reports are never withdrawn: a lot that later overshoots keeps its reports,
and every message that leaves the counts equal reports again (a resent status
reports twice).  State never expires, so a reused lot id continues counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.conf import ORDER_COLUMNS, SLOT_SOURCES
from batchgate.operators import keyed, records
from batchgate.operators.scan import NO_HOT_KEYS, HotKeys, Step, running_fold

SLOTS = list(SLOT_SOURCES)

REPORT_COLUMNS = ["batch_id", "revision", "topic", "partition_id", "log_offset", "created_at",
                  "check_count", "spc_result", "ncn_result", "cpv_result", "mes_result", "event"]


def slot_value(slot: str):
    return F.when(F.col("slot_source") == SLOT_SOURCES[slot], F.col("result"))


SEED_COLUMNS = {"seed_count": "bigint", "seed_spc_result": "string", "seed_ncn_result": "string",
                "seed_cpv_result": "string", "seed_expected": "int", "seed_mes_result": "string",
                "seed_revision": "int"}


def seed_rows(state: DataFrame) -> DataFrame:
    """A saved lot-state table (key, check_count, slots, expected, mes_result, revision)
    as rows that start each lot's timeline: without a time, they sort before all messages."""
    return state.select(
        "key", F.lit(None).cast("string").alias("feed"), F.lit("seed").alias("kind"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition_id"),
        F.lit(None).cast("bigint").alias("log_offset"), F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("string").alias("source"), F.lit(None).cast("string").alias("slot_source"),
        F.lit(None).cast("string").alias("result"), F.lit(None).cast("int").alias("_msg_expected"),
        F.col("check_count").cast("bigint").alias("seed_count"),
        *[F.col(s).alias(f"seed_{s}") for s in SLOTS],
        F.col("expected").cast("int").alias("seed_expected"),
        F.col("mes_result").alias("seed_mes_result"),
        F.col("revision").cast("int").alias("seed_revision"),
    )


def without_copies(kept: Column | None = None) -> Step:
    """Drops copies of messages as a first step of a fold: they follow each other in message order.

    Of the others, those that are `kept` stay.  A filter here doesn't make Spark decode
    payloads twice, as one before the fold does.
    """
    kept = F.lit(True) if kept is None else kept
    identity = F.struct("feed", "partition_id", "log_offset")
    return Step(prev_lasts={"_before": identity},
                finish=lambda df: df.where(kept & ~F.coalesce(F.col("_before") == identity, F.lit(False))).drop("_before"))


def usable_by_lot(decoded: DataFrame, hot: HotKeys = NO_HOT_KEYS) -> DataFrame:
    """The usable messages without copies, grouped and ordered by lot, so that aggregates by lot neither shuffle nor sort again."""
    return records.usable(running_fold(decoded, hot, without_copies()))


def lot_timeline(messages: DataFrame, hot: HotKeys = NO_HOT_KEYS, seeds: DataFrame | None = None,
                 *more: Step, copied: bool = False) -> DataFrame:
    """Per usable message (status or result), the lot's state just after it.

    With `copied`, `messages` may hold copies, which count once.

    `seeds` (a saved lot-state table) starts lots from a saved state, before all
    of their messages.  Seed rows are not part of the output.  Further steps may
    fold what the first two give.
    """
    kind = F.col("kind")
    is_seed = kind == "seed"
    base = messages.select("key", "feed", "kind", "topic", "partition_id", "log_offset", "created_at",
                           "source", "slot_source", "result", F.col("expected").alias("_msg_expected"),
                           *[F.lit(None).cast(t).alias(c) for c, t in SEED_COLUMNS.items()])
    if seeds is not None:
        base = base.unionByName(seed_rows(seeds))
    status = (F.when(kind == "status", F.struct(F.col("_msg_expected").alias("expected"),
                                                 F.col("result").alias("mes_result")))
              .when(is_seed & F.col("seed_expected").isNotNull(),
                    F.struct(F.col("seed_expected").alias("expected"),
                             F.col("seed_mes_result").alias("mes_result"))))
    received = F.when(kind == "result", F.lit(1)).when(is_seed, F.col("seed_count")).otherwise(F.lit(0))
    emit = (~is_seed & F.col("has_status") & (F.col("check_count") >= 1)
            & (F.col("check_count") == F.col("expected")))

    def complete(df: DataFrame) -> DataFrame:
        return (df.withColumns({"expected": F.col("_status.expected"), "mes_result": F.col("_status.mes_result"),
                                "has_status": F.col("_status").isNotNull()})
                .drop("_status").withColumn("emit", emit))

    state = Step(sums={"check_count": received.cast("long")}, finish=complete,
                 lasts={**{s: F.when(is_seed, F.col(f"seed_{s}")).otherwise(slot_value(s)) for s in SLOTS},
                        "_status": status})
    revision = Step(ends="final", sums={"revision": F.col("emit").cast("int") + F.coalesce(F.col("seed_revision"), F.lit(0))},
                    finish=lambda df: df.withColumn("revision", F.col("revision").cast("int")))
    folded = running_fold(base, hot, *([without_copies()] if copied else []), state, revision, *more)
    return folded.where(~is_seed).drop("_msg_expected", *SEED_COLUMNS)


def report_log(timeline: DataFrame) -> DataFrame:
    """The report log: one row per completing message."""
    return keyed.project_report(timeline.where(F.col("emit")))


def lot_state_of(tl: DataFrame) -> DataFrame:
    """Per lot of a timeline, the state after its last message."""
    return tl.where("final").select("key", "check_count", *SLOTS, "expected", "mes_result", "revision",
                                    F.col("created_at").alias("last_at"))


def reports_and_states(tl: DataFrame) -> DataFrame:
    """What `report_log` and `lot_state_of` need of a timeline, to be stored for both."""
    return tl.where(F.col("emit") | F.col("final")).select(
        "key", *ORDER_COLUMNS, "check_count", *SLOTS, "expected", "mes_result", "revision", "emit", "final")


def accumulator_changelog(timeline: DataFrame) -> DataFrame:
    """The result accumulator after every usable result message."""
    return timeline.where(F.col("kind") == "result").select(
        "key", "topic", "partition_id", "log_offset", "created_at", "check_count", *SLOTS)


def join_changelog(timeline: DataFrame) -> DataFrame:
    """Accumulator joined to the status in force, after every usable message
    that leaves the lot with both a result and a status."""
    return timeline.where(F.col("has_status") & (F.col("check_count") >= 1)).select(
        "key", "topic", "partition_id", "log_offset", "created_at", "check_count", *SLOTS,
        "expected", "mes_result")
