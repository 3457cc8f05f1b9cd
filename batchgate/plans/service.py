"""What the running service makes of the feeds, from the offsets that it committed.

The service handles every topic partition by itself, with its own state per lot.
It merges updates in a record cache and passes them on only when it commits, so a
lot reports at most once a commit, in the state that the commit finds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.conf import FEED_TABLES, REPORT_EVENT
from batchgate.operators import keyed, snapshot
from batchgate.plans.common import LotInputs
from batchgate.plans.reports import lots_of
from batchgate.sources.tables import read_commits

SLOTS = snapshot.SLOTS
#: Offsets in one bin when messages meet commits.
BIN = 4096


def handled_by(messages: DataFrame, commits: DataFrame, how: str = "inner") -> DataFrame:
    """Messages with the first commit (commit_id, committed_at) of their partition that covers their offset.

    A commit covers the offsets after the highest one committed before.  These
    ranges are cut into bins of offsets and joined by bin, so no partition's
    messages meet in one task, and each message meets only the commits nearby.
    """
    by_feed = commits.select("commit_id", "partition_id", "committed_at", F.explode(F.create_map(
        *(x for feed in FEED_TABLES for x in (F.lit(feed), F.col(f"{feed}_offset"))))).alias("feed", "upto"))
    before = (Window.partitionBy("feed", "partition_id").orderBy("committed_at", "commit_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranges = (by_feed.withColumn("above", F.coalesce(F.max("upto").over(before), F.lit(-1)))
              .where("upto > above")
              .withColumn("bin", F.explode(F.sequence(F.floor((F.col("above") + 1) / BIN), F.floor(F.col("upto") / BIN)))))
    joined = messages.withColumn("bin", F.floor(F.col("log_offset") / BIN)).alias("m").join(
        ranges.alias("c"), (F.col("m.feed") == F.col("c.feed")) & (F.col("m.partition_id") == F.col("c.partition_id"))
        & (F.col("m.bin") == F.col("c.bin")) & F.col("log_offset").between(F.col("above") + 1, F.col("upto")), how)
    return joined.select(*(f"m.{c}" for c in messages.columns), "commit_id", "committed_at")


def cached_reports_of(handled: DataFrame) -> DataFrame:
    """One report for each commit that leaves a lot complete with new messages.

    The messages of a lot are first summed up per commit, which reduces a hot lot
    before the shuffle; the state then runs over its commits.
    """
    place = F.struct("topic", "log_offset")
    is_status = F.col("kind") == "status"
    lot = ["partition_id", "key"]
    changes = handled.groupBy(*lot, "committed_at", "commit_id").agg(
        F.count_if(~is_status).alias("results"), *keyed.pivot_latest(handled, order=place),
        F.max_by(F.struct("expected", F.col("result").alias("mes_result")), F.when(is_status, place)).alias("status"))
    so_far = (Window.partitionBy(*lot).orderBy("committed_at", "commit_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    state = changes.select(
        "commit_id", "committed_at", *lot, F.sum("results").over(so_far).alias("check_count"),
        *(F.last(c, ignorenulls=True).over(so_far).alias(c) for c in (*SLOTS, "status")))
    return keyed.completion_gate(state, expected="status.expected").select(
        "commit_id", "partition_id", "committed_at", F.col("key").alias("batch_id"), "check_count", *SLOTS,
        "status.mes_result", F.lit(REPORT_EVENT).alias("event"))


def legacy_cache_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report feed as the running service publishes it, without the reports that its cache merges away."""
    return cached_reports_of(handled_by(LotInputs(spark, root).usable, read_commits(spark, root)))


def service_missed_reports(spark: SparkSession, root: str) -> DataFrame:
    """Lots that were complete at some moment but that the running service never reports.

    Its cache merged the moment away, their messages lie in several partitions, or
    the service has not read them all.
    """
    inputs = LotInputs(spark, root, keep=True)
    handled = handled_by(inputs.usable, read_commits(spark, root), "left")
    spread = handled.groupBy("key").agg(F.count_distinct("partition_id").alias("partitions"),
                                        F.count_if(F.col("commit_id").isNull()).alias("unread"))
    reported = cached_reports_of(handled.where(F.col("commit_id").isNotNull())).select(F.col("batch_id").alias("key"))
    return (lots_of(inputs.timeline).where(F.col("reports") > 0).join(reported, "key", "left_anti").join(spread, "key")
            .select(F.col("key").alias("batch_id"), "reports", "first_report_at", "received", "expected", "state",
                    "partitions", "unread"))
