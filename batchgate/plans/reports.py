"""Jobs derived from the report log: latest reports, audits, revisions and
the gaps between "ever complete" and "complete now"."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate import conf
from batchgate.conf import SLOT_SOURCES
from batchgate.functions.json import canonical
from batchgate.functions.order import order_key, seconds_between, utc_date
from batchgate.operators import records, snapshot
from batchgate.operators.keyed import common_form
from batchgate.operators.scan import Step, find_hot_keys, running_fold
from batchgate.operators.timeline import REPORT_COLUMNS
from batchgate.plans.common import LotInputs
from batchgate.session import work_folder
from batchgate.sources import tables
from batchgate.sources.keyed_table import KeyedTable

SLOTS = list(SLOT_SOURCES)


def json_differs(a: Column, b: Column) -> Column:
    """True when two JSON texts differ as parsed JSON; NULL equals only NULL."""
    return ~a.eqNullSafe(b) & ~canonical(a).eqNullSafe(canonical(b))


def latest_of(reports: DataFrame) -> DataFrame:
    """The highest revision per lot plus the number of reports."""
    latest = F.max_by(F.struct(*REPORT_COLUMNS), F.col("revision"))
    return (reports.groupBy("batch_id").agg(latest.alias("r"), F.count(F.lit(1)).alias("reports"))
            .select(*[F.col(f"r.{c}").alias(c) for c in REPORT_COLUMNS], "reports"))


def latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """Most recent report per lot, kept even when the lot's counts later diverge."""
    return upserted(spark, "latest_reports", latest_of(LotInputs(spark, root).reports))


def upserted(spark: SparkSession, name: str, *reports: DataFrame, into: str | None = None) -> DataFrame:
    """The latest-report table `into` (by default a new one) after upserts of these reports, one after another."""
    table = KeyedTable(spark, into or work_folder(spark, name), "batch_id")
    for rows in reports:
        table.upsert(rows)
    return table.read()


def audit_of(reports: DataFrame) -> DataFrame:
    return reports.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("reports"),
        F.min_by("created_at", "revision").alias("first_at"),
        F.max_by("created_at", "revision").alias("last_at"),
        F.max_by("check_count", "revision").alias("last_check_count"),
    )


def report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Which lots were reported, how often, and when the first and last report fired."""
    return audit_of(LotInputs(spark, root).reports)


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What changed between consecutive reports of the same lot.

    Each report carries the one before it out of the fold that finds reports,
    so the log is neither built twice nor joined to itself.
    """
    report = F.struct("check_count", *SLOTS, "mes_result")
    log = LotInputs(spark, root).timeline_with(Step(prev_lasts={"before": F.when(F.col("emit"), report)}))
    changed = F.filter(F.array(*[F.when(json_differs(F.col(s), F.col(f"before.{s}")), F.lit(s)) for s in SLOTS]),
                       lambda x: x.isNotNull())
    return (log.where(F.col("emit") & (F.col("revision") >= 2))
            .select(F.col("key").alias("batch_id"), "revision", F.col("before.check_count").alias("prev_check_count"),
                    "check_count", json_differs(F.col("mes_result"), F.col("before.mes_result")).alias("mes_changed"),
                    changed.alias("changed_slots")))


def lots_of(timeline: DataFrame) -> DataFrame:
    """Per lot of a timeline: its progress, its reports and the times of its messages, in one aggregate."""
    emit = F.col("emit")
    return timeline.groupBy("key").agg(
        F.max("check_count").alias("received"), F.max_by("expected", order_key()).alias("expected"),
        F.count_if(emit).alias("reports"), F.max_by("check_count", F.when(emit, F.col("revision"))).alias("last_report_count"),
        F.min(F.when(F.col("kind") == "status", F.col("created_at"))).alias("status_at"),
        F.min_by("created_at", F.when(emit, F.col("revision"))).alias("first_report_at"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
    ).withColumn("state", snapshot.progress_state(F.col("received"), F.col("expected")))


def reported_then_diverged(spark: SparkSession, root: str) -> DataFrame:
    """Lots reported at some moment that are not complete now."""
    lots = lots_of(LotInputs(spark, root).timeline)
    return (lots.where((F.col("reports") > 0) & (F.col("state") != "complete"))
            .select(F.col("key").alias("batch_id"), "reports", "last_report_count", "received", "expected", "state"))


def stuck_batches(spark: SparkSession, root: str) -> DataFrame:
    """Lots that overshot their expected count without ever being reported."""
    lots = lots_of(LotInputs(spark, root).timeline)
    return (lots.where((F.col("reports") == 0) & (F.col("state") == "overshot"))
            .select("key", "received", "expected", "last_at"))


def pending_batch_aging(spark: SparkSession, root: str) -> DataFrame:
    """Pending lots and the hours since their last usable message, as of the newest message."""
    inputs = LotInputs(spark, root)
    # One scalar: the newest producer time over all non-null messages.
    as_of_micros = (inputs.envelope.where(F.col("key").isNotNull() & F.col("value").isNotNull())
                    .agg(F.max(F.unix_micros("created_at"))).first()[0])
    lots = snapshot.batch_progress(inputs.usable_by_lot, F.max("created_at").alias("last_at"))
    age = (F.lit(as_of_micros) - F.unix_micros("last_at")) / F.lit(3_600_000_000.0)
    return (lots.where(F.col("state") == "pending")
            .select("key", "received", "expected", "last_at", age.alias("age_hours")))


def expected_zero_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots whose current status expects no results."""
    inputs = LotInputs(spark, root)
    statuses = inputs.feed("status")
    latest = statuses.groupBy("key").agg(
        F.max_by(F.struct("expected", "created_at"), order_key()).alias("s"),
        (F.count_if(F.col("expected") > 0) > 0).alias("earlier_nonzero"))
    counts = snapshot.result_counts(inputs.usable)
    return (latest.where(F.col("s.expected") == 0).join(counts, "key", "left")
            .select("key", F.coalesce("check_count", F.lit(0)).cast("bigint").alias("received"),
                    F.col("s.created_at").alias("status_at"), "earlier_nonzero"))


def reused_batch_ids(spark: SparkSession, root: str) -> DataFrame:
    """Lots that kept receiving usable messages after their first report."""
    tl = LotInputs(spark, root).timeline
    first_trigger = F.col("emit") & (F.col("revision") == 1)
    after = (F.col("revision") >= 1) & ~first_trigger
    agg = tl.groupBy("key").agg(
        F.max(F.when(first_trigger, F.col("created_at"))).alias("first_report_at"),
        F.count_if(after & (F.col("kind") == "result")).alias("results_after"),
        F.count_if(after & (F.col("kind") == "status")).alias("statuses_after"),
        F.max("revision").cast("bigint").alias("reports"),
    )
    return (agg.where((F.col("reports") >= 1) & (F.col("results_after") + F.col("statuses_after") > 0))
            .select(F.col("key").alias("batch_id"), "first_report_at", "results_after", "statuses_after",
                    "reports"))


def completion_latency_of(inputs: LotInputs) -> DataFrame:
    seconds = seconds_between("first_report_at", "first_at")
    return (lots_of(inputs.timeline).where(F.col("reports") > 0)
            .select(F.col("key").alias("batch_id"), "first_at", "first_report_at", seconds.alias("latency_seconds")))


def completion_latency(spark: SparkSession, root: str) -> DataFrame:
    """Time from a lot's first usable message to its first completion report."""
    return completion_latency_of(LotInputs(spark, root))


def completion_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Daily approximate median, p90 and p99 of completion latency.

    `percentile_approx` keeps a bounded summary per day (rank error about
    1/accuracy of the day's count) and merges partial summaries, so no day's
    values are ever gathered in one place.
    """
    lat = completion_latency_of(LotInputs(spark, root))
    q = F.percentile_approx("latency_seconds", [0.5, 0.9, 0.99], accuracy)
    return (lat.groupBy(utc_date("first_report_at").alias("report_day"))
            .agg(F.count(F.lit(1)).alias("lots"), q.alias("q"))
            .select("report_day", "lots", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def completion_rate_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of lots, by day of their first usable status, that were ever reported."""
    lots = lots_of(LotInputs(spark, root).timeline).where(F.col("status_at").isNotNull())
    return (lots.groupBy(utc_date("status_at").alias("status_day"))
            .agg(F.count(F.lit(1)).alias("lots"), F.count_if(F.col("reports") > 0).alias("reported"))
            .withColumn("rate", F.col("reported") / F.col("lots")))


def check_turnaround(spark: SparkSession, root: str) -> DataFrame:
    """Per lot and check, time from the first usable status to that check's first result."""
    checks = list(SLOT_SOURCES.values())

    def first(when: Column) -> Column:
        return F.min(F.when(when, F.col("created_at")))

    lots = LotInputs(spark, root).usable.groupBy("key").agg(
        first(F.col("kind") == "status").alias("status_at"),
        F.array(*(F.struct(F.lit(c).alias("check_name"), first(F.col("slot_source") == c).alias("first_result_at"))
                  for c in checks)).alias("checks"))
    seconds = seconds_between("first_result_at", "status_at")
    return (lots.where(F.col("status_at").isNotNull()).select("key", "status_at", F.inline("checks"))
            .where(F.col("first_result_at").isNotNull())
            .select("key", "check_name", "status_at", "first_result_at", seconds.alias("seconds")))


def unreported_lots(spark: SparkSession, root: str) -> DataFrame:
    """Lots without any report: their progress, and messages that may have been meant for them.

    These are unusable messages of the lot, and usable ones under ids that differ
    only by case or surrounding blanks.  The latter are counted per common form and
    taken less the lot's own, so ids are never paired with each other.
    """
    inputs = LotInputs(spark, root, keep=True)
    is_status, unusable = F.col("kind") == "status", F.col("reason").isNotNull()
    bad = inputs.decoded.where(unusable).groupBy("key").agg(
        F.count_if(~is_status).alias("unusable_results"), F.count_if(is_status).alias("unusable_statuses"))
    lots = (inputs.timeline.groupBy("key").agg(
        F.max("check_count").alias("received"), F.max_by("expected", order_key()).alias("expected"),
        F.max("revision").alias("reports"), F.count_if(is_status).alias("statuses"))
        .withColumn("form", common_form("key")))
    alike = lots.groupBy("form").agg(F.sum("received").alias("all_results"), F.sum("statuses").alias("all_statuses"))
    silent = lots.where("reports = 0").join(alike, "form").join(bad, "key", "left")
    return silent.select(
        "key", snapshot.progress_state(F.col("received"), F.col("expected")).alias("state"), "received", "expected",
        *(F.coalesce(c, F.lit(0)).alias(c) for c in ("unusable_results", "unusable_statuses")),
        (F.col("all_results") - F.col("received")).alias("misaddressed_results"),
        (F.col("all_statuses") - F.col("statuses")).alias("misaddressed_statuses"))


def retry_effect_on_reports(spark: SparkSession, root: str, minutes: int = 10) -> DataFrame:
    """Lots with producer retries: their reports and results as counted, and without the retries.

    A retry repeats table, lot id and payload of a message at most `minutes` before
    it.  One fold finds retries, another runs both counts and both statuses side by side.
    """
    sent = F.sha2(F.to_json(F.struct("table", "key", "value")), 256)
    inputs = LotInputs(spark, root, envelope=tables.read_feeds(spark, root).withColumn("sent", sent))
    often = find_hot_keys(records.drop_null_records(inputs.envelope), "sent", conf.HOT_KEY_ROWS, conf.MAX_BROADCAST_HOT_KEYS)
    known = running_fold(inputs.usable, often, Step(prev_lasts={"sent_at": F.col("created_at")})).withColumn(
        "retry", F.coalesce(F.unix_micros("created_at") - F.unix_micros("sent_at") <= minutes * 60_000_000, F.lit(False)))
    is_status, fresh = F.col("kind") == "status", ~F.col("retry")
    both = running_fold(known, inputs.hot_lots, Step(
        sums={"received": (~is_status).cast("long"), "received_fresh": (~is_status & fresh).cast("long")},
        lasts={"asked": F.when(is_status, F.col("expected")), "asked_fresh": F.when(is_status & fresh, F.col("expected"))}))

    def complete(received: str, asked: str) -> Column:
        return (F.col(received) >= 1) & (F.col(received) == F.col(asked))

    return both.groupBy(F.col("key").alias("batch_id")).agg(
        F.count_if("retry").alias("retries"), F.count_if(complete("received", "asked")).alias("reports"),
        F.count_if(fresh & complete("received_fresh", "asked_fresh")).alias("reports_without_retries"),
        F.max("received").alias("received"), F.max("received_fresh").alias("received_without_retries"),
    ).where("retries > 0")
