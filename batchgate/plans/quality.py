"""Data-quality and operations jobs over the raw feeds: quarantine summary,
sink copies, producer retries, late messages, routing problems, lot-id
variants, hourly throughput and statuses that would block the service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchgate.conf import FEED_CHECK, FEED_TABLES, REPORT_TABLE
from batchgate.functions import json as J
from batchgate.functions.order import utc_date, utc_hour_start
from batchgate.operators import records, snapshot
from batchgate.operators.keyed import common_form
from batchgate.operators.scan import Step, running_fold
from batchgate.operators.timeline import without_copies
from batchgate.plans.common import LotInputs
from batchgate.sources import tables

# Offsets per chunk when scanning a topic partition in offset order: a
# partition's messages are cut into offset ranges of this width, so one task
# never holds more than this many messages of a partition.
OFFSETS_PER_CHUNK = 1_000_000


def all_tables(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the four feed tables and the report table."""
    return tables.read_feeds(spark, root).unionByName(tables.read_reports(spark, root))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Unusable feed messages per feed and reason."""
    bad = records.validate_records(LotInputs(spark, root).decoded)
    return bad.groupBy("feed", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("lots"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))


def sink_copies(spark: SparkSession, root: str) -> DataFrame:
    """Per table: rows, distinct messages, messages with copies, extra rows.

    Counts per message identity first (map-side combined), then per table.
    """
    per_msg = all_tables(spark, root).groupBy("table", "partition_id", "log_offset").agg(
        F.count(F.lit(1)).alias("n"))
    counts = per_msg.groupBy(F.col("table").alias("feed")).agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("n") > 1).alias("copied_messages"),
        (F.sum("n") - F.count(F.lit(1))).alias("extra_rows"))
    names = spark.createDataFrame([(t,) for t in (*FEED_TABLES.values(), REPORT_TABLE)], "feed string")
    return names.join(counts, "feed", "left").na.fill(0)


def producer_retries(spark: SparkSession, root: str) -> DataFrame:
    """(feed, key, value) sent as two or more distinct messages of one table."""
    env = records.drop_copies(records.drop_null_records(tables.read_feeds(spark, root)))
    return (env.groupBy(F.col("table").alias("feed"), "key", "value")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("created_at").alias("first_at"),
                 F.max("created_at").alias("last_at"))
            .where(F.col("messages") >= 2))


def late_messages(spark: SparkSession, root: str, offsets_per_chunk: int = OFFSETS_PER_CHUNK) -> DataFrame:
    """Messages produced earlier than a message before them in the same partition.

    A running maximum of created_at per (table, partition) in offset order,
    computed per offset range (chunk) plus the maximum of all earlier ranges,
    so a busy partition is spread over many tasks.
    """
    msgs = records.drop_copies(all_tables(spark, root)).withColumn(
        "_chunk", F.floor(F.col("log_offset") / offsets_per_chunk))
    part = ["table", "partition_id"]
    chunk_max = msgs.groupBy(*part, "_chunk").agg(F.max("created_at").alias("_m"))
    wc = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select(*part, "_chunk", F.max("_m").over(wc).alias("_carry"))
    w = Window.partitionBy(*part, "_chunk").orderBy("log_offset").rowsBetween(Window.unboundedPreceding, -1)
    scanned = msgs.join(carry, [*part, "_chunk"], "left").withColumn(
        "_before", F.greatest(F.max("created_at").over(w), F.col("_carry")))
    behind = F.unix_millis("_before") - F.unix_millis("created_at")
    return (scanned.where(F.col("created_at") < F.col("_before"))
            .select(F.col("table").alias("feed"), "partition_id", "log_offset", "key", "created_at",
                    behind.alias("behind_ms")))


def feed_throughput_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Messages per feed and UTC hour, with null keys, null values and unusable payloads."""
    env = (records.drop_copies(tables.read_feeds(spark, root))
           .withColumn("_null_value", F.col("value").isNull())
           .withColumn("_present", F.col("key").isNotNull() & F.col("value").isNotNull()))
    classified = records.classify_messages(env)
    return (classified.groupBy(F.col("table").alias("feed"), utc_hour_start("created_at").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("key").isNull()).alias("null_key"),
                 F.count_if(F.col("_null_value")).alias("null_value"),
                 F.count_if(F.col("_present") & F.col("reason").isNotNull()).alias("invalid")))


def unknown_source_records(spark: SparkSession, root: str) -> DataFrame:
    """Usable results whose source names no known check, per feed and source."""
    res = LotInputs(spark, root).feed("result").where(F.col("slot_source").isNull())
    return res.groupBy("feed", "source").agg(F.count(F.lit(1)).alias("messages"),
                                             F.count_distinct("key").alias("lots"))


def feed_source_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Usable results of a known check that arrived on another check's topic."""
    res = LotInputs(spark, root).feed("result")
    home = F.create_map(*[x for f, c in FEED_CHECK.items() for x in (F.lit(f), F.lit(c))])
    wrong = F.col("slot_source").isNotNull() & (F.col("slot_source") != home[F.col("feed")])
    return res.where(wrong).groupBy("feed", "source").agg(F.count(F.lit(1)).alias("messages"),
                                                          F.count_distinct("key").alias("lots"))


def near_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Lot ids that differ only by case or surrounding blanks.

    Counted per (normalized, original) first, so each normalized form
    gathers only its distinct spellings.
    """
    env = records.drop_copies(records.drop_null_records(tables.read_feeds(spark, root)))
    per_key = env.groupBy(common_form("key").alias("normalized"), "key").agg(F.count(F.lit(1)).alias("n"))
    return (per_key.groupBy("normalized")
            .agg(F.array_sort(F.collect_list("key")).alias("variants"), F.sum("n").alias("messages"))
            .where(F.size("variants") >= 2))


def latest_result_tally(spark: SparkSession, root: str) -> DataFrame:
    """Lots per check and current verdict (a string's text, else the JSON type)."""
    slots = snapshot.latest_result_per_source(LotInputs(spark, root).usable)
    long = slots.select("key", F.expr(
        "stack(3, 'spc', spc_result, 'ncn', ncn_result, 'cpv', cpv_result) AS (slot, result)"))
    v = F.parse_json("result")
    verdict = F.when(J.is_json_string(v), F.try_variant_get(v, "$", "string")).otherwise(J.json_type(v))
    return (long.where(F.col("result").isNotNull()).groupBy("slot", verdict.alias("verdict"))
            .agg(F.count(F.lit(1)).alias("lots")))


def daily_lots_approx(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct lots per feed and UTC day (HyperLogLog sketches).

    Sketches merge partially on the map side and hold at most 2^lg_config_k
    registers per group; small groups stay in exact list mode.
    Sketches pass over empty strings, so lot ids get a prefix.
    """
    inputs = LotInputs(spark, root)
    env = records.drop_copies(records.drop_null_records(inputs.envelope))
    return (env.groupBy(utc_date("created_at").alias("activity_day"), F.col("table").alias("feed"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("lot "), "key"), lg_config_k)).alias("approx_lots")))


def status_count_changes(spark: SparkSession, root: str) -> DataFrame:
    """Usable statuses whose expected count differs from the lot's previous usable status."""
    inputs = LotInputs(spark, root)
    st = inputs.feed("status").select("key", "feed", "topic", "partition_id", "log_offset", "created_at",
                                      "expected")
    folded = running_fold(st, inputs.hot_lots, Step(prev_lasts={"prev_expected": F.col("expected")}))
    direction = F.when(F.col("expected") > F.col("prev_expected"), F.lit("raised")).otherwise(F.lit("lowered"))
    return (folded.where(F.col("prev_expected").isNotNull() & (F.col("expected") != F.col("prev_expected")))
            .select("key", "partition_id", "log_offset", "created_at", "prev_expected", "expected",
                    direction.alias("direction")))


def blocking_status_records(spark: SparkSession, root: str) -> DataFrame:
    """Malformed statuses (invalid JSON or bad count) that the running service
    would fail on: a usable result of the lot comes before them, or follows
    them with no other status in between."""
    inputs = LotInputs(spark, root)
    is_status = F.col("kind") == "status"
    bad = F.coalesce(is_status & F.col("reason").isin("invalid_json", "bad_count"), F.lit(False))
    status = F.struct("partition_id", "log_offset", "created_at", "reason", "value")
    seq = records.classify_messages(records.drop_null_records(inputs.envelope)).select(
        "key", "feed", "topic", "partition_id", "log_offset", "created_at", "kind", "reason", F.when(bad, status).alias("_bad"))
    # One pass in message order: the first result of a lot also tells of the status just before it.
    folded = running_fold(seq, inputs.hot_lots, without_copies(is_status | F.col("reason").isNull()), Step(
        sums={"_results": (~is_status).cast("long")}, prev_lasts={"_last": F.struct("_bad")}))
    blocking = (F.when(is_status & (F.col("_results") > 0), F.col("_bad"))
                .when(~is_status & (F.col("_results") == 1), F.col("_last._bad")))
    return (folded.select("key", blocking.alias("_status")).where(F.col("_status").isNotNull())
            .select("key", "_status.*"))


def check_result_flips(spark: SparkSession, root: str) -> DataFrame:
    """How often a check changed its verdict on a lot, per check and UTC day.

    The verdict is a result that is a string, or the string in its field `verdict`.
    """
    inputs = LotInputs(spark, root)
    result = F.parse_json("result")
    inner = F.when(F.startswith(F.ltrim("result"), F.lit("{")), F.try_variant_get(result, "$.verdict", "variant"))
    verdict = F.coalesce(J.string_value(result), J.string_value(inner))
    told = (inputs.feed("result").where(F.col("slot_source").isNotNull()).withColumn("verdict", verdict)
            .where(F.col("verdict").isNotNull()))
    checks = list(FEED_CHECK.values())
    folded = running_fold(told, inputs.hot_lots, Step(prev_lasts={
        f"_before_{c}": F.when(F.col("slot_source") == c, F.col("verdict")) for c in checks}))
    before = F.coalesce(*(F.when(F.col("slot_source") == c, F.col(f"_before_{c}")) for c in checks))
    flips = folded.withColumn("before", before).where(F.col("before") != F.col("verdict"))

    def turned(old: str, new: str):
        return F.count_if((F.col("before") == old) & (F.col("verdict") == new))

    return flips.groupBy(F.col("slot_source").alias("check_name"), utc_date("created_at").alias("flip_day")).agg(
        F.count(F.lit(1)).alias("flips"), turned("FAIL", "PASS").alias("fail_to_pass"),
        turned("PASS", "FAIL").alias("pass_to_fail"), F.count_distinct("key").alias("lots"))
