"""Jobs over the published report topic: replay, delivery audit, and the
comparison and merge of published with recomputed latest reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.conf import SLOT_JSON_FIELDS
from batchgate.functions import json as J
from batchgate.functions.order import order_key
from batchgate.operators import records
from batchgate.plans.common import LotInputs
from batchgate.plans.reports import json_differs, latest_of, upserted
from batchgate.session import stored
from batchgate.sources import sinks, tables

SLOTS = list(SLOT_JSON_FIELDS)


def publish_reports(spark: SparkSession, root: str) -> DataFrame:
    """The report log encoded as keyed JSON report messages (key, value, revision)."""
    return sinks.encode_reports(LotInputs(spark, root).reports)


def publish_reports_to(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Encode the report log and append the messages to the folder `path`."""
    messages = publish_reports(spark, root)
    sinks.write_report_messages(messages, path)
    return spark.read.parquet(path)


def decode_reports(raw: DataFrame) -> DataFrame:
    """Report messages (de-copied, non-null) with their payload fields decoded."""
    msgs = records.drop_copies(records.drop_null_records(raw))
    names = ["batch_id", "checkCount", *SLOT_JSON_FIELDS.values(), "mesResult", "event"]
    texts = {**SLOT_JSON_FIELDS, "mes_result": "mesResult"}
    parsed = J.with_field_texts(msgs.withColumn("_obj", J.strict_fields("value", *names)), "_obj", texts)
    obj = F.col("_obj")
    return parsed.select(
        F.col("key").alias("batch_id"), "topic", "partition_id", "log_offset", "created_at", "value",
        obj.isNotNull().alias("parsed"),
        J.string_value(obj["batch_id"]).alias("payload_batch_id"),
        J.signed_int(J.string_value(obj["checkCount"]), "bigint").alias("check_count"),
        *texts, J.string_value(obj["event"]).alias("event"),
    )


def replay_of(raw: DataFrame) -> DataFrame:
    return decode_reports(raw).drop("value")


def replay_reports(spark: SparkSession, root: str) -> DataFrame:
    """The published report topic read back from the beginning as a typed table."""
    return replay_of(tables.read_reports(spark, root))


def published_latest_of(raw: DataFrame) -> DataFrame:
    decoded = decode_reports(raw).where(F.col("parsed"))
    latest = F.max_by(F.struct("check_count", *SLOTS, "mes_result", "created_at"), order_key())
    return (decoded.groupBy("batch_id").agg(latest.alias("r"), F.count(F.lit(1)).alias("deliveries"))
            .select("batch_id", "r.check_count", *[f"r.{s}" for s in SLOTS], "r.mes_result", "r.created_at",
                    "deliveries"))


def published_latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """Latest readable published report per lot, with the number of readable deliveries."""
    return published_latest_of(tables.read_reports(spark, root))


def published_report_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per lot: messages, unreadable ones, distinct readable payloads, redeliveries,
    payloads whose batch_id differs from the key, and the time span."""
    decoded = decode_reports(tables.read_reports(spark, root))
    readable = F.col("parsed")
    mismatch = readable & ~F.coalesce(F.col("payload_batch_id") == F.col("batch_id"), F.lit(False))
    agg = decoded.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(~readable).alias("unreadable"),
        F.count_if(readable).alias("_readable"),
        F.count_distinct(F.when(readable, F.col("value"))).alias("distinct_values"),
        F.count_if(mismatch).alias("key_mismatch"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return agg.select("batch_id", "messages", "unreadable", "distinct_values",
                      (F.col("_readable") - F.col("distinct_values")).alias("redelivered"),
                      "key_mismatch", "first_at", "last_at")


def reconcile_reports(spark: SparkSession, root: str) -> DataFrame:
    """Published against recomputed latest report per lot: match, mismatch or one-sided."""
    published = published_latest_reports(spark, root).alias("p")
    recomputed = latest_of(LotInputs(spark, root).reports).alias("r")
    j = published.join(recomputed, F.col("p.batch_id") == F.col("r.batch_id"), "full_outer")
    same = (F.col("p.check_count").eqNullSafe(F.col("r.check_count"))
            & ~json_differs(F.col("p.spc_result"), F.col("r.spc_result"))
            & ~json_differs(F.col("p.ncn_result"), F.col("r.ncn_result"))
            & ~json_differs(F.col("p.cpv_result"), F.col("r.cpv_result"))
            & ~json_differs(F.col("p.mes_result"), F.col("r.mes_result")))
    status = (F.when(F.col("r.batch_id").isNull(), F.lit("only_published"))
              .when(F.col("p.batch_id").isNull(), F.lit("only_recomputed"))
              .when(same, F.lit("match")).otherwise(F.lit("mismatch")))
    return j.select(F.coalesce("p.batch_id", "r.batch_id").alias("batch_id"), status.alias("status"),
                    F.col("p.check_count").alias("published_check_count"),
                    F.col("r.check_count").alias("recomputed_check_count"))


def merged_latest_reports(spark: SparkSession, root: str) -> DataFrame:
    """The published latest reports as a keyed table, upserted with the recomputed ones."""
    def rows(reports: DataFrame, origin: str) -> DataFrame:
        return reports.select("batch_id", "check_count", *SLOTS, "mes_result", F.lit(origin).alias("origin"))

    return upserted(spark, "merged_latest_reports", rows(published_latest_reports(spark, root), "published"),
                    rows(latest_of(LotInputs(spark, root).reports), "recomputed"))


def report_delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Lots with recomputed reports that never appeared on the report topic, and which revisions those are.

    Payloads are compared as parsed JSON.  Distinct published payloads of a lot are
    joined by their content, so a lot with very many messages is reduced first.
    """
    wanted = publish_reports(spark, root).select("key", "revision", J.canonical("value").alias("content"))
    sent = stored(decode_reports(tables.read_reports(spark, root)).where("parsed")
                  .groupBy(F.col("batch_id").alias("key"), J.canonical("value").alias("content")).agg(F.count(F.lit(1)).alias("n")), "sent")
    delivered = sent.select("key", "content", F.lit(True).alias("delivered"))
    missing = F.array_sort(F.collect_list(F.when(F.col("delivered").isNull(), F.col("revision").cast("int"))))
    gaps = (wanted.join(delivered, ["key", "content"], "left").groupBy("key")
            .agg(F.count(F.lit(1)).alias("reports"), missing.alias("missing_revisions"))
            .where(F.size("missing_revisions") > 0))
    published = sent.groupBy("key").agg(F.sum("n").alias("published"))
    return gaps.join(published, "key", "left").select(
        F.col("key").alias("batch_id"), "reports", "missing_revisions", F.coalesce("published", F.lit(0)).alias("published"))
