"""Sinks: report messages for the report topic or a folder, and tables.

A report message is keyed by the lot id; its value is a JSON object with
batch_id, spcResult, ncnResult, cpvResult, checkCount (a decimal string),
mesResult and event.  A slot field is absent when the slot never received a
result and present as null for a JSON null.  Result values are copied into
the message as their JSON text, unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.conf import MAX_REPORT_MESSAGE_BYTES, SLOT_JSON_FIELDS


def json_string(c: Column) -> Column:
    """A SQL string as a JSON string literal (quoted and escaped)."""
    arr = F.to_json(F.array(c))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def _member(name: str, json_value: Column) -> Column:
    return F.when(json_value.isNotNull(), F.concat(F.lit(f'"{name}":'), json_value))


def encode_reports(reports: DataFrame) -> DataFrame:
    """Report log rows as keyed JSON messages: key, value, revision."""
    members = F.array(
        _member("batch_id", json_string(F.col("batch_id"))),
        *[_member(field, F.col(slot)) for slot, field in SLOT_JSON_FIELDS.items()],
        _member("checkCount", json_string(F.col("check_count").cast("string"))),
        _member("mesResult", F.col("mes_result")),
        _member("event", json_string(F.col("event"))),
    )
    value = F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}"))
    return reports.select(F.col("batch_id").alias("key"), value.alias("value"), "revision")


def write_report_messages(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Append report messages to a folder (parquet)."""
    messages.write.mode(mode).parquet(path)


def write_report_topic(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish report messages to a Kafka topic (needs the Spark Kafka connector).

    The producer accepts messages up to 200 MiB, as large reports need.
    """
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.max.request.size", str(MAX_REPORT_MESSAGE_BYTES))
     .option("topic", topic).save())


def start_report_topic_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str):
    """Stream report messages to a Kafka topic (needs the Spark Kafka connector)."""
    return (messages.select("key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("kafka.max.request.size", str(MAX_REPORT_MESSAGE_BYTES))
            .option("topic", topic).option("checkpointLocation", checkpoint).start())
