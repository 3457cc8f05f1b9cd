"""Message hygiene and payload decoding.

* `drop_null_records` - a null key or a null value (delete marker) is skipped.
* `drop_copies`       - the landing sink re-wrote some messages after restarts;
                        a copy has the same (table, partition_id, log_offset)
                        and equal columns and counts once.
* `classify_messages` - parses each payload once and labels it with the first
                        reason it is unusable, or NULL when it is usable.

Usability rules:

* every payload must be strict JSON holding an object (`invalid_json`);
* a result needs a `source` field (`missing_source`);
* a status needs `count` as a JSON string of an optional sign and ASCII digits
  within 32 bits (`bad_count`);
* a status needs `result`, and so does a result whose source is exactly
  ``SPC``, ``NCN`` or ``CPV`` (`missing_result`).

Unknown or differently cased sources are usable: they count towards a lot's
received results but fill no report slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.conf import SLOT_SOURCES, STATUS_FEED
from batchgate.functions import json as J
from batchgate.sources.tables import not_null_message

IDENTITY = ["table", "partition_id", "log_offset"]
KNOWN_SOURCES = list(SLOT_SOURCES.values())

REASONS = ("invalid_json", "missing_source", "bad_count", "missing_result")


def drop_null_records(df: DataFrame) -> DataFrame:
    return df.where(not_null_message())


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one row per message identity.

    Planned as an aggregate with a map-side partial step, so a message
    copied many times collapses before the shuffle, and the shuffle is keyed
    by message identity, which spreads evenly whatever the lot sizes.  Copies
    share their lot id; with it in the key, filters by lot reach the scan.
    """
    return df.dropDuplicates([*IDENTITY, "key"])


def classify_messages(df: DataFrame, lenient: bool = False) -> DataFrame:
    """Decode envelope rows and label unusable ones.

    Adds: `kind` ('status' or 'result'), `source` (results: a JSON string's
    characters, else the JSON text), `result` (JSON text of field `result`,
    NULL if absent), `expected` (statuses: the count), `reason` (NULL when
    usable).  `value` is kept only on unusable rows, so usable rows carry just
    the decoded fields through later shuffles.
    """
    parse = J.lenient_fields if lenient else J.strict_fields
    is_status = F.col("feed") == STATUS_FEED
    parsed = J.with_field_texts(df.withColumn("_obj", parse("value", "source", "result", "count")), "_obj",
                                {"_source": "source", "result": "result"})
    obj, source, count = F.col("_obj"), F.col("_source"), F.col("_obj.count")
    known_source = F.coalesce(source.isin(*(f'"{s}"' for s in KNOWN_SOURCES)), F.lit(False))
    fields = parsed.select(
        *df.columns, "result", obj.isNotNull().alias("_is_object"),
        F.when(~is_status, F.coalesce(J.characters(source, obj["source"]), source)).alias("source"),
        (~is_status & known_source).alias("_known"),
        F.when(is_status, J.signed_int(J.characters(F.to_json(count), count))).alias("expected"))
    reason = (
        F.when(~F.col("_is_object"), F.lit("invalid_json"))
        .when(~is_status & F.col("source").isNull(), F.lit("missing_source"))
        .when(is_status & F.col("expected").isNull(), F.lit("bad_count"))
        .when(F.col("result").isNull() & (is_status | F.col("_known")), F.lit("missing_result"))
    )
    out = fields.select(
        *[c for c in df.columns if c != "value"],
        F.when(is_status, F.lit("status")).otherwise(F.lit("result")).alias("kind"),
        "source", F.when(F.col("_known"), F.col("source")).alias("slot_source"), "result", "expected",
        reason.alias("reason"), "value",
    )
    return out.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def decoded_messages(envelope: DataFrame, lenient: bool = False) -> DataFrame:
    """Non-null, de-copied, classified messages of any feed (usable or not)."""
    return drop_copies(classify_messages(drop_null_records(envelope), lenient=lenient))


def usable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).drop("reason", "value")


def unusable(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull())


def decode_results(decoded: DataFrame) -> DataFrame:
    """Typed usable check results: feed, key, identity, time, source, result."""
    return (usable(decoded).where(F.col("kind") == "result")
            .select("feed", "key", "topic", "partition_id", "log_offset", "created_at", "source", "result"))


def decode_status(decoded: DataFrame) -> DataFrame:
    """Typed usable statuses: key, identity, time, expected count, status result."""
    return (usable(decoded).where(F.col("kind") == "status")
            .select("key", "topic", "partition_id", "log_offset", "created_at", "expected", "result"))


def validate_records(decoded: DataFrame) -> DataFrame:
    """Every unusable message with the first reason it fails (the quarantine table)."""
    return unusable(decoded).select(
        F.col("table").alias("feed"), "key", "topic", "partition_id", "log_offset", "created_at", "value", "reason")


def fail_on_unusable(decoded: DataFrame) -> DataFrame:
    """Strict mode: the same rows as `decoded`, but the job fails on the first unusable message.

    The check is a filter, which no later pruning of columns removes.
    """
    message = F.concat(F.lit("unusable message ("), F.col("reason"), F.lit(") in "), F.col("table"), F.lit(" partition "),
                       F.col("partition_id").cast("string"), F.lit(" offset "), F.col("log_offset").cast("string"))
    return decoded.where(F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(True))
