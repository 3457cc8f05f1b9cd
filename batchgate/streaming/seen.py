"""Which messages a live job has taken so far.

A copy of a message may arrive triggers later.  Offsets of a partition are almost
gapless, so one bit for each is enough to know it: a keyed table holds them as bitmaps
of 32,768 offsets, with one version a trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate.sources.keyed_table import KeyedTable


def _with_run(messages: DataFrame) -> DataFrame:
    run = F.concat_ws("/", "table", "partition_id", F.bitmap_bucket_number("log_offset"))
    return messages.withColumns({"_run": run, "_bit": F.bitmap_bit_position("log_offset")})


class SeenMessages:
    """The offsets that were taken, in a table under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, "_run", buckets=4)

    def unseen(self, messages: DataFrame, version: int) -> DataFrame:
        """The messages that no version before this one holds; copies among them stay."""
        known = self.table.read(before=version)
        if known is None:
            return messages
        byte = F.conv(F.hex(F.substring("_bits", (F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        seen = F.coalesce(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1, F.lit(False))
        return _with_run(messages).join(known, "_run", "left").where(~seen).select(*messages.columns)

    def add(self, messages: DataFrame, version: int) -> None:
        """Note these messages as taken, as this version."""
        new = _with_run(messages).groupBy("_run").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
        known = self.table.read(before=version)
        if known is not None:
            touched = known.join(_with_run(messages).select("_run").distinct(), "_run", "left_semi")
            new = new.unionByName(touched).groupBy("_run").agg(F.bitmap_or_agg("_bits").alias("_bits"))
        self.table.upsert(new, version)
