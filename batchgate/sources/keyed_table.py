"""Parquet tables with one row per key, kept current by upserts.

Rows lie in buckets by a hash of their key.  An upsert adds a part to the buckets
that it touches and leaves the others alone; a bucket with more than `PARTS` parts is
merged into one, newest row per key.  So reading costs the size of the table, not
its history, and an upsert costs its own size most of the time.

A version becomes visible when its manifest, which names the parts of every
bucket, is complete.  Versions are numbered by the caller, who can repeat one that
failed or was already made without any effect on the table.  Parts that two later
versions no longer name are deleted if the same `KeyedTable` wrote them; a reader
should finish within that time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.session import is_written, remove, subfolders

PARTS = 6
MANIFEST = "bucket INT, parts ARRAY<INT>, schema STRING"


class KeyedTable:
    """The table under `path`; choose `buckets` so that one holds at most a few gigabytes."""

    def __init__(self, spark: SparkSession, path: str, key: str = "key", buckets: int = 16):
        self.spark, self.path, self.key, self.buckets = spark, path.rstrip("/"), key, buckets
        self._own: set[int] = set()
        self._spent: list[str] = []

    def has(self, version: int) -> bool:
        return is_written(self.spark, f"{self.path}/manifests/version={version}")

    def latest(self, before: int | None = None) -> int | None:
        """The newest version, or the newest before a given one; None if there is none."""
        found = sorted((int(name.split("=")[1]) for name in subfolders(self.spark, f"{self.path}/manifests")), reverse=True)
        return next((v for v in found if (before is None or v < before) and self.has(v)), None)

    def _manifest(self, version: int | None) -> tuple[dict[int, list[int]], T.StructType | None]:
        if version is None:
            return {}, None
        rows = self.spark.read.schema(MANIFEST).parquet(f"{self.path}/manifests/version={version}").collect()
        return {r.bucket: r.parts for r in rows if r.bucket >= 0}, T._parse_datatype_json_string(rows[0].schema)

    def _folder(self, part: int, bucket: int) -> str:
        return f"{self.path}/rows/part={part}/bucket={bucket}"

    def _rows(self, parts: dict[int, list[int]], schema: T.StructType) -> DataFrame:
        """The newest row of every key in these buckets, with its bucket."""
        folders = [self._folder(p, b) for b, chosen in parts.items() for p in chosen]
        if not folders:
            return self.spark.createDataFrame([], schema).withColumn("bucket", F.lit(0))
        whole = T.StructType([*schema.fields, T.StructField("part", T.IntegerType()), T.StructField("bucket", T.IntegerType())])
        rows = self.spark.read.schema(whole).option("basePath", f"{self.path}/rows").parquet(*folders)
        if all(len(chosen) == 1 for chosen in parts.values()):
            return rows.drop("part")
        newest = F.max_by(F.struct(*schema.names), "part").alias("_row")
        return rows.groupBy("bucket", F.col(self.key).alias("_key")).agg(newest).select("_row.*", "bucket")

    def read(self, before: int | None = None) -> DataFrame | None:
        """The table as of its newest version (before a given one), or None if it has none."""
        parts, schema = self._manifest(self.latest(before))
        return None if schema is None else self._rows(parts, schema).drop("bucket")

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Put `rows`, one per key, in the place of rows with the same keys, as version `version` (by default the next)."""
        version = (self.latest() or 0) + 1 if version is None else version
        if self.has(version):
            return
        parts, _ = self._manifest(self.latest(version))
        schema = rows.schema
        added = self._write(rows.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")), 2 * version)
        parts = parts | {b: [*parts.get(b, []), 2 * version] for b in added}
        full = {b: chosen for b, chosen in parts.items() if len(chosen) > PARTS}
        if full:
            self._write(self._rows(full, schema), 2 * version + 1)
            parts |= {b: [2 * version + 1] for b in full}
        record = [(b, chosen, schema.json()) for b, chosen in parts.items()] or [(-1, [], schema.json())]
        (self.spark.createDataFrame(record, MANIFEST).coalesce(1).write.mode("overwrite")
         .parquet(f"{self.path}/manifests/version={version}"))
        for folder in self._spent:
            remove(self.spark, folder)
        self._spent = [self._folder(p, b) for b, chosen in full.items() for p in chosen if p in self._own]

    def _write(self, rows: DataFrame, part: int) -> list[int]:
        path = f"{self.path}/rows/part={part}"
        rows.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
        self._own.add(part)
        return [int(name.split("=")[1]) for name in subfolders(self.spark, path)]
