"""Readers for the landed message dumps and for live feeds.

Every feed table has the same message schema: a string key (lot id), a string
value (JSON text) and broker metadata.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchgate.conf import FEED_TABLES, REPORT_TABLE

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition_id", T.IntegerType(), True),
    T.StructField("log_offset", T.LongType(), True),
    T.StructField("created_at", T.TimestampType(), True),
    T.StructField("timestamp_type", T.IntegerType(), True),
])

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """One landed topic dump as a batch DataFrame with the message schema."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """One input feed (status, spc, ncn, cpv), tagged with `feed` and `table`."""
    table = FEED_TABLES[feed]
    return tag(read_table(spark, root, table), feed, table)


def tag(df: DataFrame, feed: str, table: str) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), F.lit(table).alias("table"), *MESSAGE_COLUMNS)


def read_feeds(spark: SparkSession, root: str, feeds=None) -> DataFrame:
    """The input feeds as one message envelope (duplicates kept)."""
    feeds = list(feeds or FEED_TABLES)
    return _merge([read_feed(spark, root, f) for f in feeds])


def _merge(frames: list[DataFrame]) -> DataFrame:
    """Union of tagged feeds; duplicates are kept (every message counts)."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """The landed report topic, tagged like a feed."""
    return tag(read_table(spark, root, REPORT_TABLE), "report", REPORT_TABLE)


COMMIT_SCHEMA = ("commit_id BIGINT, partition_id INT, committed_at TIMESTAMP, "
                 "status_offset BIGINT, spc_offset BIGINT, ncn_offset BIGINT, cpv_offset BIGINT")


def read_commits(spark: SparkSession, root: str) -> DataFrame:
    """How far the running service had read each topic partition, commit by commit."""
    return spark.read.schema(COMMIT_SCHEMA).parquet(table_path(root, "service_commits"))


def stream_path(path: str) -> tuple[str, str | None]:
    """(load path, basePath) for a stream over `path`.

    A folder is read as is.  A path ending in ``.parquet`` may be a single
    file, which the file stream source cannot list directly; it is read
    through a one-match glob with its parent as base path (this also works
    when it is a folder).
    """
    path = path.rstrip("/")
    if path.endswith(".parquet"):
        parent, name = path.rsplit("/", 1)
        return f"{parent}/{name[:-1]}[{name[-1]}]", parent
    return path, None


def read_feed_stream(spark: SparkSession, path: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed (a parquet folder or file) read as a stream with the message schema."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    load, base = stream_path(path)
    if base:
        reader = reader.option("basePath", base)
    return tag(reader.load(load), feed, FEED_TABLES.get(feed, feed))


def feed_paths(root: str, feeds=None) -> dict[str, str]:
    """Feed name -> path of its landed table under `root`."""
    return {f: table_path(root, FEED_TABLES[f]) for f in (feeds or FEED_TABLES)}


def read_feed_streams(spark: SparkSession, paths: dict[str, str], max_files_per_trigger: int | None = None) -> DataFrame:
    """Several feed folders read as streams and unioned into one envelope."""
    return _merge([read_feed_stream(spark, p, f, max_files_per_trigger) for f, p in paths.items()])


# --- Kafka ---------------------------------------------------------------------

def from_kafka(df: DataFrame) -> DataFrame:
    """Map the Kafka source's columns onto the message schema.

    Kafka rows have binary key/value, `partition`, `offset`, `timestamp` and
    `timestampType`; the jobs use string key/value and named metadata.
    """
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("timestamp").cast("timestamp").alias("created_at"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
    )


def read_kafka_feed(spark: SparkSession, bootstrap_servers: str, topic: str, feed: str,
                    streaming: bool = True, **options: str) -> DataFrame:
    """A feed read from a Kafka topic (needs the Spark Kafka connector).

    Batch reads take the whole topic from the earliest offset.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if not streaming:
        reader = reader.option("endingOffsets", "latest")
    for k, v in options.items():
        reader = reader.option(k, v)
    return tag(from_kafka(reader.load()), feed, FEED_TABLES.get(feed, topic))


def read_kafka_feeds(spark: SparkSession, bootstrap_servers: str, topics: dict[str, str], **options: str) -> DataFrame:
    """The live feeds (feed name -> topic) as one envelope (needs the Spark Kafka connector)."""
    return _merge([read_kafka_feed(spark, bootstrap_servers, topic, feed, **options) for feed, topic in topics.items()])


def not_null_message() -> Column:
    """Messages with a key and a value (a null value is a delete marker)."""
    return F.col("key").isNotNull() & F.col("value").isNotNull()
