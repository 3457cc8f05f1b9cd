"""Intermediate tables in the shared folder, and connected components of links."""

from __future__ import annotations

import shutil
import tempfile
import time
from collections.abc import Callable
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import batchgate
from batchgate.session import work_folder

_shipped: set[str] = set()
#: Numbers for rows without a doc_id of their own start here.
OWN_IDS = 1 << 62


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """`df.mapInArrow`, with this package at hand on every executor, installed there or not."""
    context = df.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        _ship(context)
        _shipped.add(context.applicationId)
    return df.mapInArrow(function, schema)


def _ship(context: SparkContext) -> None:
    package = Path(batchgate.__file__).parent
    target = Path(tempfile.mkdtemp(prefix="batchgate-package-")) / package.name
    context.addPyFile(shutil.make_archive(str(target), "zip", package.parent, package.name))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared checkpoint folder and read them back.

    Later steps then start from files that outlive any executor.  Shuffle files that
    led to the rows are of no more use; Spark deletes them when the driver's garbage
    collection finds their plans gone, which is not left to chance here.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    # Spark holds on to the last job for a moment: a collection right after it misses its shuffle files.
    for _ in range(2):
        df.sparkSession.sparkContext._jvm.System.gc()
        time.sleep(0.1)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.written_to = path
    return table


def discard(df: DataFrame) -> None:
    """Delete the files of a table that `saved` has written and nothing reads any more."""
    place = df.sparkSession._jvm.org.apache.hadoop.fs.Path(df.written_to)
    place.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(place, True)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_row_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The rows of docs (doc_id, text, ...) with `_row`, a number never null that tells their text.

    It is the doc_id, but where that is null or several rows have it: there, it is
    a number from OWN_IDS on, made from doc_id and text, so only equal rows have it in
    common.  Those numbers come with their doc_id as a second table (_row, _doc_id),
    which is None if there are none.
    """
    docs = docs.withColumn("doc_id", F.col("doc_id").cast("long"))
    repeated = saved(docs.groupBy(F.col("doc_id").alias("_id")).agg(F.count("*").alias("_n"))
                     .where("_n > 1 or _id is null"), "repeated-ids")
    if repeated.isEmpty():
        return docs.withColumn("_row", F.col("doc_id")), None
    made = F.lit(OWN_IDS) + F.xxhash64("doc_id", "text").bitwiseAND(F.lit(OWN_IDS - 1))
    own = (docs.join(repeated, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
           .withColumn("_row", F.when(F.col("_n").isNull(), F.col("doc_id")).otherwise(made)).drop("_id", "_n"))
    return own, saved(own.where(F.col("_row") >= OWN_IDS).select("_row", F.col("doc_id").alias("_doc_id")).distinct(), "own-ids")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: (id, component), from links (a, b).

    Every round points all neighbours of an id at the smallest of them, first
    towards larger and then towards smaller ids, until each component is a star
    around its smallest id.  An id with very many links is summed up by partial
    aggregation and a join that can be split; nothing is gathered in one task.
    """
    def towards_least(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.min("b").alias("least"))
        return pairs.join(least, "a")

    stars = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (towards_least(both).where("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = towards_least(large)
        small = (small.select("a", F.col("least").alias("b"))
                 .unionByName(small.where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                 .distinct())
        after = saved(small, "links")
        # A star forest has one link for each a and no a that is also a centre.
        unsettled = after.groupBy("a").count().where("count > 1").select("a").unionByName(
            after.select("a").join(after.select(F.col("b").alias("a")).distinct(), "a", "left_semi"))
        stars = after
        if unsettled.isEmpty():
            break
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
