"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splitting covers the joins that
# are keyed by lot.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "batchgate", **conf: str) -> SparkSession:
    """Create (or get) a session with the recommended settings plus `conf`."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from the session (`spark.checkpoint.dir` or the context's checkpoint
    folder).  Only a local-mode session with nothing configured gets a fresh
    private folder, so tests and single-machine runs work out of the box; on
    a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="batchgate-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/batchgate/{name}-{uuid.uuid4().hex[:12]}"


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows to the shared work folder and read them back, so that later
    steps start from files that outlive any executor."""
    path = work_folder(df.sparkSession, name)
    if (written := _temporary.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what `stored` writes within, for jobs that run on and on."""
    written: list[str] = []
    before = _temporary.set(written)
    try:
        yield
    finally:
        _temporary.reset(before)
        for path in written:
            remove(spark, path)


def _place(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    place, files = _place(spark, path)
    files.delete(place, True)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to this folder to the end."""
    place, files = _place(spark, f"{path}/_SUCCESS")
    return files.exists(place)


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder, hidden ones left out; none if it doesn't exist."""
    place, files = _place(spark, path)
    found = files.listStatus(place) if files.exists(place) else []
    return [f.getPath().getName() for f in found if f.isDirectory() and f.getPath().getName()[0] not in "._"]


def write_once(df: DataFrame, path: str) -> None:
    """Write the rows to a folder of their own, unless an earlier attempt has."""
    if not is_written(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Make new streaming queries keep state in RocksDB.

    Large state belongs on disk.  A provider chosen explicitly by the user
    (anything but Spark's in-memory default) is left alone.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)

