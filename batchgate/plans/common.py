"""Shared inputs of the jobs: the feeds under one folder, decoded once.

`LotInputs` builds each intermediate lazily and at most once per instance, so
a job that needs several of them (e.g. reports and progress) shares one plan
per intermediate.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchgate import conf
from batchgate.operators import records, timeline
from batchgate.operators.scan import HotKeys, Step, find_hot_keys
from batchgate.session import stored
from batchgate.sources import tables


class LotInputs:
    """The four feed tables under `root`, and what every job derives from them."""

    def __init__(self, spark: SparkSession, root: str, lenient: bool = False,
                 envelope: DataFrame | None = None, strict: bool = False, keep: bool = False):
        """With `keep`, decoded messages are written to the shared folder once, for jobs that need them several times."""
        self.spark = spark
        self.root = root
        self.lenient = lenient
        self.strict = strict
        self.keep = keep
        self._envelope = envelope

    @cached_property
    def envelope(self) -> DataFrame:
        """All rows of the four feed tables, tagged with feed and table."""
        if self._envelope is not None:
            return self._envelope
        return tables.read_feeds(self.spark, self.root)

    @cached_property
    def decoded(self) -> DataFrame:
        """Non-null, de-copied messages with decoded fields and an unusable-reason."""
        decoded = records.decoded_messages(self.envelope, lenient=self.lenient)
        decoded = records.fail_on_unusable(decoded) if self.strict else decoded
        return stored(decoded, "messages") if self.keep else decoded

    @cached_property
    def usable(self) -> DataFrame:
        return records.usable(self.decoded)

    @cached_property
    def usable_by_lot(self) -> DataFrame:
        """The usable messages, de-copied after one shuffle by lot, for aggregates by lot of few columns."""
        messages = records.classify_messages(records.drop_null_records(self.envelope), lenient=self.lenient)
        return timeline.usable_by_lot(messages, self.hot_lots)

    @cached_property
    def hot_lots(self) -> HotKeys:
        # conf is read here so that a deployment (or a test) can tune it
        return find_hot_keys(records.drop_null_records(self.envelope), rows_per_piece=conf.HOT_KEY_ROWS,
                             max_hot_keys=conf.MAX_BROADCAST_HOT_KEYS)

    @cached_property
    def timeline(self) -> DataFrame:
        return self.timeline_with()

    def timeline_with(self, *more: Step) -> DataFrame:
        """The timeline with the running values of further steps."""
        return timeline.lot_timeline(self.usable, self.hot_lots, None, *more)

    @cached_property
    def reports(self) -> DataFrame:
        return timeline.report_log(self.timeline)

    def feed(self, kind: str) -> DataFrame:
        return self.usable.where(F.col("kind") == kind)
