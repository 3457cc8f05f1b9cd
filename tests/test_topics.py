"""Messages read from topics have the columns of the landed tables."""

from __future__ import annotations

import datetime as dt

from batchgate.sources import tables


def test_topic_columns(spark):
    """A table made up for the test, with the columns of Spark's Kafka source."""
    at = dt.datetime(2026, 1, 2, 3, 4, 5)
    rows = [(bytearray("Lö1".encode()), bytearray(b'{"a":1}'), "qc", 3, 2**40, at, 0), (None, None, "qc", 0, 0, at, 1)]
    topic = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    found = tables.from_kafka(topic)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in tables.MESSAGE_SCHEMA]
    assert [tuple(r) for r in found.collect()] == [("Lö1", '{"a":1}', "qc", 3, 2**40, at, 0), (None, None, "qc", 0, 0, at, 1)]
