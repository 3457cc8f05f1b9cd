"""Memory and intermediate tables of the corpus operators stay bounded, with the same results."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from batchgate.llm import backoff_model
from batchgate.llm.segments import SegmentEncoder
from batchgate.llm.similar_texts import SLICES, _shared_signatures, shingle_sets
from batchgate.llm.spans import blocks
from batchgate.llm.spelling import spelling_forms


def test_texts_are_hashed_in_little_memory():
    batch = pa.RecordBatch.from_arrays([pa.array(["some words of a text " * 100] * 4000)], ["text"])
    tracemalloc.start()
    for part in blocks(batch, "text"):
        for _ in shingle_sets(part, 5):
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000


def test_blocks_of_the_backoff_model_take_little_memory():
    """A task holds one block of texts, made up here of random words, with its n-grams."""
    words = np.random.default_rng(1).integers(0, 50_000, (4000, 450))
    texts = [" ".join(map(str, row)) for row in words.tolist()]
    batch = pa.RecordBatch.from_arrays([pa.array(range(4000)), pa.array(texts), pa.array([True] * 4000)], ["doc_id", "text", "learn"])
    tracemalloc.start()
    for packed in backoff_model._pack([batch], backoff_model.BLOCK):
        for row in backoff_model._rows(packed):
            block = backoff_model.Block(row, 2)
            for _ in backoff_model._cells(1, 2, block.grams[1].keys, block.counts(2)[None], 1):
                pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120_000_000, peak


def test_known_segments_take_little_memory():
    """What a tokenizing process keeps for later batches stays small, however many words go through it."""
    encoder = SegmentEncoder(lambda words: [[len(w)] for w in words], lambda data: data == 0x20)
    tracemalloc.start()
    for first in range(0, 800_000, 50_000):
        texts = pa.array([" ".join(map(str, range(first, first + 50_000)))])
        ids, _ = encoder(texts)
        assert len(ids) == 50_000
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert kept < 50_000_000, kept


def test_blocks_meet_their_answers_in_turns(spark):
    """So only a part of them is shuffled at a time."""
    packed = spark.range(-20, 20).withColumnRenamed("id", "block")
    told = packed.select("block", (F.col("block") * 3).alias("sums"))
    parts = backoff_model._answered(packed, told, lambda left, right: right, "block long, sums long", "test-turns")
    found = [sorted((r.block, r.sums) for r in part.collect()) for part in parts]
    assert len(found) > 1 and max(map(len, found)) <= 20
    assert sorted(sum(found, [])) == [(i, 3 * i) for i in range(-20, 20)]


def test_shared_signatures_come_in_slices(spark):
    signed = spark.range(40).select(F.col("id").alias("doc_id"), F.array(*(F.col("id") % n - 3 for n in (7, 11, 13))).alias("signatures"))
    classes = spark.range(30).withColumnRenamed("id", "node")
    slices = _shared_signatures(signed.unionByName(signed), classes, repeated=True)
    found = [sorted((r.key, r.node, r.size) for r in part.collect()) for part in slices]
    assert len(found) == SLICES and all(key % SLICES == i for i, part in enumerate(found) for key, _, _ in part)
    having = {}
    for i in range(30):
        for n in (7, 11, 13):
            having.setdefault(i % n - 3, []).append(i)
    assert sorted(sum(found, [])) == sorted((k, i, len(ids)) for k, ids in having.items() for i in ids if len(ids) > 1)


def test_words_are_joined_without_sending_them_to_all_tasks(spark):
    words = spark.createDataFrame([("letter", 9), ("leter", 3), ("lettter", 3)], "word string, n long")
    forms = spelling_forms(words)
    assert "BroadcastHashJoin" not in forms._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.root, r.n_near) for r in forms.collect()} == {("letter", "letter", 2), ("leter", "letter", 1), ("lettter", "letter", 1)}
