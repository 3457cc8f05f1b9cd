"""Removal of long lines that many documents repeat.

The keys of lines seen so far are kept in sorted runs, in levels.  A batch of
documents is merge-anti-joined with the runs: keys not seen before become a run of
their own, with the document that keeps the line; keys seen before are counted.
When a level has collected FANOUT runs they are merged into one run of the next
level, so a key is rewritten a logarithmic number of times.  Batches come in
descending doc_id, hence the first document that shows a line is its keeper.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.spans import Spans, blocks, hash_spans, line_spans, text_bytes, trim
from batchgate.llm.tables import map_batches, saved

FANOUT = 4
KEY = ["key_a", "key_b"]


class LineRuns:
    """Keys of lines in sorted runs: (key_a, key_b, keeper), each key in one run only."""

    def __init__(self):
        self.levels: list[list[DataFrame]] = [[]]
        self.seen: list[DataFrame] = []

    def add(self, batch: DataFrame) -> None:
        """Add a batch of (key_a, key_b, keeper, n_docs), one row for each key."""
        runs = [run for level in self.levels for run in level]
        fresh = batch
        if runs:
            known = reduce(DataFrame.unionByName, runs).select(*KEY)
            fresh = batch.join(known.hint("merge"), KEY, "left_anti")
        self.seen.append(batch.select(*KEY, "n_docs"))
        self.levels[0].append(self._run(fresh.select(*KEY, "keeper")))
        for n, level in enumerate(self.levels):
            if len(level) == FANOUT:
                if n + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[n + 1].append(self._run(reduce(DataFrame.unionByName, level)))
                level.clear()

    def _run(self, rows: DataFrame) -> DataFrame:
        return saved(rows.repartition(*KEY).sortWithinPartitions(*KEY), "line-run")

    def repeated(self, least_docs: int) -> DataFrame:
        """Keys that at least so many documents hold, with their keepers."""
        counts = reduce(DataFrame.unionByName, self.seen).groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"))
        runs = reduce(DataFrame.unionByName, [run for level in self.levels for run in level])
        return counts.where(F.col("n_docs") >= least_docs).join(runs, KEY).select(*KEY, "keeper")


def _long_lines(data: np.ndarray, at: np.ndarray, least_chars: int) -> tuple[Spans, Spans, np.ndarray]:
    """All lines, their trimmed forms, and which of these have enough code points."""
    lines = line_spans(data, at)
    keys = trim(data, lines)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return lines, keys, points[keys.end] - points[keys.start] >= least_chars


def _line_keys(docs: DataFrame, least_chars: int) -> DataFrame:
    def keys(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                data, at = text_bytes(part.column("text"))
                _, spans, long = _long_lines(data, at, least_chars)
                rows = part.column("doc_id").to_numpy()[spans.text_of()[long]]
                chosen = Spans(spans.start[long], spans.end[long], spans.first)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows), *(pa.array(hash_spans(data, chosen, stream=k).view(np.int64)) for k in (0, 1))],
                    ["doc_id", *KEY])

    return map_batches(docs, keys, "doc_id long, key_a long, key_b long")


def drop_repeated_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 5) -> DataFrame:
    """The documents (doc_id, text, ...) without repeated lines, with n_lines and n_dropped.

    A line's key is the line without blanks at its ends, A-Z lower-cased.  Keys of
    `least_chars` code points in `least_docs` documents lose all their lines but those
    in the document with the largest doc_id.  A null or empty text is one empty line
    and comes back empty.  Rows that share a doc_id count as one document; those
    without doc_id keep all lines and are not counted.
    """
    lines = saved(_line_keys(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null"), least_chars)
                  .distinct(), "lines")
    low, high = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        low = high = 0
    step = (high - low) // batches + 1
    runs = LineRuns()
    for first in range(low + step * (batches - 1), low - 1, -step):
        runs.add(lines.where(F.col("doc_id").between(first, first + step - 1)).groupBy(*KEY)
                 .agg(F.max("doc_id").alias("keeper"), F.count("*").alias("n_docs")))
    dropped = (lines.join(runs.repeated(least_docs), KEY).where("doc_id <> keeper")
               .groupBy("doc_id").agg(F.collect_set("key_a").alias("_dropped")))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    marked = docs.select(*names).join(dropped, docs["doc_id"].cast("long") == dropped["doc_id"], "left").select(
        *(docs[c] for c in names), F.coalesce("_dropped", F.array().cast("array<long>")).alias("_dropped"))

    def cut(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                data, at = text_bytes(part.column("text"))
                lines, spans, long = _long_lines(data, at, least_chars)
                n_lines = np.diff(lines.first)
                gone = np.zeros(len(lines.start), bool)
                lists = part.column("_dropped")
                cuts = lists.offsets.to_numpy()
                some = np.flatnonzero(np.diff(cuts))
                texts = part.column("text").fill_null("").to_pylist() if len(some) else None
                for i in some:
                    own = slice(lines.first[i], lines.first[i + 1])
                    keys = hash_spans(data, Spans(spans.start[own], spans.end[own], None)).view(np.int64)
                    gone[own] = long[own] & np.isin(keys, lists.values.to_numpy()[cuts[i]:cuts[i + 1]])
                    texts[i] = "\n".join(x for x, g in zip(texts[i].split("\n"), gone[own]) if not g)
                sums = np.concatenate([[0], np.cumsum(gone)])
                text = part.column("text").fill_null("") if texts is None else pa.array(texts, pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(text if c == "text" else part.column(c) for c in names), pa.array(n_lines.astype(np.int64)),
                     pa.array((sums[lines.first[1:]] - sums[lines.first[:-1]]).astype(np.int64))],
                    [*names, "n_lines", "n_dropped"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*names).schema)
    return map_batches(marked, cut, f"{schema}, n_lines long, n_dropped long")
