"""Documents that contain passages of a benchmark, found by winnowed fingerprints.

Of every WINDOW consecutive hashes of GRAM words the smallest is a fingerprint.  A
shared passage of GRAM + WINDOW - 1 words has such a run of hashes in both texts,
and so a common fingerprint; equal fingerprints are then extended word by word to
see how far the texts agree.  Benchmark items with fewer words are fingerprinted
whole.  Documents first pass their hashes through a bitmap of fixed size that the
benchmark's fingerprints have set; few of them remain for the join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.spans import WORD, blocks, hash_spans, mix, sequence_hashes, text_bytes, word_spans
from batchgate.llm.tables import map_batches, saved, with_row_ids

GRAM, WINDOW = 6, 8
PASSAGE = GRAM + WINDOW - 1
#: Bits of the bitmap, a power of two; more let fewer other hashes through.
FILTER_BITS = 1 << 23

PRINTS = "array<struct<print: long, at: int, size: int, around: array<long>>>"


def _smallest(grams: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Which of the grams at `own` are the smallest of some window within low:high."""
    steps = np.arange(2 * WINDOW - 1)
    near = own[:, None] + steps - (WINDOW - 1)
    outside = (near < low[:, None]) | (near >= high[:, None])
    ends = outside | (grams[np.clip(near, 0, len(grams) - 1)] < grams[own][:, None])
    left = np.where(ends, steps, -1)[:, :WINDOW - 1].max(axis=1)
    right = np.where(ends, steps, 2 * WINDOW - 1)[:, WINDOW:].min(axis=1)
    return right - left > WINDOW


def _fingerprints(texts: DataFrame, key: str, sizes: list[int] | None, bitmap: np.ndarray | None) -> DataFrame:
    """Per text: its words and fingerprints; of a benchmark if `sizes` is None.

    A fingerprint has its place, the words it covers, and the hashes of the words
    that any passage around it can reach (0 outside the text).
    """
    def passes(hashes: np.ndarray) -> np.ndarray:
        if bitmap is None:
            return np.arange(len(hashes))
        bit = hashes & np.uint64(FILTER_BITS - 1)
        return np.flatnonzero((bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1))

    def prints(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                data, at = text_bytes(part.column("text"))
                spans = word_spans(data, at, WORD)
                words, count = hash_spans(data, spans), np.diff(spans.first)
                first, last = (np.repeat(x, count) for x in (spans.first[:-1], spans.first[1:]))
                found = []
                for size in (range(1, PASSAGE) if sizes is None else sizes):
                    hashes = mix(sequence_hashes(words, size) + np.uint64(size))
                    own = passes(hashes)
                    fits = own + size <= last[own]
                    if sizes is None:
                        fits &= (own == first[own]) & (own + size == last[own])
                    own = own[fits]
                    found.append((own, hashes[own], np.full(len(own), size), np.zeros((len(own), 0), np.uint64)))
                grams = sequence_hashes(words, GRAM)
                own = passes(grams)
                own = own[(own + GRAM <= last[own]) & (last[own] - first[own] >= PASSAGE)]
                if len(own):
                    own = own[_smallest(grams, own, first[own], last[own] - GRAM + 1)]
                near = own[:, None] + np.arange(1 - WINDOW, PASSAGE)
                inside = (near >= first[own][:, None]) & (near < last[own][:, None])
                around = np.where(inside, words[np.clip(near, 0, max(0, len(words) - 1))], np.uint64(0)) \
                    if len(words) else np.zeros((0, 0), np.uint64)
                found.append((own, grams[own], np.full(len(own), GRAM), around))
                place = np.concatenate([f[0] for f in found])
                order = np.argsort(place, kind="stable")
                lengths = np.concatenate([np.full(len(f[0]), f[3].shape[1]) for f in found])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                    pa.array(np.concatenate([f[3].ravel() for f in found]).view(np.int64))).take(pa.array(order))
                text = np.searchsorted(spans.first, place[order], "right") - 1
                items = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([f[1] for f in found])[order].view(np.int64)),
                     pa.array(place[order] - spans.first[text], pa.int32()),
                     pa.array(np.concatenate([f[2] for f in found])[order], pa.int32()), lists],
                    ["print", "at", "size", "around"])
                ends = np.searchsorted(text, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column(key), pa.array(count, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), items)], [key, "n_words", "prints"])

    return map_batches(texts.select(F.col(key).cast("long"), "text"), prints, f"{key} long, n_words long, prints {PRINTS}")


def _bitmap(prints: DataFrame) -> np.ndarray:
    """Bits of the fingerprints: at most FILTER_BITS / 64 rows come to the driver, whatever the benchmark."""
    bit = F.col("print").bitwiseAND(FILTER_BITS - 1)
    rows = (prints.select(F.shiftright(bit, 6).alias("place"), F.expr(f"shiftleft(1L, int(print & 63))").alias("bit"))
            .groupBy("place").agg(F.bit_or("bit").alias("bits")).collect())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    for place, bits in rows:
        bitmap[place] = bits
    return bitmap.view(np.uint64)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document (doc_id, text): n_words, n_hit, n_items, items (sorted ids as text), contaminated.

    Words are runs of letters, digits and other characters outside ASCII, A-Z
    lower-cased.  A word is hit if it lies in PASSAGE consecutive words that are also
    in an item of `benchmark` (item_id, text), or in a whole item with fewer words.  A
    document is contaminated if a twentieth of its words is hit.  Null and empty
    texts have no words.  Every row is judged by its own text, also where doc_id is
    null or repeated; items without item_id hit words but aren't listed.
    """
    own, names = with_row_ids(docs.select("doc_id", "text"))
    found = _passages(own.select(F.col("_row").alias("doc_id"), "text"), benchmark)
    if names is None:
        return found
    return (found.join(names, F.col("doc_id") == F.col("_row"), "left")
            .withColumn("doc_id", F.when(F.col("_row").isNull(), F.col("doc_id")).otherwise(F.col("_doc_id")))
            .select(*found.columns))


def _passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`benchmark_passages` of rows whose doc_id tells their text."""
    items = saved(_fingerprints(benchmark, "item_id", None, None)
                  .select("item_id", F.inline("prints")), "benchmark-prints")
    sizes = [r[0] for r in items.where(F.size("around") == 0).select("size").distinct().collect()]
    found = saved(_fingerprints(docs, "doc_id", sorted(sizes), _bitmap(items)), "document-prints")
    same = F.zip_with("around", "item_around", lambda a, b: (a == b) & (a != 0))
    agree = {
        "left": F.array_position(F.reverse(F.slice(same, 1, WINDOW - 1)), False),
        "right": F.array_position(F.slice(same, PASSAGE + 1, WINDOW - 1), False),
    }
    reach = {k: F.when(v == 0, WINDOW - 1).otherwise(v - 1) for k, v in agree.items()}
    whole = F.size("around") == 0
    hits = (found.select("doc_id", F.inline("prints"))
            .join(items.select("item_id", "print", "size", F.col("around").alias("item_around")), ["print", "size"])
            .where(F.size("around") == F.size("item_around"))
            .select("doc_id", F.col("item_id").cast("string").alias("item"),
                    F.when(whole, F.col("at")).otherwise(F.col("at") - reach["left"]).cast("long").alias("begin"),
                    F.when(whole, F.col("at") + F.col("size"))
                    .otherwise(F.col("at") + GRAM + reach["right"]).cast("long").alias("end"), whole.alias("whole"))
            .where(F.col("whole") | (F.col("end") - F.col("begin") >= PASSAGE)))
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("begin", "end"))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("upto")),
        lambda done, span: F.struct(
            (done["words"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], done["upto"]))).alias("words"),
            F.greatest(done["upto"], span["end"]).alias("upto")), lambda done: done["words"])
    by_doc = hits.groupBy(F.col("doc_id").alias("id")).agg(
        covered.alias("hit"), F.array_sort(F.collect_set("item")).alias("found_items"))
    none = F.array().cast("array<string>")
    return (found.join(by_doc, F.col("doc_id") == F.col("id"), "left")
            .withColumn("n_hit", F.least("n_words", F.coalesce("hit", F.lit(0).cast("long"))))
            .withColumn("items", F.coalesce("found_items", none))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))
