"""Hard negatives: for each anchor and one of its best matches, the closest rows of another label.

Two searches run over all rows, for anchors in packs against rows in packs: the best
rows of the anchor's label, then, below each of these, the best rows of other
labels down to a share of its score.  Each pack of rows is searched for the best
by thresholds, which start high and are lowered until enough is found or the
lowest useful score is reached.

For a threshold, rows are indexed dimension by dimension, those first that weigh most
in the anchors.  A row's last dimensions are left out where their length, times that
of the anchors there, can't reach the threshold.  Scores are summed up along the
index; rows that can't reach any threshold with what is left are dropped, and the
pairs that remain are computed in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchgate.llm.tables import map_batches, saved

#: Most rows in a pack, and anchors searched for at once.
PACK, AT_ONCE = 16_384, 256
#: Dimensions added to the scores before rows are dropped.
STEP = 8


def pairs_above(rows: np.ndarray, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (row, anchor, inner product) with a product of at least the anchor's threshold."""
    size = rows.shape[1]
    weight = np.argsort(-(anchors**2).sum(axis=0))
    rows, anchors = rows[:, weight], anchors[:, weight]

    def left(vectors: np.ndarray) -> np.ndarray:
        """The length of each vector from every dimension on."""
        squares = np.cumsum((vectors**2)[:, ::-1], axis=1)[:, ::-1]
        return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))) * (1 + 1e-9)

    row_left, anchor_left = left(rows), left(anchors)
    # How many dimensions of each row are indexed; rows with more come first, so every dimension lists the first rows.
    indexed = np.full(len(rows), size)
    if least.min() > 0:
        indexed = (row_left[:, :size] * anchor_left[:, :size].max(axis=0) >= least.min()).sum(axis=1)
    kept = np.argsort(-indexed, kind="stable")[:np.count_nonzero(indexed)]
    indexed = indexed[kept]
    end = np.minimum(-(-indexed // STEP) * STEP, size)
    scores = np.zeros((len(kept), len(anchors)))

    def able(upto: np.ndarray) -> np.ndarray:
        """Pairs that can reach their threshold, with scores summed up to these dimensions."""
        return scores + row_left[kept, upto][:, None] * anchor_left[:, upto].T >= least

    for low in range(0, size, STEP):
        n = np.count_nonzero(end > low)
        scores[:n] += rows[kept[:n], low:low + STEP] @ anchors[:, low:low + STEP].T
        stay = able(np.minimum(end, low + STEP)).any(axis=1)
        kept, end, scores = kept[stay], end[stay], scores[stay]
    row, anchor = np.nonzero(able(end))
    row = kept[row]
    exact = np.einsum("ij,ij->i", rows[row], anchors[anchor])
    found = exact >= least[anchor]
    return row[found], anchor[found], exact[found]


def best_rows(ids: np.ndarray, rows: np.ndarray, anchors: np.ndarray, top: np.ndarray, bottom: np.ndarray, most: int,
              allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor, the first `most` allowed rows with scores from `top` down to `bottom`: (row, anchor, score)."""
    out = []
    reach = np.sqrt((anchors**2).sum(axis=1) * (rows**2).sum(axis=1).max(initial=0)) + 1
    start, unfilled = np.minimum(top, reach), np.flatnonzero(bottom <= top)
    # An eighth of the best possible score down at first, then twice as deep each time, and all the way at last.
    for deep in (1 / 8, 1 / 4, 1 / 2, 1, np.inf):
        if not len(unfilled):
            break
        least = np.maximum(bottom, start - reach * deep)
        row, at, score = pairs_above(rows, anchors[unfilled], least[unfilled])
        anchor = unfilled[at]
        fits = (score <= top[anchor]) & allowed(row, anchor)
        row, anchor, score = row[fits], anchor[fits], score[fits]
        order = np.lexsort((ids[row], -score, anchor))
        row, anchor, score = row[order], anchor[order], score[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        full = np.bincount(anchor, minlength=len(anchors)) >= most
        done = full | (least <= bottom)
        use = done[anchor] & (rank < most)
        out.append((row[use], anchor[use], score[use]))
        unfilled = unfilled[~done[unfilled]]
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _pack(vectors: DataFrame, prefix: str) -> DataFrame:
    """Rows (id, label, top, vector) with vectors of one length as packs, whose columns start with `prefix`."""
    columns = ["id", "label", "top", "vector"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("vector").value_lengths().to_numpy()
            for size in np.unique(sizes):
                places = np.flatnonzero(sizes == size)
                for low in range(0, len(places), PACK):
                    part = batch.take(pa.array(places[low:low + PACK]))
                    values = [*(part.column(c) for c in columns[:3]), part.column("vector").flatten()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([size], pa.int32()), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in values)],
                        ["size", *(prefix + c for c in columns)])

    kinds = ["long", "long", "double", "double"]
    return map_batches(vectors.select(*columns), pack,
                       ", ".join(["size int", *(f"{prefix}{c} array<{k}>" for c, k in zip(columns, kinds))]))


def _search(rows: DataFrame, n_packs: int, anchors: DataFrame, most: int, share: float | None) -> DataFrame:
    """The first `most` rows for every anchor and `top`: of its label, or of other labels from top down to its share.

    Every pack of anchors meets every pack of rows: the anchors are sent to groups of a few packs each.
    """
    groups = max(1, n_packs // 8)
    packs = _pack(anchors, "anchor_").withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    pairs = rows.withColumn("group", F.pmod(F.xxhash64(F.get("row_id", F.lit(0))), F.lit(groups)).cast("int")).join(packs, ["size", "group"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                size = batch.column("size")[i].as_py()
                ids, labels, _, vectors, a_ids, a_labels, tops, a_vectors = (
                    batch.column(f"{prefix}_{c}")[i].values.to_numpy() for prefix in ("row", "anchor") for c in ("id", "label", "top", "vector"))
                vectors, a_vectors = vectors.reshape(len(ids), size), a_vectors.reshape(len(a_ids), size)
                for low in range(0, len(a_ids), AT_ONCE):
                    at = slice(low, low + AT_ONCE)
                    top, bottom = tops[at], np.full(len(tops[at]), -np.inf)
                    if share is not None:
                        bottom = np.ceil(round(share * 100) * top / 100 - 1e-6)

                    def allowed(row: np.ndarray, anchor: np.ndarray) -> np.ndarray:
                        same = labels[row] == a_labels[at][anchor]
                        return same & (ids[row] != a_ids[at][anchor]) if share is None else ~same

                    row, anchor, score = best_rows(ids, vectors, a_vectors[at], top, bottom, most, allowed)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a_ids[at][anchor], top[anchor], ids[row], score)],
                                                     ["anchor_id", "top", "id", "score"])

    found = map_batches(pairs.drop("group"), search, "anchor_id long, top double, id long, score double")
    first = Window.partitionBy("anchor_id", "top").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: float = 0.8,
                   scale: int = 256) -> DataFrame:
    """Per anchor, positive and rank: a negative with its score, and the positive's.

    `vectors` has vec_id, label and embedding; other columns are ignored.  Components are first taken
    times `scale` and rounded down, so inner products are whole numbers and ties exact; higher scores
    come first, then smaller ids.  An anchor's positives are its first other rows of the same label, a
    positive's negatives the first rows of other labels that score at most as much and at least `share`
    of it.  Rows without id, label or vector, or with a null or non-finite component, take no part;
    vectors of different lengths never meet; of rows that share an id, one counts.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(x.cast("double").between(-1.7e308, 1.7e308), F.lit(False)))
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    kept = kept.select(
        F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), is_anchor.alias("anchor"),
        F.lit(float("inf")).alias("top"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")).dropDuplicates(["id"])
    rows = saved(_pack(kept, "row_"), "vector-packs")
    anchors = saved(kept.where("anchor"), "anchors")
    n_packs = rows.count()
    good = saved(_search(rows, n_packs, anchors, positives, None).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("top")), "positives")
    asked = good.select(F.col("anchor_id").alias("id"), "top").distinct().join(anchors.drop("top"), "id")
    found = _search(rows, n_packs, asked, negatives, share).join(good, ["anchor_id", "top"])
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"),
                        F.col("top").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
