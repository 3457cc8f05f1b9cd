"""Katz backoff language model: learned from texts and scored on texts in one sweep.

The probability of a token after a context is its discounted share of what followed
the context (Good-Turing discounts for counts up to `FEW`), or, if it never did, the
context's backoff weight times the probability after the context without its first
word.  The weights make the probabilities after each context add up to one, with
the share of unknown words.  Single tokens have additively smoothed probabilities.

Neither counts nor texts fit in one place, and a table lookup for every token would
move each token across the cluster.  So texts are packed into blocks, which keep
distinct n-grams once.  Each block sends its distinct keys to the partition of the
count table that they belong to, and gets the totals over all blocks back in the same
order:

1. for all orders, how often every n-gram occurs in the texts to learn from;
2. for each order from 2 on, per context, the counts and the lower-order
   probabilities of all tokens that followed it, each n-gram added by one block only.

What the last round tells a block goes straight into the scores.  A very common n-gram
is one entry for each block, so no partition grows with it.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchgate.llm.spans import BLANK, blocks, hash_spans, mix, text_bytes, word_spans
from batchgate.llm.tables import discard, map_batches, saved

#: Counts up to this one are discounted.
FEW = 5
#: Bytes of text in a block, which a task holds with its n-grams.
BLOCK = 4 << 20
#: Blocks for each cell of the count table; fewer cells mean fewer and longer messages.
BLOCKS_PER_CELL = 2
#: Blocks meet what they were told in so many turns: only those of one turn are on disk a second time.
TURNS = 2
#: Added to the count of every token.
SMOOTH = 0.1
_END, _START = np.uint64(0x632BE59BD9B4E019), np.uint64(0xA54FF53A5F1D36F1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

PACKED = ("block long, doc_ids array<long>, learn array<boolean>, lengths binary, vocabulary binary, words binary, "
          "totals array<binary>, ours array<binary>, spread array<binary>")
ASKED = "block long, cell long, keys binary, n_values int, sums binary"
TOLD = "block long, cell long, sums binary, ours binary, spectrum array<double>"
SCORED = "doc_id long, learned boolean, n_tokens long, n_known long, base_score double, score double"


def _bytes(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes after their number, all first bytes before all second ones, so that
    small and sorted numbers take little room."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _numbers(data: pa.BinaryScalar, kind: type) -> np.ndarray:
    packed, size = data.as_buffer(), np.dtype(kind).itemsize
    planes = pa.decompress(packed.slice(8), int.from_bytes(packed.slice(0, 8).to_pybytes(), "little"), codec="zstd")
    return np.frombuffer(planes, np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def _pack(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of texts as places in a vocabulary of word hashes, one end after each text."""
    for batch in batches:
        for part in blocks(batch, "text", size):
            data, at = text_bytes(part.column("text"))
            spans = word_spans(data, at, ~BLANK)
            hashes = np.insert(hash_spans(data, spans), spans.first[1:], _END)
            vocabulary, words = np.unique(hashes, return_inverse=True)
            nothing = pa.array([[]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([
                pa.array([secrets.randbits(63)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("doc_id")),
                pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("learn")),
                *(pa.array([_bytes(x)], pa.binary()) for x in (np.diff(spans.first) + 1, vocabulary, words.astype(np.uint32))),
                nothing, nothing, nothing],
                ["block", "doc_ids", "learn", "lengths", "vocabulary", "words", "totals", "ours", "spread"])


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, a place where each stands, and for every key the place of its like among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], order[new], place


class Grams:
    """The distinct n-grams of one order in a block: sorted keys, which of them ends at each token, and for each
    its context and its ending, both n-grams one shorter."""

    def __init__(self, keys: np.ndarray, at: np.ndarray, context: np.ndarray | None = None, ending: np.ndarray | None = None):
        self.keys, self.at, self.context, self.ending = keys, at, context, ending


class Block:
    """A packed block with its n-grams up to an order, and what it has been told so far."""

    def __init__(self, row: dict[str, pa.Scalar], order: int):
        self.learn, self.lengths = row["learn"].values.to_numpy(zero_copy_only=False).astype(bool), _numbers(row["lengths"], np.int64)
        vocabulary, words = _numbers(row["vocabulary"], np.uint64), _numbers(row["words"], np.uint32).astype(np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.grams = [Grams(vocabulary, words)]
        for n in range(2, order + 1):
            # Before the first token stand start marks; a context of nothing else has the last place.
            shorter, start = self.grams[-1], mix(_START + np.array([n], np.uint64))
            before = np.append(0, shorter.at[:-1])
            before[self.begins] = len(shorter.keys)
            keys, first, at = distinct(mix(np.append(shorter.keys, start)[before] * _FACTOR + vocabulary[words] + np.uint64(n)))
            self.grams.append(Grams(keys, at, before[first], shorter.at[first]))
        self.totals, self.ours, spread = ([_numbers(x, kind) for x in row[name].values]
                                          for name, kind in (("totals", float), ("ours", bool), ("spread", float)))
        self.spread = [x.reshape(3, -1)[:, np.argsort(np.argsort(self.context_keys(n)))]
                       for n, x in enumerate(spread, 2) if n <= order]

    def context_keys(self, n: int) -> np.ndarray:
        """Keys of the contexts of order-n n-grams."""
        return mix(np.append(self.grams[n - 2].keys, mix(_START + np.array([n], np.uint64))) + np.uint64(n << 8))

    def counts(self, n: int) -> np.ndarray:
        """How often each order-n n-gram occurs in this block's texts to learn from."""
        grams = self.grams[n - 1]
        return np.bincount(grams.at[np.repeat(self.learn, self.lengths)], minlength=len(grams.keys)).astype(float)

    def probabilities(self, upto: int, spectra: list[np.ndarray]) -> np.ndarray:
        """The probability of the last token of each distinct n-gram of order `upto`."""
        seen, tokens = spectra[0][FEW + 1:]
        found = (self.totals[0] + SMOOTH) / (tokens + SMOOTH * (seen + 1))
        for n in range(2, upto + 1):
            grams, total = self.grams[n - 1], self.totals[n - 1]
            followed, kept, lower = self.spread[n - 2][:, grams.context]
            # A context without discounted counts leaves something to other tokens by one more, unnamed count.
            followed = followed + ((followed > 0) & (followed - kept < 1e-9 * followed))
            known = total * discounts(spectra[n - 1])[np.minimum(total, FEW + 1).astype(int)]
            weight = np.where(followed > 0, (1 - kept / np.maximum(followed, 1)) / (1 - lower), 1)
            found = np.where(total > 0, known / np.maximum(followed, 1), weight * found[grams.ending])
        return found


def discounts(spectrum: np.ndarray) -> np.ndarray:
    """Good-Turing discount by count (0 to FEW + 1), given how many n-grams occur 1, 2, ... FEW + 1 times.

    Where the numbers give no discount between 0 and 1, as they may in small corpora, the count is left whole.
    """
    times = spectrum[:FEW + 1]
    out = np.ones(FEW + 2)
    if times[0] > 0 and (rest := (FEW + 1) * times[FEW] / times[0]) < 1:
        r = np.arange(1, FEW + 1)
        better = ((r + 1) * times[1:] / np.maximum(times[:-1], 1) / r - rest) / (1 - rest)
        out[1:-1] = np.where((times[:-1] > 0) & (better > 0) & (better < 1), better, 1)
    return out


def _cells(block: int, n: int, keys: np.ndarray, sums: np.ndarray, n_cells: int) -> Iterator[pa.RecordBatch]:
    """One row for each cell of the key space of order n, in the order of the sorted keys."""
    order = np.argsort(keys)
    keys, sums = keys[order], sums[:, order]
    cell = ((keys >> np.uint64(32)) * np.uint64(n_cells)) >> np.uint64(32)
    cut = np.flatnonzero(np.diff(cell, prepend=np.uint64(n_cells)))
    ends = np.append(cut, len(keys))
    parts = list(zip(ends, ends[1:]))
    yield pa.RecordBatch.from_arrays([
        pa.array(np.full(len(cut), block)), pa.array(cell[cut].astype(np.int64) + n * n_cells),
        pa.array([_bytes(keys[a:b]) for a, b in parts], pa.binary()), pa.array(np.full(len(cut), len(sums)), pa.int32()),
        pa.array([_bytes(sums[:, a:b].ravel()) for a, b in parts], pa.binary())],
        ["block", "cell", "keys", "n_values", "sums"])


def _add_up(told: pa.Table) -> pa.Table:
    """Totals of a cell's keys over all blocks, for each block in its own order; one block is told that a key is its own."""
    told = told.combine_chunks()
    found = [_numbers(x, np.uint64) for x in told.column("keys")]
    keys = np.concatenate(found)
    _, first, place = distinct(keys)
    width = told.column("n_values")[0].as_py()
    sums = np.concatenate([_numbers(x, float).reshape(width, -1) for x in told.column("sums")], axis=1)
    totals = np.stack([np.bincount(place, s) for s in sums])
    ours = np.zeros(len(keys), bool)
    ours[first] = True
    some = totals[0][totals[0] > 0]
    spectrum = np.append(np.bincount(np.minimum(some, FEW + 2).astype(int), minlength=FEW + 3)[1:FEW + 2], [len(some), some.sum()])
    ends = np.cumsum([0, *map(len, found)])
    spectra = [spectrum.astype(float)] + [np.zeros(0)] * (told.num_rows - 1)
    return pa.table({
        "block": told.column("block"), "cell": told.column("cell"),
        "sums": pa.array([_bytes(totals[:, place[a:b]].ravel()) for a, b in zip(ends, ends[1:])], pa.binary()),
        "ours": pa.array([_bytes(ours[a:b]) for a, b in zip(ends, ends[1:])], pa.binary()),
        "spectrum": pa.array(spectra, pa.list_(pa.float64()))})


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for i in range(batch.num_rows):
        yield {name: batch.column(name)[i] for name in batch.schema.names}


def _ask(packed: DataFrame, orders: list[int], n_cells: int, spectra: list[np.ndarray] | None = None) -> DataFrame:
    """Send what all blocks know of n-grams of these orders to the cells of the keys, and add it up.

    Once the `spectra` of the n-grams are known, it is what they know of the n-grams' contexts.
    """
    def ask(batches):
        for batch in batches:
            for row in _rows(batch):
                block = Block(row, max(orders))
                for n in orders:
                    grams = block.grams[n - 1]
                    if spectra is None:
                        keys, sums = grams.keys, block.counts(n)[None]
                    else:
                        total, keys = block.totals[n - 1], block.context_keys(n)
                        mine = block.ours[n - 1] & (total > 0)
                        lower = block.probabilities(n - 1, spectra)[grams.ending]
                        kept = total * discounts(spectra[n - 1])[np.minimum(total, FEW + 1).astype(int)]
                        sums = np.stack([np.bincount(grams.context[mine], x[mine], len(keys)) for x in (total, kept, lower)]).astype(float)
                    yield from _cells(row["block"].as_py(), n, keys, sums, n_cells)

    return map_batches(packed, ask, ASKED).groupBy("cell").applyInArrow(_add_up, TOLD)


def _keep(packed: pa.Table, told: pa.Table, contexts: bool, n_cells: int) -> pa.Table:
    """A block with what it was told of each order, in the order of its sorted keys."""
    told = told.sort_by("cell").combine_chunks()
    orders = told.column("cell").to_numpy() // n_cells
    for n in np.unique(orders):
        own = told.filter(pa.array(orders == n))
        ours = [_numbers(x, bool) for x in own.column("ours")]
        sums = np.concatenate([_numbers(x, float).reshape(-1, len(o)) for x, o in zip(own.column("sums"), ours)], axis=1)
        for name, values in ({"spread": sums.ravel()} if contexts else {"totals": sums[0], "ours": np.concatenate(ours)}).items():
            at = packed.schema.get_field_index(name)
            packed = packed.set_column(at, name, pa.array([[*packed.column(at)[0].as_py(), _bytes(values)]], packed.schema.field(at).type))
    return packed


def _scores(packed: pa.Table, order: int, spectra: list[np.ndarray]) -> pa.Table:
    """The texts of a block that has been told all, with their scores."""
    row = {name: packed.column(name)[0] for name in packed.column_names}
    block = Block(row, order)
    single, whole = (np.log10(block.probabilities(n, spectra))[block.grams[n - 1].at] for n in (1, order))
    known = block.totals[0][block.grams[0].at] > 0
    return pa.table({
        "doc_id": row["doc_ids"].values, "learned": row["learn"].values, "n_tokens": pa.array(block.lengths),
        **{name: pa.array(np.add.reduceat(x, block.begins)) for name, x in (
            ("n_known", known.astype(np.int64)), ("base_score", single), ("score", whole))}})


def _answered(packed: DataFrame, told: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
              name: str) -> list[DataFrame]:
    """What `function` makes of each block and what it was told, in one table a turn."""
    parts = []
    for turn in range(TURNS):
        asking, answers = (table.where(F.pmod("block", F.lit(TURNS)) == turn).groupBy("block") for table in (packed, told))
        parts.append(saved(asking.cogroup(answers).applyInArrow(function, schema), name))
    return parts


def score_texts(docs: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """The log10 probability of every text, under a model of the texts where `learn` is true.

    `docs` has doc_id and text; other columns are ignored.  Returns doc_id, learned, n_tokens (words and
    one end), n_known (tokens that occur in the texts to learn from), train_tokens, base_score (of single
    tokens) and score.  Null and empty texts consist of their end.  Rows that share a doc_id, or have none,
    count and return on their own.  Without any text to learn from, every token is equally unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = BLOCK
    packed = saved(map_batches(docs, lambda batches: _pack(batches, size), PACKED), "text-blocks")
    parts = [packed]
    n_cells = max(1, packed.count() // BLOCKS_PER_CELL)
    told = saved(_ask(packed, list(range(1, order + 1)), n_cells), "block-totals")
    found = {(n, i): x for n, i, x in told.select(F.expr(f"cell div {n_cells}").alias("n"), F.posexplode("spectrum"))
             .groupBy("n", "pos").agg(F.sum("col")).collect()}
    spectra = [np.array([found.get((n, i), 0.0) for i in range(FEW + 3)]) for n in range(1, order + 1)]

    for n in range(2, order + 1):
        answered = _answered(packed, told, lambda left, right: _keep(left, right, n > 2, n_cells), PACKED, "text-blocks")
        for spent in (*parts, told):
            discard(spent)
        parts, packed = answered, reduce(DataFrame.unionByName, answered)
        told = saved(_ask(packed, [n], n_cells, spectra), "block-totals")
    scored = _answered(packed, told, lambda left, right: _scores(_keep(left, right, order > 1, n_cells), order, spectra), SCORED, "scores")
    for spent in (*parts, told):
        discard(spent)
    return reduce(DataFrame.unionByName, scored).withColumn("train_tokens", F.lit(int(spectra[0][-1])).cast("long"))
