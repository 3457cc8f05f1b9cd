"""SentencePiece ids of texts and back, with very long texts encoded in parallel.

Texts of up to CHUNK characters are encoded as they are.  A longer one is split into
chunks, and the piece across each border is found by a max-plus scan:

* The states of a border are the pieces that can lie across it or end at it.
* A chunk's transfer matrix has 0 where its text is encoded as one state of its
  left border, pieces, and one state of its right border; else minus infinity.  An
  encoding is right exactly if all neighbouring pieces are, so the one path of
  weight 0 through all matrices is the encoding of the whole text.
* The matrices of a text, small and one for each chunk, are multiplied in the
  max-plus sense and traced back to one state for each border.
* With its two states known, every chunk gives its ids by itself.
"""

from __future__ import annotations

from functools import cache, partial
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchgate.llm.segments import SegmentEncoder
from batchgate.llm.spans import blocks
from batchgate.llm.tables import map_batches, saved

CHUNK = 1 << 16
#: Encoded before a string, this keeps the model from adding a blank to it or joining it to anything.
GUARD = "\n"


class Pieces:
    """A SentencePiece BPE model, applied to strings as they stand."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.guard = self.model.encode(GUARD)
        self.vocabulary = {self.model.id_to_piece(i): i for i in range(self.model.get_piece_size())
                           if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))}
        self.longest = max(map(len, self.vocabulary))
        self.batch = SegmentEncoder(lambda words: self.encode([w.decode() for w in words]), self._words)

    @staticmethod
    def _words(data: np.ndarray) -> np.ndarray:
        """A blank after anything but a blank begins a word; no piece reaches across.  0x81 ends the blank's own sign."""
        starts = data == 0x20
        starts[1:] &= (data[:-1] != 0x20) & (data[:-1] != 0x81)
        return starts

    def encode(self, strings: list[str]) -> list[list[int]]:
        return [ids[len(self.guard):] for ids in self.model.encode([GUARD + s for s in strings], num_threads=1)]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [s[len(GUARD):] for s in self.model.decode([self.guard + x for x in ids], num_threads=1)]

    def states(self, before: str, after: str) -> list[tuple[int, int]]:
        """Pieces at a border, by their characters before and after it."""
        if not before or not after:
            return [(0, 0)]
        before, after = before.replace(" ", "▁"), after.replace(" ", "▁")
        found = [(a, b) for a in range(1, min(self.longest, len(before)) + 1)
                 for b in range(min(self.longest - a, len(after)) + 1)
                 if before[-a:] + after[:b] in self.vocabulary]
        return found or [(1, 0)]

    def matrix(self, before: str, text: str, after: str) -> np.ndarray:
        """0 where the text between two states is encoded with both of them, else minus infinity."""
        left, right = self.states(before, text + after), self.states(before + text, after)
        whole, p, q = before + text + after, len(before), len(before) + len(text)

        def fits(low: int, high: int, first: int, last: int) -> bool:
            """The encoding of low:high begins with a piece of `first` characters and ends with one of `last`."""
            string = whole[low:high]
            ids = self.encode([string])[0]
            head, tail = (self.encode([x])[0] for x in (string[:first], string[len(string) - last:]))
            return (ids[:len(head)] == head and ids[len(ids) - len(tail):] == tail
                    and (not first or self._one(string[:first], head)) and (not last or self._one(string[-last:], tail)))

        body = whole[p + self.longest:q - self.longest]
        words = [i + p + self.longest for i in (body.find(" "), body.rfind(" ")) if i >= 0]
        words = [w for w in words if whole[w - 1] not in " ▁"]
        if words:
            # Nothing reaches across the start of a word, so the matrix is a sum of both sides.
            head = [0 if fits(p - a, words[0], a + b, 0) else -np.inf for a, b in left]
            tail = [0 if fits(words[-1], q + b, 0, a + b) else -np.inf for a, b in right]
            return np.add.outer(head, tail)
        return np.array([[0 if fits(p - a, q + d, a + b, c + d) else -np.inf for c, d in right] for a, b in left])

    def _one(self, string: str, ids: list[int]) -> bool:
        return len(ids) == 1 or len(string) == 1


@cache
def _pieces(name: str) -> Pieces:
    return Pieces(SparkFiles.get(name))


def times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The max-plus product."""
    return (a[:, :, None] + b[None]).max(axis=1)


def trace(matrices: list[np.ndarray]) -> list[int]:
    """The state at every border on the best path through the product of the matrices."""
    upto = list(accumulate(matrices, times))
    state = int(upto[-1][0].argmax())
    path = [state]
    for before, matrix in zip(reversed(upto[:-1]), reversed(matrices[1:])):
        state = int((before[0] + matrix[:, state]).argmax())
        path.append(state)
    return [0, *reversed(path)]


def _borders(group: pd.DataFrame) -> pd.DataFrame:
    group = group.sort_values("part")
    path = trace([np.array(m, float).reshape(n, -1) for m, n in zip(group["matrix"], group["n_left"])])
    return pd.DataFrame({"row": group["row"], "part": group["part"], "left": path[:-1], "right": path[1:]})


def encode_texts(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """SentencePiece ids of each text of (doc_id, text), one row for each: (doc_id, ids, text).

    The ids are what the model's own library gives for the whole text, which may be
    empty or null (no ids).  `text` is what they decode to: the text itself, but for
    U+2581, which the model takes for a blank.  Texts of more than `chunk` characters
    are encoded in parts.
    Every row is encoded by itself, so repeated rows and missing ids stay as they are.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model_file)
    name = model_file.rstrip("/").rpartition("/")[2]
    docs = docs.select(F.col("doc_id").cast("long"), "text")

    def rows(row, part, ids, ends, first) -> pa.RecordBatch:
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view(np.int32)))
        texts = _pieces(name).decode([x.tolist() for x in np.split(ids, ends[1:-1])]) if len(ends) > 1 else []
        texts = [t[f:] for t, f in zip(texts, first)]
        return pa.RecordBatch.from_arrays([row, part, lists, pa.array(texts, pa.string())], ["row", "part", "ids", "text"])

    def led(texts: pa.Array) -> pa.Array:
        """The model puts a blank before each text."""
        texts = texts.fill_null("")
        return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))

    def short(batches):
        for batch in batches:
            for part in blocks(batch, "text"):
                ids, ends = _pieces(name).batch(led(part.column("text")))
                yield rows(part.column("doc_id"), pa.array(np.zeros(part.num_rows, np.int32)), ids, ends,
                           np.ones(part.num_rows, int))

    def split(batches):
        reach = _pieces(name).longest
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), led(batch.column("text")).to_pylist()):
                for part, at in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "part": part, "before": text[max(0, at - reach):at],
                        "body": text[at:at + chunk], "after": text[at + chunk:at + chunk + reach]}], chunked)

    def matrices(batches):
        for batch in batches:
            made = [_pieces(name).matrix(*x) for x in zip(*(batch.column(c).to_pylist() for c in ("before", "body", "after")))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("part"), pa.array([len(m) for m in made], pa.int32()),
                 pa.array([m.ravel().tolist() for m in made], pa.list_(pa.float64()))], ["row", "part", "n_left", "matrix"])

    def trace_back(batches):
        for batch in batches:
            model = _pieces(name)
            for i, (before, body, after, left, right, part) in enumerate(zip(
                    *(batch.column(c).to_pylist() for c in ("before", "body", "after", "left", "right", "part")))):
                skip = model.states(before, body + after)[left][1]
                more = model.states(before + body, after)[right][1]
                ids = np.array(model.encode([(body + after[:more])[skip:]])[0], np.uint32)
                yield rows(batch.column("row").slice(i, 1), batch.column("part").slice(i, 1), ids,
                           np.array([0, len(ids)]), [part == 0])

    long = F.coalesce(F.length("text"), F.lit(0)) > chunk
    chunked = pa.schema([("row", pa.string()), ("part", pa.int32()),
                         *((c, pa.string()) for c in ("before", "body", "after"))])
    # Rows with one id and text are one row of work; they get their number back at the end.
    same = docs.where(long).withColumn("row", F.concat_ws(":", "doc_id", F.sha2("text", 256)))
    chunks = saved(map_batches(same.dropDuplicates(["row"]), split,
                               "row string, part int, before string, body string, after string"), "chunks")
    borders = (map_batches(chunks, matrices, "row string, part int, n_left int, matrix array<double>")
               .groupBy("row").applyInPandas(_borders, "row string, part int, left int, right int"))
    times_seen = same.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.count("*").alias("count"))
    parts = map_batches(chunks.join(borders, ["row", "part"]), trace_back, "row string, part int, ids array<int>, text string")
    inner = F.array_sort(F.collect_list(F.struct("part", "ids", "text")))
    whole = (parts.groupBy("row").agg(inner.alias("parts")).join(times_seen, "row")
             .select("doc_id", F.flatten("parts.ids").alias("ids"), F.array_join("parts.text", "").alias("text"),
                     F.explode(F.sequence(F.lit(1), F.col("count").cast("int"))).alias("copy")).drop("copy"))
    return (map_batches(docs.where(~long), short, "row long, part int, ids array<int>, text string")
            .select(F.col("row").alias("doc_id"), "ids", "text").unionByName(whole))
