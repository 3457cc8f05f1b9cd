"""Token ids of a corpus as compact files: patched frame-of-reference blocks.

Ids are stored in blocks of BLOCK.  Each block keeps its smallest id, and the others
as differences from it, packed at the width that holds FITS of them; the few that
need more bits keep their low bits there and are listed as exceptions with the rest.
A row of a file is a segment: some whole documents with their blocks, the offset
where each block starts, and the place of its first id in the whole corpus.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from batchgate.llm.segments import SegmentEncoder
from batchgate.llm.spans import blocks
from batchgate.llm.tables import map_batches

BLOCK = 128
FITS = 0.9
SEGMENT_BYTES = 4 << 20

SEGMENT = ("bucket int, segment int, doc_ids array<long>, counts array<long>, bases binary, widths binary, "
           "starts binary, packed binary, exception_blocks binary, exception_places binary, exception_bits binary")

#: How byte-level vocabularies split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def _byte_letters() -> dict[int, int]:
    """Byte-level vocabularies write printable bytes as themselves and others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class ByteTokens:
    """A byte-level BPE file of the tokenizers library, applied to distinct words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = _byte_letters()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.segments = SegmentEncoder(self._encode, self._starts)

    @staticmethod
    def _starts(data: np.ndarray) -> np.ndarray:
        """Places that the split always cuts at: blanks before a word, line ends, punctuation after a letter."""
        now = data[1:]
        solid = (data > 0x20) & (data < 0x7F) | (data >= 0xC3) & (data != 0xE1) & (data != 0xE2) & (data != 0xE3)
        letter = (data | 0x20) - np.uint8(0x61) < 26
        mark = (data > 0x20) & (data < 0x7F) & ~letter & ~((data >= 0x30) & (data <= 0x39))
        starts = np.zeros(len(data), bool)
        starts[:-1] = (data[:-1] == 0x20) & solid[1:]
        starts[1:] |= letter[:-1] & mark[1:] | (now == 0x0A) & (letter | mark)[:-1]
        # Of several blanks, the last one before a word stands alone, so what follows it must be in sight.
        starts[2:] |= (data[1:-1] == 0x0A) & solid[2:] & (letter | mark)[:-2]
        return starts

    def _encode(self, segments: list[bytes]) -> list[list[int]]:
        merge, letters = self.tokenizer.model.tokenize, self.letters
        out = []
        for segment in segments:
            words = SPLIT.findall(segment.decode())
            out.append([t.id for w in words for t in merge(w.encode().decode("latin-1").translate(letters))])
        return out

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        ids, at = self.segments(texts)
        found = np.split(ids, at[1:-1]) if len(texts) else []
        for i, text in enumerate(texts.to_pylist()):
            if text and any(t in text for t in self.added):
                found[i] = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return found


@cache
def _tokens(name: str) -> ByteTokens:
    return ByteTokens(SparkFiles.get(name))


def pack(ids: np.ndarray) -> dict[str, bytes]:
    """Patched frame-of-reference blocks of unsigned 32-bit ids."""
    n = -(-len(ids) // BLOCK)
    rows = np.concatenate([ids, np.repeat(ids[-1:], n * BLOCK - len(ids))]).reshape(n, BLOCK)
    bases = rows.min(axis=1)
    apart = rows - bases[:, None]
    fits = np.sort(apart, axis=1)[:, int(FITS * (BLOCK - 1))]
    widths = np.ceil(np.log2(fits.astype(np.float64) + 1)).astype(np.uint8)
    size = widths.astype(np.int64) * (BLOCK // 8)
    starts = np.concatenate([[0], np.cumsum(size)])
    packed = np.zeros(starts[-1], np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        bits = (apart[own][:, :, None] >> np.arange(width, dtype=np.uint32)) & np.uint32(1)
        packed[starts[own][:, None] + np.arange(size[own[0]])] = np.packbits(
            bits.astype(np.uint8).reshape(len(own), -1), axis=1, bitorder="little")
    over = (apart.astype(np.uint64) >> widths[:, None].astype(np.uint64)).astype(np.uint32)
    block, place = np.nonzero(over)
    return {"bases": bases.tobytes(), "widths": widths.tobytes(), "starts": starts.tobytes(), "packed": packed.tobytes(),
            "exception_blocks": block.astype(np.uint32).tobytes(), "exception_places": place.astype(np.uint8).tobytes(),
            "exception_bits": over[block, place].tobytes()}


def unpack(kept: dict[str, bytes], first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks first:last; the last block of a segment is filled up."""
    bases, widths = np.frombuffer(kept["bases"], np.uint32), np.frombuffer(kept["widths"], np.uint8)
    starts, packed = np.frombuffer(kept["starts"], np.int64), np.frombuffer(kept["packed"], np.uint8)
    last = len(bases) if last is None else last
    apart = np.zeros((last - first, BLOCK), np.uint32)
    for width in np.unique(widths[first:last]):
        if width:
            own = np.flatnonzero(widths[first:last] == width)
            raw = packed[starts[first + own][:, None] + np.arange(int(width) * BLOCK // 8)]
            bits = np.unpackbits(raw, axis=1, bitorder="little").reshape(len(own), BLOCK, width)
            total = np.zeros((len(own), BLOCK), np.uint32)
            for k in range(width):
                total |= bits[:, :, k].astype(np.uint32) << np.uint32(k)
            apart[own] = total
    block = np.frombuffer(kept["exception_blocks"], np.uint32).astype(np.int64)
    place, bits = np.frombuffer(kept["exception_places"], np.uint8), np.frombuffer(kept["exception_bits"], np.uint32)
    own = (block >= first) & (block < last)
    apart[block[own] - first, place[own]] |= bits[own] << widths[block[own]].astype(np.uint32)
    return (apart + bases[first:last, None]).ravel()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end: int = 0) -> None:
    """Write the ids of every text of (doc_id, text) to `path`, in ascending doc_id.

    Each text, null being empty, is followed by the id `end`.  Rows without doc_id come
    first; rows that share one follow each other in the order of their texts.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))

    def segments(batches):
        from pyspark import TaskContext

        bucket, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in blocks(batch, "text", SEGMENT_BYTES):
                ids = [np.append(x, np.uint32(end)) for x in _tokens(name)(part.column("text"))]
                yield pa.RecordBatch.from_pylist([{
                    "bucket": bucket, "segment": number, "doc_ids": part.column("doc_id").to_pylist(),
                    "counts": [len(x) for x in ids], **pack(np.concatenate(ids))}], _SCHEMA)
                number += 1

    map_batches(ordered, segments, SEGMENT).write.parquet(path)


_SCHEMA = pa.schema([("bucket", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                     ("counts", pa.list_(pa.int64())), *((c, pa.binary()) for c in (
                         "bases", "widths", "starts", "packed", "exception_blocks", "exception_places", "exception_bits"))])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens and ids_crc32."""
    rows = spark.read.schema(SEGMENT).parquet(path)
    sizes = rows.select("bucket", "segment", F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b).alias("n"))
    # One row for each few megabytes of text: first within buckets, then over the totals of buckets.
    buckets = sizes.groupBy("bucket").agg(F.sum("n").alias("total"))
    before = buckets.select("bucket", (F.sum("total").over(Window.orderBy("bucket")) - F.col("total")).alias("before"))
    placed = sizes.join(before, "bucket").select(
        "bucket", "segment", (F.col("before") + F.sum("n").over(Window.partitionBy("bucket").orderBy("segment"))
                              - F.col("n")).alias("first"))

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row).astype("<u4", copy=False)
                ends = np.cumsum([0, *row["counts"]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["bucket"]] * len(row["counts"]), pa.int32()),
                     pa.array([row["segment"]] * len(row["counts"]), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends[:-1]), pa.array(row["counts"], pa.int64()),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())],
                    ["bucket", "segment", "doc_id", "place", "n_tokens", "ids_crc32"])

    found = map_batches(rows, documents, "bucket int, segment int, doc_id long, place long, n_tokens long, ids_crc32 long")
    return found.join(placed, ["bucket", "segment"]).select(
        "doc_id", (F.col("first") + F.col("place")).alias("start"), "n_tokens", "ids_crc32")
