"""Tokenizing of Arrow text batches through their distinct segments.

A tokenizer that never joins characters across certain places gives the same ids
for a text as for its segments between those places, one after another.  Most
segments are words that return again and again, so each distinct one is encoded
once for each batch at most, and kept for later batches of the same process.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from batchgate.llm.spans import text_bytes

#: Segments kept in a process; beyond that it starts afresh.
KEPT = 200_000


class SegmentEncoder:
    """`encode` gives the ids of each of many segments; `starts` marks bytes where segments begin."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], starts: Callable[[np.ndarray], np.ndarray]):
        self.encode, self.starts = encode, starts
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids as unsigned 32-bit integers, and the offsets where those of each text begin."""
        data, at = text_bytes(texts)
        if not len(data):
            return self.ids[:0], np.zeros(len(at), np.int64)
        begins = np.append(self.starts(data), True)
        begins[at] = True
        cuts = np.flatnonzero(begins)
        segments = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)])
        coded = segments.dictionary_encode()
        found = self._look_up(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        low, size = self.ends[found], self.ends[found + 1] - self.ends[found]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(low - upto[:-1], size) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(cuts, at)]

    def _look_up(self, segments: list[bytes]) -> np.ndarray:
        if len(self.known) > KEPT:
            self._forget()
        new = [s for s in segments if s not in self.known]
        if new:
            ids = self.encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum([len(x) for x in ids])])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in ids for i in x), np.uint32)])
        return np.fromiter((self.known[s] for s in segments), np.int64, len(segments))
