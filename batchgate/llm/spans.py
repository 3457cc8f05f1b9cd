"""Words and lines of Arrow text batches as byte spans with 64-bit hashes.

The splitting characters are all ASCII, so UTF-8 bytes can be split without
decoding them, and one numpy pass serves all texts of a batch.  A hash depends
only on the bytes of its span; equal spans have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes hashed at a time: bounds the temporary arrays, about 40 bytes for each.
HASH_BLOCK = 1 << 18

_FACTOR = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20260901).integers(1, 2**63, 256, dtype=np.uint64)

_CODES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_CODES >= 65) & (_CODES <= 90), _CODES + 32, _CODES).astype(np.uint8)
BLANK = np.isin(_CODES, [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
#: Letters, digits and everything outside ASCII.
WORD = (_CODES >= 0x80) | np.isin(_CODES, np.frombuffer(
    b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8))


@dataclass
class Spans:
    """Byte spans in the order of the texts; `first[i]:first[i + 1]` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets where each begins; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    found = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return found, at - at[0]


def blocks(batch: pa.RecordBatch, column: str, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows of about `most` bytes of text, one row at least."""
    _, at = text_bytes(batch.column(column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def word_spans(data: np.ndarray, at: np.ndarray, inside: np.ndarray) -> Spans:
    """Longest runs of bytes that `inside` (a table of 256) holds, never across two texts."""
    here = np.zeros(len(data) + 2, bool)
    here[1:-1] = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[at] = True
    start = np.flatnonzero(here[1:] & (~here[:-1] | cut))
    end = np.flatnonzero(here[:-1] & (~here[1:] | cut))
    return Spans(start, end, np.searchsorted(start, at))


def line_spans(data: np.ndarray, at: np.ndarray) -> Spans:
    """Lines between newlines; an empty text has one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    start = np.sort(np.concatenate([at[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([breaks, at[1:]]), kind="stable")
    lines = np.searchsorted(breaks, at) + np.arange(len(at))
    return Spans(start, end, lines)


def trim(data: np.ndarray, spans: Spans) -> Spans:
    """The spans without blanks at both ends."""
    solid = np.flatnonzero(~BLANK[data])
    if not len(solid):
        return Spans(spans.start, spans.start, spans.first)
    low = np.searchsorted(solid, spans.start)
    high = np.searchsorted(solid, spans.end)
    some = high > low
    start = np.where(some, solid[np.minimum(low, len(solid) - 1)], spans.start)
    end = np.where(some, solid[np.maximum(high - 1, 0)] + 1, spans.start)
    return Spans(start, end, spans.first)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of a factor and of its inverse modulo 2**64, extended when needed."""

    def __init__(self, factor: int):
        self.factor, self.inverse = factor, pow(factor, -1, 2**64)
        self.up = self.down = np.zeros(0, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) >= n:
            return self.up[:n], self.down[:n]
        up, down = (np.full(n, f, np.uint64) for f in (self.factor, self.inverse))
        up[0] = down[0] = 1
        up, down = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if n <= 2 * HASH_BLOCK:
            self.up, self.down = up, down
        return up, down


_POWERS = [_Powers(_FACTOR), _Powers(0xD1B54A32D192ED03)]


def hash_spans(data: np.ndarray, spans: Spans, fold: np.ndarray = LOWER, stream: int = 0) -> np.ndarray:
    """A 64-bit hash of each span, after mapping its bytes by `fold`.

    Another `stream` gives hashes that collide independently.  Spans must be in
    order and not overlap.
    """
    out = np.zeros(len(spans.start), np.uint64)
    codes = _BYTE_CODES[fold]
    i = 0
    while i < len(out):
        low = spans.start[i]
        j = max(i + 1, int(np.searchsorted(spans.end, low + HASH_BLOCK, "right")))
        high = spans.end[j - 1]
        if high > low:
            up, down = _POWERS[stream].get(int(high - low) + 1)
            sums = np.zeros(int(high - low) + 1, np.uint64)
            np.cumsum(codes[data[low:high]] * up[:-1], out=sums[1:])
            s, e = spans.start[i:j] - low, spans.end[i:j] - low
            out[i:j] = (sums[e] - sums[s]) * down[s]
        i = j
    return mix(out + (spans.end - spans.start).astype(np.uint64))


def sequence_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of every n consecutive word hashes, by the place of the first; also across texts."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - n + 1 + k]
    return mix(total)
