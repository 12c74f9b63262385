"""Vectorised text primitives shared by the corpus operators.

A ``TextBatch`` views one Arrow string column as a flat byte buffer with
document offsets, so words, lines and n-grams of thousands of documents are
found and hashed with a few numpy calls. Words are runs of bytes other than
space, tab, newline, vertical tab, form feed and carriage return; no word,
line or n-gram crosses a document boundary. Null texts count as empty.

Hashes are 64-bit: a polynomial over the bytes (odd base, modulo 2**64),
finished by an avalanche step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}

#: Text handled at a time; bounds the memory of the numpy temporaries.
SLICE_BYTES = 500_000


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < size:
        steps = np.full(max(size, 2 * len(table)), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Avalanche step: a bijection of 64-bit integers."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class TextBatch:
    """Documents of one Arrow string array as bytes with offsets."""

    def __init__(self, texts: pa.Array, lower: bool = False, binary: bool = False):
        texts = texts.cast(pa.large_binary() if binary else pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        self.data = data[offsets[0]: offsets[-1]] if len(offsets) else data[:0]
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        if lower:
            self.data = LOWER[self.data]
        self._sums: np.ndarray | None = None
        self._words: tuple[np.ndarray, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, marked: np.ndarray) -> np.ndarray:
        """Marked bytes in each document."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word."""
        if self._words is None:
            inside = ~SPACE[self.data]
            edge = np.zeros(len(inside) + 1, bool)
            edge[self.offsets] = True
            before = np.empty_like(inside)
            before[:1] = False
            before[1:] = inside[:-1]
            starts = np.flatnonzero(inside & (~before | edge[:-1]))
            after = np.empty_like(inside)
            after[-1:] = False
            after[:-1] = inside[1:]
            ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
            self._words = starts, ends
        return self._words

    def word_offsets(self) -> np.ndarray:
        """Index of each document's first word, and the number of words."""
        return np.searchsorted(self.words()[0], self.offsets)

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every newline-separated line (at least one per document)."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]), kind="stable")
        ends = np.sort(np.concatenate([breaks, self.offsets[1:]]), kind="stable")
        return starts, ends

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes give equal hashes."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            terms = (self.data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(self.data))
            np.cumsum(terms, out=self._sums[1:])
        sums = self._sums[ends] - self._sums[starts]
        return mix(sums * _power_table(_BASE_INVERSE, len(self.data) + 1)[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hash_spans(*self.words())


def ngrams(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` items and the index of each run's first item.

    ``offsets`` bounds the documents within ``hashes``; runs stay inside one.
    """
    total = len(hashes) - size + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = np.zeros(total, np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * 0xBF58476D1CE4E5B9 % (1 << 64)
        out += hashes[k: k + total] * np.uint64(factor)
    lengths = np.diff(offsets)
    whole = np.ones(total, bool)
    for k in range(1, size):
        at = offsets[1:][lengths >= k] - k
        whole[at[at < total]] = False
    first = np.flatnonzero(whole)
    return mix(out[first]), first


def shingle_sets(batch: TextBatch, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes in document order, with document offsets (repeats included).

    A document with at least one but fewer than ``size`` words has one
    shingle, its whole word sequence; one without words has none.
    """
    hashes, words = batch.word_hashes(), batch.word_offsets()
    runs, first = ngrams(hashes, words, size)
    counts = np.diff(words)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = np.zeros(len(short), np.uint64)
    for k in range(1, size):
        have = counts[short] >= k
        whole[have] = mix(whole[have] * np.uint64(3) + hashes[words[short[have]] + k - 1])
    at = np.searchsorted(first, words[short])
    offsets = np.searchsorted(first, words)
    offsets[1:] += np.cumsum((counts > 0) & (counts < size))
    return np.insert(runs, at, mix(whole + np.uint64(1))), offsets


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of text at most.

    A longer text gets a slice of its own; no text is split.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop
        # Workers serve many tasks; what one has freed should not stay with them.
        # The system's pool is where numpy and other libraries allocate.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
