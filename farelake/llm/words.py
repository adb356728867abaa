"""Words of text columns as 64-bit hashes, computed for a whole Arrow batch at once.

Texts stay UTF-8 bytes: a table maps each byte to its place in a word or to a
separator, and one running sum over the bytes gives the hash of every word. No
Python object is made for a word, so long texts cost a few nanoseconds a byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute

WHITESPACE = bytes([0x20, *range(0x09, 0x0E)])
# ASCII except digits and letters; letters outside ASCII belong to words.
PUNCTUATION = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

WINDOW = 1 << 18
_BASE = 0x9E3779B97F4A7C17
_MIX = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ODD = np.random.default_rng(21).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class WordHasher:
    """Hashes of the words between ``separators``, with A-Z taken as a-z.

    With ``numbers_alike``, all words that hold an ASCII digit have the same hash.
    """

    def __init__(self, separators: bytes = WHITESPACE, numbers_alike: bool = False):
        self.numbers_alike = numbers_alike
        codes = _MIX.copy()
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
        codes[list(separators)] = 0
        self.codes, self.inside = codes, codes != 0
        self.up = _powers(_BASE, WINDOW)
        self.down = _powers(pow(_BASE, -1, 2**64), WINDOW)

    def _window(self, data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of each word of ``data``; a word also ends at each of ``breaks``."""
        inside = self.inside[data]
        before = np.concatenate([[False], inside[:-1]])
        before[breaks] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.concatenate([inside[1:], [False]])
        after[breaks[breaks > 0] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        if len(data) > len(self.up):  # a single word longer than a window
            self.up, self.down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes[data] * self.up[:len(data)], dtype=np.uint64)])
        hashes = mixed((total[ends] - total[starts]) * self.down[starts])
        if self.numbers_alike:
            digits = np.concatenate([[0], np.cumsum((data >= ord("0")) & (data <= ord("9")))])
            hashes[digits[ends] > digits[starts]] = 1
        return starts, hashes

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and the bounds of each text's words in them (one more than texts)."""
        texts = texts.cast(pa.large_binary())
        if not len(texts):
            return np.zeros(0, np.uint64), np.zeros(1, np.int64)
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
        offsets = offsets - offsets[0]
        if texts.null_count:  # a null text may still span bytes
            lengths = np.where(texts.is_null().to_numpy(False), 0, np.diff(offsets))
            if lengths.sum() != len(data):
                return self(texts.fill_null(b""))
        at, found, hashes = 0, [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        while at < len(data):
            end = self._cut(data, offsets, at)
            low, high = np.searchsorted(offsets, [at, end])
            starts, values = self._window(data[at:end], offsets[low:high] - at)
            found.append(starts + at)
            hashes.append(values)
            at = end
        return np.concatenate(hashes), np.searchsorted(np.concatenate(found), offsets)

    def _cut(self, data: np.ndarray, offsets: np.ndarray, at: int) -> int:
        """Where the window from ``at`` ends: at most a window on, between two words if any ends there."""
        end = at + WINDOW
        if end >= len(data):
            return len(data)
        text = offsets[np.searchsorted(offsets, end, "right") - 1]
        if text > at:
            return int(text)
        gaps = np.flatnonzero(~self.inside[data[at + 1:end]])
        if len(gaps):
            return at + 1 + int(gaps[-1])
        stop = int(offsets[np.searchsorted(offsets, end, "right")])
        rest = np.flatnonzero(~self.inside[data[end:stop]])
        return end + int(rest[0]) if len(rest) else stop


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words; none if there are fewer."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    return sum((words[k:k + n] * _ODD[k] for k in range(length)), np.zeros(n, np.uint64))


def shingle_sets(words: np.ndarray, bounds: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """The sorted distinct word runs of each text; a shorter text is one run, an empty one has none."""
    every = runs(words, length)
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if high - low >= length:
            found = np.sort(every[low:high - length + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif high > low:
            yield runs(words[low:high], high - low) + np.uint64(high - low)
        else:
            yield np.zeros(0, np.uint64)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of ``column``, or one row where that is longer."""
    for batch in batches:
        lengths = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high > low:
                yield batch.slice(low, high - low)
