"""Vectorised words and hashes over batches of UTF-8 texts.

An Arrow string column already is one byte buffer with offsets. These helpers
find the words of all its texts and hash any byte range of it with a few numpy
passes, without making a Python object per word. Hashes depend on the bytes
alone, so every executor computes the same value.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Texts are handled in groups of about this many bytes, which bounds the memory
# of the numpy passes; a longer text forms a group of its own.
CHUNK_BYTES = 1 << 20

_BASE = pow(0x9E3779B97F4A7C15, 3, 1 << 64)
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, n of each."""
    if len(_powers["up"]) < n:
        size = 1 << int(n - 1).bit_length()
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[key] = np.multiply.accumulate(table)
    return _powers["up"][:n], _powers["down"][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on all input bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Texts:
    """Some consecutive texts: ``data`` holds their bytes, text i has
    ``data[offsets[i]:offsets[i + 1]]``; ``first`` is its row in the batch."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix(self) -> np.ndarray:
        """Running sums from which ``range_hash`` takes any range's hash."""
        up, _ = _power_table(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        return sums

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Number of marked bytes in each text."""
        sums = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return np.diff(sums[self.offsets])


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes from ``start`` to before ``end``, wherever they stand."""
    _, down = _power_table(len(prefix))
    return mixed((prefix[end] - prefix[start]) * down[start])


def texts_in(column: pa.Array | pa.ChunkedArray, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a string column into ``Texts`` of about ``chunk_bytes``; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + chunk_bytes, "right")) - 1)
        j = min(j, n)
        yield Texts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], i)
        i = j


@dataclass
class Words:
    """Words (runs of bytes other than ASCII white space) of some texts, in
    order: byte range, text index and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of k words within one text."""
        n = len(self.hash) - k + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[k - 1:])
        h = self.hash[at]
        for i in range(1, k):
            h = h * np.uint64(0xD6E8FEB86659FD93) + self.hash[at + i]
        return at, mixed(h)


def words_of(texts: Texts, prefix: np.ndarray | None = None) -> Words:
    """All words of ``texts``; none spans two texts."""
    inside = ~_SPACE[texts.data]
    before = np.zeros(len(inside), bool)
    before[1:] = inside[:-1]
    firsts = texts.offsets[:-1]
    before[firsts[firsts < len(inside)]] = False
    start = np.flatnonzero(inside & ~before)
    after = np.zeros(len(inside), bool)
    after[:-1] = inside[1:]
    lasts = texts.offsets[1:]
    after[lasts[lasts > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    text = np.searchsorted(texts.offsets, start, "right") - 1
    return Words(start, end, text, range_hash(texts.prefix() if prefix is None else prefix, start, end))
