"""Word positions and hashes of many texts at once, on the bytes of an Arrow string column.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Texts are handled in slices of a few megabytes, so
memory stays small whatever the batch holds; a text is never cut.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_FACTOR = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Each byte, A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Bytes of unaccented letters, and of marks that are common after words.
LETTER, MARKS = np.zeros(256, bool), np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True
MARKS[list(b"!#$%&*,.:;?|")] = True


def process_cache(key: str, make: Callable):
    """What ``make`` returned on its first call in this Python process.

    Task code is unpickled anew for each task; models and word tables kept
    here serve all tasks of a reused worker.
    """
    kept = sys.__dict__.setdefault("_ledgerline_llm_cache", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random value per byte, and the factor's powers and inverse powers up to ``size``."""
    size = 1 << max(16, (size - 1).bit_length())

    def make():
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
        up, down = np.full(size, _FACTOR, np.uint64), np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        return codes, np.cumprod(up), np.cumprod(down)

    return process_cache(f"powers-{size}", make)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the non-overlapping, ascending byte spans ``starts:ends``."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES)))
        base, size = int(starts[i]), int(ends[j - 1] - starts[i])
        codes, up, down = _tables(size + 1)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(codes[data[base : base + size]] * up[:size], out=sums[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return out


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` in each range between neighbouring ``bounds``."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


@dataclass
class Texts:
    """A slice of consecutive texts; ``first`` is the first row's place in the batch."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of ``inside`` bytes, none across texts, and each text's first run."""
        none = np.zeros(0, np.int64)
        if not len(self.data):
            return none, none, np.zeros(len(self.bounds), np.int64)
        before, after = np.zeros(len(inside), bool), np.zeros(len(inside), bool)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[self.bounds[:-1][self.bounds[:-1] < len(inside)]] = False
        after[self.bounds[1:][self.bounds[1:] > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return self.spans(~SPACE[self.data])


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in slices of about ``limit`` bytes; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1))
        yield Texts(i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        i = j


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` neighbouring values, by its first one's place."""
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(_FACTOR) + hashes[i : i + n]
    return mix(out)
