"""Sets of five-character shingles of many lines at once: keys to meet by, sizes and exact similarities.

The functions map batches of Arrow records and hold a few megabytes of text at a
time.  A shingle is known by 44 bits of a hash, so that a line's place in its
slice fits beside it in one number and one sort orders the shingles of all lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.texts import SLICE_BYTES, Texts, mix, slices, windows

SHINGLE = 5
_BITS = np.uint64(44)
_LOW = np.uint64((1 << 44) - 1)
#: Lines whose places fit beside a shingle's hash.
_MOST = 1 << 20


def _parts(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, Texts]]:
    for first in range(0, len(column), _MOST):
        for part in slices(column.slice(first, _MOST), limit):
            yield first + part.first, part


def _characters(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character, and each line's first character."""
    data = part.data
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    if len(starts) == len(data):
        return data.astype(np.uint64), part.bounds
    codes, ends = data[starts].astype(np.uint64), np.append(starts[1:], len(data))
    for i in range(1, 4):
        longer = np.flatnonzero(starts + i < ends)
        codes[longer] |= data[starts[longer] + i].astype(np.uint64) << np.uint64(8 * i)
    return codes, np.searchsorted(starts, part.bounds)


def _shingles(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, repeated ones too, and its line's place."""
    codes, bounds = _characters(part)
    hashes = windows(codes, SHINGLE)
    line = np.repeat(np.arange(len(part), dtype=np.uint64), np.diff(bounds))
    inside = line[: len(hashes)] == line[len(line) - len(hashes) :]
    return hashes[inside], line[: len(hashes)][inside]


def _sets(hashes: np.ndarray, line: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles, ordered by line, then hash, and the number of each line's."""
    found = np.sort(line << _BITS | hashes >> np.uint64(20))
    found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
    return found, np.bincount((found >> _BITS).astype(np.int64), minlength=lines)


def _ring_keys(found: np.ndarray, counts: np.ndarray, points: int, size: int) -> np.ndarray:
    """Per line and point, a hash of the ``size`` shingles that follow the point on the line's ring."""
    first = (np.cumsum(counts) - counts)[:, None]
    marks = np.arange(points, dtype=np.uint64) * np.uint64((1 << 44) // points)
    start = np.searchsorted(found, (np.arange(len(counts), dtype=np.uint64) << _BITS)[:, None] | marks) - first
    padded, keys = np.append(found, np.uint64(0)), np.zeros(start.shape, np.uint64)
    for i in range(size):
        keys = mix(keys + (padded[first + (start + i) % np.maximum(counts, 1)[:, None]] & _LOW) + np.uint64(1))
    return keys


def keys_of(rings: int, points: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maps (hash, line) to (hash, key), one row for each distinct key of the line; copies within a batch count once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, places = np.unique(batch.column(0).to_numpy(), return_index=True)
            if len(places) < len(batch):
                batch = batch.take(pa.array(np.sort(places)))
            own = batch.column(0).to_numpy()
            for first, part in _parts(batch.column(1)):
                hashes, line = _shingles(part)
                keys = []
                for ring in range(rings):
                    mixed = mix(hashes + np.uint64(ring)) if ring else hashes
                    found, counts = _sets(mixed, line, len(part))
                    keys.append(_ring_keys(found, counts, points, size) + np.uint64(ring))
                keys = np.sort(np.concatenate(keys, axis=1), axis=1)
                new = np.ones(keys.shape, bool)
                new[:, 1:] = keys[:, 1:] != keys[:, :-1]
                new[counts == 0] = False
                rows = np.repeat(own[first : first + len(part)], new.sum(1))
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(keys[new].view(np.int64))], names=["hash", "key"])

    return run


def add_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maps (hash, line) to (hash, line, size); ``size`` is the number of distinct shingles."""
    for batch in batches:
        sizes = [_sets(*_shingles(part), len(part))[1] for _, part in _parts(batch.column(1))]
        sizes = np.concatenate(sizes) if sizes else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sizes)], names=["hash", "line", "size"])


def similar(threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maps (a, b, line_a, line_b) to the (a, b) whose lines' shingles have at least that Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, line_a, line_b = (batch.column(i) for i in range(4))
            ends = np.cumsum(pc.add(pc.binary_length(line_a), pc.binary_length(line_b)).to_numpy(zero_copy_only=False).astype(np.int64))
            i = 0
            while i < len(a):
                limit = (ends[i - 1] if i else 0) + SLICE_BYTES
                n = min(max(1, int(np.searchsorted(ends, limit, "right")) - i), _MOST // 2)
                both = pa.concat_arrays([line_a.slice(i, n), line_b.slice(i, n)])
                part = next(slices(both, int(ends[-1]) + 1))
                found, counts = _sets(*_shingles(part), 2 * n)
                second = int(counts[:n].sum())
                common = np.intersect1d(found[:second], found[second:] - (np.uint64(n) << _BITS), assume_unique=True)
                shared = np.bincount((common >> _BITS).astype(np.int64), minlength=n)
                near = pa.array(shared / np.maximum(counts[:n] + counts[n:] - shared, 1) >= threshold)
                yield pa.RecordBatch.from_arrays([a.slice(i, n).filter(near), b.slice(i, n).filter(near)], names=["a", "b"])
                i += n

    return run
