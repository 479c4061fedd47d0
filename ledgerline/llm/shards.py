"""Shards of near equal size by histogram sort: exact counts first, one exchange last.

Rows are ordered by a 64-bit key: the text's hash in the upper 40 bits, the
id's in the lower 24.  Equal texts lie side by side, mostly in one shard, yet a
large group of copies can still be cut.  Splitters are found without moving any
text: each round lays probe keys into every splitter's interval, counts the
exact bytes and rows below each probe over all partitions, and keeps the
narrower interval, until every splitter is within tolerance.  Then rows move
once, to a partition known to hold a known number of rows, so that places
within a shard are gapless without another pass.

A null text has no bytes; each row counts one byte more than its text, for its
end.  Rows equal in id and text have equal keys and are never parted.  An empty
table gives an empty result.  Existing columns named like the added ones are
replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import ensure_checkpoint_dir

PROBES = 32
LOW, HIGH = -(1 << 63), (1 << 63) - 1


def row_size(text: str = "text") -> Column:
    """UTF-8 bytes of the text and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def sort_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    upper = F.shiftleft(F.shiftright(F.xxhash64(text), 24), 24)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(doc_id), 40))


def _counts_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each probe."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, rows = np.zeros(len(probes) + 1), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            place = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            sizes += np.bincount(place, batch.column(1).to_numpy(), len(sizes))
            rows += np.bincount(place, minlength=len(rows))
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(sizes[some].astype(np.int64)), pa.array(rows[some])], names=["place", "bytes", "n"])

    found = keys.mapInArrow(count, "place bigint, bytes bigint, n bigint").groupBy("place").agg(F.sum("bytes"), F.sum("n"))
    both = np.zeros((2, len(probes) + 1), np.int64)
    for place, size, rows in found.collect():
        both[:, place] = size, rows
    return tuple(np.cumsum(both, axis=1)[:, :-1])


def find_splitters(keys: DataFrame, parts: int, total: int, tolerance: float) -> tuple[np.ndarray, np.ndarray]:
    """``parts - 1`` keys that cut the (key, size) rows into parts of near equal bytes, and the rows below each.

    ``tolerance`` is the greatest error of a splitter as a share of a part.
    """
    targets = total * np.arange(1, parts) / parts
    low, high = [LOW] * (parts - 1), [HIGH] * (parts - 1)
    best = [(float("inf"), HIGH, 0)] * (parts - 1)
    while open_ := [i for i in range(parts - 1) if best[i][0] > tolerance * total / parts and high[i] - low[i] > 1]:
        laid = {p for i in open_ for p in (low[i] + (high[i] - low[i]) * k // (PROBES + 1) for k in range(1, PROBES + 1))}
        probes = np.array(sorted(laid), np.int64)
        sizes, rows = _counts_below(keys, probes)
        for i in range(parts - 1):
            at = int(np.searchsorted(sizes, targets[i]))
            for k in {max(at - 1, 0), min(at, len(probes) - 1)}:
                best[i] = min(best[i], (abs(float(sizes[k]) - targets[i]), int(probes[k]), int(rows[k])))
            if at:
                low[i] = max(low[i], int(probes[at - 1]))
            if at < len(probes):
                high[i] = min(high[i], int(probes[at]))
            if 0 < at < len(probes) and rows[at] - rows[at - 1] <= 1:
                high[i] = low[i]  # no row lies between that another key could part
    return np.array([b[1] for b in best], np.int64), np.array([b[2] for b in best], np.int64)


def shard_by_size(docs: DataFrame, shards: int = 16, tolerance: float = 0.005, part_bytes: int = 64 << 20, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """All rows of ``docs`` (doc_id, text and any others) with a shard from 0 and a gapless slot from 0 within it.

    A shard is moved as one or more partitions of about ``part_bytes``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keys = docs.select(sort_key().alias("key"), row_size().alias("size")).checkpoint()
    total, n = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    each = max(1, ceil(total / shards / part_bytes))
    splitters, below = find_splitters(keys, shards * each, total, tolerance / each)
    order = np.argsort(splitters, kind="stable")
    splitters, below = splitters[order], below[order]
    # Rows of the same shard that lie in earlier partitions.
    starts = np.concatenate([[0], below])
    starts = starts - np.repeat(starts[::each], each)

    names = [c for c in docs.columns if c not in (shard, slot)]
    frame = docs.select(sort_key().alias("_key"), *[docs[c] for c in names])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.searchsorted(splitters, batch.column(0).to_numpy(), "right")
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *batch.columns], names=["_part", *batch.schema.names])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
    placed = frame.mapInArrow(place, f"_part int, {fields}").repartitionById(shards * each, "_part")
    placed = placed.sortWithinPartitions("_key", "doc_id", "text")
    # The lower 33 bits of this id count the rows of a partition.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    offset = F.element_at(F.lit(starts.tolist()).cast("array<bigint>"), F.col("_part") + 1)
    return placed.select(*[f"`{c}`" for c in names], F.floor(F.col("_part") / each).cast("int").alias(shard), (offset + row).alias(slot))
