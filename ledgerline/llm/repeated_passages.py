"""Passages that stand more than once in a corpus, found by merging sorted suffixes and removed.

A byte goes if it is part of a string of ``length`` bytes that also starts
somewhere else, in the same document or another.  All strings are judged on the
texts as given, so every copy goes, the first too.

1. Each such string has an anchor: the least eight-byte gram, by hash, of its first
   three quarters.  Equal strings have it at the same place, and neighbouring ones mostly
   share it, so the starts with one anchor form a range.  From the anchor on, a
   part as long as the last quarter (the core) is in all strings of the range.  It
   is hashed; a range whose core is nowhere else can't repeat.  This leaves a
   small part of the suffixes to sort.
2. Ranges that are equal from their first to their last byte repeat as a whole.
   One of them stands for all from here on.
3. Each task sorts the suffixes that start at its anchors, by the core's hash, then
   by their bytes.  The sorted runs are front-coded, that is without what a
   suffix shares with the one before, and exchanged by even parts of the order.
4. Runs are merged by a loser tree that keeps for each suffix how much of it is
   known to equal the last one out.  Mostly these lengths decide; else bytes are
   compared from there on.  They also tell how far neighbours agree, which with
   the bytes before the anchor gives the strings that a range shares with another.
5. Where more than ``CROWD`` different ranges share a core, all their strings are
   counted by hash instead, so that no task gets them all.

A null or empty text is zero bytes long.  Repeated rows count as documents of
their own, so all their strings repeat.  Documents are told apart by a 64-bit
hash of id and text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import Texts, mix, slices, span_hashes
from ledgerline.settings import ensure_checkpoint_dir

GRAM = 8
#: Different ranges around one core that are merged in one task; more are counted.
CROWD = 20_000
#: Bytes of suffixes that a task sorts at a time, and suffixes that a task merges.
RUN_BYTES, MERGED = 32 << 20, 50_000


def start_ranges(part: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Per range of starts: its text, first and last start and anchor in ``part.data``, the hash of its core, and of all its bytes."""
    data, size = part.data, len(part.data)
    reach = min(length - GRAM + 1, length * 3 // 4)
    at = np.arange(size)
    starts = np.flatnonzero(at + length <= np.repeat(part.bounds[1:], np.diff(part.bounds)))
    if not len(starts):
        return (np.zeros(0, np.int64),) * 6
    padded = np.concatenate([data, np.zeros(GRAM, np.uint8)])
    grams = mix(np.ndarray(size, "<u8", padded, strides=(1,)))
    # The gram's hash and its place in one number, so that the least number tells where the least gram is.
    order = np.full(-(-size // reach + 1) * reach + reach, ~np.uint64(0))
    order[:size] = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    blocks = order[: len(order) // reach * reach].reshape(-1, reach)
    to_end, from_start = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel(), np.minimum.accumulate(blocks, 1).ravel()
    least = np.minimum(to_end[starts], from_start[starts + reach - 1])
    cuts = np.flatnonzero((np.diff(least) != 0) | (np.diff(starts) != 1))
    low, high = starts[np.append(0, cuts + 1)], starts[np.append(cuts, len(starts) - 1)]
    text = np.searchsorted(part.bounds, low, "right") - 1
    anchor = (least[np.append(0, cuts + 1)] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return text, low, high, anchor, span_hashes(data, anchor, anchor + length - reach + 1), span_hashes(data, low, high + length)


def _ranges(docs: DataFrame, length: int) -> DataFrame:
    """(document, low, high, anchor, core, whole) of all ranges of starts; places count from the text's first byte."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_numpy()
            for part in slices(batch.column(1)):
                text, *places, core, whole = start_ranges(part, length)
                columns = [names[part.first + text], *(at - part.bounds[text] for at in places), core.view(np.int64), whole.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["document", "low", "high", "anchor", "core", "whole"])

    return docs.mapInArrow(read, "document bigint, low bigint, high bigint, anchor bigint, core bigint, whole bigint")


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """How many first bytes are equal; the first ``known`` are."""
    end = min(len(a), len(b))
    apart = int.from_bytes(a[known:end], "big") ^ int.from_bytes(b[known:end], "big")
    return end - (apart.bit_length() + 7) // 8


def front_code(keys: list[bytes]) -> list[tuple[int, bytes]]:
    """Each of the sorted keys as the length it shares with the one before, and the rest."""
    out, last = [], b""
    for key in keys:
        same = common(last, key)
        out.append((same, key[same:]))
        last = key
    return out


def merge_runs(runs: list[list[tuple[int, bytes]]]) -> Iterator[tuple[int, bytes, int, int]]:
    """All keys of front-coded runs in order: the length shared with the key before, the key, its run and its place there."""

    def entries(number: int) -> Iterator[list]:
        key = b""
        for place, (same, rest) in enumerate(runs[number]):
            key = key[:same] + rest
            yield [same, key, number, place]
        while True:
            yield [-1, b"", number, -1]

    def play(a: list, b: list) -> tuple[list, list]:
        """Winner and loser.  Both know how much they share with the last key out; the loser then knows it of the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        same = common(a[1], b[1], a[0])
        if a[1][same : same + 1] > b[1][same : same + 1]:
            a, b = b, a
        b[0] = same
        return a, b

    n = len(runs)
    left = [entries(number) for number in range(n)]
    winners, losers = [[]] * n + [next(run) for run in left], [[]] * n
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    while top[0] >= 0:
        yield tuple(top)
        node, top = (n + top[2]) // 2, next(left[top[2]])
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def shared_strings(same: list[int], before: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of ranges with one core, the strings that are in two or more: range, and least and most bytes before the anchor.

    The ranges are in order of their suffixes; ``same`` tells how much each shares
    with the one before, ``before`` has the bytes before its anchor, last first.
    """
    n = len(same)
    order = sorted(range(n), key=before.__getitem__)
    back = np.array([0, *(common(before[a], before[b]) for a, b in zip(order, order[1:]))])
    ahead, place = np.array([0, *same[1:]]), np.argsort(order)
    sizes = np.arange(max(0, length - ahead.max()), back.max() + 1)
    again = np.zeros((len(sizes) + 2, n), bool)
    step = max(1, 2_000_000 // n)
    for i in range(0, len(sizes), step):
        some = sizes[i : i + step, None]
        # Ranges share a string if they agree far enough both ways: neighbours in either order that do are one group.
        groups = np.cumsum(ahead < length - some, 1) * (n + 1) + np.cumsum(back < some, 1)[:, place]
        by_group = np.argsort(groups, 1)
        groups = np.take_along_axis(groups, by_group, 1)
        equal = np.zeros((len(some), n + 1), bool)
        equal[:, 1:-1] = groups[:, 1:] == groups[:, :-1]
        np.put_along_axis(again[i + 1 : i + 1 + len(some)], by_group, equal[:, 1:] | equal[:, :-1], 1)
    change = np.diff(again.astype(np.int8), axis=0).T
    (which, first), (_, end) = np.nonzero(change == 1), np.nonzero(change == -1)
    least = sizes[0] if len(sizes) else 0
    return which, least + first, least + end - 1


_RUN = "part int, same array<int>, rest array<binary>, before array<binary>, document array<bigint>, anchor array<bigint>"


def _runs(rows: DataFrame, length: int, parts: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes of ``rows`` (text, ranges), by part of their order."""
    kinds = [pa.int32(), *map(pa.list_, (pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int64()))]
    names = ["part", "same", "rest", "before", "document", "anchor"]

    def run(held: list[tuple]) -> pa.RecordBatch:
        held.sort()
        rows: dict[int, list[tuple]] = {}
        for item in held:
            rows.setdefault(int.from_bytes(item[0][:8], "big") * parts >> 64, []).append(item)
        columns: list[list] = [[] for _ in kinds]
        for part, own in rows.items():
            keys, before, document, anchor = zip(*own)
            for column, value in zip(columns, (part, *zip(*front_code(keys)), before, document, anchor)):
                column.append(value)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        for batch in batches:
            for document, text, ranges in zip(*(column.to_pylist() for column in batch.columns)):
                text = text.encode()
                for r in ranges:
                    at = r["anchor"]
                    key = (r["core"] % (1 << 64)).to_bytes(8, "big") + text[at : r["high"] + length]
                    held.append((key, text[r["low"] : at][::-1], document, at))
                    if len(held) * length > RUN_BYTES:
                        yield run(held)
                        held = []
        if held:
            yield run(held)

    return rows.select("document", "text", "ranges").mapInArrow(make, _RUN)


def _merged(runs: DataFrame, length: int) -> DataFrame:
    """(document, low, high): the starts that the merged ranges share with another."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.select(["same", "rest", "before", "document", "anchor"]).to_pylist()
        found: list[np.ndarray] = [np.zeros((3, 0), np.int64)]
        group: list[tuple[int, int, int]] = []

        def close() -> None:
            if len(group) > 1:
                which, least, most = shared_strings([same - 8 for same, _, _ in group], [rows[run]["before"][at] for _, run, at in group], length)
                document, anchor = (np.array([rows[run][c][at] for _, run, at in group])[which] for c in ("document", "anchor"))
                found.append(np.stack([document, anchor - most, anchor - least]))
            group.clear()

        for same, _, run, place in merge_runs([list(zip(row["same"], row["rest"])) for row in rows]):
            if same < 8:
                close()
            group.append((same, run, place))
        close()
        return pa.table(list(np.concatenate(found, 1)), names=["document", "low", "high"])

    return runs.groupBy("part").applyInArrow(merge, "document bigint, low bigint, high bigint")


def _counted(rows: DataFrame, length: int) -> DataFrame:
    """(document, low, high): single starts in the ranges of ``rows`` (text, ranges) whose string is there again."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for document, text, ranges in zip(*(column.to_pylist() for column in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                for r in ranges:
                    starts = np.arange(r["low"], r["high"] + 1)
                    hashes = span_hashes(data, starts, starts + length).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), document)), pa.array(starts), pa.array(hashes)], names=["document", "low", "hash"])

    starts = rows.select("document", "text", "ranges").mapInArrow(read, "document bigint, low bigint, hash bigint").checkpoint()
    again = starts.groupBy("hash").count().where("count > 1").select("hash")
    return starts.join(again, "hash").select("document", "low", F.col("low").alias("high"))


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """(document, low, high): ranges of places in ``docs`` (document, text) where a string starts that starts elsewhere too."""
    texts = docs.where(F.octet_length("text") >= length)
    ranges = _ranges(texts, length)
    cores = ranges.groupBy("core").count().where("count > 1").select("core").checkpoint()
    ranges = ranges.join(cores, "core").checkpoint()
    first = [F.first(c).alias(c) for c in ("document", "low", "high", "anchor")]
    kinds = ranges.groupBy("core", "whole").agg(F.count("*").alias("n"), *first).checkpoint()
    whole = ranges.join(kinds.where("n > 1").select("core", "whole"), ["core", "whole"]).select("document", "low", "high")
    crowds = kinds.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_ = kinds.join(crowds, "core").select("document", F.struct("low", "high", "anchor", "core").alias("range"), (F.col("kinds") > CROWD).alias("crowded")).checkpoint()

    def held(crowded: bool) -> DataFrame:
        return texts.join(open_.where(F.col("crowded") == crowded).groupBy("document").agg(F.collect_list("range").alias("ranges")), "document")

    n = {row.crowded: row["count"] for row in open_.groupBy("crowded").count().collect()}
    found = whole
    if False in n:
        found = found.union(_merged(_runs(held(False), length, n[False] // MERGED + 1), length))
    if True in n:
        found = found.union(_counted(held(True), length))
    return found


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc_id, kept, n_bytes, n_removed, n_spans) per row of ``docs`` (doc_id, text): the bytes left, and how many went in how many pieces."""
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("document", F.xxhash64("doc_id", "text"))
    starts = repeated_starts(rows.select("document", "text"), length).groupBy("document").agg(F.collect_list(F.array("low", "high")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                text, kept, end, spans = text.encode(), [], 0, 0
                for low, high in sorted(ranges or ()):
                    if low > end or not spans:
                        kept.append(text[end:low])
                        spans += 1
                    end = max(end, high + length)
                left = b"".join([*kept, text[end:]])
                out.append((left, len(text), len(text) - len(left), spans))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))] if out else []
            if out:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    both = rows.join(starts, "document", "left").select("doc_id", "text", "starts")
    return both.mapInArrow(cut, f"doc_id {both.schema[0].dataType.simpleString()}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")
