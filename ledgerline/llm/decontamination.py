"""Benchmark decontamination: find documents that hold a benchmark item's text.

A document is looked at through windows as long as an item, in words.  Only a
window that shares a five-word shingle with an item can be similar to it, so
windows start where a shared shingle puts an item's first word.  Each window
gets a SimHash of its shingles.  The items' fingerprints are indexed by eight
blocks of eight bits: two fingerprints within the radius agree in some block up
to ``radius // 8`` bits, so looking up each block's near values meets every item
within the radius.  Candidates are then verified by the exact similarity of
their shingles, weighted by how often they occur (sum of the lesser counts by
sum of the greater).

The index is sent to every task in blocks of bounded size; a larger benchmark
takes more passes over the documents.  Letters A-Z count as lower case.

Null and empty texts match nothing.  Items of fewer than five words are too
short to tell from chance and are left out, as are null ones.  Repeated items
and repeated documents are each reported.  With an empty benchmark every
document is clean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import LOWER, Texts, slices, span_hashes, windows

SHINGLE = 5
BLOCKS = 8


def _shingles(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of five words from each word on, and each text's first word; runs across texts are senseless."""
    starts, ends, first = part.words()
    return windows(span_hashes(LOWER[part.data], starts, ends), SHINGLE), first


def fingerprint(shingles: np.ndarray) -> int:
    """The majority of the hashes in each of 64 bits."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0) > len(shingles)).view(np.uint64)[0])


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two lists of shingles; a shingle weighs its count."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(place[: len(a)], minlength=len(values)), np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class ItemIndex:
    """Benchmark items by shingle and by fingerprint block."""

    def __init__(self, ids: list, texts: list[str], radius: int):
        self.radius, self.ids, self.items = radius, [], []
        column = pa.array(texts, pa.string())
        for part in slices(column):
            hashes, first = _shingles(part)
            for i in range(len(part)):
                if first[i + 1] - first[i] >= SHINGLE:
                    self.ids.append(ids[part.first + i])
                    self.items.append(hashes[first[i] : first[i + 1] - SHINGLE + 1])
        sizes = [len(item) for item in self.items]
        flat = np.concatenate([*self.items, np.zeros(0, np.uint64)])
        order = np.argsort(flat, kind="stable")
        self.shingles = flat[order]
        self.item = np.repeat(np.arange(len(sizes)), sizes)[order]
        self.place = np.concatenate([*map(np.arange, sizes), np.zeros(0, np.int64)]).astype(np.int64)[order]
        self.sizes = np.array(sizes, np.int64)
        self.prints = np.array([fingerprint(item) for item in self.items], np.uint64)
        near = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= radius // BLOCKS
        blocks = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        self.blocks = [[np.flatnonzero(near[value, blocks[:, b]]) for value in range(256)] for b in range(BLOCKS)]

    def near(self, value: int) -> np.ndarray:
        """Items whose fingerprint is within the radius of ``value``."""
        met = np.unique(np.concatenate([self.blocks[b][v] for b, v in enumerate(value.to_bytes(8, "little"))]))
        return met[np.bitwise_count(self.prints[met] ^ np.uint64(value)) <= self.radius]

    def matches(self, shingles: np.ndarray, threshold: float) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window for each item that a document's shingles hold."""
        low, high = np.searchsorted(self.shingles, shingles), np.searchsorted(self.shingles, shingles, "right")
        at = np.repeat(np.arange(len(shingles)), high - low)
        posting = np.repeat(low - np.concatenate([[0], np.cumsum(high - low)[:-1]]), high - low) + np.arange(len(at))
        size = self.sizes[self.item[posting]]
        start = np.clip(at - self.place[posting], 0, np.maximum(len(shingles) - size, 0))
        best: dict[int, tuple[float, int]] = {}
        for begin, length in np.unique(np.stack([start, size], 1), axis=0).tolist():
            window = shingles[begin : begin + length]
            for item in self.near(fingerprint(window)).tolist():
                found = similarity(window, self.items[item])
                if found >= threshold:
                    best[item] = max(best.get(item, (0.0, 0)), (found, -begin))
        return [(item, -begin, found) for item, (found, begin) in sorted(best.items())]

    def search(self, column: pa.Array, threshold: float) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """(row, matches) of each text that holds an item."""
        for part in slices(column):
            hashes, first = _shingles(part)
            if not len(hashes) or not len(self.shingles):
                continue
            at = np.searchsorted(self.shingles, hashes)
            hits = np.flatnonzero(self.shingles[np.minimum(at, len(self.shingles) - 1)] == hashes)
            for row in np.unique(np.searchsorted(first, hits, "right") - 1).tolist():
                own = hashes[first[row] : max(first[row], first[row + 1] - SHINGLE + 1)]
                if found := self.matches(own, threshold):
                    yield part.first + row, found


def index_items(benchmark: DataFrame, radius: int = 19, block_bytes: int = 32 << 20) -> Iterator[ItemIndex]:
    """Indexes over the items of ``benchmark`` (item_id, text), each of at most ``block_bytes`` of text and one item."""
    ids, texts, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size > block_bytes:
            yield ItemIndex(ids, texts, radius)
            ids, texts, size = [], [], 0
    yield ItemIndex(ids, texts, radius)


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, item_id, first_word, similarity): each item that each document holds, and where it is most similar."""
    out = None
    rows = docs.select("doc_id", "text")
    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, first_word bigint, similarity double"

    def search(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(row, *match) for row, matches in index.search(batch.column(1), threshold) for match in matches]
                if found:
                    row, item, first, score = zip(*found)
                    columns = [batch.column(0).take(pa.array(row)), pa.array([index.ids[i] for i in item]), pa.array(first), pa.array(score)]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "item_id", "first_word", "similarity"])

        return run

    for index in index_items(benchmark):
        part = rows.mapInArrow(search(index), schema)
        out = part if out is None else out.union(part)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns unchanged."""

    def keep(index):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[row for row, _ in index.search(batch.column(batch.num_columns - 1), threshold)]] = False
                yield batch.filter(pa.array(clean))

        return run

    out = docs.select("*", F.col("text").alias("_text_to_search"))
    for index in index_items(benchmark):
        out = out.mapInArrow(keep(index), out.schema)
    return out.drop("_text_to_search")
