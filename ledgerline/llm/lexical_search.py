"""Ranked lexical search: the best documents for each item of a query set, by threshold reading without random access.

A term is a run of ASCII letters and digits and of all characters beyond ASCII;
A-Z count as lower case.  A term's weight falls with the number of documents
that hold it; its impact on a document grows with its count there and falls with
the document's length.  A document's score is the sum of the impacts of the
item's terms.  All but the weight is whole-number arithmetic, so scores are the
same however the work is split.

One pass over the documents counts how many hold each term.  In a second one
each task keeps, for a bounded batch of documents at a time, a list per term of
its documents by falling impact.  For each item the lists are read from the
top, block by block.  What was read gives each document a lower bound, and what
may still come an upper one.  Documents that can no longer be among the best go;
reading ends when every one left has its final score.  The score of the last
place so far is carried on to the next batch, and each task passes on one short
list per item.

The query set is read in blocks of bounded size, each of which takes two passes
over the documents, so it may be of any length.

Null and empty texts have no terms; such items have no results and such
documents are never found.  Item rows with the same id are one item with the
terms of all.  Repeated documents are ranked each.  Equal scores are ordered by
id, null first.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.texts import LOWER, Texts, slices, span_hashes

TERM = np.zeros(256, bool)
TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Entries that a batch's lists hold before they are searched.
POSTINGS = 4_000_000
#: Entries read from each list at first; each further block is twice as long.
BLOCK = 256


def terms(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each term of the texts in a row, and each text's first term."""
    starts, ends, first = part.spans(TERM[part.data])
    return span_hashes(LOWER[part.data], starts, ends), first


class Lists:
    """Of a batch of documents, each term's documents by falling impact."""

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((-impact, term))
        self.doc, self.impact, self.n_docs = doc[order], impact[order], n_docs
        self.bounds = np.searchsorted(term[order], np.arange(n_terms + 1))

    def best(self, wanted: np.ndarray, k: int, floor: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Documents and final scores of all that can be among the ``k`` best for the terms, if they reach ``floor``."""
        at, end = self.bounds[wanted], self.bounds[wanted + 1]
        at, end = at[at < end], end[at < end]
        lower, seen = np.zeros(self.n_docs, np.int64), np.zeros((len(at), self.n_docs), bool)
        left: np.ndarray | None = None  # the documents that can be among the best, once no unread one can
        block = BLOCK
        while True:
            for i in range(len(at)):
                if at[i] < end[i] and (left is None or not seen[i, left].all()):
                    stop = min(at[i] + block, end[i])
                    docs = self.doc[at[i] : stop]
                    lower[docs] += self.impact[at[i] : stop]
                    seen[i, docs] = True
                    at[i] = stop
            ahead = np.array([self.impact[a] if a < e else 0 for a, e in zip(at, end)], np.int64)
            found = np.flatnonzero(lower) if left is None else left
            low = lower[found]
            if len(found) >= k:
                floor = max(floor, int(np.partition(low, len(low) - k)[len(low) - k]))
            rest = ahead @ ~seen[:, found]
            keep = low + rest >= floor
            found, rest = found[keep], rest[keep]
            if left is not None or ahead.sum() < floor:
                left = found
                if not rest.any():
                    return found, lower[found]
            block *= 2


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items that have a text, each id once, in blocks of about ``block_bytes``."""
    rows = items.where("text is not null").groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    ids, texts, size = [], [], 0
    for row in rows.toLocalIterator():
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
        if size > block_bytes:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _item_terms(texts: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """All distinct terms of the texts, sorted, and each text's own by their places among them."""
    own = []
    for part in slices(pa.array(texts, pa.string())):
        hashes, first = terms(part)
        own += [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:])]
    known = np.unique(np.concatenate(own))
    return known, [np.searchsorted(known, hashes) for hashes in own]


def _counts(column: pa.Array, known: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: its first row, each text's number of terms, and (text, known term, count) as three arrays."""
    for part in slices(column):
        hashes, first = terms(part)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hits = np.flatnonzero(known[place] == hashes)
        pairs, counts = np.unique((np.searchsorted(first, hits, "right") - 1) * len(known) + place[hits], return_counts=True)
        yield part.first, np.diff(first), pairs // len(known), pairs % len(known), counts


def _weights(docs: DataFrame, known: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Each known term's weight, the number of documents with a term, and the number of all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known) + 2, np.int64)
        for batch in batches:
            for _, sizes, _, term, _ in _counts(batch.column(0), known):
                total[:-2] += np.bincount(term, minlength=len(known))
                total[-2:] += [np.count_nonzero(sizes), sizes.sum()]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["at", "n"])

    total = np.zeros(len(known) + 2, np.int64)
    for at, n in docs.select("text").mapInArrow(count, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
        total[at] = n
    n_docs, n_terms = total[-2:].tolist()
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in total[:-2].tolist()]), n_docs, n_terms


def _searcher(known: np.ndarray, items: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> Callable:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_ids: list = [[] for _ in items]
        best = [np.zeros(0, np.int64) for _ in items]
        held: list[tuple] = []
        ids: list = []

        def settle() -> None:
            """Search the lists of the documents held, and keep each item's best so far."""
            if not held:
                return
            lists = Lists(*(np.concatenate(c) for c in zip(*held)), len(known), len(ids))
            for i, own in enumerate(items):
                floor = max(1, int(best[i].min())) if len(best[i]) >= k else 1
                found, scores = lists.best(own, k, floor)
                if len(found):
                    names, scores = best_ids[i] + [ids[d] for d in found], np.concatenate([best[i], scores])
                    order = sorted(range(len(names)), key=lambda j: (-scores[j], names[j] is not None, names[j] or 0))[:k]
                    best_ids[i], best[i] = [names[j] for j in order], scores[order]
            held.clear()
            ids.clear()

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, sizes, doc, term, count in _counts(batch.column(1), known):
                length = 50 + 50 * sizes * n_docs // max(n_terms, 1)
                impact = weights[term] * (1_000_000_000 * count // (1000 * count + 20 * length[doc]))
                some = impact > 0
                held.append((term[some], doc[some] + len(ids), impact[some]))
                ids += names[first : first + len(sizes)]
                if sum(len(h[0]) for h in held) > POSTINGS:
                    settle()
        settle()
        item = np.repeat(np.arange(len(items)), [len(b) for b in best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(item), pa.array([d for own in best_ids for d in own], pa.int64()), pa.array(np.concatenate(best))], names=["item", "doc_id", "score"]
        )

    return search


def search(docs: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = 4 << 20) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text)."""
    spark = docs.sparkSession
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, doc_id bigint, score bigint")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    for ids, texts in _blocks(items, block_bytes):
        known, own = _item_terms(texts)
        if not len(known):
            continue
        run = _searcher(known, own, *_weights(docs, known), k)
        names = spark.createDataFrame(list(enumerate(ids)), f"item bigint, item_id {kind}")
        found = found.union(rows.mapInArrow(run, "item bigint, doc_id bigint, score bigint").join(names, "item").select("item_id", "doc_id", "score"))
    place = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id"))
    # Many tasks' lists are first cut to one per part of an item, so no task gets all of them.
    parts = found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(64))).withColumn("rank", place("item_id", "part")).where(F.col("rank") <= k)
    return parts.withColumn("rank", place("item_id")).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
