"""Document quality by supervised subword embeddings.

Each text is the average of learned vectors of its features: hashed words,
pairs of neighbouring words, whether a word comes twice in a row, and the
character n-grams inside words.  A softmax
layer on the average gives the chance of each label.  Vectors and layer are
trained together by stochastic gradient descent in numpy, on a bounded number
of labelled texts.  As the layer is linear, scoring needs just one number per
feature: the difference that its vector makes to the two labels.

Null and empty texts have no features and get the share of good labels.
Labels with a null are not used.  Repeated rows score alike.  Without labels
of both kinds every text scores the share seen, or one half without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.texts import SPACE, Texts, mix, slices, span_hashes, windows

BUCKETS = 1 << 18
GRAMS = (3, 4)


def features(part: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of the texts, and each feature's row."""
    data = part.data
    starts, ends, first = part.words()
    words = span_hashes(data, starts, ends)
    rows = np.repeat(np.arange(len(part)), np.diff(first))
    # Whether a word comes again right away is a feature of its own, as it holds for words never seen in training.
    together = rows[1:] == rows[:-1]
    again = words[1:][together] == words[:-1][together]
    beside = rows[1:][together]
    found, where = [words, mix(again.astype(np.uint64) + np.uint64(77)), windows(words, 2)[together]], [rows, beside, beside]
    code = data.astype(np.uint64)
    spaces = np.concatenate([[0], np.cumsum(SPACE[data])])
    for size in GRAMS:
        n = max(0, len(data) - size + 1)
        gram = np.full(n, size, np.uint64)
        for i in range(size):
            gram = gram * np.uint64(257) + code[i : i + n]
        at = np.flatnonzero(spaces[size : size + n] == spaces[:n])
        row = np.searchsorted(part.bounds, at, "right") - 1
        inside = at + size <= part.bounds[row + 1]
        found.append(mix(gram[at[inside]]))
        where.append(row[inside])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32), np.concatenate(where)


@dataclass
class Classifier:
    """One weight per feature bucket and a bias; the logistic of their average sum is the chance of label 1."""

    weights: np.ndarray
    bias: float

    def scores(self, column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for part in slices(column):
            bucket, row = features(part)
            total = np.bincount(row, self.weights[bucket], len(part))
            out.append(1 / (1 + np.exp(-self.bias - total / np.maximum(np.bincount(row, minlength=len(part)), 1))))
        return np.concatenate(out)


def train(texts: list[str], labels: np.ndarray, size: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 11) -> Classifier:
    """Embeddings of ``size`` numbers and a softmax layer, by gradient descent one text at a time."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    if len(set(labels.tolist())) < 2:
        return Classifier(np.zeros(BUCKETS, np.float32), bias)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = random.normal(0, 0.1, (size, 2)).astype(np.float32)
    offsets = np.array([0, bias], np.float32)
    bags = []
    for part in slices(pa.array(texts, pa.string())):
        bucket, row = features(part)
        order = np.argsort(row, kind="stable")
        for own in np.split(bucket[order], np.searchsorted(row[order], np.arange(1, len(part)))):
            values, counts = np.unique(own, return_counts=True)
            bags.append((values, (counts / max(len(own), 1)).astype(np.float32)[:, None]))
    steps = epochs * len(bags)
    for epoch in range(epochs):
        for k, i in enumerate(random.permutation(len(bags))):
            bucket, weight = bags[i]
            now = rate * (1 - (epoch * len(bags) + k) / steps)
            mean = (vectors[bucket] * weight).sum(0)
            logits = mean @ layer + offsets
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= now * np.outer(mean, error)
            offsets -= now * error
            # Rare features learn as fast as common ones: the step isn't scaled by the text's length.
            vectors[bucket] -= now * back * weight * min(len(bucket), 200)
    return Classifier(vectors @ (layer[:, 1] - layer[:, 0]), float(offsets[1] - offsets[0]))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the ids, never learned from: CRC-32 of the id as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, max_labelled: int = 4_000) -> Classifier:
    """Learn from ``labels`` (doc_id, quality) and their texts in ``docs``, without the held-out ids.

    At most ``max_labelled`` labels, chosen by a hash of the id, bound what reaches the driver.
    """
    known = labels.select("doc_id", "quality").dropna().where(~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("doc_id", "quality", F.coalesce("text", F.lit("")))
    rows = sorted(map(tuple, rows.collect()))
    return train([r[2] for r in rows], np.array([r[1] for r in rows], np.int64))


def score(docs: DataFrame, classifier: Classifier, threshold: float = 0.7) -> DataFrame:
    """(doc_id, held_out, score, predicted) per row of ``docs``; predicted is 1 from ``threshold`` on."""
    rows = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(classifier.scores(batch.column(1)))], names=["doc_id", "score"])

    out = rows.mapInArrow(run, f"doc_id {rows.schema[0].dataType.simpleString()}, score double")
    return out.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
