"""Near-duplicate documents by SimHash, linked with the generalised pigeonhole principle.

A text's fingerprint holds, bit by bit, the majority of its word shingles'
hashes.  Two fingerprints are linked if they differ in few bits.  To find all
such pairs without comparing everything, the bits are dealt into parts:
correlated bits go together, so that the other parts stay selective.  Each
part gets its own threshold, by dynamic programming over the estimated number
of candidates; thresholds that sum to ``distance - parts + 1`` cannot miss a
pair.  Every fingerprint probes each part's values within the threshold, and
the whole fingerprints of what it meets are compared.

A part's value that very many fingerprints share (a large group of near
copies) is not compared pair by pair.  Fingerprints at most two bits apart
have a common neighbour at one bit or less from both, so those that met such a
value are linked to the smallest fingerprint around each of their neighbours.
That finds the same links in linear work.

Both sides of each join grow with the documents, so they are merged: a table sent
to all tasks is first held whole by Spark's driver, several of them at once.

Nulls and empty texts: no words, fingerprint zero, linked like any other.  A
null id is never the smallest of a group unless all are null.  Repeated rows
have equal fingerprints and share a component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components
from ledgerline.llm.texts import LOWER, SPACE, slices
from ledgerline.settings import ensure_checkpoint_dir

BITS = 64
HASH_SEED = 42


def fingerprints(column: pa.Array, size: int) -> np.ndarray:
    """The SimHash (int64) of each text's ``size``-word shingles, A-Z lower-cased."""
    out = [np.zeros(0, np.int64)]
    digest = xxhash.xxh64_intdigest
    for part in slices(column):
        starts, ends, first = part.words()
        # Words joined by single spaces: keep word bytes and one byte after each word.
        keep = ~SPACE[part.data]
        gaps = ends[ends < len(keep)]
        after = gaps[~keep[gaps]]
        data = np.where(keep, LOWER[part.data], 32).astype(np.uint8)
        keep[after] = True
        place = np.cumsum(keep) - keep
        text = data[keep].tobytes()
        begin = place[starts]
        end = begin + (ends - starts)

        counts = np.diff(first)
        shingles = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        offset = np.concatenate([[0], np.cumsum(shingles)])
        at = np.arange(offset[-1]) + np.repeat(first[:-1] - offset[:-1], shingles)
        last = np.minimum(at + size, np.repeat(first[1:], shingles)) - 1
        spans = zip(begin[at].tolist(), end[last].tolist())
        hashes = np.fromiter((digest(text[a:b], HASH_SEED) for a, b in spans), np.uint64, len(at))

        found = np.zeros(len(part), np.int64)
        some = np.flatnonzero(shingles)
        if len(some):
            bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
            ones = np.add.reduceat(bits, offset[some], axis=0, dtype=np.int32)
            majority = ones * 2 > shingles[some, None]
            found[some] = np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)
        out.append(found)
    return np.concatenate(out)


def with_fingerprint(docs: DataFrame, size: int, text: str = "text", keep: list[str] | None = None, name: str = "fingerprint") -> DataFrame:
    """The ``keep`` columns of each row (all by default) and its text's fingerprint as a bigint."""
    keep = docs.columns if keep is None else keep
    frame = docs.select(*[docs[c] for c in keep], docs[text].alias("_text_to_hash"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array(fingerprints(batch.column(batch.num_columns - 1), size))
            yield pa.RecordBatch.from_arrays(batch.columns[:-1] + [found], names=batch.schema.names[:-1] + [name])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema.fields[:-1]]
    return frame.mapInArrow(run, ", ".join([*fields, f"`{name}` bigint"]))


def _count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of bits is set together, over a task's fingerprints."""
    both = np.zeros((BITS, BITS))
    rows = 0
    for batch in batches:
        values = batch.column(0).to_numpy().astype(">i8")
        bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1)[:, ::-1].astype(np.float32)
        both += bits.T @ bits
        rows += len(bits)
    i, j = np.triu_indices(BITS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(i, -1)), pa.array(np.append(j, -1)), pa.array(np.append(both[i, j], rows).astype(np.int64))],
        names=["i", "j", "n"],
    )


def group_bits(together: np.ndarray, rows: int, parts: int) -> list[list[int]]:
    """Bits dealt into ``parts`` groups of near equal size, correlated bits in the same group."""
    share = np.diag(together) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = set(range(BITS)), []
    for k in range(parts, 0, -1):
        size = len(left) // k
        group = [max(sorted(left), key=lambda b: related[b, sorted(left)].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(left), key=lambda b: related[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allot_thresholds(groups: list[list[int]], share: np.ndarray, rows: int, distance: int) -> list[int]:
    """A threshold per group (-1: not probed) of least estimated cost, summing to ``distance - groups + 1``.

    A group's cost at a threshold is its number of probed values plus the
    candidates expected from how often its bits differ.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for group in groups:
        chance = np.array([1.0])  # of so many differing bits
        for bit in group:
            differ = 2 * share[bit] * (1 - share[bit])
            chance = np.convolve(chance, [1 - differ, differ])
        costs, probes = {-1: 0.0}, 0
        for t in range(distance + 1):
            probes += len(list(combinations(group, t)))
            costs[t] = probes + rows * chance[: t + 1].sum()
        step: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t, more in costs.items():
                if total + t not in step or cost + more < step[total + t][0]:
                    step[total + t] = (cost + more, [*chosen, t])
        best = step
    return best[distance - len(groups) + 1][1]


def _mask(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >= 1 << (BITS - 1) else value


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _flips(bits, most: int) -> Column:
    """Masks of up to ``most`` of the bits."""
    return F.array(*[F.lit(_mask(c)).cast("bigint") for t in range(most + 1) for c in combinations(bits, t)])


def link_fingerprints(prints: DataFrame, distance: int = 2, parts: int = 2, crowd: int = 50) -> DataFrame:
    """Links (a, b) that join all distinct ``fingerprint`` values at most ``distance`` bits apart.

    Values of a part held by over ``crowd`` fingerprints are linked through
    common neighbours instead of pair by pair, which needs a distance of two
    at most; beyond that every pair is compared.
    """
    counted = prints.mapInArrow(_count_bits, "i bigint, j bigint, n bigint").groupBy("i", "j").agg(F.sum("n")).collect()
    together, rows = np.zeros((BITS, BITS)), 0
    for i, j, n in counted:
        if i < 0:
            rows = n
        else:
            together[i, j] = together[j, i] = n
    groups = group_bits(together, rows, parts)
    thresholds = allot_thresholds(groups, np.diag(together) / max(rows, 1), rows, distance)

    def keys(flips) -> Column:
        """(part, value) of the fingerprint with each of the part's flips."""

        def of_part(k: int, group: list[int]) -> Column:
            inside = F.lit(_mask(group)).cast("bigint")
            value = lambda flip: F.col("fingerprint").bitwiseXOR(flip).bitwiseAND(inside)
            return F.transform(flips(group, thresholds[k]), lambda flip: F.struct(F.lit(k).alias("part"), value(flip).alias("value")))

        return F.explode(F.concat(*[of_part(k, g) for k, g in enumerate(groups) if thresholds[k] >= 0])).alias("at")

    held = prints.select(F.col("fingerprint").alias("b"), keys(lambda g, t: _flips(g, 0))).select("at.*", "b")
    probes = prints.select(F.col("fingerprint").alias("a"), keys(_flips)).select("at.*", "a")
    sizes = held.groupBy("part", "value").agg(F.count("*").alias("size"))
    met = probes.join(sizes.hint("merge"), ["part", "value"])
    if distance > 2:
        crowd = 1 << 62
    pairs = met.where(F.col("size") <= crowd).join(held.hint("merge"), ["part", "value"])
    pairs = pairs.where((F.col("a") < F.col("b")) & (_differing("a", "b") <= distance)).select("a", "b")
    if distance > 2:
        return pairs
    # A crowded value's own fingerprints probe it too, so both ends of each link are here.
    crowded = met.where(F.col("size") > crowd).select("a").distinct()
    around = crowded.select("a", F.explode(_flips(range(BITS), distance - distance // 2)).alias("flip"))
    around = around.select("a", F.col("a").bitwiseXOR(F.col("flip")).alias("centre"))
    nearest = around.groupBy("centre").agg(F.min("a").alias("b"))
    stars = around.join(nearest.hint("merge"), "centre").where("a > b").select("a", "b")
    return pairs.union(stars if distance == 2 else stars.where(_differing("a", "b") <= distance))


def group_fingerprints(prints: DataFrame, distance: int = 2) -> DataFrame:
    """(fingerprint, group) for each distinct fingerprint; group is the smallest one reachable over links."""
    prints = prints.select("fingerprint").distinct()
    joined = connected_components(link_fingerprints(prints, distance))
    joined = joined.select(F.col("node").alias("fingerprint"), F.col("component").alias("group"))
    return prints.join(joined.hint("merge"), "fingerprint", "left").select("fingerprint", F.coalesce("group", "fingerprint").alias("group"))


def near_duplicate_groups(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs``; component_id is the smallest doc_id reachable."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs, size, keep=["doc_id"]).checkpoint()
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    groups = group_fingerprints(smallest, distance).checkpoint()
    ids = smallest.join(groups.hint("merge"), "fingerprint").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return prints.join(groups.join(ids.hint("merge"), "group").hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, size: int = 3, distance: int = 2) -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: that of the smallest doc_id, columns unchanged."""
    ensure_checkpoint_dir(docs.sparkSession)
    smallest = with_fingerprint(docs, size, keep=["doc_id"]).groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    groups = group_fingerprints(smallest, distance)
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "fingerprint")).alias("best")
    chosen = smallest.join(groups.hint("merge"), "fingerprint").groupBy("group").agg(best).select("best.doc_id", "best.fingerprint").checkpoint()
    key = lambda c: F.coalesce(c.cast("string"), F.lit("null"))
    chosen = chosen.select(key(F.col("doc_id")).alias("_key"), F.col("fingerprint").alias("_print"))
    rows = with_fingerprint(docs, size, name="_print").withColumn("_key", key(F.col("doc_id")))
    rows = rows.join(chosen.hint("merge"), ["_key", "_print"], "left_semi").dropDuplicates(["_key", "_print"])
    return rows.select(*[f"`{c}`" for c in docs.columns])
