"""Near equal lines of a whole table: how many of all true pairs are joined."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import ceil

from ledgerline.llm import line_dedup
from ledgerline.operators.components import connected_components
from ledgerline.sources.tables import table_path
from tests.conftest import data_dir


def _true_pairs(lines: dict[int, str], threshold: float) -> set[tuple[int, int]]:
    """All similar pairs: two such sets share one of the rarest shingles of each, so no other pair is looked at."""
    sets = {key: {line[i : i + 5] for i in range(len(line) - 4)} for key, line in lines.items()}
    count = Counter(shingle for own in sets.values() for shingle in own)
    by_shingle, found = defaultdict(list), set()
    for key, own in sets.items():
        rarest = sorted(own, key=lambda s: (count[s], s))[: len(own) - ceil(threshold * len(own)) + 1]
        for other in {other for shingle in rarest for other in by_shingle[shingle]}:
            both = len(own & sets[other])
            if both >= threshold * (len(own) + len(sets[other]) - both):
                found.add((key, other))
        for shingle in rarest:
            by_shingle[shingle].append(key)
    return found


def test_nearly_all_true_pairs_are_joined_and_no_others(spark):
    docs = spark.read.parquet(table_path(data_dir("sf0.01"), "documents"))
    lines = line_dedup._lines(docs, 20)
    texts = {r.hash: r.line for r in lines.select("hash", "line").distinct().collect()}
    links = {frozenset((r.a, r.b)) for r in line_dedup.near_lines(lines, 0.8).collect()}
    pairs = _true_pairs(texts, 0.8)
    assert links <= set(map(frozenset, pairs))
    rows = spark.createDataFrame([tuple(link) for link in links], "a bigint, b bigint")
    group = {r.node: r.component for r in connected_components(rows).collect()}
    joined = sum(group.get(a, a) == group.get(b, b) for a, b in pairs)
    assert len(pairs) > 200 and joined >= 0.98 * len(pairs), (joined, len(pairs))
