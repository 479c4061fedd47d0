"""Ranked search against scoring every document; all texts are made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerline.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _scores(docs: list[tuple], text: str) -> Counter:
    counted = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    out = Counter()
    for term in set(_terms(text)):
        weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counted) + 1)))
        for i, c in counted:
            if term in c:
                out[i] += weight * (10**9 * c[term] // (1000 * c[term] + 20 * (50 + 50 * c.total() * n_docs // n_terms)))
    return +out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    make = random.Random(3)
    page = lambda n: " ".join(make.choice("abcdefghijklmnop") * make.randint(1, 3) for _ in range(n))
    rows = [None, "", " .,", "Straße ÉTÉ été 42", "a " * 30_000, *[page(make.randint(1, 60)) for _ in range(400)]]
    return list(enumerate([*rows, *["same text, same score"] * 70]))


@pytest.mark.parametrize("held", [lexical_search.POSTINGS, 100])
def test_finds_the_best_of_all_documents(spark, texts, monkeypatch, held):
    monkeypatch.setattr(lexical_search, "POSTINGS", held)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    items = [("copies", "SAME score"), ("none", "zzz"), ("empty", None), ("two", "aa b-cc"), ("two", "Straße"), ("short", "ÉTÉ"), ("all", "a b c d e f g")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id bigint, text string, score string").repartition(3)
    found = lexical_search.search(docs, spark.createDataFrame(items, "item_id string, text string"), block_bytes=10).collect()
    for item in {i for i, _ in items}:
        scores = _scores(texts, " ".join(t or "" for i, t in items if i == item))
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:50]
        own = sorted((r["rank"], r.doc_id, r.score) for r in found if r.item_id == item)
        assert own == [(n, *s) for n, s in enumerate(best, 1)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    item = spark.createDataFrame([(1, "word")], "item_id int, text string")
    assert lexical_search.search(none, item).count() == 0
    assert lexical_search.search(none, item.limit(0)).count() == 0
