"""Removal of repeated passages against looking at every string; all texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerline.llm import repeated_passages as passages


def _expected(texts: list[str | None], length: int) -> list[tuple]:
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if count[t[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((bytes(b for b, g in zip(t, gone) if not g), len(t), sum(gone), spans))
    return out


@pytest.mark.parametrize("crowd", [passages.CROWD, 2])
def test_removes_every_string_that_is_there_twice(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    monkeypatch.setattr(passages, "RUN_BYTES", 4000)
    monkeypatch.setattr(passages, "MERGED", 100)
    make = random.Random(11)
    text = lambda n: "".join(make.choice("abcdé ") for _ in range(n))
    shared = [text(n) for n in (30, 39, 40, 41, 70, 200)]
    texts = [None, "", "short", "x" * 500, "ab" * 100, *shared, shared[3]]
    # Parts of shared texts in different surroundings, next to each other, and many times.
    for _ in range(150):
        parts = [text(make.randint(0, 50))]
        for _ in range(make.randint(1, 3)):
            part = make.choice(shared)
            a = make.randint(0, 10)
            parts += [part[a : len(part) - make.randint(0, 10)], text(make.choice([0, 1, 60]))]
        texts.append("".join(parts))
    texts += [shared[1] + text(30) for _ in range(40)]
    rows = [(i, t, i, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[12], rows[12]], "doc_id int, text string, low int, document string").repartition(4)
    found = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in passages.remove_repeats(docs, 40).collect())
    ids = [*range(len(texts)), 12, 12]
    assert found == sorted((i, *e) for i, e in zip(ids, _expected([texts[i] for i in ids], 40)))


def test_no_documents(spark):
    assert passages.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_merge_keeps_order_and_known_prefixes():
    make = random.Random(2)
    runs = [sorted(bytes(make.choices(b"ab", k=make.randint(0, 9))) for _ in range(make.randint(0, 30))) for _ in range(7)]
    merged = [(same, key) for same, key, _, _ in passages.merge_runs([passages.front_code(run) for run in runs])]
    assert [key for _, key in merged] == sorted(key for run in runs for key in run)
    assert merged == list(zip((same for same, _ in passages.front_code([k for _, k in merged])), (k for _, k in merged)))
