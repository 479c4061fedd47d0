"""Spelling groups against comparing all pairs of words; all texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

from ledgerline.llm import spelling_variants


def _near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_equals_comparing_all_pairs(spark):
    make = random.Random(7)
    words = ["".join(make.choice("abcéÉß") for _ in range(make.randint(4, 7))) for _ in range(400)]
    # A chain of forms, each twice as frequent as the last.
    chain = " ".join(w for i, w in enumerate(["lanterns", "lantern", "lanter", "lante"]) for _ in range(3 * 2 ** (5 - i)))
    texts = [None, "", "12 - 34", chain, *(" ".join(make.choices(words, k=60)).title() for _ in range(200))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, word string")
    count = Counter(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")
    )
    known = {w: n for w, n in count.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in known if _near(w, v)] for w in known}
    form = {}
    for w, n in known.items():
        best = min(near[w], key=lambda v: (-known[v], v), default=None)
        if best and known[best] >= 2 * n:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    found = {tuple(r) for r in spelling_variants.group_spellings(spelling_variants.words(docs)).collect()}
    assert found == {(w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()}
    assert root("lante") == "lanterns"


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")
    assert spelling_variants.group_spellings(spelling_variants.words(docs)).count() == 0
