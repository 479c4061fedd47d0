"""Very long texts take time in proportion; the addresses are made up for the test."""

from __future__ import annotations

import time

from ledgerline.llm import personal_data


def test_many_addresses_in_one_text():
    text = " ".join(f"user{i}@mail{i}.example.com 10.0.{i % 300}.7 ref-{i}" for i in range(200_000))
    start = time.monotonic()
    taken = personal_data.exact_spans(text)
    free = list(personal_data.uncovered(text, taken))
    assert time.monotonic() - start < 60
    assert len(text) > 7_000_000 and len([s for s in taken if s[0] == "email"]) == 200_000
    covered = lambda a, b, spans: any(a < e and s < b for _, s, e in spans)
    assert all(not covered(a, b, [s for s in taken[:50] + taken[200_000:200_050]]) for a, b in free[:300])
    assert sum(text[a:b].startswith("ref-") for a, b in free) == 200_000
