"""Numbers written in groups are judged whole; all numbers are made up for the test."""

from __future__ import annotations

import pytest

from ledgerline.llm.personal_data import candidates, exact_spans, uncovered, votes


@pytest.mark.parametrize("number", ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "030 1234 5678", "(030) 1234-5678", "555.123 4567"])
def test_groups_are_one_candidate(number):
    text = f"Please use {number}, as before."
    [(start, end)] = candidates(text)
    assert text[start:end] == number and votes(text, start, end)[0] == votes(text, start, end)[3] == 1


def test_groups_beside_an_exact_span_stay_candidates():
    text = "from 10.20.30.40 5551234567 on"
    assert [text[a:b] for a, b in uncovered(text, exact_spans(text))] == ["5551234567"]
