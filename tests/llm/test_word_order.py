"""The quality classifier sees the order of words; the texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerline.llm.quality_classifier import train


def test_word_order_decides():
    texts = ["red green blue " * 5, "green red blue " * 5] * 30
    scores = train(texts, np.array([1, 0] * 30)).scores(pa.array(texts[:2]))
    assert scores[0] > 0.8 and scores[1] < 0.2
