"""Learned views: structure checks and held-out accuracy against simple baselines."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import marts, products
from ledgerline.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def clean(spark):
    return reports.clean_lines(spark, data_dir("sf0.01")).cache()


def _levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_near_duplicates_match_brute_force(spark):
    # Made-up descriptions: case, spacing and one-letter spelling variants of two names.
    rows = [
        ("A", "RED MUG"), ("A", "red mug"), ("A", "RED  MUG "), ("A", "RED MUGG"), ("A", "BLUE PLATE"),
        ("A", "RED MUG"), ("B", "LANTERN"), ("B", "LANTERNS"), ("B", "LANTERN"), ("C", None),
    ]
    raw = spark.createDataFrame(
        [(f"{i}", code, desc, 1, None, None, None, "X") for i, (code, desc) in enumerate(rows)],
        "invoice_no string, stock_code string, description string, quantity int, invoice_date timestamp_ntz, "
        "unit_price decimal(10,2), customer_id string, country string",
    )
    got = {(r.stock_code, r.description): r.canonical_description
           for r in products.description_near_duplicates(raw).collect()}
    assert got == {
        ("A", "RED MUG"): "RED MUG", ("A", "red mug"): "RED MUG", ("A", "RED  MUG "): "RED MUG",
        ("A", "RED MUGG"): "RED MUG", ("A", "BLUE PLATE"): "BLUE PLATE",
        ("B", "LANTERN"): "LANTERN", ("B", "LANTERNS"): "LANTERN",
    }
    for code in ("A", "B"):
        names = {d: c for (k, d), c in got.items() if k == code}
        for d, c in names.items():
            assert _levenshtein(" ".join(d.split()).upper(), " ".join(c.split()).upper()) <= 2
