"""Approximate reports stay within their stated error of a brute-force answer."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approximate
from ledgerline.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(spark, request):
    return reports.clean_lines(spark, data_dir(request.param)).cache()


def test_distinct_customers_within_five_percent(clean):
    exact = {r[0]: r[1] for r in clean.groupBy("country").agg(F.count_distinct("customer_id")).collect()}
    got = {r[0]: r[1] for r in approximate.approx_distinct_customers_by_country(clean).collect()}
    assert got.keys() == exact.keys()
    for country, n in exact.items():
        assert abs(got[country] - n) <= 0.05 * n, (country, got[country], n)


def test_quantiles_are_revenues_with_rank_within_one_percent(clean):
    values = {}
    for country, revenue in clean.select("country", "revenue").collect():
        values.setdefault(country, []).append(revenue)
    rows = approximate.approx_revenue_quantiles_by_country(clean).collect()
    assert {r.country for r in rows} == set(values)
    for r in rows:
        sorted_values = sorted(values[r.country])
        n = len(sorted_values)
        for q, got in [(0.25, r.p25), (0.5, r.p50), (0.9, r.p90)]:
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(sorted_values) if v == got]
            assert ranks, (r.country, q, got)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r.country, q)


def test_heavy_hitters_bounds(clean):
    coded = clean.filter(F.col("stock_code").isNotNull())
    n = coded.count()
    exact = {r[0]: r[1] for r in coded.groupBy("stock_code").count().collect()}
    got = {r[0]: r[1] for r in approximate.approx_heavy_hitter_products(clean).collect()}
    for code, k in exact.items():
        if k >= 0.005 * n:
            assert code in got
        if k < 0.004 * n:
            assert code not in got
    for code, k in got.items():
        assert abs(k - exact[code]) <= 0.001 * n


def test_sample_keeps_whole_groups_and_is_repeatable(clean):
    one = approximate.stratified_invoice_sample(clean, seed=11)
    two = approximate.stratified_invoice_sample(clean, seed=11)
    assert Counter(map(tuple, one.collect())) == Counter(map(tuple, two.collect()))
    key = ["country", "invoice_no"]
    kept = one.select(*key).distinct()
    whole = clean.join(kept, [clean[c].eqNullSafe(kept[c]) for c in key], "left_semi")
    assert whole.count() == one.count()
    groups = clean.select(*key).distinct().groupBy("country").count().collect()
    kept_by_country = {r[0]: r[1] for r in kept.groupBy("country").count().collect()}
    for country, n in groups:
        k = kept_by_country.get(country, 0)
        assert abs(k - 0.1 * n) <= 3 * math.sqrt(0.09 * n) + 1, (country, k, n)
