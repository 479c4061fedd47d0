"""Margins, feed reconciliation, restatements, product identity, previews and the check of published marts."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators import costs, identity, reconciliation
from ledgerline.plans import refresh, reports
from ledgerline.schema import MART_NAMES
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (reports.product_margin_by_month, costs.PRODUCT_MARGIN_BY_MONTH_SQL),
    (refresh.feed_reconciliation, reconciliation.FEED_RECONCILIATION_SQL),
    (reports.monthly_revenue_restatements, reconciliation.MONTHLY_REVENUE_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, folder, runner, sql):
    source = data_dir(folder)
    assert_same_rows(runner(spark, source), duck(source), sql)


def test_differences_are_stored_with_their_side(spark):
    daily = refresh.feed_reconciliation(spark, data_dir("sf0.001")).agg(F.sum("missing_lines"), F.sum("added_lines")).first()
    stored = Counter(r.side for r in spark.table(settings.qualified("feed_differences")).select("side").collect())
    assert tuple(daily) == (stored["missing"], stored["added"])


def test_products_joined_through_shared_names(spark):
    rows = [("A", "Red  mug", 1), ("B", "RED MUG", 1), ("B", "cup", 3), ("C", " cup ", 1), ("D", " ", 2), ("E", "", 1), (None, "cup", 9)]
    clean = spark.createDataFrame([r[:2] for r in rows for _ in range(r[2])], "stock_code string, description string")
    got = {r[0]: tuple(r)[1:] for r in identity.product_master(clean).collect()}
    assert got == {"A": ("A", 3, "CUP"), "B": ("A", 3, "CUP"), "C": ("A", 3, "CUP"), "D": ("D", 1, None), "E": ("E", 1, None)}
    assert identity.product_master(clean.limit(0)).count() == 0


def test_product_groups_equal_a_walk_over_all_codes(spark):
    source = data_dir("sf0.001")
    pairs = {(r[0], " ".join(filter(None, r[1].strip(" ").upper().split(" ")))) for r in
             reports.clean_lines(spark, source).where("stock_code is not null").select("stock_code", "description").distinct().collect()}
    by_code, by_name = defaultdict(set), defaultdict(set)
    for code, name in pairs:
        by_code[code].add(name)
        if name:
            by_name[name].add(code)
    expected: dict[str, str] = {}
    for code in sorted(by_code):
        todo = [code] if code not in expected else []
        while todo:
            at = todo.pop()
            if at not in expected:
                expected[at] = code
                todo += [c for name in by_code[at] for c in by_name[name]]
    got = {r.stock_code: r.product_id for r in reports.product_master(spark, source).collect()}
    assert got == expected


def test_preview_shows_whole_rows(spark):
    rows = reports.preview(spark, data_dir("sf0.001")).collect()
    assert Counter(r.table_name for r in rows) == {"raw": 5, "clean": 10}
    assert all((r.revenue is None) == (r.table_name == "raw") for r in rows)


def test_a_row_missing_from_a_mart_is_noticed(spark):
    rows = refresh.verify_published_marts(spark, data_dir("sf0.001")).collect()
    assert [r.mart_name for r in rows] == MART_NAMES and all(r.passed for r in rows)
    clean = spark.table(settings.qualified("clean_invoice_lines"))
    tables = {name: spark.table(settings.qualified(name)) for name in MART_NAMES}
    short = tables | {"hourly_sales": tables["hourly_sales"].where("hour <> 12")}
    passed = {r.mart_name: r.passed for r in refresh.compare_mart_revenue(clean, short, tables).collect()}
    assert passed == {name: name != "hourly_sales" for name in MART_NAMES}
