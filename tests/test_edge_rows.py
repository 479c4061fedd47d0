"""Hand-built invoice lines covering each cleaning and counting rule, and empty input."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.operators import cleaning, marts, profiling, series
from ledgerline.schema import RAW_SCHEMA

D = Decimal
T = dt.datetime

# Made-up invoice lines: duplicates, NULLs, returns, empty ids, a long label.
EDGE_ROWS = [
    ("1001", "A1", "RED MUG", 2, T(2010, 12, 1, 8, 59), D("2.50"), "11", "Wales"),
    ("1001", "A1", "RED MUG", 2, T(2010, 12, 1, 8, 59), D("2.50"), "11", "Wales"),
    ("1001", "B2", 'BLUE, 7" PLATE', 1, T(2010, 12, 1, 9, 0), D("10.00"), "11", "Wales"),
    ("1002", "A1", "RED MUG LARGE", 4, T(2010, 12, 31, 23, 59), D("2.50"), "11", "France"),
    ("1003", "A1", "RED MUG", 3, T(2011, 1, 1, 0, 0), D("2.50"), None, "Peru"),
    ("1003", "A1", "RED MUG", 3, T(2011, 1, 1, 0, 0), D("2.50"), None, "Peru"),
    ("1004", "C3", "EXTRA LONG HANGING GLASS LANTERN WITH RIBBON", 1, T(2011, 1, 5, 9, 30), D("0.01"), "", "France"),
    ("C1005", "A1", "RED MUG", -2, T(2011, 1, 6, 10, 0), D("2.50"), "12", "Wales"),
    ("C1006", "M", "MANUAL", 1, T(2011, 1, 6, 10, 0), D("5.00"), "12", "Wales"),
    ("1007", "A1", None, 0, T(2011, 1, 7, 11, 0), D("0.00"), "13", "Wales"),
    ("1008", "A1", "RED MUG", None, T(2011, 1, 7, 11, 0), D("2.50"), "13", "Wales"),
    ("1009", "A1", "RED MUG", 1, None, D("2.50"), "13", "Wales"),
    ("1010", "A1", "RED MUG", 1, T(2011, 1, 7, 11, 0), D("-1.00"), "13", "Wales"),
    ("1011", "A1", "RED MUG", 1, T(2011, 1, 7, 11, 0), None, "13", "Wales"),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(EDGE_ROWS, RAW_SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], RAW_SCHEMA)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_profile(raw):
    got = dict(rows(profiling.profile_report(raw)))
    assert (got["total_rows"], got["duplicate_rows"], got["invalid_quantity"], got["invalid_price"]) == (14, 2, 2, 2)
    assert [got[f"null_{c}"] for c in RAW_SCHEMA.fieldNames()] == [0, 0, 1, 1, 1, 1, 2, 0]
    assert [got[k] for k in ["distinct_invoices", "distinct_products", "distinct_customers",
                             "distinct_countries"]] == [11, 4, 5, 3]


def test_single_figures(raw):
    assert rows(profiling.duplicate_count(raw)) == [(2,)]
    assert rows(profiling.invalid_counts(raw)) == [(2, 2)]
    assert dict(rows(profiling.null_counts(raw))) == dict(zip(RAW_SCHEMA.fieldNames(), [0, 0, 1, 1, 1, 1, 2, 0]))
    assert rows(profiling.distinct_counts(raw)) == [(11, 4, 5, 3)]


def test_cleaning_counts(raw):
    assert rows(cleaning.cleaning_report(raw)) == [(14, 6, 8)]
    assert cleaning.quarantine_bad_lines(raw).count() == 8


def test_marts(raw):
    clean = cleaning.clean_lines(raw)
    assert rows(marts.sales_by_country(clean)) == [
        ("Wales", D("20.00"), 2, 2), ("France", D("10.01"), 2, 2), ("Peru", D("7.50"), 1, 0)]
    assert rows(marts.top_products(clean)) == [
        ("A1", "RED MUG", 5, D("12.50")), ("A1", "RED MUG LARGE", 4, D("10.00")),
        ("B2", 'BLUE, 7" PLATE', 1, D("10.00")), ("M", "MANUAL", 1, D("5.00")),
        ("C3", "EXTRA LONG HANGING GLASS LANTERN WITH RIBBON", 1, D("0.01"))]
    assert rows(marts.monthly_sales(clean)) == [(2010, 12, D("25.00"), 2), (2011, 1, D("12.51"), 3)]
    assert rows(marts.customer_summary(clean)) == [("11", 2, D("25.00"), D("8.333333")),
                                                   ("12", 1, D("5.00"), D("5.000000"))]
    assert rows(marts.hourly_sales(clean)) == [(0, 1, D("7.50")), (8, 1, D("5.00")), (9, 2, D("10.01")),
                                               (10, 1, D("5.00")), (23, 1, D("10.00"))]
    assert rows(series.monthly_trend_series(marts.monthly_sales(clean))) == [
        ("2010-12", D("25.00")), ("2011-01", D("12.51"))]
    shortened = rows(series.top_products_series(marts.top_products(clean)))
    assert shortened[-1][2] == "EXTRA LONG HANGING GLASS LANTERN WI"


def test_cleaning_is_idempotent(raw):
    clean = cleaning.clean_lines(raw)
    again = cleaning.clean_lines(clean.select(*RAW_SCHEMA.fieldNames()))
    assert sorted(rows(again)) == sorted(rows(clean))


def test_empty_table(empty):
    assert all(v == 0 for _, v in rows(profiling.profile_report(empty)))
    assert rows(cleaning.cleaning_report(empty)) == [(0, 0, 0)]
    assert rows(profiling.table_shape(empty)) == [(0, 8)]
    clean = cleaning.clean_lines(empty)
    for build in marts.MARTS.values():
        assert build(clean).count() == 0
    assert {r.reason: r.row_count for r in cleaning.rejection_reason_counts(
        cleaning.quarantine_bad_lines(empty)).collect()} == dict.fromkeys(cleaning.REASONS, 0)


def test_hot_group_of_copies(spark):
    # Made-up line repeated a thousand times next to a few ordinary lines.
    hot = ("9000", "H1", "HOT MUG", 1, T(2011, 2, 1, 10, 0), D("1.00"), "77", "Wales")
    data = [hot] * 1000 + EDGE_ROWS
    raw = spark.createDataFrame(data, RAW_SCHEMA).repartition(8)
    quarantined = cleaning.quarantine_bad_lines(raw, salt_buckets=16)
    hot_rows = quarantined.filter("invoice_no = '9000'").collect()
    assert len(hot_rows) == 999 and all(r.reasons == ["duplicate"] for r in hot_rows)
    assert quarantined.count() == 999 + 8
    assert cleaning.clean_lines(raw).filter("invoice_no = '9000'").count() == 1
    assert dict(rows(profiling.profile_report(raw)))["duplicate_rows"] == 999 + 2
