"""Totals that must agree across jobs, on clean and dirty data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleaning, marts, products, timeseries
from ledgerline.plans import reports
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    raw = reports.raw_lines(spark, data_dir(request.param)).cache()
    return raw, cleaning.clean_lines(raw).cache()


def _total(df, col):
    return df.agg(F.sum(col)).first()[0]


def test_every_revenue_view_sums_to_the_clean_total(tables):
    _, clean = tables
    total = _total(clean, "revenue")
    assert _total(marts.sales_by_country(clean), "total_revenue") == total
    assert _total(marts.top_products(clean), "total_revenue") == total
    assert _total(marts.monthly_sales(clean), "total_revenue") == total
    assert _total(marts.hourly_sales(clean), "total_revenue") == total
    assert _total(marts.daily_sales(clean), "total_revenue") == total
    running = timeseries.running_monthly_revenue(marts.monthly_sales(clean)).orderBy("year", "month").collect()
    assert running[-1].cumulative_revenue == total
    shares = marts.country_revenue_share(clean).agg(F.sum("revenue_share")).first()[0]
    assert shares == pytest.approx(1.0)


def test_raw_equals_clean_plus_quarantine(tables):
    raw, clean = tables
    assert raw.count() == clean.count() + cleaning.quarantine_bad_lines(raw).count()
    report = cleaning.cleaning_report(raw).first()
    assert (report.raw_count, report.clean_count) == (raw.count(), clean.count())


def test_net_sales_balance(tables):
    raw, clean = tables
    net = products.net_sales_by_product(clean, raw)
    row = net.agg(F.sum("gross_revenue"), F.sum("returned_value"), F.sum("net_revenue")).first()
    assert row[0] == _total(clean, "revenue")
    assert row[0] - row[1] == row[2]


def test_hourly_orders_count_straddling_invoices_twice(tables):
    _, clean = tables
    hourly = _total(marts.hourly_sales(clean), "total_orders")
    distinct = clean.select("invoice_no").distinct().filter(F.col("invoice_no").isNotNull()).count()
    spans = marts.invoice_hour_span(clean).agg(F.sum(F.col("hour_count") - 1)).first()[0] or 0
    same_hour_day = (
        clean.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no").agg(F.count_distinct(F.date_trunc("hour", "invoice_date")).alias("slots"),
                                   F.count_distinct("hour").alias("hours"))
        .agg(F.sum(F.col("slots") - F.col("hours"))).first()[0] or 0
    )
    assert hourly == distinct + spans - same_hour_day
