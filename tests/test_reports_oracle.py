"""Each batch report equals its DuckDB reference query, on clean and dirty data."""

from __future__ import annotations

import pytest

from ledgerline.operators import cleaning, marts, profiling
from ledgerline.plans import reports
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (reports.sales_by_country, marts.SALES_BY_COUNTRY_SQL),
    (reports.top_products, marts.TOP_PRODUCTS_SQL),
    (reports.monthly_sales, marts.MONTHLY_SALES_SQL),
    (reports.customer_summary, marts.CUSTOMER_SUMMARY_SQL),
    (reports.hourly_sales, marts.HOURLY_SALES_SQL),
    (reports.daily_sales, marts.DAILY_SALES_SQL),
    (reports.weekday_hour_revenue, marts.WEEKDAY_HOUR_REVENUE_SQL),
    (reports.sales_rollup_country_month, marts.SALES_ROLLUP_COUNTRY_MONTH_SQL),
    (reports.invoice_summary, marts.INVOICE_SUMMARY_SQL),
    (reports.country_revenue_share, marts.COUNTRY_REVENUE_SHARE_SQL),
    (reports.basket_size_histogram, marts.BASKET_SIZE_HISTOGRAM_SQL),
    (reports.average_order_value_monthly, marts.AVERAGE_ORDER_VALUE_MONTHLY_SQL),
    (reports.invoice_hour_span, marts.INVOICE_HOUR_SPAN_SQL),
    (reports.raw_table_shape, profiling.RAW_TABLE_SHAPE_SQL),
    (reports.profile_raw, profiling.PROFILE_RAW_SQL),
    (reports.column_summary, profiling.COLUMN_SUMMARY_SQL),
    (reports.duplicate_line_groups, profiling.DUPLICATE_LINE_GROUPS_SQL),
    (reports.description_variants, profiling.DESCRIPTION_VARIANTS_SQL),
    (reports.customer_country_conflicts, profiling.CUSTOMER_COUNTRY_CONFLICTS_SQL),
    (reports.invoice_consistency_check, profiling.INVOICE_CONSISTENCY_CHECK_SQL),
    (reports.null_rate_by_month, profiling.NULL_RATE_BY_MONTH_SQL),
    (reports.cleaning_report, cleaning.CLEANING_REPORT_SQL),
    (reports.quarantine_bad_lines, cleaning.QUARANTINE_BAD_LINES_SQL),
    (reports.rejection_reason_counts, cleaning.REJECTION_REASON_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, folder, runner, sql):
    source = data_dir(folder)
    assert_same_rows(runner(spark, source), duck(source), sql)
