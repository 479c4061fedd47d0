"""Batch reports over the raw invoice-line table.

Each function takes a session and the folder holding the Parquet source
tables, and returns the report as a lazy DataFrame.  Reports over clean
lines clean the raw table first, exactly as the cleaning job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    approximate,
    baskets,
    cleaning,
    costs,
    customers,
    identity,
    lifetime_value,
    marts,
    models,
    products,
    profiling,
    reconciliation,
    returns,
    series,
    similarity,
    timeseries,
)
from ledgerline.sources.tables import read_invoice_lines, read_line_feed, read_table, table_path


def raw_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed raw invoice-line table of a source folder."""
    return read_invoice_lines(spark, table_path(source_dir, "invoice_lines"))


def clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines of the raw table in a source folder."""
    return cleaning.clean_lines(raw_lines(spark, source_dir))


def sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_by_country(clean_lines(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.top_products(clean_lines(spark, source_dir))


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.monthly_sales(clean_lines(spark, source_dir))


def customer_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.customer_summary(clean_lines(spark, source_dir))


def hourly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.hourly_sales(clean_lines(spark, source_dir))


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_sales(clean_lines(spark, source_dir))


def weekday_hour_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.weekday_hour_revenue(clean_lines(spark, source_dir))


def sales_rollup_country_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.sales_rollup_country_month(clean_lines(spark, source_dir))


def country_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.country_revenue_share(clean_lines(spark, source_dir))


def invoice_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.invoice_summary(clean_lines(spark, source_dir))


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.basket_size_histogram(clean_lines(spark, source_dir))


def average_order_value_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.average_order_value_monthly(clean_lines(spark, source_dir))


def invoice_hour_span(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.invoice_hour_span(clean_lines(spark, source_dir))


def raw_table_shape(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.table_shape(raw_lines(spark, source_dir))


def profile_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.profile_report(raw_lines(spark, source_dir))


def column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.column_summary(raw_lines(spark, source_dir))


def duplicate_line_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.duplicate_line_groups(raw_lines(spark, source_dir))


def description_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.description_variants(raw_lines(spark, source_dir))


def customer_country_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.customer_country_conflicts(raw_lines(spark, source_dir))


def invoice_consistency_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.invoice_consistency_check(raw_lines(spark, source_dir))


def null_rate_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_rate_by_month(raw_lines(spark, source_dir))


def cleaning_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.cleaning_report(raw_lines(spark, source_dir))


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.quarantine_bad_lines(raw_lines(spark, source_dir))


def rejection_reason_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.rejection_reason_counts(cleaning.quarantine_bad_lines(raw_lines(spark, source_dir)))


def customer_first_last_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_first_last_purchase(clean_lines(spark, source_dir))


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.new_vs_returning_monthly(clean_lines(spark, source_dir))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.cohort_retention(clean_lines(spark, source_dir))


def inter_purchase_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.inter_purchase_gaps(clean_lines(spark, source_dir))


def customer_country_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.customer_country_history(clean_lines(spark, source_dir))


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.rfm_scores(clean_lines(spark, source_dir))


def top_customers_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return customers.top_customers_per_month(clean_lines(spark, source_dir))


def canonical_product_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.canonical_product_descriptions(clean_lines(spark, source_dir))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_price_changes(clean_lines(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.price_outliers(clean_lines(spark, source_dir))


def top_products_per_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.top_products_per_country(clean_lines(spark, source_dir))


def returns_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.returns_by_product(raw_lines(spark, source_dir))


def net_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_lines(spark, source_dir)
    return products.net_sales_by_product(cleaning.clean_lines(raw), raw)


def return_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = raw_lines(spark, source_dir)
    return products.return_rate_by_country(cleaning.clean_lines(raw), raw)


def product_abc_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.product_abc_classes(clean_lines(spark, source_dir))


def revenue_moving_average_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.revenue_moving_average_7d(clean_lines(spark, source_dir))


def running_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.running_monthly_revenue(monthly_sales(spark, source_dir))


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return timeseries.month_over_month_growth(monthly_sales(spark, source_dir))


def approx_distinct_customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_distinct_customers_by_country(clean_lines(spark, source_dir))


def approx_revenue_quantiles_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_revenue_quantiles_by_country(clean_lines(spark, source_dir))


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.approx_heavy_hitter_products(clean_lines(spark, source_dir))


def stratified_invoice_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return approximate.stratified_invoice_sample(clean_lines(spark, source_dir))


def top_countries_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.top_countries_series(sales_by_country(spark, source_dir))


def top_products_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.top_products_series(top_products(spark, source_dir))


def monthly_trend_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.monthly_trend_series(monthly_sales(spark, source_dir))


def orders_by_hour_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.orders_by_hour_series(hourly_sales(spark, source_dir))


def product_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.product_pair_counts(clean_lines(spark, source_dir))


def frequent_itemsets(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.frequent_itemsets(baskets.invoice_baskets(clean_lines(spark, source_dir)))


def association_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return baskets.rules_from_clean(clean_lines(spark, source_dir))


def similar_products_by_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.similar_products_by_buyers(clean_lines(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_segments(clean_lines(spark, source_dir))


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.product_recommendations(clean_lines(spark, source_dir))


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.daily_revenue_forecast(clean_lines(spark, source_dir))


def customer_churn_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.customer_churn_model(clean_lines(spark, source_dir))


def description_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.description_near_duplicates(raw_lines(spark, source_dir))


def preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return series.first_look(raw_lines(spark, source_dir), clean_lines(spark, source_dir))


def product_margin_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    costs_table = read_table(spark, table_path(source_dir, "product_costs"))
    return costs.product_margin_by_month(clean_lines(spark, source_dir), costs_table)


def product_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity.product_master(clean_lines(spark, source_dir))


def monthly_revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciliation.monthly_revenue_restatements(read_line_feed(spark, table_path(source_dir, "line_feed")))


def match_returns_to_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return returns.match_returns_to_sales(raw_lines(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return lifetime_value.customer_lifetime_value(clean_lines(spark, source_dir))
