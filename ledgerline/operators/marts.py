"""The five published marts and related sales summaries over clean lines.

Every mart is an exact hash aggregate (map-side partial, then final).  Sums
stay decimal; order counts are exact distinct counts of non-NULL invoice
numbers.  Catalyst plans a distinct count as a two-level aggregate keyed
first on (group, invoice_no), so a dominant group (one country or the hot
customer) is spread over many tasks before its final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import with_clean
from ledgerline.operators.ordering import with_global_position
from ledgerline.schema import MEAN_TYPE, TOTAL_TYPE


def _revenue_sum(name: str = "total_revenue"):
    return F.sum("revenue").cast(TOTAL_TYPE).alias(name)


def _orders(name: str = "total_orders"):
    return F.count_distinct("invoice_no").alias(name)


def known_customers(clean: DataFrame) -> DataFrame:
    """Lines with a customer id that is neither NULL nor empty."""
    return clean.filter(F.col("customer_id") != "")


def sales_by_country(clean: DataFrame) -> DataFrame:
    """Revenue, orders and customers per country; the empty id counts as a customer."""
    return (
        clean.groupBy("country")
        .agg(_revenue_sum(), _orders(), F.count_distinct("customer_id").alias("total_customers"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country"))
    )


def top_products(clean: DataFrame) -> DataFrame:
    """Units and revenue per (stock_code, description); no limit."""
    return (
        clean.groupBy("stock_code", "description")
        .agg(F.sum("quantity").cast("bigint").alias("total_quantity"), _revenue_sum())
        .orderBy(
            F.desc_nulls_last("total_revenue"),
            F.asc_nulls_last("stock_code"),
            F.asc_nulls_last("description"),
        )
    )


def monthly_sales(clean: DataFrame) -> DataFrame:
    """Revenue and orders per calendar month, chronological; gaps stay absent."""
    return (
        clean.groupBy("year", "month")
        .agg(_revenue_sum(), _orders())
        .orderBy(F.asc_nulls_last("year"), F.asc_nulls_last("month"))
    )


def customer_summary(clean: DataFrame) -> DataFrame:
    """Orders, spend and mean line revenue per known customer.

    The mean is rounded once, half up, in whole millionths: a decimal division
    would round it before the cast does.
    """
    millionths = F.expr("(2000000 * sum(revenue) + count(1)) div (2 * count(1))")
    return (
        known_customers(clean)
        .groupBy("customer_id")
        .agg(
            _orders(),
            _revenue_sum("total_spent"),
            (millionths.cast("decimal(19,0)") * F.lit("0.000001").cast("decimal(7,6)")).cast(MEAN_TYPE).alias("avg_item_revenue"),
        )
        .orderBy(F.desc_nulls_last("total_spent"), F.asc_nulls_last("customer_id"))
    )


def hourly_sales(clean: DataFrame) -> DataFrame:
    """Orders and revenue per hour of day; an invoice spanning two hours counts in both."""
    return clean.groupBy("hour").agg(_orders(), _revenue_sum()).orderBy(F.asc_nulls_last("hour"))


# The five marts by name, each computed from the clean lines.
MARTS = {
    "sales_by_country": sales_by_country,
    "top_products": top_products,
    "monthly_sales": monthly_sales,
    "customer_summary": customer_summary,
    "hourly_sales": hourly_sales,
}


def daily_sales(clean: DataFrame) -> DataFrame:
    """Revenue, orders, units and lines per calendar day with sales."""
    return clean.groupBy(F.to_date("invoice_date").alias("sale_date")).agg(
        _revenue_sum(),
        _orders(),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.count(F.lit(1)).alias("total_lines"),
    )


def weekday_hour_revenue(clean: DataFrame) -> DataFrame:
    """Revenue and orders per (ISO weekday, hour) for a heat map; Monday is 1."""
    return clean.groupBy(
        (F.weekday("invoice_date") + 1).cast("int").alias("weekday"), F.col("hour")
    ).agg(_revenue_sum(), _orders())


def sales_rollup_country_month(clean: DataFrame) -> DataFrame:
    """Country-month rows rolled up to country-year, country and a grand total.

    ``rollup`` plans one Expand feeding one aggregate, and ``grouping_id``
    tells a NULL country group apart from a rolled-up row.  Lines are summed up
    per invoice first, so that only invoices are repeated for each level.
    """
    invoices = clean.groupBy("country", "year", "month", "invoice_no").agg(F.sum("revenue").alias("revenue"))
    rolled = invoices.rollup("country", "year", "month").agg(
        F.grouping_id().alias("_gid"), _revenue_sum(), _orders()
    )
    level = F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2).when(F.col("_gid") == 3, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "country", "year", "month", "total_revenue", "total_orders"
    )


def country_revenue_share(clean: DataFrame) -> DataFrame:
    """Each country's revenue, its share of all clean revenue, and its gap-free revenue rank.

    The grand total is a scalar subquery, and ranks come from range-
    partitioned numbering, so neither step gathers the rows in one task.
    """
    totals = clean.groupBy("country").agg(_revenue_sum())
    grand = clean.agg(F.sum("revenue")).scalar()
    ranked = with_global_position(
        totals, [F.col("total_revenue").desc_nulls_last(), F.col("country").asc_nulls_last()], "revenue_rank"
    )
    return ranked.select(
        "country",
        "total_revenue",
        (F.col("total_revenue").cast("double") / grand.cast("double")).alias("revenue_share"),
        F.col("revenue_rank").cast("int"),
    )


def invoice_summary(clean: DataFrame) -> DataFrame:
    """One row per invoice: customer, country, time span, lines, products, units, revenue."""
    return clean.filter(F.col("invoice_no").isNotNull()).groupBy("invoice_no").agg(
        F.min("customer_id").alias("customer_id"),
        F.min("country").alias("country"),
        F.min("invoice_date").alias("first_line_at"),
        F.max("invoice_date").alias("last_line_at"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("stock_code").alias("product_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        _revenue_sum("invoice_revenue"),
    )


def basket_size_histogram(clean: DataFrame) -> DataFrame:
    """Number of invoices holding each count of distinct products."""
    sizes = (
        clean.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.count_distinct("stock_code").cast("int").alias("basket_size"))
    )
    return sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("invoice_count"))


def average_order_value_monthly(clean: DataFrame) -> DataFrame:
    """Revenue, orders and revenue per order for each month, rounded half up to cents."""
    return monthly_sales(clean).withColumn(
        "avg_order_value", F.round(F.try_divide(F.col("total_revenue"), F.col("total_orders")), 2).cast(TOTAL_TYPE)
    )


def invoice_hour_span(clean: DataFrame) -> DataFrame:
    """Invoices whose clean lines fall in more than one clock hour."""
    hour_slot = F.date_trunc("hour", F.col("invoice_date"))
    return (
        clean.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count_distinct(hour_slot).alias("hour_count"),
            F.min("invoice_date").alias("first_line_at"),
            F.max("invoice_date").alias("last_line_at"),
        )
        .filter(F.col("hour_count") > 1)
    )


SALES_BY_COUNTRY_SQL = with_clean("""
SELECT country, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS total_customers
FROM clean GROUP BY country ORDER BY total_revenue DESC, country
""")

TOP_PRODUCTS_SQL = with_clean("""
SELECT stock_code, description, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
FROM clean GROUP BY stock_code, description ORDER BY total_revenue DESC, stock_code, description
""")

MONTHLY_SALES_SQL = with_clean("""
SELECT year, month, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders
FROM clean GROUP BY year, month ORDER BY year, month
""")

CUSTOMER_SUMMARY_SQL = with_clean("""
SELECT customer_id, CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_spent,
       CAST(round(CAST(sum(revenue) AS DECIMAL(38,10)) / count(*), 6) AS DECIMAL(25,6)) AS avg_item_revenue
FROM clean WHERE customer_id <> '' GROUP BY customer_id ORDER BY total_spent DESC, customer_id
""")

HOURLY_SALES_SQL = with_clean("""
SELECT hour, CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
FROM clean GROUP BY hour ORDER BY hour
""")

DAILY_SALES_SQL = with_clean("""
SELECT CAST(invoice_date AS DATE) AS sale_date, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units, CAST(count(*) AS BIGINT) AS total_lines
FROM clean GROUP BY 1
""")

WEEKDAY_HOUR_REVENUE_SQL = with_clean("""
SELECT CAST(isodow(invoice_date) AS INTEGER) AS weekday, hour,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders
FROM clean GROUP BY 1, 2
""")

SALES_ROLLUP_COUNTRY_MONTH_SQL = with_clean("""
SELECT CAST(3 - grouping(country) - grouping(year) - grouping(month) AS INTEGER) AS level,
       country, year, month, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders
FROM clean GROUP BY ROLLUP (country, year, month)
""")

INVOICE_SUMMARY_SQL = with_clean("""
SELECT invoice_no, min(customer_id) AS customer_id, min(country) AS country,
       min(invoice_date) AS first_line_at, max(invoice_date) AS last_line_at,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT stock_code) AS BIGINT) AS product_count,
       CAST(sum(quantity) AS BIGINT) AS total_units, CAST(sum(revenue) AS DECIMAL(31,2)) AS invoice_revenue
FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no
""")

BASKET_SIZE_HISTOGRAM_SQL = with_clean("""
SELECT CAST(basket_size AS INTEGER) AS basket_size, CAST(count(*) AS BIGINT) AS invoice_count
FROM (SELECT invoice_no, count(DISTINCT stock_code) AS basket_size FROM clean
      WHERE invoice_no IS NOT NULL GROUP BY invoice_no) b
GROUP BY basket_size
""")

AVERAGE_ORDER_VALUE_MONTHLY_SQL = with_clean("""
SELECT year, month, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders,
       CAST(round(CAST(sum(revenue) AS DECIMAL(38,10)) / count(DISTINCT invoice_no), 2) AS DECIMAL(31,2))
         AS avg_order_value
FROM clean GROUP BY year, month
""")

INVOICE_HOUR_SPAN_SQL = with_clean("""
SELECT invoice_no, CAST(count(DISTINCT date_trunc('hour', invoice_date)) AS BIGINT) AS hour_count,
       min(invoice_date) AS first_line_at, max(invoice_date) AS last_line_at
FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING count(DISTINCT date_trunc('hour', invoice_date)) > 1
""")

COUNTRY_REVENUE_SHARE_SQL = with_clean("""
, c AS (SELECT country, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue FROM clean GROUP BY country)
SELECT country, total_revenue,
       CAST(total_revenue AS DOUBLE) / CAST((SELECT sum(revenue) FROM clean) AS DOUBLE) AS revenue_share,
       CAST(row_number() OVER (ORDER BY total_revenue DESC, country NULLS LAST) AS INTEGER) AS revenue_rank
FROM c
""")
