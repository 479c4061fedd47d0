"""The data behind the four charts, and small previews.

Each series is cut from a mart.  Top-k series are ``orderBy().limit()``,
which Spark plans as a per-task top-k merged once (TakeOrderedAndProject),
never a full sort.  Ties in revenue are broken by the mart's keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import with_clean
from ledgerline.schema import TOTAL_TYPE

CHART_NAMES = ["top_countries", "top_products", "monthly_trend", "orders_by_hour"]


def preview(df: DataFrame, n: int = 5, order_by: list[Column] | None = None) -> DataFrame:
    """The first n rows; which rows is arbitrary unless an order is given."""
    if order_by:
        df = df.orderBy(*order_by)
    return df.limit(n)


def first_look(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Five raw and ten clean lines, with the name of their table; raw lines have no derived values."""
    tables = [preview(raw, 5).withColumn("table_name", F.lit("raw")), preview(clean, 10).withColumn("table_name", F.lit("clean"))]
    return tables[0].unionByName(tables[1], allowMissingColumns=True).select("table_name", *clean.columns)


def _country_order() -> list[Column]:
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country")]


def _product_order() -> list[Column]:
    return [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("stock_code"), F.asc_nulls_last("description")]


def top_countries_series(sales_by_country: DataFrame, k: int = 10) -> DataFrame:
    """The k countries of highest revenue: country, total_revenue."""
    return sales_by_country.orderBy(*_country_order()).limit(k).select("country", "total_revenue")


def top_products_series(top_products: DataFrame, k: int = 10, width: int = 35) -> DataFrame:
    """The k products of highest revenue with their description cut to ``width`` characters."""
    return (
        top_products.orderBy(*_product_order())
        .limit(k)
        .select("stock_code", "description", F.substring("description", 1, width).alias("description_short"),
                "total_revenue")
    )


def _year_month(year: str = "year", month: str = "month") -> Column:
    return F.format_string("%04d-%02d", F.col(year), F.col(month))


def monthly_trend_series(monthly_sales: DataFrame) -> DataFrame:
    """Complete monthly rows as a chronological series labelled YYYY-MM."""
    return (
        monthly_sales.dropna(subset=["year", "month", "total_revenue"])
        .orderBy("year", "month")
        .select(_year_month().alias("year_month"), "total_revenue")
    )


def orders_by_hour_series(hourly_sales: DataFrame) -> DataFrame:
    """Complete hourly rows: hour, total_orders, by hour."""
    return hourly_sales.dropna(subset=["hour", "total_orders"]).orderBy("hour").select("hour", "total_orders")


def chart_points(
    sales_by_country: DataFrame, top_products: DataFrame, monthly_sales: DataFrame, hourly_sales: DataFrame,
    k: int = 10, width: int = 35,
) -> DataFrame:
    """All four charts in long form: chart, position (from 1 in chart order), label, value.

    Every series is at most k rows or one row per calendar month or hour of
    day, so numbering a series in one small sort is bounded by the calendar.
    """
    def numbered(df: DataFrame, chart: str, order: list[Column], label: Column, value: Column) -> DataFrame:
        w = Window.orderBy(*order)
        return df.select(
            F.lit(chart).alias("chart"),
            F.row_number().over(w).cast("int").alias("position"),
            label.cast("string").alias("label"),
            value.cast(TOTAL_TYPE).alias("value"),
        )

    countries = top_countries_series(sales_by_country, k)
    products = top_products_series(top_products, k, width)
    months = monthly_sales.dropna(subset=["year", "month", "total_revenue"])
    hours = hourly_sales.dropna(subset=["hour"])
    return (
        numbered(countries, "top_countries", _country_order(), F.col("country"), F.col("total_revenue"))
        .unionByName(numbered(products, "top_products", _product_order(), F.col("description_short"),
                              F.col("total_revenue")))
        .unionByName(numbered(months, "monthly_trend", [F.asc("year"), F.asc("month")], _year_month(),
                              F.col("total_revenue")))
        .unionByName(numbered(hours, "orders_by_hour", [F.asc("hour")], F.col("hour"), F.col("total_orders")))
    )


TOP_COUNTRIES_SERIES_SQL = with_clean("""
SELECT country, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue FROM clean GROUP BY country
ORDER BY total_revenue DESC, country LIMIT 10
""")

TOP_PRODUCTS_SERIES_SQL = with_clean("""
SELECT stock_code, description, substring(description, 1, 35) AS description_short,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
FROM clean GROUP BY stock_code, description ORDER BY total_revenue DESC, stock_code, description LIMIT 10
""")

MONTHLY_TREND_SERIES_SQL = with_clean("""
SELECT printf('%04d-%02d', year, month) AS year_month, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
FROM clean GROUP BY year, month ORDER BY year, month
""")

ORDERS_BY_HOUR_SERIES_SQL = with_clean("""
SELECT hour, CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders FROM clean GROUP BY hour ORDER BY hour
""")
