"""Calendar series: running totals, moving averages and month-over-month growth.

Daily and monthly series are first aggregated to one row per date or month.
Trailing windows are computed by letting each day contribute to the next
seven dates and aggregating, and month-over-month by joining each month to
the month before, so no step funnels the series through one task.  Series that
are read twice are stored first, so that the lines are cleaned only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import with_clean
from ledgerline.operators.ordering import with_running_sum
from ledgerline.schema import TOTAL_TYPE
from ledgerline.settings import ensure_checkpoint_dir


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Clean revenue per calendar date with sales."""
    return clean.groupBy(F.to_date("invoice_date").alias("sale_date")).agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue")
    )


def revenue_moving_average_7d(clean: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue with the mean over the trailing ``days`` calendar dates (gaps count as 0)."""
    ensure_checkpoint_dir(clean.sparkSession)
    daily = daily_revenue(clean).checkpoint()
    contributions = daily.select(
        F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_lag"), "sale_date", "total_revenue"
    ).select(F.date_add("sale_date", F.col("_lag")).alias("sale_date"), F.col("total_revenue").alias("_r"))
    trailing = contributions.groupBy("sale_date").agg(F.sum("_r").alias("_sum"))
    return daily.join(trailing, "sale_date").select(
        "sale_date", "total_revenue", (F.col("_sum").cast("double") / F.lit(float(days))).alias("avg_revenue_7d")
    )


def running_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with the running total since the first month."""
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
    running = with_running_sum(monthly.select("year", "month", "total_revenue"), order, "total_revenue", "_cum")
    return running.select("year", "month", "total_revenue", F.col("_cum").cast(TOTAL_TYPE).alias("cumulative_revenue"))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the immediately preceding calendar month."""
    ensure_checkpoint_dir(monthly.sparkSession)
    months = monthly.select("year", "month", "total_revenue", (F.col("year") * 12 + F.col("month") - 1).alias("_mi")).checkpoint()
    previous = months.select((F.col("_mi") + 1).alias("_mi"), F.col("total_revenue").alias("prev_revenue"))
    joined = months.join(previous, "_mi", "left")
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("total_revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return joined.select("year", "month", "total_revenue", "prev_revenue", growth.alias("growth"))


REVENUE_MOVING_AVERAGE_7D_SQL = with_clean("""
, d AS (SELECT CAST(invoice_date AS DATE) AS sale_date, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
        FROM clean GROUP BY 1)
SELECT a.sale_date, a.total_revenue, CAST(sum(b.total_revenue) AS DOUBLE) / 7 AS avg_revenue_7d
FROM d a JOIN d b ON b.sale_date BETWEEN a.sale_date - 6 AND a.sale_date
GROUP BY a.sale_date, a.total_revenue
""")

_MONTHLY_CTE = """
, m AS (SELECT year, month, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue FROM clean GROUP BY year, month)
"""

RUNNING_MONTHLY_REVENUE_SQL = with_clean(_MONTHLY_CTE + """
SELECT year, month, total_revenue,
       CAST(sum(total_revenue) OVER (ORDER BY year, month ROWS UNBOUNDED PRECEDING) AS DECIMAL(31,2)) AS cumulative_revenue
FROM m
""")

MONTH_OVER_MONTH_GROWTH_SQL = with_clean(_MONTHLY_CTE + """
SELECT a.year, a.month, a.total_revenue, b.total_revenue AS prev_revenue,
       CASE WHEN b.total_revenue <> 0
            THEN CAST(a.total_revenue - b.total_revenue AS DOUBLE) / CAST(b.total_revenue AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
""")
