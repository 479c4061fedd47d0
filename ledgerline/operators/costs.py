"""Margins: clean revenue against the purchase cost that applied on the day of sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import with_clean
from ledgerline.schema import TOTAL_TYPE


def cost_periods(costs: DataFrame) -> DataFrame:
    """Each cost with the day before which it ends, NULL for a code's last one; of two on one day the higher applies."""
    by_day = Window.partitionBy("stock_code").orderBy("valid_from", F.asc_nulls_first("unit_cost"))
    dated = costs.where("stock_code is not null and valid_from is not null")
    return dated.select("stock_code", "valid_from", F.lead("valid_from").over(by_day).alias("valid_to"), "unit_cost")


def with_unit_cost(lines: DataFrame, costs: DataFrame) -> DataFrame:
    """``lines`` with the ``unit_cost`` of each one's product on its day, NULL where none is known.

    Only the distinct products and days meet the cost periods.
    """
    dated = lines.withColumn("_day", F.to_date("invoice_date"))
    periods = cost_periods(costs).withColumnRenamed("stock_code", "code")
    applies = (F.col("stock_code") == F.col("code")) & (F.col("_day") >= F.col("valid_from"))
    applies &= F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to"))
    known = dated.select("stock_code", "_day").distinct().join(periods, applies).select("stock_code", "_day", "unit_cost")
    return dated.join(known, ["stock_code", "_day"], "left").select(*lines.columns, "unit_cost")


def product_margin_by_month(clean: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly revenue, and its part with a known cost less that cost, per stock code.

    Lines are summed per code and day before they meet the costs, so the join
    sees days instead of lines, however often a code sells.
    """
    day = F.to_date("invoice_date").alias("day")
    daily = clean.groupBy("year", "month", "stock_code", day).agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units"))
    periods = cost_periods(costs).withColumnRenamed("stock_code", "code")
    applies = (F.col("stock_code") == F.col("code")) & (F.col("day") >= F.col("valid_from"))
    priced = daily.join(periods, applies & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to"))), "left")
    sums = priced.groupBy("year", "month", "stock_code").agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum(F.when(F.col("unit_cost").isNotNull(), F.col("revenue"))).cast(TOTAL_TYPE).alias("costed_revenue"),
        F.sum(F.col("units") * F.col("unit_cost")).cast(TOTAL_TYPE).alias("total_cost"),
    )
    return sums.withColumn("margin", (F.col("costed_revenue") - F.col("total_cost")).cast(TOTAL_TYPE))


PRODUCT_MARGIN_BY_MONTH_SQL = with_clean("""
, p AS (SELECT c.*, (SELECT arg_max(coalesce(k.unit_cost, -1), (k.valid_from, coalesce(k.unit_cost, -1))) FROM product_costs k
                     WHERE k.stock_code = c.stock_code AND k.valid_from <= CAST(c.invoice_date AS DATE)) AS cost
        FROM clean c),
k AS (SELECT *, CASE WHEN cost >= 0 THEN cost END AS known FROM p)
SELECT year, month, stock_code, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(sum(revenue) FILTER (WHERE known IS NOT NULL) AS DECIMAL(31,2)) AS costed_revenue,
       CAST(sum(quantity * known) AS DECIMAL(31,2)) AS total_cost,
       CAST(sum(revenue - quantity * known) AS DECIMAL(31,2)) AS margin
FROM k GROUP BY year, month, stock_code
""")
