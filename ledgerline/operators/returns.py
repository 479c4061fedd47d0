"""Returned units matched to the sales they reverse, latest sale first.

For a customer and product, sales pile up units and returns take them off the
top.  The running balance of both gives every unit a level in the pile: a sale
fills the levels between the balance before and after it, a return empties them.
So a returned unit belongs to whatever filled its level last, and if nothing did,
it has no sale.

Levels between two neighbouring balances behave alike and are kept as one piece,
however many units it holds.  Running balances and pieces are numbered over the
whole table in ranges, so a customer with very many lines is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_lines
from ledgerline.operators.ordering import with_global_position, with_running_sum

PAIR = ["customer_id", "stock_code"]
#: Sales come before returns of the same minute.
ORDER = ["invoice_date", "is_return", "invoice_no"]


def returned_lines(raw: DataFrame) -> DataFrame:
    """Lines of dated cancellation invoices that bring units back, each exact copy once."""
    return raw.where("invoice_no like 'C%' and quantity < 0 and invoice_date is not null").dropDuplicates()


def match_returns_to_sales(raw: DataFrame) -> DataFrame:
    """Units per customer, product, return invoice and the sale it reverses; NULL where there is none.

    Lines without a customer or product can't be matched and are left out.
    """
    known = lambda lines: lines.where("stock_code is not null and customer_id <> ''")
    changes = lambda lines, is_return: known(lines).groupBy(*PAIR, "invoice_date", F.lit(is_return).alias("is_return"), "invoice_no").agg(F.sum("quantity").alias("change"))
    returns = changes(returned_lines(raw), True)
    sales = changes(clean_lines(raw), False).join(returns.select(*PAIR).distinct(), PAIR, "left_semi")
    events = with_running_sum(sales.union(returns), [F.col(c) for c in [*PAIR, *ORDER]], "change", "after")
    events = events.withColumn("before", F.col("after") - F.col("change"))

    balances = events.select(*PAIR, F.explode(F.array("before", "after")).alias("balance")).distinct()
    balances = with_global_position(balances, [F.col(c) for c in [*PAIR, "balance"]], "piece")
    at = lambda name: balances.select(*PAIR, F.col("balance").alias(name), F.col("piece").alias(f"{name}_piece"))
    placed = events.join(at("before"), [*PAIR, "before"]).join(at("after"), [*PAIR, "after"])
    low, high = F.least("before_piece", "after_piece"), F.greatest("before_piece", "after_piece")
    # A piece has the number of the balance above it.
    pieces = placed.select(*PAIR, *ORDER, F.explode(F.sequence(low + 1, high)).alias("piece"))
    filled_by = F.lag("invoice_no").over(Window.partitionBy("piece").orderBy(*ORDER))
    emptied = pieces.withColumn("sale_invoice", filled_by).where("is_return")

    tops = balances.select("piece", F.col("balance").alias("top"))
    sizes = tops.join(balances.select((F.col("piece") + 1).alias("piece"), F.col("balance").alias("bottom")), "piece")
    return (
        emptied.join(sizes, "piece")
        .groupBy(*PAIR, F.col("invoice_no").alias("return_invoice"), "sale_invoice")
        .agg(F.sum(F.col("top") - F.col("bottom")).alias("units"))
    )
