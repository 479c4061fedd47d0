"""The tills' feed against other records of the same lines, and against its own later corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import valid_line
from ledgerline.schema import RAW_COLUMNS, TOTAL_TYPE

#: Copies of a line are ordered by arrival, then by these columns, NULL lowest.
COPY_ORDER = ["received_at", "quantity", "unit_price", "invoice_no", "stock_code", "description", "invoice_date", "customer_id", "country"]


def first_copies(feed: DataFrame) -> DataFrame:
    """The raw columns of each line as it first arrived."""
    first = feed.groupBy("line_id").agg(F.min(F.struct(*COPY_ORDER)).alias("first"))
    return first.select(*[F.col(f"first.{c}").alias(c) for c in RAW_COLUMNS])


def compare_lines(batch: DataFrame, feed: DataFrame) -> DataFrame:
    """Every different line of both sides once, with ``side``: matched, missing (from the feed) or added (by it)."""

    def marked(lines: DataFrame, in_batch: bool) -> DataFrame:
        return lines.select(*RAW_COLUMNS, F.lit(in_batch).alias("_b"), F.lit(not in_batch).alias("_f"))

    both = marked(batch, True).unionByName(marked(first_copies(feed), False))
    found = both.groupBy(*RAW_COLUMNS).agg(F.max("_b").alias("_b"), F.max("_f").alias("_f"))
    side = F.when(F.col("_b") & F.col("_f"), "matched").when(F.col("_b"), "missing").otherwise("added")
    return found.select(*RAW_COLUMNS, side.alias("side"))


def daily_reconciliation(compared: DataFrame) -> DataFrame:
    """Lines per invoice day on either side, on both, and on one only."""

    def count(*sides: str) -> Column:
        return F.count_if(F.col("side").isin(*sides)).cast("bigint")

    return compared.groupBy(F.to_date("invoice_date").alias("invoice_day")).agg(
        count("matched", "missing").alias("batch_lines"),
        count("matched", "added").alias("feed_lines"),
        count("matched").alias("matched_lines"),
        count("missing").alias("missing_lines"),
        count("added").alias("added_lines"),
    )


def monthly_revenue_restatements(feed: DataFrame) -> DataFrame:
    """Each sales month's revenue as known at the end of every month in which lines arrived.

    A line's latest copy of a month adds its revenue then, and takes back what
    the copy before it had added.  These changes are summed per pair of months
    first, so what follows handles months only, whatever the feed's size.
    """
    month = lambda c: F.trunc(c, "month")
    latest = feed.groupBy("line_id", month("received_at").alias("known_month")).agg(F.max(F.struct(*COPY_ORDER)).alias("copy"))
    latest = latest.select("line_id", "known_month", "copy.*").where("known_month is not null")
    counts = valid_line()
    state = latest.select(
        "line_id", "known_month",
        F.when(counts, month("invoice_date")).alias("sales_month"),
        F.when(counts, F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )
    by_line = Window.partitionBy("line_id").orderBy("known_month")
    state = state.withColumn("old", F.lag(F.struct("sales_month", "revenue")).over(by_line))
    entry = lambda sales, revenue, n: F.struct(sales.alias("sales_month"), revenue.alias("revenue"), F.lit(n).alias("n"))
    entries = F.array(entry(F.col("sales_month"), F.col("revenue"), 1), entry(F.col("old.sales_month"), -F.col("old.revenue"), -1))
    changes = state.select("known_month", F.inline(entries)).groupBy("known_month", "sales_month").agg(F.sum("revenue").alias("revenue"), F.sum("n").alias("n"))

    # Months with arrivals but without a change to a sales month repeat its last figure.
    by_month = Window.partitionBy("sales_month").orderBy("known_month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    figures = changes.where("sales_month is not null").select(
        "sales_month", "known_month", F.lead("known_month").over(by_month).alias("until"),
        F.sum("revenue").over(so_far).alias("revenue"), F.sum("n").over(so_far).alias("n"),
    )
    known = feed.where("received_at is not null").agg(F.array_sort(F.collect_set(month("received_at")))).scalar()
    within = lambda m: (m >= F.col("known_month")) & (F.col("until").isNull() | (m < F.col("until")))
    shown = figures.withColumn("_known", known).select("sales_month", F.explode(F.filter("_known", within)).alias("known_month"), "revenue", "n")
    shown = shown.withColumn("change", F.col("revenue") - F.coalesce(F.lag("revenue").over(by_month), F.lit(0)))
    return shown.where("n > 0").select("sales_month", "known_month", F.col("revenue").cast(TOTAL_TYPE), F.col("change").cast(TOTAL_TYPE))


FEED_RECONCILIATION_SQL = """
WITH f AS (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
        invoice_no NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST, invoice_date NULLS FIRST, customer_id NULLS FIRST,
        country NULLS FIRST) AS copy FROM line_feed) t WHERE copy = 1),
b AS (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM till_batch_lines),
s AS (SELECT *, 'matched' AS side FROM (SELECT * FROM b INTERSECT SELECT * FROM f) t
      UNION ALL SELECT *, 'missing' FROM (SELECT * FROM b EXCEPT SELECT * FROM f) t
      UNION ALL SELECT *, 'added' FROM (SELECT * FROM f EXCEPT SELECT * FROM b) t)
SELECT CAST(invoice_date AS DATE) AS invoice_day, count(*) FILTER (WHERE side <> 'added') AS batch_lines,
       count(*) FILTER (WHERE side <> 'missing') AS feed_lines, count(*) FILTER (WHERE side = 'matched') AS matched_lines,
       count(*) FILTER (WHERE side = 'missing') AS missing_lines, count(*) FILTER (WHERE side = 'added') AS added_lines
FROM s GROUP BY 1
"""

MONTHLY_REVENUE_RESTATEMENTS_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('month', received_at) AS DATE) AS known_month FROM line_feed WHERE received_at IS NOT NULL),
c AS (SELECT m.known_month, f.*, row_number() OVER (PARTITION BY m.known_month, line_id ORDER BY received_at DESC, quantity DESC NULLS LAST,
        unit_price DESC NULLS LAST, invoice_no DESC NULLS LAST, stock_code DESC NULLS LAST, description DESC NULLS LAST,
        invoice_date DESC NULLS LAST, customer_id DESC NULLS LAST, country DESC NULLS LAST) AS copy
      FROM m JOIN line_feed f ON date_trunc('month', f.received_at) <= m.known_month),
r AS (SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS sales_month, known_month, sum(quantity * unit_price) AS revenue
      FROM c WHERE copy = 1 AND description IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0 GROUP BY ALL),
p AS (SELECT known_month, lag(known_month) OVER (ORDER BY known_month) AS before FROM m)
SELECT r.sales_month, r.known_month, CAST(r.revenue AS DECIMAL(31,2)) AS revenue,
       CAST(r.revenue - coalesce(o.revenue, 0) AS DECIMAL(31,2)) AS change
FROM r JOIN p USING (known_month) LEFT JOIN r o ON o.known_month = p.before AND o.sales_month = r.sales_month
"""
