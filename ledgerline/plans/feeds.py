"""Feed jobs: streaming views over the line feed and incremental merges.

Each job replays the feed table of a source folder into a fresh landing
folder (in arrival order, several files) and runs the streaming job over it
until it has caught up, then returns the job's final table.  Every run uses
its own folder under the work root, so its checkpoint starts empty.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators.cleaning import valid_line
from ledgerline.schema import TOTAL_TYPE
from ledgerline.sources.tables import read_line_feed, read_table, table_path
from ledgerline.streaming import feed as feed_jobs
from ledgerline.streaming.alerts import BelowCostAlerts
from ledgerline.streaming.blocks import BATCH, BlockTable
from ledgerline.streaming.landing import arrival_ranges, export_workbooks, replay_feed

FEED_FILES = 4


def _run_root(spark: SparkSession, job: str) -> str:
    return f"{settings.work_root(spark)}/streams/{job}/{uuid.uuid4().hex[:12]}"


def _landed_feed(spark: SparkSession, source_dir: str, root: str, files: int = FEED_FILES) -> str:
    landing = f"{root}/landing"
    replay_feed(read_line_feed(spark, table_path(source_dir, "line_feed")), landing, files)
    return landing


def _first_copies(spark: SparkSession, source_dir: str, job: str, views: list[str]) -> feed_jobs.FeedTables:
    root = _run_root(spark, job)
    tables = feed_jobs.first_copy_tables(spark, f"{root}/tables", views)
    tables.run_stream(_landed_feed(spark, source_dir, root), f"{root}/checkpoint")
    return tables


def stream_feed_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each line of the feed once: its first copy."""
    return feed_jobs.deduplicated_feed(_first_copies(spark, source_dir, "feed_dedup", []))


def stream_country_running_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and latest arrival per country over valid first copies."""
    return feed_jobs.country_running_totals(_first_copies(spark, source_dir, "country_totals", ["country_partials"]))


def stream_hourly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly revenue of valid first copies arriving within two hours of the hour's end."""
    return feed_jobs.hourly_revenue(_first_copies(spark, source_dir, "hourly_revenue", ["hourly_partials"]))


def stream_late_lines_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Qualifying first copies the hourly view drops: undated or late."""
    return feed_jobs.late_lines_quarantine(_first_copies(spark, source_dir, "late_lines", ["late_lines"]))


def stream_daily_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three best-selling stock codes per day over valid first copies."""
    return feed_jobs.daily_top_products(_first_copies(spark, source_dir, "daily_top_products", ["daily_product_partials"]))


def stream_customer_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shopping sessions of known customers over valid first copies."""
    return feed_jobs.customer_sessions(_first_copies(spark, source_dir, "customer_sessions", ["session_lines"]))


def stream_below_cost_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """An alert for each line that sells a product below its purchase cost."""
    root = _run_root(spark, "below_cost")
    tables = feed_jobs.first_copy_tables(spark, f"{root}/tables", [])
    alerts = BelowCostAlerts(tables, read_table(spark, table_path(source_dir, "product_costs")), f"{root}/alerts")
    tables.run_stream(_landed_feed(spark, source_dir, root), f"{root}/checkpoint")
    return alerts.read()


def stream_upsert_clean_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """A clean line table kept current by upserting each micro-batch of the feed."""
    root = _run_root(spark, "upsert_clean_lines")
    tables = feed_jobs.latest_copy_tables(spark, f"{root}/tables")
    tables.run_stream(_landed_feed(spark, source_dir, root), f"{root}/checkpoint")
    return feed_jobs.current_clean_lines(tables)


def stream_arrival_lag_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and approximate median and 95th percentile arrival lag per hour of arrival."""
    root = _run_root(spark, "arrival_lag")
    feed_jobs.run_arrival_lag(spark, _landed_feed(spark, source_dir, root), f"{root}/checkpoint", f"{root}/stats")
    return feed_jobs.arrival_lag_stats(spark, f"{root}/stats")


def stream_workbook_folder_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored workbooks placed in a watched folder, each decoded once into the raw table."""
    root = _run_root(spark, "workbook_folder")
    folder = f"{root}/inbox"
    export_workbooks(read_table(spark, table_path(source_dir, "workbook_files")), folder)
    feed_jobs.run_workbook_folder(spark, folder, f"{root}/checkpoint", f"{root}/raw")
    return feed_jobs.streamed_raw_table(spark, f"{root}/raw")


def incremental_clean_merge(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """Feed batches upserted in arrival order into a clean line table keyed by line id."""
    root = _run_root(spark, "clean_merge")
    tables = feed_jobs.latest_copy_tables(spark, f"{root}/tables")
    feed = read_line_feed(spark, table_path(source_dir, "line_feed"))
    for batch_id, part in enumerate(arrival_ranges(feed, batches)):
        tables.apply(part, batch_id)
    return feed_jobs.current_clean_lines(tables)


class MonthlyMart:
    """Monthly revenue and orders over a merged line table, refreshed for touched months only."""

    def __init__(self, tables: feed_jobs.FeedTables, path: str):
        self.tables = tables
        self.mart = BlockTable(tables.spark, path, column="month_index")

    @staticmethod
    def _month_index(ts: str = "invoice_date") -> F.Column:
        return (F.year(ts) * 12 + F.month(ts) - 1).cast("long")

    def refresh(self, batch_id: int, merged: DataFrame, previous: DataFrame | None) -> None:
        changed = merged.filter(F.col(BATCH) == batch_id).select(self._month_index().alias("m"))
        if previous is not None:
            changed = changed.unionByName(previous.select(self._month_index().alias("m")))
        touched = sorted(r[0] for r in changed.filter(F.col("m").isNotNull()).distinct().collect())
        if not touched:
            return
        month_ranges = [
            (F.col("invoice_date") >= F.make_timestamp_ntz(F.lit(m // 12), F.lit(m % 12 + 1), F.lit(1), F.lit(0),
                                                           F.lit(0), F.lit(0)))
            & (F.col("invoice_date") < F.make_timestamp_ntz(F.lit((m + 1) // 12), F.lit((m + 1) % 12 + 1), F.lit(1),
                                                            F.lit(0), F.lit(0), F.lit(0)))
            for m in touched
        ]
        lines = self.tables.lines().filter(reduce(lambda a, b: a | b, month_ranges)).filter(valid_line())
        rows = lines.groupBy(self._month_index().alias("month_index")).agg(
            F.sum(feed_jobs.line_revenue()).cast(TOTAL_TYPE).alias("total_revenue"),
            F.count_distinct("invoice_no").alias("total_orders"),
        )
        self.mart.replace_blocks(rows, touched)

    def read(self) -> DataFrame:
        df = self.mart.read()
        if df is None:
            return self.tables.spark.createDataFrame(
                [], "year int, month int, total_revenue decimal(31,2), total_orders bigint"
            )
        return df.select(
            F.floor(F.col("month_index") / 12).cast("int").alias("year"),
            (F.pmod(F.col("month_index"), F.lit(12)) + 1).cast("int").alias("month"),
            "total_revenue",
            "total_orders",
        )


def incremental_mart_refresh(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """Monthly revenue and orders refreshed after each feed batch for the months it touches."""
    root = _run_root(spark, "mart_refresh")
    tables = feed_jobs.latest_copy_tables(spark, f"{root}/tables")
    mart = MonthlyMart(tables, f"{root}/monthly_mart")
    tables.after_merge.append(mart.refresh)
    feed = read_line_feed(spark, table_path(source_dir, "line_feed"))
    for batch_id, part in enumerate(arrival_ranges(feed, batches)):
        tables.apply(part, batch_id)
    return mart.read()


# DuckDB text of each feed view over the whole ``line_feed`` table.  NULLs
# sort first, as in Spark's ordering of copies.
_FIRST_COPIES = """
WITH f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at, quantity NULLS FIRST,
           unit_price NULLS FIRST, invoice_no NULLS FIRST, stock_code NULLS FIRST, description NULLS FIRST,
           invoice_date NULLS FIRST, customer_id NULLS FIRST, country NULLS FIRST) AS rn
    FROM line_feed) t WHERE rn = 1),
v AS (SELECT * FROM f WHERE description IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0)
"""

_LATEST_COPIES = """
WITH l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC, quantity DESC NULLS LAST,
           unit_price DESC NULLS LAST, invoice_no DESC NULLS LAST, stock_code DESC NULLS LAST,
           description DESC NULLS LAST, invoice_date DESC NULLS LAST, customer_id DESC NULLS LAST,
           country DESC NULLS LAST) AS rn
    FROM line_feed) t WHERE rn = 1),
c AS (SELECT line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
             CAST(quantity * unit_price AS DECIMAL(21,2)) AS revenue
      FROM l WHERE description IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0)
"""

STREAM_FEED_DEDUP_SQL = _FIRST_COPIES + """
SELECT line_id, received_at, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country FROM f
"""

STREAM_UPSERT_CLEAN_LINES_SQL = _LATEST_COPIES + "SELECT * FROM c"

INCREMENTAL_CLEAN_MERGE_SQL = STREAM_UPSERT_CLEAN_LINES_SQL

INCREMENTAL_MART_REFRESH_SQL = _LATEST_COPIES + """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue, CAST(count(DISTINCT invoice_no) AS BIGINT) AS total_orders
FROM c GROUP BY 1, 2
"""

STREAM_COUNTRY_RUNNING_TOTALS_SQL = _FIRST_COPIES + """
SELECT country, CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS line_count, max(received_at) AS last_received_at
FROM v GROUP BY country
"""

STREAM_HOURLY_REVENUE_SQL = _FIRST_COPIES + """
SELECT date_trunc('hour', invoice_date) AS window_start,
       date_trunc('hour', invoice_date) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count
FROM v WHERE received_at < date_trunc('hour', invoice_date) + INTERVAL 3 HOUR
GROUP BY 1
"""

STREAM_LATE_LINES_QUARANTINE_SQL = _FIRST_COPIES + """
SELECT line_id, invoice_date, received_at,
       CASE WHEN invoice_date IS NULL THEN 'no_time' ELSE 'late' END AS reason,
       CASE WHEN invoice_date IS NOT NULL THEN
            CAST(floor(date_diff('microsecond', date_trunc('hour', invoice_date) + INTERVAL 1 HOUR, received_at) / 1e6)
                 AS BIGINT) END AS lateness_seconds
FROM f
WHERE description IS NOT NULL AND quantity > 0 AND unit_price > 0
  AND (invoice_date IS NULL OR received_at >= date_trunc('hour', invoice_date) + INTERVAL 3 HOUR)
"""

STREAM_DAILY_TOP_PRODUCTS_SQL = _FIRST_COPIES + """
SELECT sale_date, CAST(rank AS INTEGER) AS rank, stock_code, total_revenue FROM (
  SELECT CAST(invoice_date AS DATE) AS sale_date, stock_code,
         CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS total_revenue,
         row_number() OVER (PARTITION BY CAST(invoice_date AS DATE)
                            ORDER BY sum(quantity * unit_price) DESC, stock_code) AS rank
  FROM v WHERE stock_code IS NOT NULL GROUP BY 1, 2) t
WHERE rank <= 3
"""

STREAM_CUSTOMER_SESSIONS_SQL = _FIRST_COPIES + """
, k AS (SELECT *, CASE WHEN lag(invoice_date) OVER w IS NULL
                         OR invoice_date > lag(invoice_date) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
        FROM v WHERE customer_id <> '' WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, line_id)),
n AS (SELECT *, sum(s) OVER (PARTITION BY customer_id ORDER BY invoice_date, line_id
                             ROWS UNBOUNDED PRECEDING) AS sid FROM k)
SELECT customer_id, min(invoice_date) AS session_start, max(invoice_date) AS session_end,
       CAST(count(*) AS BIGINT) AS line_count, CAST(count(DISTINCT invoice_no) AS BIGINT) AS order_count,
       CAST(sum(quantity * unit_price) AS DECIMAL(31,2)) AS revenue
FROM n GROUP BY customer_id, sid
"""

STREAM_BELOW_COST_ALERTS_SQL = _FIRST_COPIES + """
, c AS (SELECT stock_code, valid_from, max(unit_cost) AS unit_cost FROM product_costs GROUP BY 1, 2)
SELECT line_id, v.stock_code, invoice_date, quantity, unit_price, c.unit_cost,
       CAST(quantity * (c.unit_cost - unit_price) AS DECIMAL(21,2)) AS loss
FROM v ASOF JOIN c ON v.stock_code = c.stock_code AND CAST(v.invoice_date AS DATE) >= c.valid_from
WHERE unit_price < c.unit_cost
"""
