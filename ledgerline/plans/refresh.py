"""Publishing jobs: the clean table, partitioned writes, marts, chart data and a full refresh.

Each job materializes what later steps read (the clean table, each mart)
exactly once as a table, then reads that table back, so no result is
recomputed and lineage is cut at every published table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import settings
from ledgerline.operators import cleaning, marts, profiling, reconciliation, series, star
from ledgerline.plans.loading import staged_workbook_lines
from ledgerline.plans.reports import raw_lines
from ledgerline.schema import MART_NAMES, MART_SCHEMAS, RAW_SCHEMA, TOTAL_TYPE
from ledgerline.sources import files as text_files
from ledgerline.sources.releases import Release
from ledgerline.sources.tables import read_line_feed, read_table, replace_table, table_path


def publish_clean(raw: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the clean table with the cleaned raw lines; returns the table."""
    return replace_table(cleaning.clean_lines(raw), table, location)


def clean_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the clean table from the raw table, record the run's counts, return the lines.

    The raw, clean and removed counts of the run are written to the
    ``cleaning_runs`` table: raw rows are counted on the source, clean rows
    on the table just written.
    """
    raw = raw_lines(spark, source_dir)
    clean = publish_clean(
        raw, settings.qualified("clean_invoice_lines"), settings.table_location(spark, "clean_invoice_lines")
    )
    raw_count = raw.agg(F.count(F.lit(1))).scalar()
    counts = clean.agg(F.count(F.lit(1)).alias("clean_count")).select(
        raw_count.alias("raw_count"), "clean_count", (raw_count - F.col("clean_count")).alias("removed_count")
    )
    replace_table(counts, settings.qualified("cleaning_runs"), settings.table_location(spark, "cleaning_runs"))
    return clean


def write_quarantine(raw: DataFrame, table: str, location: str) -> DataFrame:
    """Replace the quarantine table with the lines cleaning removes, with reasons; returns it."""
    return replace_table(cleaning.quarantine_bad_lines(raw), table, location)


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw line cleaning removes, with its reasons, written to the quarantine table."""
    return write_quarantine(
        raw_lines(spark, source_dir), settings.qualified("quarantined_lines"),
        settings.table_location(spark, "quarantined_lines"),
    )


def write_partitioned_clean(clean: DataFrame, table: str, location: str) -> DataFrame:
    """Replace a table of clean lines partitioned by year and month; report each partition.

    The partition report is read from the written table, so it also shows
    that reading the table back gives the clean lines.
    """
    # Rows of a month meet before the write, large months split by size, so files follow the data.
    written = replace_table(clean.hint("rebalance", "year", "month"), table, location, partition_by=["year", "month"])
    return written.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("revenue").cast(TOTAL_TYPE).alias("partition_revenue")
    )


def partitioned_clean_write(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean lines written as a year/month partitioned table, with per-partition counts."""
    clean = cleaning.clean_lines(raw_lines(spark, source_dir))
    return write_partitioned_clean(
        clean, settings.qualified("clean_invoice_lines_by_month"),
        settings.table_location(spark, "clean_invoice_lines_by_month"),
    )


def _mart_order(name: str) -> list:
    orders = {
        "sales_by_country": [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country")],
        "top_products": [F.desc_nulls_last("total_revenue"), F.asc_nulls_last("stock_code"),
                         F.asc_nulls_last("description")],
        "monthly_sales": [F.asc_nulls_last("year"), F.asc_nulls_last("month")],
        "customer_summary": [F.desc_nulls_last("total_spent"), F.asc_nulls_last("customer_id")],
        "hourly_sales": [F.asc_nulls_last("hour")],
    }
    return orders[name]


def publish_marts(clean: DataFrame, table_prefix: str, tables_dir: str, csv_dir: str) -> DataFrame:
    """Compute the five marts from ``clean``, publish each as a table and a one-file CSV folder.

    Returns (mart_name, row_count) read from the published tables.  Each
    mart is computed once: it is written as a table, and the CSV is written
    from that table in the mart's order.
    """
    counts = []
    for name in MART_NAMES:
        table = replace_table(marts.MARTS[name](clean), f"{table_prefix}{name}", f"{tables_dir}/{name}")
        text_files.write_report_csv(table.orderBy(*_mart_order(name)), f"{csv_dir}/{name}")
        counts.append(table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("mart_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result.select("mart_name", F.col("row_count").cast("bigint"))


def _published_folders(spark: SparkSession) -> tuple[str, str, str]:
    root = settings.work_root(spark)
    return f"{settings.DATABASE}.", f"{root}/tables/marts", f"{root}/reports/marts"


def publish_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw table and publish the five marts; one row per mart with its size."""
    prefix, tables_dir, csv_dir = _published_folders(spark)
    clean = publish_clean(raw_lines(spark, source_dir), settings.qualified("clean_invoice_lines"),
                          settings.table_location(spark, "clean_invoice_lines"))
    return publish_marts(clean, prefix, tables_dir, csv_dir)


def compare_mart_revenue(clean: DataFrame, tables: dict[str, DataFrame], reports: dict[str, DataFrame]) -> DataFrame:
    """Per mart, the revenue of the clean lines, of its stored table and of its CSV, and whether all agree."""
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,2)")
    known = F.when(F.col("customer_id") != "", F.col("revenue"))
    expected = clean.agg(total("revenue").alias("all_lines"), total(known).alias("known_customers"))
    rows = []
    for name in MART_NAMES:
        of_customers = name == "customer_summary"
        column = "total_spent" if of_customers else "total_revenue"
        rows.append(expected.select(
            F.lit(name).alias("mart_name"),
            F.col("known_customers" if of_customers else "all_lines").alias("expected_revenue"),
            tables[name].agg(total(column)).scalar().alias("table_revenue"),
            reports[name].agg(total(column)).scalar().alias("csv_revenue"),
        ))
    agree = (F.col("expected_revenue") == F.col("table_revenue")) & (F.col("table_revenue") == F.col("csv_revenue"))
    return reduce(DataFrame.unionByName, rows).withColumn("passed", agree)


def verify_published_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts, then check what was stored against the clean lines."""
    publish_marts_job(spark, source_dir)
    prefix, _, csv_dir = _published_folders(spark)
    tables = {name: spark.table(f"{prefix}{name}") for name in MART_NAMES}
    return compare_mart_revenue(spark.table(settings.qualified("clean_invoice_lines")), tables, read_published_marts(spark, csv_dir))


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily counts of till lines that the feed misses or adds; the lines themselves go to a table."""
    settings.ensure_checkpoint_dir(spark)
    batch = read_table(spark, table_path(source_dir, "till_batch_lines"), RAW_SCHEMA)
    compared = reconciliation.compare_lines(batch, read_line_feed(spark, table_path(source_dir, "line_feed"))).checkpoint()
    replace_table(compared.where("side <> 'matched'"), settings.qualified("feed_differences"),
                  settings.table_location(spark, "feed_differences"))
    return reconciliation.daily_reconciliation(compared)


def read_published_marts(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Each mart read back from every part file of its CSV folder, with its declared schema."""
    return {name: text_files.read_report_csv(spark, f"{csv_dir}/{name}", MART_SCHEMAS[name]) for name in MART_NAMES}


def chart_series_from_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """The four chart series in long form, from the published mart CSV folders."""
    m = read_published_marts(spark, csv_dir)
    return series.chart_points(m["sales_by_country"], m["top_products"], m["monthly_sales"], m["hourly_sales"])


def chart_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the marts, then build the chart data from their CSV folders."""
    publish_marts_job(spark, source_dir).collect()
    _, _, csv_dir = _published_folders(spark)
    return chart_series_from_csv(spark, csv_dir)


def run_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Workbooks to raw table, raw profile, clean table, marts and chart data, in order.

    Every stage writes into the folder of a new release and runs to completion
    before the next starts.  Readers see the new tables only once all are there,
    so a failing stage leaves the old ones as they were.  The report files are
    replaced last.  Returns one row per written table.
    """
    release = Release(spark, settings.work_root(spark))
    files = read_table(spark, table_path(source_dir, "workbook_files"))
    raw = release.write(staged_workbook_lines(files, f"{release.folder}/workbook_lines"), settings.qualified("raw_invoice_lines"))
    release.write(profiling.profile_report(raw), settings.qualified("raw_profile"))
    clean = release.write(cleaning.clean_lines(raw), settings.qualified("clean_invoice_lines"))
    tables = {"raw": raw, "clean": clean}
    for name in MART_NAMES:
        tables[name] = release.write(marts.MARTS[name](clean), settings.qualified(name))
        text_files.write_report_csv(tables[name].orderBy(*_mart_order(name)), f"{release.folder}/reports/{name}")
    release.write(chart_series_from_csv(spark, f"{release.folder}/reports"), settings.qualified("chart_series"))
    release.switch()
    _, _, csv_dir = _published_folders(spark)
    for name in MART_NAMES:
        text_files.write_report_csv(tables[name].orderBy(*_mart_order(name)), f"{csv_dir}/{name}")
    return spark.createDataFrame([(name, table.count()) for name, table in tables.items()], "table_name string, row_count bigint")


def publish_star_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace the fact table and its dimensions together; one row per table with its size."""
    settings.ensure_checkpoint_dir(spark)
    release = Release(spark, settings.work_root(spark))
    clean = release.stage(cleaning.clean_lines(raw_lines(spark, source_dir)), "clean_lines")
    tables = {}
    for name in star.DIMENSIONS:
        table = settings.qualified(f"dim_{name}")
        previous = spark.table(table) if spark.catalog.tableExists(table) else None
        tables[name] = release.write(star.dimension(clean, name, previous), table)
    tables["date"] = release.write(star.date_dimension(clean), settings.qualified("dim_date"))
    facts = release.write(star.facts(clean, tables), settings.qualified("fact_sales"))
    release.switch()
    counts = [("fact_sales", facts.count()), *[(f"dim_{name}", table.count()) for name, table in tables.items()]]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


CLEAN_INVOICE_LINES_SQL = cleaning.CLEAN_LINES_SQL

PARTITIONED_CLEAN_WRITE_SQL = cleaning.with_clean("""
SELECT year, month, CAST(count(*) AS BIGINT) AS row_count, CAST(sum(revenue) AS DECIMAL(31,2)) AS partition_revenue
FROM clean GROUP BY year, month
""")

PUBLISH_MARTS_SQL = cleaning.with_clean("""
SELECT 'sales_by_country' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (SELECT DISTINCT country FROM clean) t
UNION ALL SELECT 'top_products', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT stock_code, description FROM clean) t
UNION ALL SELECT 'monthly_sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT year, month FROM clean) t
UNION ALL SELECT 'customer_summary', CAST(count(DISTINCT customer_id) AS BIGINT) FROM clean WHERE customer_id <> ''
UNION ALL SELECT 'hourly_sales', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT hour FROM clean) t
""")

CHART_SERIES_SQL = cleaning.with_clean("""
, c AS (SELECT country, sum(revenue) AS v FROM clean GROUP BY country),
p AS (SELECT stock_code, description, sum(revenue) AS v FROM clean GROUP BY stock_code, description),
m AS (SELECT year, month, sum(revenue) AS v FROM clean GROUP BY year, month),
h AS (SELECT hour, count(DISTINCT invoice_no) AS v FROM clean GROUP BY hour)
SELECT chart, CAST(position AS INTEGER) AS position, label, CAST(value AS DECIMAL(31,2)) AS value FROM (
  SELECT 'top_countries' AS chart, row_number() OVER (ORDER BY v DESC, nullif(country, '') NULLS LAST) AS position,
         nullif(country, '') AS label, v AS value FROM c
  UNION ALL
  SELECT 'top_products', row_number() OVER (ORDER BY v DESC, nullif(stock_code, '') NULLS LAST,
         nullif(description, '') NULLS LAST), substring(nullif(description, ''), 1, 35), v FROM p
  UNION ALL
  SELECT 'monthly_trend', row_number() OVER (ORDER BY year, month), printf('%04d-%02d', year, month), v FROM m
  UNION ALL
  SELECT 'orders_by_hour', row_number() OVER (ORDER BY hour), CAST(hour AS VARCHAR), v FROM h
) t
WHERE chart IN ('monthly_trend', 'orders_by_hour') OR position <= 10
""")

PUBLISH_STAR_SCHEMA_SQL = cleaning.with_clean("""
SELECT 'fact_sales' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM clean
UNION ALL SELECT 'dim_product', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT stock_code, description FROM clean) t
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT customer_id FROM clean) t
UNION ALL SELECT 'dim_country', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT country FROM clean) t
UNION ALL SELECT 'dim_date', CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT CAST(invoice_date AS DATE) FROM clean) t
""")
