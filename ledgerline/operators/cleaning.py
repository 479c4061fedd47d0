"""Cleaning: deduplicate raw lines, validate them and add exact derived columns.

A raw line survives cleaning when it is the first copy of its exact 8-column
row (NULL equal to NULL), has a description and a date, and has a positive
quantity and price.  Returns and notes (negative or zero amounts) are
dropped, never netted.  Revenue is an exact decimal product.

Plan shape: the validity filter is row-level, so Catalyst moves it below the
deduplicating aggregate and into the Parquet scan.  Rows are exchanged first and
compared after, in partitions of moderate size: nearly all rows differ, so
comparing them within the scan's tasks too would only fill memory and spill.
Copies of one row meet in one task, which holds a single one of them.
Clean lines are exchanged by invoice: lines of one invoice stay side by side,
which compresses well, and what is counted per invoice needs no other exchange.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import RAW_COLUMNS, REVENUE_TYPE

# Names of the cleaning rules, in the order reasons are reported.
REASONS = ["missing_description", "missing_date", "bad_quantity", "bad_price", "duplicate"]


def deduplicate(df: DataFrame, together: list[str] | None = None) -> DataFrame:
    """One copy of each row, comparing every column with NULL equal to NULL.

    Rows equal in the ``together`` columns (all by default) are compared in one task.
    """
    return df.repartition(*[f"`{c}`" for c in together or df.columns]).dropDuplicates()


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every listed column."""
    return df.dropna(subset=cols)


def keep_positive(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose listed columns are all above zero; NULL fails."""
    return df.filter(reduce(lambda a, b: a & b, [F.col(c) > 0 for c in cols]))


def add_revenue(df: DataFrame) -> DataFrame:
    """``revenue = quantity * unit_price`` as an exact decimal(21,2)."""
    return df.withColumn("revenue", (F.col("quantity") * F.col("unit_price")).cast(REVENUE_TYPE))


def add_calendar_parts(df: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """Year, month, day of month and hour of the zoneless invoice time."""
    c = F.col(ts)
    return df.withColumns(
        {"year": F.year(c), "month": F.month(c), "day": F.dayofmonth(c), "hour": F.hour(c)}
    )


def valid_line(
    description: str = "description",
    invoice_date: str = "invoice_date",
    quantity: str = "quantity",
    unit_price: str = "unit_price",
) -> Column:
    """True when a line passes every row-level cleaning rule; never NULL."""
    return F.coalesce(
        F.col(description).isNotNull()
        & F.col(invoice_date).isNotNull()
        & (F.col(quantity) > 0)
        & (F.col(unit_price) > 0),
        F.lit(False),
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """The clean table: the 8 raw columns, revenue, year, month, day and hour."""
    return (
        raw.select(*RAW_COLUMNS)
        .transform(deduplicate, ["invoice_no"])
        .transform(drop_missing, ["description", "invoice_date"])
        .transform(keep_positive, ["quantity", "unit_price"])
        .transform(add_revenue)
        .transform(add_calendar_parts)
    )


def _copy_counts(raw: DataFrame) -> DataFrame:
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One row: raw_count, clean_count and removed_count, from a single scan."""
    counts = _copy_counts(raw)
    agg = counts.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("bigint").alias("raw_count"),
        F.count_if(valid_line()).cast("bigint").alias("clean_count"),
    )
    return agg.withColumn("removed_count", F.col("raw_count") - F.col("clean_count"))


def _failed_rules() -> Column:
    checks = [
        (F.col("description").isNull(), "missing_description"),
        (F.col("invoice_date").isNull(), "missing_date"),
        (F.coalesce(F.col("quantity") <= 0, F.lit(True)), "bad_quantity"),
        (F.coalesce(F.col("unit_price") <= 0, F.lit(True)), "bad_price"),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())


def quarantine_bad_lines(raw: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Every raw line that cleaning removes, with the reasons it was removed.

    A line failing a rule is quarantined with all its copies and only its
    failed rules.  Of a group of k identical valid lines, k - 1 copies are
    quarantined as ``duplicate``.  Failing lines need no shuffle at all.
    Valid lines are exchanged once and counted after, since nearly all differ.
    The surplus copies of a line are dealt out to up to ``salt_buckets`` tasks
    before they are written back out, so a hot line's don't stay in one.
    """
    lines = raw.select(*RAW_COLUMNS).withColumn("reasons", _failed_rules())
    failed = lines.filter(F.size("reasons") > 0)

    valid = lines.filter(F.size("reasons") == 0).drop("reasons")
    counts = valid.repartition("invoice_no").groupBy(*RAW_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_k")).filter(F.col("_k") > 0)
    buckets = F.least("_k", F.lit(salt_buckets))
    surplus = (
        counts.select("*", F.explode(F.sequence(F.lit(1), buckets)).alias("_salt"))
        .withColumn("_k", F.floor((F.col("_k") + salt_buckets - F.col("_salt")) / salt_buckets))
        .repartition(*RAW_COLUMNS, "_salt")
        .select(*RAW_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_k"))).alias("_copy"))
        .select(*RAW_COLUMNS, F.array(F.lit("duplicate")).alias("reasons"))
    )
    return failed.unionByName(surplus)


def rejection_reason_counts(quarantined: DataFrame) -> DataFrame:
    """Quarantined lines per reason, all five reasons present even when zero."""
    aggs = [F.count_if(F.array_contains("reasons", r)).alias(r) for r in REASONS]
    wide = quarantined.agg(*aggs)
    return wide.unpivot([], REASONS, "reason", "row_count").select(
        "reason", F.col("row_count").cast("bigint").alias("row_count")
    )


# DuckDB text of the clean table over the raw ``invoice_lines`` view, used
# by the tests and as a prefix of other reference queries.
CLEAN_LINES_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(quantity * unit_price AS DECIMAL(21,2)) AS revenue,
       CAST(year(invoice_date) AS INTEGER) AS year,
       CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(day(invoice_date) AS INTEGER) AS day,
       CAST(hour(invoice_date) AS INTEGER) AS hour
FROM (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price,
                      customer_id, country FROM invoice_lines) d
WHERE description IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0
"""


def with_clean(body: str) -> str:
    """Prefix a DuckDB query with the ``clean`` common table expression."""
    return "WITH clean AS (" + CLEAN_LINES_SQL + ")\n" + body


CLEANING_REPORT_SQL = with_clean("""
SELECT CAST((SELECT count(*) FROM invoice_lines) AS BIGINT) AS raw_count,
       CAST((SELECT count(*) FROM clean) AS BIGINT) AS clean_count,
       CAST((SELECT count(*) FROM invoice_lines) - (SELECT count(*) FROM clean) AS BIGINT) AS removed_count
""")

QUARANTINE_BAD_LINES_SQL = """
WITH g AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
         count(*) AS k,
         list_filter([CASE WHEN description IS NULL THEN 'missing_description' END,
                      CASE WHEN invoice_date IS NULL THEN 'missing_date' END,
                      CASE WHEN coalesce(quantity <= 0, true) THEN 'bad_quantity' END,
                      CASE WHEN coalesce(unit_price <= 0, true) THEN 'bad_price' END], lambda x: x IS NOT NULL) AS r
  FROM invoice_lines GROUP BY ALL
)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CASE WHEN len(r) > 0 THEN r ELSE ['duplicate'] END AS reasons
FROM g, range(CAST(CASE WHEN len(r) > 0 THEN k ELSE k - 1 END AS BIGINT)) t(i)
"""

REJECTION_REASON_COUNTS_SQL = (
    "WITH q AS (" + QUARANTINE_BAD_LINES_SQL + """)
SELECT reason, CAST(count(q.reasons) FILTER (WHERE list_contains(q.reasons, reason)) AS BIGINT) AS row_count
FROM (VALUES ('missing_description'), ('missing_date'), ('bad_quantity'), ('bad_price'), ('duplicate')) v(reason)
LEFT JOIN q ON list_contains(q.reasons, v.reason)
GROUP BY reason
""")
