"""Data-quality profiling of the raw invoice-line table.

The sixteen profile figures come from one scan: rows are first grouped on
all 8 columns (a combinable aggregate, so identical copies collapse on the
map side), and every figure is then a count-weighted aggregate over those
distinct rows.  Null counts treat the empty string as present; distinct
counts treat NULL as one value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.schema import RAW_COLUMNS

# The four columns whose distinct values the profile counts, by figure name.
DISTINCT_FIGURES = {
    "distinct_invoices": "invoice_no",
    "distinct_products": "stock_code",
    "distinct_customers": "customer_id",
    "distinct_countries": "country",
}

# Order of the sixteen profile figures.
PROFILE_METRICS = (
    ["total_rows", "duplicate_rows", "invalid_quantity", "invalid_price"]
    + [f"null_{c}" for c in RAW_COLUMNS]
    + list(DISTINCT_FIGURES)
)


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row_count (every copy) and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).withColumn(
        "column_count", F.lit(len(df.columns)).cast("int")
    )


def copy_counts(raw: DataFrame) -> DataFrame:
    """Distinct 8-column rows with ``copies`` = how often each occurs."""
    return raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def _weighted(cond) -> F.Column:
    return F.coalesce(F.sum(F.when(cond, F.col("copies"))), F.lit(0)).cast("bigint")


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: surplus copies (rows minus distinct rows), NULL equal to NULL."""
    return copy_counts(df).agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows")
    )


def invalid_counts(df: DataFrame, cols: tuple[str, ...] = ("quantity", "unit_price")) -> DataFrame:
    """One row: per column, rows whose value is zero or negative (NULL is not invalid)."""
    return df.agg(*[F.count_if(F.col(c) <= 0).cast("bigint").alias(f"invalid_{c}") for c in cols])


def null_counts(df: DataFrame) -> DataFrame:
    """(column_name, null_count) per column from one aggregate; empty strings are present."""
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in df.columns])
    return wide.unpivot([], df.columns, "column_name", "null_count")


def distinct_counts(df: DataFrame, cols: tuple[str, ...] = tuple(DISTINCT_FIGURES.values())) -> DataFrame:
    """One row: distinct values per column, NULL counted as one value."""
    return df.agg(*[F.count_distinct(F.struct(F.col(c))).cast("bigint").alias(f"distinct_{c}") for c in cols])


def profile_report(raw: DataFrame) -> DataFrame:
    """The sixteen figures as (metric, value) rows; an empty table gives zeros."""
    counts = copy_counts(raw)
    figures = [
        _weighted(F.lit(True)).alias("total_rows"),
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        _weighted(F.col("quantity") <= 0).alias("invalid_quantity"),
        _weighted(F.col("unit_price") <= 0).alias("invalid_price"),
    ]
    figures += [_weighted(F.col(c).isNull()).alias(f"null_{c}") for c in RAW_COLUMNS]
    figures += [
        F.count_distinct(F.struct(F.col(c))).cast("bigint").alias(name) for name, c in DISTINCT_FIGURES.items()
    ]
    wide = counts.agg(*figures)
    return wide.unpivot([], PROFILE_METRICS, "metric", "value")


def column_summary(df: DataFrame) -> DataFrame:
    """Name, simple type string, 1-based position and non-null count of each column."""
    wide = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(df.columns)])
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(i + 1).alias("position"),
            F.col(f"c{i}").cast("bigint").alias("non_null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*entries)))


def duplicate_line_groups(raw: DataFrame) -> DataFrame:
    """Each 8-column row occurring more than once, with its copy count."""
    return copy_counts(raw).filter(F.col("copies") > 1)


def _variants(df: DataFrame, key: str, value: str, count_name: str, list_name: str) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(F.array_sort(F.collect_set(value)).alias(list_name))
        .withColumn(count_name, F.size(list_name).cast("bigint"))
        .filter(F.col(count_name) > 1)
        .select(key, count_name, list_name)
    )


def description_variants(raw: DataFrame) -> DataFrame:
    """Stock codes sold under more than one exact description.

    The set of descriptions per code is combined map-side, so a code on many
    lines still ships only its few distinct descriptions through the shuffle.
    """
    return _variants(raw, "stock_code", "description", "description_count", "descriptions")


def customer_country_conflicts(raw: DataFrame) -> DataFrame:
    """Known customers whose lines name more than one country."""
    known = raw.filter(F.col("customer_id") != "")
    return _variants(known, "customer_id", "country", "country_count", "countries")


def invoice_consistency_check(raw: DataFrame) -> DataFrame:
    """Invoices whose lines disagree on customer, country or time."""
    return (
        raw.filter(F.col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(
            F.count_distinct("customer_id").alias("customer_count"),
            F.count_distinct("country").alias("country_count"),
            F.count_distinct("invoice_date").alias("date_count"),
        )
        .filter((F.col("customer_count") > 1) | (F.col("country_count") > 1) | (F.col("date_count") > 1))
    )


def null_rate_by_month(raw: DataFrame) -> DataFrame:
    """Row and NULL counts per month of invoice date; undated rows form one group."""
    return raw.groupBy(
        F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("row_count"),
        *[
            F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}")
            for c in ["description", "quantity", "unit_price", "customer_id"]
        ],
    )


RAW_TABLE_SHAPE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS row_count, CAST(8 AS INTEGER) AS column_count FROM invoice_lines
"""

PROFILE_RAW_SQL = """
WITH t AS (
  SELECT count(*) AS total_rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invoice_lines)) AS duplicate_rows,
         count(*) FILTER (WHERE quantity <= 0) AS invalid_quantity,
         count(*) FILTER (WHERE unit_price <= 0) AS invalid_price,
         count(*) FILTER (WHERE invoice_no IS NULL) AS null_invoice_no,
         count(*) FILTER (WHERE stock_code IS NULL) AS null_stock_code,
         count(*) FILTER (WHERE description IS NULL) AS null_description,
         count(*) FILTER (WHERE quantity IS NULL) AS null_quantity,
         count(*) FILTER (WHERE invoice_date IS NULL) AS null_invoice_date,
         count(*) FILTER (WHERE unit_price IS NULL) AS null_unit_price,
         count(*) FILTER (WHERE customer_id IS NULL) AS null_customer_id,
         count(*) FILTER (WHERE country IS NULL) AS null_country,
         count(DISTINCT invoice_no) + max(CASE WHEN invoice_no IS NULL THEN 1 ELSE 0 END) AS distinct_invoices,
         count(DISTINCT stock_code) + max(CASE WHEN stock_code IS NULL THEN 1 ELSE 0 END) AS distinct_products,
         count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS distinct_customers,
         count(DISTINCT country) + max(CASE WHEN country IS NULL THEN 1 ELSE 0 END) AS distinct_countries
  FROM invoice_lines
)
SELECT metric, CAST(coalesce(value, 0) AS BIGINT) AS value
FROM (UNPIVOT t ON COLUMNS(*) INTO NAME metric VALUE value)
"""

COLUMN_SUMMARY_SQL = """
SELECT column_name, data_type, CAST(position AS INTEGER) AS position, CAST(non_null_count AS BIGINT) AS non_null_count
FROM (VALUES
  ('invoice_no', 'string', 1, (SELECT count(invoice_no) FROM invoice_lines)),
  ('stock_code', 'string', 2, (SELECT count(stock_code) FROM invoice_lines)),
  ('description', 'string', 3, (SELECT count(description) FROM invoice_lines)),
  ('quantity', 'int', 4, (SELECT count(quantity) FROM invoice_lines)),
  ('invoice_date', 'timestamp_ntz', 5, (SELECT count(invoice_date) FROM invoice_lines)),
  ('unit_price', 'decimal(10,2)', 6, (SELECT count(unit_price) FROM invoice_lines)),
  ('customer_id', 'string', 7, (SELECT count(customer_id) FROM invoice_lines)),
  ('country', 'string', 8, (SELECT count(country) FROM invoice_lines))
) v(column_name, data_type, position, non_null_count)
"""

DUPLICATE_LINE_GROUPS_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(count(*) AS BIGINT) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1
"""

DESCRIPTION_VARIANTS_SQL = """
SELECT stock_code, CAST(count(DISTINCT description) AS BIGINT) AS description_count,
       list_sort(list(DISTINCT description)) AS descriptions
FROM invoice_lines WHERE stock_code IS NOT NULL AND description IS NOT NULL
GROUP BY stock_code HAVING count(DISTINCT description) > 1
"""

CUSTOMER_COUNTRY_CONFLICTS_SQL = """
SELECT customer_id, CAST(count(DISTINCT country) AS BIGINT) AS country_count,
       list_sort(list(DISTINCT country)) AS countries
FROM invoice_lines WHERE customer_id IS NOT NULL AND customer_id <> '' AND country IS NOT NULL
GROUP BY customer_id HAVING count(DISTINCT country) > 1
"""

INVOICE_CONSISTENCY_CHECK_SQL = """
SELECT invoice_no, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_count,
       CAST(count(DISTINCT country) AS BIGINT) AS country_count,
       CAST(count(DISTINCT invoice_date) AS BIGINT) AS date_count
FROM invoice_lines WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1 OR count(DISTINCT invoice_date) > 1
"""

NULL_RATE_BY_MONTH_SQL = """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, CAST(month(invoice_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE description IS NULL) AS BIGINT) AS null_description,
       CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
       CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_unit_price,
       CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer_id
FROM invoice_lines GROUP BY 1, 2
"""
