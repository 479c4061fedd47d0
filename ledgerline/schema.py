"""Column names and Spark types of every table the jobs read or write."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight columns of one invoice line, in table order.
RAW_COLUMNS = [
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
]

PRICE_TYPE = T.DecimalType(10, 2)
REVENUE_TYPE = T.DecimalType(21, 2)
TOTAL_TYPE = T.DecimalType(31, 2)
MEAN_TYPE = T.DecimalType(25, 6)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("invoice_no", T.StringType()),
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("unit_price", PRICE_TYPE),
        T.StructField("customer_id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

CALENDAR_COLUMNS = ["year", "month", "day", "hour"]
CLEAN_COLUMNS = RAW_COLUMNS + ["revenue"] + CALENDAR_COLUMNS

CLEAN_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [T.StructField("revenue", REVENUE_TYPE)]
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
)

# A line as it arrives from the tills: its identity and arrival time first.
FEED_COLUMNS = ["line_id", "received_at"] + RAW_COLUMNS
FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + RAW_SCHEMA.fields
)

# A merged line table keyed by line id.
MERGED_COLUMNS = ["line_id"] + RAW_COLUMNS + ["revenue"]

SALES_BY_COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("total_revenue", TOTAL_TYPE),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_customers", T.LongType()),
    ]
)
TOP_PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("stock_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("total_quantity", T.LongType()),
        T.StructField("total_revenue", TOTAL_TYPE),
    ]
)
MONTHLY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("total_revenue", TOTAL_TYPE),
        T.StructField("total_orders", T.LongType()),
    ]
)
CUSTOMER_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_spent", TOTAL_TYPE),
        T.StructField("avg_item_revenue", MEAN_TYPE),
    ]
)
HOURLY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("total_orders", T.LongType()),
        T.StructField("total_revenue", TOTAL_TYPE),
    ]
)

# Declared schema of each published mart, by mart name.
MART_SCHEMAS = {
    "sales_by_country": SALES_BY_COUNTRY_SCHEMA,
    "top_products": TOP_PRODUCTS_SCHEMA,
    "monthly_sales": MONTHLY_SALES_SCHEMA,
    "customer_summary": CUSTOMER_SUMMARY_SCHEMA,
    "hourly_sales": HOURLY_SALES_SCHEMA,
}
MART_NAMES = list(MART_SCHEMAS)
