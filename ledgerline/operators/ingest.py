"""Turn spreadsheet rows (every cell text) into typed raw invoice lines.

Sheets come in two header layouts.  Each input is renamed to the canonical
names first and only then stacked, so a sheet that carries two spellings of
one column keeps both values (the first non-NULL wins).  Every conversion is
lenient and per cell: unreadable text becomes NULL, never an error.  All of
it is narrow, row-level work with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean_customer_id,
    clean_description,
    empty_as_null,
    parse_decimal,
    parse_invoice_date,
    parse_whole_int,
)
from ledgerline.schema import RAW_COLUMNS, RAW_SCHEMA

# Header spellings of the two workbook layouts and of their snake-case
# sheet-table exports, mapped to the canonical raw column names.
HEADER_ALIASES = {
    "Invoice": "invoice_no",
    "InvoiceNo": "invoice_no",
    "StockCode": "stock_code",
    "Description": "description",
    "Quantity": "quantity",
    "InvoiceDate": "invoice_date",
    "Price": "unit_price",
    "UnitPrice": "unit_price",
    "Customer ID": "customer_id",
    "CustomerID": "customer_id",
    "Country": "country",
    "invoice": "invoice_no",
    "price": "unit_price",
}


def normalize_headers(df: DataFrame, aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename known header spellings to canonical names; absent spellings are ignored.

    When several spellings of one canonical column occur together, they are
    merged with ``coalesce`` in column order.  Unknown columns are kept for
    :func:`select_canonical` to drop.
    """
    aliases = HEADER_ALIASES if aliases is None else aliases
    targets: dict[str, list[str]] = {}
    for c in df.columns:
        target = aliases.get(c, c if c in RAW_COLUMNS else None)
        if target is not None:
            targets.setdefault(target, []).append(c)
    merged = {t: F.coalesce(*[F.col(f"`{c}`") for c in cols]) for t, cols in targets.items()}
    keep = [F.col(f"`{c}`") for c in df.columns if c not in {s for cols in targets.values() for s in cols}]
    return df.select(*keep, *[expr.alias(name) for name, expr in merged.items()])


def select_canonical(df: DataFrame) -> DataFrame:
    """The 8 canonical columns in table order; extra columns are dropped."""
    missing = [c for c in RAW_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}; it has {df.columns}")
    return df.select(*RAW_COLUMNS)


def coerce_cells(df: DataFrame) -> DataFrame:
    """Convert the 8 text columns to the raw types with the lenient cell rules."""
    return df.select(
        empty_as_null(F.col("invoice_no").cast("string")).alias("invoice_no"),
        empty_as_null(F.col("stock_code").cast("string")).alias("stock_code"),
        clean_description(F.col("description").cast("string")).alias("description"),
        parse_whole_int(F.col("quantity").cast("string")).alias("quantity"),
        parse_invoice_date(F.col("invoice_date").cast("string")).alias("invoice_date"),
        parse_decimal(F.col("unit_price").cast("string"), RAW_SCHEMA["unit_price"].dataType.precision,
                      RAW_SCHEMA["unit_price"].dataType.scale).alias("unit_price"),
        clean_customer_id(F.col("customer_id").cast("string")).alias("customer_id"),
        empty_as_null(F.col("country").cast("string")).alias("country"),
    )


def union_sheets(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL by column name; absent columns become NULL and copies stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def ingest_rows(frames: list[DataFrame], aliases: dict[str, str] | None = None) -> DataFrame:
    """Sheets in any header layout to typed raw invoice lines, one row per input row."""
    canonical = [select_canonical(normalize_headers(f, aliases)) for f in frames]
    return coerce_cells(union_sheets(canonical))
