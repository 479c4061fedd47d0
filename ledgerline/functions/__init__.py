"""Column expressions shared by the jobs; all are Spark built-ins."""

from ledgerline.functions.coerce import (
    clean_customer_id,
    clean_description,
    empty_as_null,
    parse_decimal,
    parse_invoice_date,
    parse_whole_int,
    serial_day_to_timestamp,
)

__all__ = [
    "clean_customer_id",
    "clean_description",
    "empty_as_null",
    "parse_decimal",
    "parse_invoice_date",
    "parse_whole_int",
    "serial_day_to_timestamp",
]
