"""Lenient text-to-type conversions for spreadsheet cells.

Spreadsheet exports carry numbers as text such as ``6.0``, `` 7 `` or
``1E-3``, dates either as text or as serial day numbers, and ids that went
through a float (``13085.0``).  Each helper turns such text into the typed
raw column and yields NULL where the text cannot be read, so one bad cell
never fails a load.  Everything is a built-in expression, so conversions
run inside whole-stage code generation under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wide exact decimal that holds any value of the raw numeric columns and
# enough fraction digits to round correctly.
_WIDE = "decimal(38,18)"

# Serial day numbers count days since this spreadsheet epoch.
SPREADSHEET_EPOCH = "1899-12-30 00:00:00"

# Text layouts of invoice dates besides ISO ``yyyy-MM-dd HH:mm:ss``.
DATE_TEXT_FORMATS = ["M/d/yyyy H:mm"]

# Customer id spellings that mean "no customer", compared in lower case.
MISSING_ID_TOKENS = ["nan", "<na>", ""]

# Whitespace removed around a customer id: space, tab, LF, CR, VT, FF.
_ID_SPACE = " \t\n\r\x0b\x0c"


def _strip(c: Column) -> Column:
    return F.btrim(c, F.lit(_ID_SPACE))


def empty_as_null(c: Column) -> Column:
    """NULL for the empty string, the value otherwise."""
    return F.nullif(c, F.lit(""))


def _try_decimal(c: Column) -> Column:
    text = _strip(c)
    # try_cast to decimal reads plain and scientific notation exactly; it
    # rejects nan, inf and words.
    return text.try_cast(_WIDE)


def parse_whole_int(c: Column) -> Column:
    """Integer of text holding a whole number within int range, else NULL.

    ``6`` and ``6.0`` give 6; ``six``, ``2.5`` and ``3000000000`` give NULL.
    """
    d = _try_decimal(c)
    whole = d == F.floor(d)
    in_range = d.between(-2147483648, 2147483647)
    return F.when(whole & in_range, d.cast("int"))


def parse_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Decimal of numeric text rounded half up to ``scale``; NULL when out of range."""
    d = F.round(_try_decimal(c), scale)
    limit = 10 ** (precision - scale)
    return F.when(F.abs(d) < limit, d.cast(f"decimal({precision},{scale})"))


def serial_day_to_timestamp(days: Column) -> Column:
    """Timestamp of a spreadsheet serial day number, rounded to the second."""
    seconds = F.round(days * F.lit(86400)).cast("long")
    return F.timestamp_add("SECOND", seconds, F.lit(SPREADSHEET_EPOCH).cast("timestamp_ntz"))


def parse_invoice_date(c: Column, serial_numbers: bool = True) -> Column:
    """Zoneless timestamp of ISO text, month-first text or a serial day number."""
    text = _strip(c)
    candidates = [F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")]
    candidates += [F.try_to_timestamp(text, F.lit(fmt)).cast("timestamp_ntz") for fmt in DATE_TEXT_FORMATS]
    if serial_numbers:
        serial = text.try_cast("double")
        finite = serial.isNotNull() & ~F.isnan(serial) & (F.abs(serial) < F.lit(3.0e6))
        # Only plain numbers count as serial days; text like "nan" does not.
        numeric_text = text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
        candidates.append(F.when(finite & numeric_text, serial_day_to_timestamp(serial)))
    return F.coalesce(*candidates)


def clean_customer_id(c: Column) -> Column:
    """Trimmed customer id; ``13085.0`` becomes ``13085``; missing tokens become NULL."""
    text = _strip(c)
    missing = c.isNull() | F.lower(text).isin(MISSING_ID_TOKENS)
    d = text.try_cast(_WIDE)
    looks_numeric = text.rlike(r"^[+-]?\d+\.0*$")
    as_whole = F.when(looks_numeric & (d == F.floor(d)), d.cast("decimal(38,0)").cast("string"))
    return F.when(~missing, F.coalesce(as_whole, text))


def clean_description(c: Column) -> Column:
    """Each tab, CR and LF becomes one space; empty text becomes NULL; no trimming."""
    return empty_as_null(F.translate(c, "\t\r\n", "   "))
