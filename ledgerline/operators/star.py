"""A star schema over the clean lines: facts with keys into dimension tables.

NULL and the empty string are members of a dimension like any other text.
A member keeps its key from one run to the next; new ones get the next numbers.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ordering import with_global_position

#: Columns of a clean line that make up a member of each dimension.
DIMENSIONS = {"product": ["stock_code", "description"], "customer": ["customer_id"], "country": ["country"]}
MEASURES = ["invoice_no", "invoice_date", "quantity", "unit_price", "revenue"]


def _join(lines: DataFrame, members: DataFrame, columns: list[str], key: str, how: str) -> DataFrame:
    """``lines`` with the ``key`` of the member they name, NULL equal to NULL."""
    other = members.select(F.col(key), *[F.col(c).alias(f"_{c}") for c in columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    return lines.join(other, same, how).select(*lines.columns, key)


def dimension(clean: DataFrame, name: str, previous: DataFrame | None = None) -> DataFrame:
    """One row per member with its key; ``previous`` is the dimension as last published."""
    columns, key = DIMENSIONS[name], f"{name}_key"
    members = clean.select(*columns).distinct()
    order = [F.col(c).asc_nulls_first() for c in columns]
    if previous is None:
        return with_global_position(members, order, key).select(key, *columns)
    members = _join(members, previous, columns, key, "left")
    last = F.coalesce(previous.agg(F.max(key)).scalar(), F.lit(0))
    new = with_global_position(members.where(F.col(key).isNull()).select(*columns), order, "number")
    new = new.select((last + F.col("number")).alias(key), *columns)
    return members.where(F.col(key).isNotNull()).select(key, *columns).union(new)


def _day_key():
    return F.date_format("invoice_date", "yyyyMMdd").cast("bigint")


def date_dimension(clean: DataFrame) -> DataFrame:
    """One row per day with lines; its key is the date as a number."""
    date = F.to_date("invoice_date")
    return clean.select(_day_key().alias("date_key"), date.alias("date"), "year", "month", "day", (F.weekday(date) + 1).alias("weekday")).distinct()


def facts(clean: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """One row per clean line: the keys of its product, customer, country and date, and its figures."""
    for name, columns in DIMENSIONS.items():
        clean = _join(clean, dimensions[name], columns, f"{name}_key", "inner")
    return clean.select(*[f"{name}_key" for name in DIMENSIONS], _day_key().alias("date_key"), *MEASURES)


def lines_of(facts: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """The clean lines again, from the facts and their dimensions."""
    for name in DIMENSIONS:
        facts = facts.join(dimensions[name], f"{name}_key")
    return facts.select(*[c for columns in DIMENSIONS.values() for c in columns], *MEASURES)
