"""Matched returns against a plain stack per customer and product."""

from __future__ import annotations

import datetime
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerline.operators import returns
from ledgerline.schema import RAW_SCHEMA
from ledgerline.sources.tables import read_invoice_lines, table_path
from tests.conftest import data_dir


def _stacks(rows: list) -> Counter:
    """Units per (customer, product, return, sale), taking returned units off a stack one by one."""
    events = defaultdict(list)
    for r in set(map(tuple, rows)):
        invoice, code, description, quantity, date, price, customer, _ = r
        if code is None or not customer or date is None or quantity is None:
            continue
        if invoice.startswith("C") and quantity < 0:
            events[customer, code].append((date, 1, invoice, quantity))
        elif description is not None and quantity > 0 and price is not None and price > 0:
            events[customer, code].append((date, 0, invoice, quantity))
    out = Counter()
    for pair, own in events.items():
        pile = []
        for _, is_return, invoice, quantity in sorted(own):
            if not is_return:
                pile += [invoice] * quantity
            for _ in range(-quantity if is_return else 0):
                out[(*pair, invoice, pile.pop() if pile else None)] += 1
    return out


def _found(raw) -> dict:
    rows = returns.match_returns_to_sales(raw).collect()
    found = {(r.customer_id, r.stock_code, r.return_invoice, r.sale_invoice): r.units for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.fixture(scope="module")
def made_up(spark):
    """Invented lines: one customer buys most, and many returns fall on the minute of a sale."""
    make = random.Random(4)
    start, rows = datetime.datetime(2023, 1, 1), []
    for i in range(3000):
        back = make.random() < 0.4
        customer, code = make.choice(["hot", "hot", "hot", "b", "c", "", None]), make.choice(["1", "2", None])
        quantity = make.choice([1, 2, 5, 40, 3000 if i % 500 == 0 else 7])
        when = start + datetime.timedelta(minutes=make.randint(0, 900)) if make.random() < 0.98 else None
        rows.append((f"{'C' if back else ''}{make.randint(1, 800)}", code, "LAMP", -quantity if back else quantity, when, Decimal("1.50"), customer, "Home"))
    return rows + rows[:50]


def test_equals_a_stack_of_units(spark, made_up):
    assert _found(spark.createDataFrame(made_up, RAW_SCHEMA)) == _stacks(made_up)


def test_one_huge_return_is_one_piece(spark):
    day = datetime.datetime(2023, 1, 1)
    rows = [("1", "A", "X", 2_000_000_000, day, Decimal(1), "c", "Home"), ("C2", "A", None, -2_000_000_000, day, Decimal(1), "c", "Home"), ("C3", "A", None, -5, day, None, "c", None)]
    assert _found(spark.createDataFrame(rows, RAW_SCHEMA)) == {("c", "A", "C2", "1"): 2_000_000_000, ("c", "A", "C3", None): 5}


def test_real_lines(spark):
    raw = read_invoice_lines(spark, table_path(data_dir("sf0.001"), "invoice_lines"))
    found = _found(raw)
    assert found and found == _stacks(raw.collect())
    assert returns.match_returns_to_sales(raw.limit(0)).count() == 0
