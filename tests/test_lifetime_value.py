"""Expected spend: its accuracy on held-out days, and made-up customers at the edges."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from ledgerline.operators import lifetime_value
from ledgerline.plans.reports import clean_lines, customer_lifetime_value
from tests.conftest import data_dir


def test_beats_one_amount_for_everybody(spark):
    rows = customer_lifetime_value(spark, data_dir("sf0.1")).collect()
    assert all(r.expected_spend >= 0 for r in rows)
    checked = [(r.held_out_predicted, float(r.held_out_actual)) for r in rows if r.held_out_actual is not None]
    assert len(checked) >= 1000
    mean = sum(a for _, a in checked) / len(checked)
    assert sum((p - a) ** 2 for p, a in checked) < 0.5 * sum((mean - a) ** 2 for _, a in checked)
    tenth = len(checked) // 10
    caught = sum(a for _, a in sorted(checked, reverse=True)[:tenth])
    assert caught >= 0.7 * sum(sorted((a for _, a in checked), reverse=True)[:tenth])


def test_new_and_lapsed_customers(spark):
    day = lambda n: datetime.datetime(2023, 12, 1) - datetime.timedelta(days=n)
    lines = [("old", "1", day(700)), ("old", "2", day(600)), ("steady", "3", day(200)), ("steady", "4", day(100)), ("steady", "5", day(3)), ("new", "6", day(0)), ("", "7", day(0)), ("void", "8", datetime.datetime(1899, 12, 30))]
    rows = [(c, i, d, Decimal("10.00")) for c, i, d in lines]
    clean = spark.createDataFrame(rows, "customer_id string, invoice_no string, invoice_date timestamp_ntz, revenue decimal(21,2)")
    found = {r.customer_id: r for r in lifetime_value.customer_lifetime_value(clean).collect()}
    assert set(found) == {"old", "steady", "new"}
    assert found["new"].held_out_predicted is None and found["new"].held_out_actual is None
    assert found["old"].held_out_actual == 0 and found["steady"].held_out_actual == 10
    assert found["steady"].expected_spend > found["old"].expected_spend >= 0


@pytest.mark.parametrize("folder", ["odd"])
def test_odd_and_empty_lines(spark, folder):
    clean = clean_lines(spark, data_dir(folder))
    assert lifetime_value.customer_lifetime_value(clean).count() > 0
    assert lifetime_value.customer_lifetime_value(clean.limit(0)).count() == 0
