"""Where the clean lines are compared with each other."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerline.operators import marts
from ledgerline.operators.cleaning import clean_lines, quarantine_bad_lines
from ledgerline.sources.tables import read_invoice_lines, table_path
from tests.conftest import data_dir


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_rows_are_compared_only_after_their_one_exchange(spark):
    raw = read_invoice_lines(spark, table_path(data_dir("sf0.001"), "invoice_lines"))
    plan = _plan(clean_lines(raw))
    assert plan.count("Exchange") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange") < plan.index("PushedFilters")


def test_copies_are_counted_after_one_exchange_of_the_lines(spark):
    raw = read_invoice_lines(spark, table_path(data_dir("sf0.001"), "invoice_lines"))
    plan = _plan(quarantine_bad_lines(raw))
    assert plan.count("Exchange") == 2 and "Window" not in plan  # the second one is of surplus copies only
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")


@pytest.mark.parametrize("report, exchanges", [(marts.invoice_summary, 1), (marts.sales_rollup_country_month, 3)])
def test_invoices_are_summed_up_where_their_lines_were_compared(spark, report, exchanges):
    raw = read_invoice_lines(spark, table_path(data_dir("sf0.001"), "invoice_lines"))
    plan = _plan(report(clean_lines(raw)))
    assert plan.count("Exchange") == exchanges
    assert "Expand" not in plan[plan.rindex("Exchange") :] and "hashpartitioning(invoice_no" in plan[plan.rindex("Exchange") :]


@pytest.mark.parametrize("copies", [1, 2, 4, 5, 11])
def test_all_surplus_copies_of_a_line_are_written_back(spark, copies):
    raw = read_invoice_lines(spark, table_path(data_dir("sf0.001"), "invoice_lines"))
    line = clean_lines(raw).select(*raw.columns).limit(1).crossJoin(spark.range(copies)).drop("id")
    reasons = [r.reasons for r in quarantine_bad_lines(line, salt_buckets=4).collect()]
    assert reasons == [["duplicate"]] * (copies - 1)
