"""Physical plans: pushdown, pruning, one scan for the profile, no Python in the reports."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ledgerline.plans import reports
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_cleaning_filters_reach_the_scan(spark):
    plan = plan_of(reports.clean_lines(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(quantity), IsNotNull(unit_price), GreaterThan(quantity,0)" in plan


def test_profile_scans_the_table_once(spark):
    plan = plan_of(reports.profile_raw(spark, data_dir("sf0.001")))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.MULTILINE)) == 1


def test_column_pruning(spark):
    plan = plan_of(reports.customer_country_conflicts(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<customer_id:string,country:string>" in plan


def test_top_k_is_limited_before_the_shuffle(spark):
    plan = plan_of(reports.top_customers_per_month(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
