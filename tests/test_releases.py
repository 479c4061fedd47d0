"""Tables replaced together: what readers see when a run fails, and keys that stay."""

from __future__ import annotations

from collections import Counter

import pytest

from ledgerline import settings
from ledgerline.operators import cleaning, star
from ledgerline.plans import refresh
from ledgerline.plans.reports import clean_lines
from ledgerline.schema import MART_NAMES
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows

REFRESHED = ["raw_invoice_lines", "raw_profile", "clean_invoice_lines", *MART_NAMES, "chart_series"]


@pytest.mark.parametrize("stage", ["profile_report", "clean_lines", "hourly_sales", "chart_series_from_csv"])
def test_a_failing_stage_leaves_all_tables(spark, monkeypatch, stage):
    refresh.run_full_refresh(spark, data_dir("sf0.001"))
    before = {name: spark_rows(spark.table(settings.qualified(name))) for name in REFRESHED}

    def fail(*_):
        raise RuntimeError(stage)

    if stage == "hourly_sales":
        monkeypatch.setitem(refresh.marts.MARTS, stage, fail)
    else:
        owner = {"profile_report": refresh.profiling, "clean_lines": refresh.cleaning}.get(stage, refresh)
        monkeypatch.setattr(owner, stage, fail)
    with pytest.raises(RuntimeError, match=stage):
        refresh.run_full_refresh(spark, data_dir("odd"))
    assert {name: spark_rows(spark.table(settings.qualified(name))) for name in REFRESHED} == before


def _dimensions(spark) -> dict:
    return {name: spark.table(settings.qualified(f"dim_{name}")) for name in star.DIMENSIONS}


def test_star_schema_gives_back_the_clean_lines(spark):
    keys = {}
    for folder in ("sf0.001", "odd"):
        source = data_dir(folder)
        assert_same_rows(refresh.publish_star_schema(spark, source), duck(source), refresh.PUBLISH_STAR_SCHEMA_SQL)
        again = star.lines_of(spark.table(settings.qualified("fact_sales")), _dimensions(spark))
        assert spark_rows(again) == spark_rows(clean_lines(spark, source).select(*again.columns))
        for name, table in _dimensions(spark).items():
            rows = [tuple(r) for r in table.collect()]
            assert max(Counter(r[0] for r in rows).values()) == 1 and None not in {r[0] for r in rows}
            # A member of both folders has one key.
            known = keys.setdefault(name, {})
            assert all(known.get(r[1:], r[0]) == r[0] for r in rows)
            assert folder == "sf0.001" or known.keys() & {r[1:] for r in rows}
            known.update({r[1:]: r[0] for r in rows})


def test_null_and_empty_text_are_members_of_their_own(spark):
    rows = spark.createDataFrame([(None,), ("",), ("Home",), ("Home",)], "country string")
    found = {r.country: r.country_key for r in star.dimension(rows, "country").collect()}
    assert len(found) == 3 and len(set(found.values())) == 3
