"""Below-cost alerts through stops, replays and files out of order, on made-up lines."""

from __future__ import annotations

import datetime
from decimal import Decimal

from ledgerline.schema import FEED_SCHEMA
from ledgerline.streaming import feed as feed_jobs
from ledgerline.streaming.alerts import BelowCostAlerts

DAY = datetime.datetime(2023, 5, 10, 9)


def _line(line_id, minutes, price, quantity=2, code="A", date=DAY):
    values = {"line_id": line_id, "received_at": DAY + datetime.timedelta(minutes=minutes), "invoice_no": "1", "stock_code": code,
              "description": "LAMP", "quantity": quantity, "invoice_date": date, "unit_price": Decimal(price), "customer_id": None, "country": "Home"}
    return tuple(values[f] for f in FEED_SCHEMA.fieldNames())


def _alerts(spark, folder) -> tuple:
    costs = [("A", datetime.date(2023, 1, 1), Decimal(3)), ("A", datetime.date(2023, 5, 11), Decimal(9)), ("A", datetime.date(2023, 6, 1), None)]
    tables = feed_jobs.first_copy_tables(spark, f"{folder}/tables", [])
    return tables, BelowCostAlerts(tables, spark.createDataFrame(costs, "stock_code string, valid_from date, unit_cost decimal(10,2)"), f"{folder}/alerts")


def _read(alerts) -> dict:
    rows = alerts.read().collect()
    assert len({r.line_id for r in rows}) == len(rows)
    return {r.line_id: r.loss for r in rows}


def test_alerts_neither_get_lost_nor_repeat(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    land = lambda rows: spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    later = DAY + datetime.timedelta(days=40)
    land([_line(1, 0, "2.50"), _line(2, 0, "3.00"), _line(3, 0, "1.00", code="B"), _line(4, 0, "1.00", date=later), _line(5, 9, "1.00")])
    tables, alerts = _alerts(spark, tmp_path)
    tables.run_stream(landing, checkpoint)
    assert _read(alerts) == {1: Decimal("1.00"), 5: Decimal("4.00")}
    # After a stop: the first line again, a late one, an earlier copy of line 5 that was priced right, and one of line 2 that wasn't.
    land([_line(1, 5, "2.50"), _line(6, 90_000, "2.00"), _line(5, 1, "4.00"), _line(2, -5, "1.00")])
    tables, alerts = _alerts(spark, tmp_path)
    tables.run_stream(landing, checkpoint)
    expected = {1: Decimal("1.00"), 2: Decimal("4.00"), 6: Decimal("2.00")}
    assert _read(alerts) == expected
    # A batch that runs again after a failure.
    tables.apply(spark.createDataFrame([_line(6, 90_000, "2.00")], FEED_SCHEMA), 1)
    assert {k: v for k, v in _read(alerts).items() if k == 6} == {6: Decimal("2.00")}


def test_no_lines(spark, tmp_path):
    assert _read(_alerts(spark, tmp_path)[1]) == {}
