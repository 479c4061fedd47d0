"""Streaming and incremental feed jobs: reference equality, restarts and replays."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import feeds
from ledgerline.sources.tables import read_line_feed, table_path
from ledgerline.streaming import feed as feed_jobs
from ledgerline.streaming.blocks import BlockTable
from ledgerline.streaming.landing import arrival_ranges, replay_feed
from tests.conftest import assert_same_rows, data_dir, duck, spark_rows
from tests.test_plans import plan_of

CASES = [
    (feeds.stream_feed_dedup, feeds.STREAM_FEED_DEDUP_SQL),
    (feeds.stream_upsert_clean_lines, feeds.STREAM_UPSERT_CLEAN_LINES_SQL),
    (feeds.incremental_clean_merge, feeds.INCREMENTAL_CLEAN_MERGE_SQL),
    (feeds.incremental_mart_refresh, feeds.INCREMENTAL_MART_REFRESH_SQL),
    (feeds.stream_country_running_totals, feeds.STREAM_COUNTRY_RUNNING_TOTALS_SQL),
    (feeds.stream_hourly_revenue, feeds.STREAM_HOURLY_REVENUE_SQL),
    (feeds.stream_late_lines_quarantine, feeds.STREAM_LATE_LINES_QUARANTINE_SQL),
    (feeds.stream_daily_top_products, feeds.STREAM_DAILY_TOP_PRODUCTS_SQL),
    (feeds.stream_customer_sessions, feeds.STREAM_CUSTOMER_SESSIONS_SQL),
    (feeds.stream_below_cost_alerts, feeds.STREAM_BELOW_COST_ALERTS_SQL),
]


@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_view_matches_reference(spark, runner, sql):
    source = data_dir("odd")
    assert_same_rows(runner(spark, source), duck(source), sql)


def test_restart_and_replay_give_the_same_tables(spark):
    source = data_dir("sf0.001")
    feed = read_line_feed(spark, table_path(source, "line_feed"))
    root = tempfile.mkdtemp(prefix="feed-restart-")
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    cutoff = feed.agg(F.percentile_approx(F.unix_micros(F.col("received_at").cast("timestamp")), 0.5)).first()[0]
    arrival = F.unix_micros(F.col("received_at").cast("timestamp"))
    tables = feed_jobs.first_copy_tables(spark, os.path.join(root, "tables"), ["country_partials"])
    replay_feed(feed.filter(arrival < cutoff), landing, 2)
    tables.run_stream(landing, checkpoint, max_files_per_trigger=1)
    # Stop, more files land, restart from the same checkpoint.
    replay_feed(feed.filter(arrival >= cutoff), landing, 2)
    tables.run_stream(landing, checkpoint)
    con = duck(source)
    assert_same_rows(feed_jobs.deduplicated_feed(tables), con, feeds.STREAM_FEED_DEDUP_SQL)
    assert_same_rows(feed_jobs.country_running_totals(tables), con, feeds.STREAM_COUNTRY_RUNNING_TOTALS_SQL)
    # Replaying a batch that was already applied changes nothing.
    before = spark_rows(feed_jobs.country_running_totals(tables))
    tables.apply(feed.filter(arrival < cutoff), 0)
    tables.apply(feed.filter(arrival >= cutoff), 1)
    assert spark_rows(feed_jobs.country_running_totals(tables)) == before


def test_merge_is_independent_of_batch_split(spark):
    source = data_dir("odd")
    feed = read_line_feed(spark, table_path(source, "line_feed"))
    con = duck(source)
    for batches in (1, 7):
        root = tempfile.mkdtemp(prefix="merge-split-")
        tables = feed_jobs.latest_copy_tables(spark, root, block_ids=4096)
        for batch_id, part in enumerate(arrival_ranges(feed, batches)):
            tables.apply(part, batch_id)
        assert_same_rows(feed_jobs.current_clean_lines(tables), con, feeds.STREAM_UPSERT_CLEAN_LINES_SQL)


def test_arrival_lag_stats_within_rank_error(spark):
    source = data_dir("sf0.001")
    got = {r.hour_start: r for r in feeds.stream_arrival_lag_stats(spark, source).collect()}
    lags: dict = {}
    rows = duck(source).sql(
        "SELECT date_trunc('hour', received_at), date_diff('microsecond', invoice_date, received_at) / 1e6 "
        "FROM line_feed WHERE invoice_date IS NOT NULL").fetchall()
    for hour, lag in rows:
        lags.setdefault(hour, []).append(lag)
    assert set(got) == set(lags)
    for hour, values in lags.items():
        values.sort()
        n = len(values)
        assert got[hour].line_count == n
        for q, value in [(0.5, got[hour].p50_lag_seconds), (0.95, got[hour].p95_lag_seconds)]:
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_arrival_limits_reach_the_scan(spark):
    feed = read_line_feed(spark, table_path(data_dir("sf0.001"), "line_feed"))
    parts = arrival_ranges(feed, 3)
    assert sum(part.count() for part in parts) == feed.count()
    pushed = [line for line in plan_of(parts[1]).splitlines() if "PushedFilters" in line]
    assert "GreaterThanOrEqual(received_at" in pushed[0] and "LessThan(received_at" in pushed[0]


def test_a_block_gets_one_file_however_many_tasks_write(spark, tmp_path):
    table = BlockTable(spark, str(tmp_path / "lines"))
    rows = spark.range(0, 3000, 1, 12).select(F.col("id").alias("line_id"), (F.col("id") % 3).alias("line_block"))
    table.replace_blocks(rows, [0, 1, 2])
    assert len(list((tmp_path / "lines").glob("*/*.parquet"))) == 3 and table.read().count() == 3000
