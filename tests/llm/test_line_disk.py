"""What finding repeated lines leaves on disk; all lines are made up for the test."""

from __future__ import annotations

import contextlib
import io
import time

from pyspark.sql import functions as F

from ledgerline.llm import line_dedup
from ledgerline.settings import free_finished_shuffles


def _lines(spark):
    rows = spark.range(200).select(F.concat(F.lit("a line made up for number "), F.col("id").cast("string")).alias("line"))
    return rows.withColumn("hash", F.xxhash64("line"))


def test_shuffle_files_go_with_their_query(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    grouped = lambda: spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = blocks.getAllFiles().size()
    with free_finished_shuffles(spark):
        grouped().checkpoint()
    deadline = time.time() + 20  # Spark removes them in the background
    while blocks.getAllFiles().size() > before and time.time() < deadline:
        time.sleep(0.1)
    assert blocks.getAllFiles().size() <= before


def test_keys_are_made_and_exchanged_once(spark):
    keys = line_dedup._keys(_lines(spark), line_dedup.KEYS)
    least = keys.groupBy("key").agg(F.min("hash").alias("low"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            keys.join(least.hint("merge"), "key").where("hash <> low").explain()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.getvalue().count("MapInArrow") == 1 and "ReusedExchange" in plan.getvalue()
