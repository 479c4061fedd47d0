"""Grouping near duplicates gathers no table of fingerprints on the driver, however small it is."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from ledgerline.llm import simhash


def _plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_fingerprints_are_joined_without_a_broadcast(spark):
    prints = spark.range(300).select(F.xxhash64("id").alias("fingerprint")).checkpoint()
    docs = spark.range(40).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words of text "), F.col("id") % 7).alias("text"))
    for frame in (simhash.link_fingerprints(prints), simhash.group_fingerprints(prints), simhash.near_duplicate_groups(docs), simhash.keep_one_per_group(docs)):
        plan = _plan(frame)
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
