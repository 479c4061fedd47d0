"""How lines meet by their windows; all lines are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm import line_dedup


def _rows(spark, lines: list[str]):
    return spark.createDataFrame([(line,) for line in lines], "line string").withColumn("hash", F.xxhash64("line"))


def test_lines_of_common_syllables_meet_only_their_near_copies(spark):
    make = random.Random(8)
    syllables = ["the", "an", "tion", "er", "re", "on", "in", "ed", "st", "ou", "th", "ing"]
    word = lambda: "".join(make.choice(syllables) for _ in range(make.randint(1, 3)))
    lines = [" ".join(word() for _ in range(60)) for _ in range(1500)]
    copies = [line[:150] + "#" + line[151:] for line in lines[:100]]
    rows = _rows(spark, lines + copies)
    text = {r.hash: r.line for r in rows.collect()}
    met = line_dedup._meeting_twice(line_dedup._buckets(line_dedup._windows(rows))).collect()
    found = {frozenset((text[r.a], text[r.b])) for r in met}
    assert found >= {frozenset(pair) for pair in zip(lines, copies)} and len(found) < 2 * len(lines)


def test_one_pattern_meets_at_any_length_and_turn(spark):
    rows = _rows(spark, ["-=" * 15, "=-" * 400, "abcdefghij" * 3, "cdefghijab" * 90])
    assert line_dedup.near_lines(rows, 0.8).count() == 2
