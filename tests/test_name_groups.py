"""Names of a product that differ in spelling are grouped; names with another number are not."""

from __future__ import annotations

from ledgerline.operators.products import description_near_duplicates


def test_numbers_keep_names_apart(spark):
    names = ["SET 3 MUGS", "SET 4 MUGS", "SET 3  MUG", "set 4 mugs", None]
    raw = spark.createDataFrame([("A", name) for name in names], "stock_code string, description string")
    groups: dict[int, set[str]] = {}
    for row in description_near_duplicates(raw).collect():
        groups.setdefault(row.group_no, set()).add(row.description)
    assert sorted(map(sorted, groups.values())) == [["SET 3  MUG", "SET 3 MUGS"], ["SET 4 MUGS", "set 4 mugs"]]


def test_a_name_that_sorts_between_two_variants_does_not_part_them(spark):
    names = ["WHITE HEART LAMP", "HWITE HEART LAMP", "RED CLOCK", "WHITE HEART LAMPS"]
    raw = spark.createDataFrame([("A", name) for name in names], "stock_code string, description string")
    group = {row.description: row.group_no for row in description_near_duplicates(raw).collect()}
    assert group[names[0]] == group[names[1]] == group[names[3]] != group[names[2]]


def test_short_words_that_differ_are_other_products(spark):
    apart = [("TEA", "PEN"), ("RED MUG", "BED MUG"), ("BLUE BAG", "BLUE TAG")]
    alike = [("WHITE HEART LAMP", "HWITE HEART LAMP"), ("TEA POT", "TEAPOT"), ("MUG", "MUGS"), ("CHRISTMAS TREE", "CHRISTMES TREE")]
    rows = [(f"{i}", name) for i, pair in enumerate(apart + alike) for name in pair]
    found: dict[str, set[int]] = {}
    for row in description_near_duplicates(spark.createDataFrame(rows, "stock_code string, description string")).collect():
        found.setdefault(row.stock_code, set()).add(row.group_no)
    assert [len(found[f"{i}"]) for i in range(len(rows) // 2)] == [2] * len(apart) + [1] * len(alike)
