"""Spelling variants: each word's more frequent form that differs by one letter.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  To find them, letters are hashed to a few symbols, which makes words
short strings over a small alphabet.  All strings within one edit of such a
reduced word can then be listed, whatever letters the words are made of.  Joined
with the reduced vocabulary they meet every near word, and some others that only
look alike when reduced; the words as written decide.

A word's form is its most frequent near word (of several the first in
code-point order), if that is frequent enough against it.  Following forms leads
to the word's root.  Counts rise along the way, so it always ends.

A null or empty text has no words.  Repeated rows count each time.  Without
words the result is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import ensure_checkpoint_dir

#: How many symbols the letters are hashed to.  Fewer make more words look alike, more make longer lists of edits.
SYMBOLS = 6
WORD = r"[A-Za-zÀ-ÿ]+"


def words(docs: DataFrame, column: str = "text") -> DataFrame:
    """``docs`` with a row per ``word`` in place of ``column``; only A-Z become lower case."""
    rest = [f"`{c}`" for c in docs.columns if c not in (column, "word")]
    found = docs.select(*rest, F.explode(F.regexp_extract_all(column, F.lit(WORD), F.lit(0))).alias("word"))
    ascii_only = F.octet_length("word") == F.length("word")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return found.withColumn("word", F.when(ascii_only, F.lower("word")).otherwise(F.translate("word", upper, upper.lower())))


def reduced(word: str) -> Column:
    """The word with each letter replaced by one of the symbols."""
    return F.array_join(F.transform(F.split(word, ""), lambda letter: F.pmod(F.xxhash64(letter), F.lit(SYMBOLS)).cast("string")), "")


def within_one_edit(code: str) -> Column:
    """Hashes of all strings that at most one edit makes of a reduced word, each once."""

    def edits(at: Column) -> Column:
        before, own, after = F.substring(code, F.lit(1), at), F.substring(code, at + 1, F.lit(1)), F.substring(code, at + 2, F.length(code))
        new = [F.concat(before, F.lit(str(symbol)), rest) for symbol in range(SYMBOLS) for rest in (after, F.concat(own, after))]
        return F.array(F.concat(before, after), *new)

    listed = F.flatten(F.transform(F.sequence(F.lit(0), F.length(code)), edits))
    return F.array_distinct(F.transform(listed, lambda edited: F.xxhash64(edited)))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of different words of ``vocabulary`` (word, n) that one edit parts."""
    coded = vocabulary.select("word", "n", reduced("word").alias("code"))
    codes = coded.select("code").distinct()
    met = codes.select("code", F.explode(within_one_edit("code")).alias("hash"))
    met = met.join(codes.select(F.xxhash64("code").alias("hash"), F.col("code").alias("near_code")), "hash").select("code", "near_code")
    others = coded.select(F.col("code").alias("near_code"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = coded.select("code", "word").join(met, "code").join(others, "near_code")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n")


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where following forms from each word ends."""
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        # Each step doubles how far a word has been followed.
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        then = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        now = then.select("word", "root")
        if then.where("moved").isEmpty():
            return now


def group_spellings(occurrences: DataFrame, min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word in ``occurrences`` (word) that is long and frequent enough.

    A form has at least ``ratio`` times the word's count.  ``n_near`` counts the near words.
    """
    ensure_checkpoint_dir(occurrences.sparkSession)
    vocabulary = occurrences.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = vocabulary.where(F.col("n") >= min_count).checkpoint()
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), first)
    known = vocabulary.join(near, "word", "left")
    frequent = -F.col("first.less") >= ratio * F.col("n")
    known = known.select(
        "word",
        F.when(frequent, F.col("first.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(frequent, -F.col("first.less")).alias("form_n"),
    ).checkpoint()
    ends = roots(known.where("form is not null"))
    return known.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
