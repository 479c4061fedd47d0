"""Fuzzy line deduplication over a whole corpus.

Lines that are equal or nearly equal anywhere in the corpus form a group, of
which one line stays: the first by document and position.

1. Each line gets keys: hashes of its sixteen-byte windows, of which a share is drawn by
   hash, about twelve from a line of any length.  Near copies draw mostly the same ones.
   The least hash of the first windows is always drawn and counts twice, so that lines
   of one repeated pattern meet too.
2. Lines with a common key meet in a bucket.  Those in small buckets are all compared,
   those in crowded ones with the bucket's least line.  Pairs that can't have two keys
   in common are left out.  Only the texts of lines that met another are fetched.
3. A pair is linked if the exact Jaccard similarity of all its five-character
   shingles reaches the threshold.  Pairs whose numbers of shingles rule that out
   are dropped before.
4. Where lines of a crowded bucket are not joined to its least one, such as different
   lines around one passage, all of its lines get MinHash keys from the hashes of their
   shingles.  The hashes, in order, form a ring; a key is a run of neighbours on it
   after a fixed point.  Two lines share a run as often as their shingles agree.  Where
   many meet again, they get more and longer keys, over freshly mixed hashes.
5. Connected components of the links are the groups.

Spark groups, joins and exchanges; only the work on shingles runs in Python, on
Arrow batches, since built-in functions take many times as long for it.

Lines under ``min_chars`` characters (headings, single words) repeat by chance
and always stay.  Null texts stay null.  Rows with equal id and text count as
one document and keep the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.line_shingles import add_sizes, keys_of, similar
from ledgerline.operators.components import connected_components
from ledgerline.settings import ensure_checkpoint_dir, free_finished_shuffles

#: Bytes in a window, and windows drawn from each line.
WINDOW, DRAWN = 16, 12
#: Rings, keys from each and hashes in a key: for lines that met many others, and for the crowds among these.
#: The first misses fewer than one pair in seventy at a similarity of 0.8.
KEYS, LONGER = (1, 16, 4), (8, 6, 8)
#: Buckets of up to so many lines are compared in full.
CROWD = 16


def _document(docs: DataFrame) -> Column:
    return F.xxhash64(docs["doc_id"], docs["text"])


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(document, position, hash, line) of each line long enough to compare."""
    rows = docs.select(_document(docs).alias("document"), F.posexplode(F.split(docs["text"], "\n")).alias("position", "line"))
    return rows.where(F.length("line") >= min_chars).withColumn("hash", F.xxhash64("line"))


def _pairs(rows: DataFrame) -> DataFrame:
    """Pairs (a, b) of different hashes, the smaller first, each once."""
    return rows.where("hash <> other").select(F.least("hash", "other").alias("a"), F.greatest("hash", "other").alias("b")).distinct()


def _verified(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose lines are similar enough."""
    # Both joins read the lines alike, so that Spark exchanges them once.
    a, b = (lines.select("hash", "line").alias(name) for name in ("of_a", "of_b"))
    texts = pairs.join(a, F.col("a") == F.col("of_a.hash")).join(b, F.col("b") == F.col("of_b.hash"))
    texts = texts.select("a", "b", F.col("of_a.line").alias("line_a"), F.col("of_b.line").alias("line_b"))
    return texts.mapInArrow(similar(threshold), "a bigint, b bigint")


def _keys(lines: DataFrame, bands: tuple[int, int, int]) -> DataFrame:
    """(hash, key) of each line's keys."""
    keys = lines.select("hash", "line").mapInArrow(keys_of(*bands), "hash bigint, key bigint")
    # Counting the keys and joining them share this exchange, and so one pass over the lines.  Spark would add the
    # filter, which drops nothing, to one of the two only, and then exchange twice.
    return keys.where("hash is not null and key is not null").repartition("key")


def _windows(lines: DataFrame) -> DataFrame:
    """(hash, key) of the windows drawn from each line, each once."""
    window = lambda place: F.xxhash64(F.substring("bytes", place, F.lit(WINDOW)))
    lines = lines.select("hash", F.col("line").cast("binary").alias("bytes"))
    count = F.greatest(F.octet_length("bytes") - (WINDOW - 1), F.lit(1))
    # Enough first windows for every turn of a pattern as long as a window.
    least = F.least(*[F.when(count >= i, window(F.lit(i))) for i in range(1, WINDOW + 1)])
    first = lines.select("hash", least.alias("key")).select("hash", F.explode(F.array("key", F.bitwise_not("key"))).alias("key"))

    rows = lines.select("hash", "bytes", F.explode(F.sequence(F.lit(1), count)).alias("place"))
    rows = rows.select("hash", count.alias("windows"), window(F.col("place")).alias("key"))
    drawn = rows.where(F.shiftrightunsigned("key", 33) * F.col("windows") < DRAWN << 31).select("hash", "key")
    # As in _keys, the filter keeps this to one exchange.
    return first.union(drawn).where("hash is not null and key is not null").repartition("key").distinct()


def _buckets(keys: DataFrame) -> DataFrame:
    """(key, hash, n, low) of lines that share a key with others; ``n`` counts them, ``low`` is the least."""
    shared = keys.groupBy("key").agg(F.count("*").alias("n"), F.min("hash").alias("low")).where("n > 1")
    return keys.join(shared, "key").checkpoint()


def _all_pairs(buckets: DataFrame) -> DataFrame:
    """All pairs within the buckets that aren't crowded."""
    met = buckets.where(F.col("n") <= CROWD).groupBy("key").agg(F.collect_list("hash").alias("met"))
    return _pairs(met.select(F.explode("met").alias("hash"), "met").select("hash", F.explode("met").alias("other")).where("hash < other"))


def link_lines(lines: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join the hashes of near equal lines; ``lines`` holds (hash, line), each once."""
    buckets = _buckets(_keys(lines, KEYS))
    pairs = _all_pairs(buckets)
    crowd = buckets.where(F.col("n") > CROWD).select("hash").distinct()
    if crowd.isEmpty():
        return _verified(pairs, lines, threshold)
    buckets = _buckets(_keys(lines.join(crowd, "hash"), LONGER))
    crowded = buckets.where(F.col("n") > CROWD).select("key", "hash", "low")
    pairs = pairs.union(_all_pairs(buckets)).union(_pairs(crowded.withColumnRenamed("low", "other"))).distinct()
    links = _verified(pairs, lines, threshold).checkpoint()
    if crowded.isEmpty():
        return links
    groups = connected_components(links).checkpoint()
    own = groups.select(F.col("node").alias("hash"), F.col("component").alias("own"))
    least = groups.select(F.col("node").alias("low"), F.col("component").alias("least"))
    apart = crowded.join(own, "hash", "left").join(least, "low", "left").where(F.coalesce("own", "hash") != F.coalesce("least", "low"))
    rest = apart.select("key", "hash").join(crowded.select("key", F.col("hash").alias("other")), "key")
    return links.union(_verified(_pairs(rest).join(pairs, ["a", "b"], "left_anti"), lines, threshold))


def _fetched(lines: DataFrame, wanted: DataFrame) -> DataFrame:
    """(hash, line, size) of the ``wanted`` hashes, each once; ``size`` is the number of distinct shingles."""
    found = lines.select("hash", "line").join(wanted, "hash", "left_semi").dropDuplicates(["hash"])
    return found.mapInArrow(add_sizes, "hash bigint, line string, size bigint").checkpoint()


def _fitting(pairs: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose numbers of shingles allow the similarity."""
    size = lambda name: lines.select(F.col("hash").alias(name), F.col("size").alias(f"size_{name}"))
    both = pairs.join(size("a"), "a").join(size("b"), "b")
    return both.where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b")).select("a", "b")


def _meeting_twice(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) that met and may have two keys in common, counting all of their keys that are crowded."""
    small = buckets.where(F.col("n") <= CROWD).groupBy("key").agg(F.collect_list("hash").alias("met"))
    small = small.select(F.explode("met").alias("a"), "met").select("a", F.explode("met").alias("b")).where("a < b")
    crowded = buckets.where(F.col("n") > CROWD)
    pairs = small.union(crowded.where("low < hash").select("low", "hash")).groupBy("a", "b").agg(F.count("*").alias("common"))
    more = crowded.groupBy("hash").agg(F.count("*").alias("more"))
    for side in "a", "b":
        pairs = pairs.join(more.select(F.col("hash").alias(side), F.col("more").alias(f"more_{side}")), side, "left")
    rest = F.least(F.coalesce("more_a", F.lit(0)), F.coalesce("more_b", F.lit(0)))
    return pairs.where(F.col("common") + rest >= 2).select("a", "b")


def near_lines(lines: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) that join the hashes of near equal lines; ``lines`` holds (hash, line), repeated lines too."""
    buckets = _buckets(_windows(lines))
    pairs = _meeting_twice(buckets).checkpoint()
    crowded = buckets.where(F.col("n") > CROWD).select("key", "hash", "low")
    texts = _fetched(lines, pairs.select(F.explode(F.array("a", "b")).alias("hash")).union(crowded.select("hash")).distinct())
    links = _verified(_fitting(pairs, texts, threshold), texts, threshold).checkpoint()
    if crowded.isEmpty():
        return links

    groups = connected_components(links).checkpoint()
    own = groups.select(F.col("node").alias("hash"), F.col("component").alias("own"))
    least = groups.select(F.col("node").alias("low"), F.col("component").alias("least"))
    apart = crowded.join(own, "hash", "left").join(least, "low", "left").where(F.coalesce("own", "hash") != F.coalesce("least", "low"))
    crowd = crowded.join(apart.select("key").distinct(), "key").select("hash").distinct()
    return links.union(link_lines(texts.select("hash", "line").join(crowd, "hash").checkpoint(), threshold))


def repeated_lines(docs: DataFrame, threshold: float = 0.8, min_chars: int = 20) -> DataFrame:
    """(document, positions): the lines of each document that repeat one kept elsewhere."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _lines(docs, min_chars)
    with free_finished_shuffles(docs.sparkSession):
        groups = connected_components(near_lines(lines, threshold)).checkpoint()
    groups = groups.select(F.col("node").alias("hash"), F.col("component").alias("group"))
    # One number that orders by document, then position: numbers are aggregated without sorting.
    place = F.col("document").cast("decimal(20,0)") * F.lit(10**10).cast("decimal(11,0)") + F.col("position")
    places = lines.select("hash", "document", "position", place.alias("place"))
    firsts = places.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    firsts = firsts.join(groups, "hash", "left")
    kept = firsts.where("group is not null").groupBy("group").agg(F.min("first").alias("kept"))
    kept = firsts.join(kept, "group", "left").where("n > 1 or group is not null").select("hash", F.coalesce("kept", "first").alias("kept"))
    dropped = places.join(kept, "hash").where("place <> kept")
    return dropped.groupBy("document").agg(F.collect_set("position").alias("positions"))


def dedup_lines(docs: DataFrame, threshold: float = 0.8, min_chars: int = 20, removed: str = "n_removed_lines") -> DataFrame:
    """``docs`` (doc_id, text and any others) without repeated lines, and how many each text lost."""
    drops = repeated_lines(docs, threshold, min_chars).select(F.col("document").alias("_document"), F.col("positions").alias("_positions"))
    rows = docs.withColumn("_document", _document(docs)).join(drops, "_document", "left")
    left = F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_positions", i))
    text = F.when(F.col("_positions").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != removed]
    return rows.select(*columns, F.greatest(F.size("_positions"), F.lit(0)).cast("bigint").alias(removed))


def keep_new_text(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines; a text of which nothing but white space is left goes."""
    out = dedup_lines(docs, removed="_removed_lines")
    return out.where((F.col("_removed_lines") == 0) | F.col("text").rlike(r"\S")).select(*[f"`{c}`" for c in docs.columns])
