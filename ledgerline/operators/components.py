"""Connected components of a graph given as a table of links, by alternating star contractions.

Each step points every node's neighbours at the smallest node among them,
first the larger neighbours, then the smaller ones, until every component is
one star around its smallest node.  That takes a few steps even for long
chains.  A node's minimum is aggregated before the shuffle and joined back, so
a node with very many links is split over tasks.  The joins are merges, so that
no table of nodes is gathered on Spark's driver.  Every step is written to the
checkpoint folder, which all executors share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import ensure_checkpoint_dir


def _hang(links: DataFrame) -> DataFrame:
    """Links with the larger node first, none twice."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that the links (a, b) join to another; component is the smallest node."""
    ensure_checkpoint_dir(links.sparkSession)
    links = _hang(links).checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("to"))
        links = both.join(least.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("to"))
        links = _hang(links.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("to").alias("b")).union(least)).checkpoint()
