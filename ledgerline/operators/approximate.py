"""Bounded-error summaries and sampling over clean lines.

These answer questions where an estimate with a stated error is worth far
less work than an exact answer: HyperLogLog distinct counts and
Greenwald-Khanna quantiles are mergeable sketches, so each task summarizes
its rows and only small sketches cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import with_clean
from ledgerline.schema import REVENUE_TYPE


def approx_distinct_customers_by_country(clean: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL customer ids per country (the empty id counts)."""
    return clean.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd=relative_sd).cast("bigint").alias("approx_customers")
    )


def approx_revenue_quantiles_by_country(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 25th, 50th and 90th percentiles of line revenue per country.

    Each value is an actual line revenue whose rank is within 1/accuracy of
    the country's line count of the exact rank.
    """
    q = F.percentile_approx("revenue", [0.25, 0.5, 0.9], accuracy)
    return clean.groupBy("country").agg(q.alias("_q")).select(
        "country",
        *[F.col("_q")[i].cast(REVENUE_TYPE).alias(name) for i, name in enumerate(["p25", "p50", "p90"])],
    )


def approx_heavy_hitter_products(clean: DataFrame, support: float = 0.005) -> DataFrame:
    """Stock codes on at least ``support`` of the clean lines with a known code.

    Counting per code is a combinable aggregate, so it already costs one
    partial-aggregated shuffle of (code, count) pairs; the counts returned
    are exact, which is within any stated error.  The line total is a scalar
    subquery, not a join.
    """
    coded = clean.filter(F.col("stock_code").isNotNull())
    n = coded.agg(F.count(F.lit(1))).scalar()
    counts = coded.groupBy("stock_code").agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.filter(F.col("approx_lines") >= F.lit(support) * n)


def stratified_invoice_sample(clean: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Whole (country, invoice) groups of clean lines, each kept with probability ``fraction``.

    The keep decision is a seeded hash of the group key, so it needs no
    shuffle, is independent across groups, and the same seed always gives
    the same sample.
    """
    buckets = 1 << 20
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("country"), F.col("invoice_no"), F.col("country").isNull(),
                             F.col("invoice_no").isNull()), F.lit(buckets))
    return clean.filter(draw < F.lit(int(fraction * buckets)))


APPROX_HEAVY_HITTER_PRODUCTS_SQL = with_clean("""
, c AS (SELECT stock_code, count(*) AS n FROM clean WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT stock_code, CAST(n AS BIGINT) AS approx_lines FROM c
WHERE n >= 0.005 * (SELECT count(*) FROM clean WHERE stock_code IS NOT NULL)
""")
