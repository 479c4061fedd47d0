"""Product analytics over clean lines, and returns read from raw lines.

A return line is a raw line whose invoice number starts with ``C`` and whose
quantity is negative; identical raw copies count once.  Returns are never
netted inside cleaning; these reports set them against clean sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import with_clean
from ledgerline.operators.components import connected_components
from ledgerline.operators.ordering import with_neighbour, with_running_sum
from ledgerline.schema import PRICE_TYPE, RAW_COLUMNS, TOTAL_TYPE
from ledgerline.settings import ensure_checkpoint_dir


def canonical_product_descriptions(clean: DataFrame) -> DataFrame:
    """Per stock code, the description on most clean lines (ties: smallest) and the variant count."""
    per_description = (
        clean.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "description")
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    return per_description.groupBy("stock_code").agg(
        F.min_by("description", F.struct(-F.col("_lines"), F.col("description"))).alias("description"),
        F.count("description").alias("description_count"),
    )


def product_price_changes(clean: DataFrame) -> DataFrame:
    """Sale dates on which a code's lowest price differs from its previous sale date."""
    daily = (
        clean.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", F.to_date("invoice_date").alias("sale_date"))
        .agg(F.min("unit_price").alias("new_price"))
    )
    with_prev = with_neighbour(daily, ["stock_code"], [F.col("sale_date").asc_nulls_first()], ["new_price"])
    return with_prev.filter(F.col("prev_new_price") != F.col("new_price")).select(
        "stock_code", "sale_date", F.col("prev_new_price").alias("previous_price"), "new_price"
    )


def lower_median_price(clean: DataFrame) -> DataFrame:
    """Per stock code, the smallest price p with at least half the code's lines priced <= p.

    Lines are first counted per (code, price), so the per-code window only
    sees the code's distinct prices, however many lines the code has.
    """
    per_price = (
        clean.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code", "unit_price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    by_price = Window.partitionBy("stock_code").orderBy(F.asc_nulls_first("unit_price"))
    cumulative = per_price.withColumn(
        "_cum", F.sum("_n").over(by_price.rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("_total", F.sum("_n").over(Window.partitionBy("stock_code")))
    return (
        cumulative.filter(F.col("_cum") * 2 >= F.col("_total"))
        .groupBy("stock_code")
        .agg(F.min("unit_price").cast(PRICE_TYPE).alias("median_price"))
    )


def price_outliers(clean: DataFrame, factor: int = 3) -> DataFrame:
    """Clean lines priced above factor x or below 1/factor x their code's median price.

    The median table has one row per code; adaptive execution broadcasts it
    when its measured size is small and splits a hot code's partition
    otherwise.
    """
    medians = lower_median_price(clean)
    lines = clean.filter(F.col("stock_code").isNotNull()).select(*RAW_COLUMNS)
    joined = lines.join(medians, "stock_code")
    far = (F.col("unit_price") > F.col("median_price") * factor) | (F.col("unit_price") < F.col("median_price") / factor)
    return joined.filter(far).select(*RAW_COLUMNS, "median_price")


def top_products_per_country(clean: DataFrame, k: int = 5) -> DataFrame:
    """The k stock codes of highest clean revenue in each country (NULL country is a group)."""
    revenue = (
        clean.filter(F.col("stock_code").isNotNull())
        .groupBy("country", "stock_code")
        .agg(F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"))
    )
    w = Window.partitionBy("country").orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("stock_code"))
    return (
        revenue.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("country", F.col("rank").cast("int"), "stock_code", "total_revenue")
    )


def return_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw lines of cancellation invoices with a negative quantity."""
    return (
        raw.select(*RAW_COLUMNS)
        .filter(F.col("invoice_no").startswith("C") & (F.col("quantity") < 0))
        .dropDuplicates()
    )


def _returned_value() -> Column:
    return F.coalesce(
        F.sum(F.when(F.col("unit_price").isNotNull(), -F.col("quantity") * F.col("unit_price"))),
        F.lit(0),
    ).cast(TOTAL_TYPE)


def returns_by_product(raw: DataFrame) -> DataFrame:
    """Returned lines, invoices, units and value per stock code (NULL code is a group)."""
    return return_lines(raw).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.count_distinct("invoice_no").alias("return_invoices"),
        F.sum(-F.col("quantity")).cast("bigint").alias("returned_units"),
        _returned_value().alias("returned_value"),
    )


def _full_outer_on(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join on one key with NULL matching NULL; the key is merged."""
    joined = left.alias("l").join(right.alias("r"), F.col(f"l.{key}").eqNullSafe(F.col(f"r.{key}")), "full")
    return joined.withColumn("_key", F.coalesce(F.col(f"l.{key}"), F.col(f"r.{key}")))


def net_sales_by_product(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Gross sales, returns and net sales per stock code; a missing side counts as zero."""
    gross = clean.groupBy("stock_code").agg(
        F.sum("quantity").cast("bigint").alias("gross_units"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("gross_revenue"),
        F.lit(True).alias("_g"),
    )
    returned = return_lines(raw).groupBy("stock_code").agg(
        F.sum(-F.col("quantity")).cast("bigint").alias("returned_units"),
        _returned_value().alias("returned_value"),
        F.lit(True).alias("_r"),
    )
    j = _full_outer_on(gross, returned, "stock_code")
    zero_units = F.lit(0).cast("bigint")
    zero_money = F.lit(0).cast(TOTAL_TYPE)
    gu = F.coalesce(F.col("gross_units"), zero_units)
    gr = F.coalesce(F.col("gross_revenue"), zero_money)
    ru = F.coalesce(F.col("returned_units"), zero_units)
    rv = F.coalesce(F.col("returned_value"), zero_money)
    return j.select(
        F.col("_key").alias("stock_code"),
        gu.alias("gross_units"),
        gr.alias("gross_revenue"),
        ru.alias("returned_units"),
        rv.alias("returned_value"),
        (gu - ru).cast("bigint").alias("net_units"),
        (gr - rv).cast(TOTAL_TYPE).alias("net_revenue"),
    )


def return_rate_by_country(clean: DataFrame, raw: DataFrame) -> DataFrame:
    """Returned value against clean sold value per country."""
    sold = clean.groupBy("country").agg(F.sum("revenue").cast(TOTAL_TYPE).alias("sold_value"))
    returned = return_lines(raw).groupBy("country").agg(_returned_value().alias("returned_value"))
    j = _full_outer_on(sold, returned, "country")
    sv = F.coalesce(F.col("sold_value"), F.lit(0).cast(TOTAL_TYPE))
    rv = F.coalesce(F.col("returned_value"), F.lit(0).cast(TOTAL_TYPE))
    return j.select(
        F.col("_key").alias("country"),
        sv.alias("sold_value"),
        rv.alias("returned_value"),
        F.when(sv != 0, rv.cast("double") / sv.cast("double")).alias("return_rate"),
    )


def product_abc_classes(clean: DataFrame) -> DataFrame:
    """A, B or C class per stock code from its cumulative share of clean revenue."""
    ensure_checkpoint_dir(clean.sparkSession)
    revenue = (
        clean.filter(F.col("stock_code").isNotNull())
        .groupBy("stock_code")
        .agg(F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"))
        .checkpoint()
    )
    grand = revenue.agg(F.sum("total_revenue")).scalar()
    order = [F.col("total_revenue").desc_nulls_last(), F.col("stock_code").asc_nulls_last()]
    running = with_running_sum(revenue, order, "total_revenue", "_cum")
    share = F.col("_cum").cast("double") / grand.cast("double")
    share_before = (F.col("_cum") - F.col("total_revenue")).cast("double") / grand.cast("double")
    abc = F.when(share_before < 0.8, "A").when(share_before < 0.95, "B").otherwise("C")
    return running.select("stock_code", "total_revenue", share.alias("cumulative_share"), abc.alias("abc_class"))


CANONICAL_PRODUCT_DESCRIPTIONS_SQL = with_clean("""
, c AS (SELECT stock_code, description, count(*) AS n FROM clean WHERE stock_code IS NOT NULL GROUP BY ALL)
SELECT stock_code, arg_min(description, (-n, description)) AS description,
       CAST(count(description) AS BIGINT) AS description_count
FROM c GROUP BY stock_code
""")

PRODUCT_PRICE_CHANGES_SQL = with_clean("""
, d AS (SELECT stock_code, CAST(invoice_date AS DATE) AS sale_date, min(unit_price) AS p
        FROM clean WHERE stock_code IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(p) OVER (PARTITION BY stock_code ORDER BY sale_date) AS pp FROM d)
SELECT stock_code, sale_date, pp AS previous_price, p AS new_price FROM l WHERE pp <> p
""")

PRICE_OUTLIERS_SQL = with_clean("""
, c AS (SELECT stock_code, unit_price, count(*) AS n FROM clean WHERE stock_code IS NOT NULL GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY stock_code ORDER BY unit_price ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY stock_code) AS tot FROM c),
m AS (SELECT stock_code, min(unit_price) AS median_price FROM w WHERE cum * 2 >= tot GROUP BY stock_code)
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       CAST(median_price AS DECIMAL(10,2)) AS median_price
FROM clean JOIN m USING (stock_code)
WHERE unit_price > median_price * 3 OR unit_price < median_price / 3
""")

TOP_PRODUCTS_PER_COUNTRY_SQL = with_clean("""
SELECT country, CAST(rank AS INTEGER) AS rank, stock_code, total_revenue FROM (
  SELECT country, stock_code, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
         row_number() OVER (PARTITION BY country ORDER BY sum(revenue) DESC, stock_code) AS rank
  FROM clean WHERE stock_code IS NOT NULL GROUP BY country, stock_code) t
WHERE rank <= 5
""")

_RETURNS_CTE = """
r AS (SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
      FROM invoice_lines WHERE starts_with(invoice_no, 'C') AND quantity < 0)
"""

RETURNS_BY_PRODUCT_SQL = "WITH " + _RETURNS_CTE + """
SELECT stock_code, CAST(count(*) AS BIGINT) AS return_lines,
       CAST(count(DISTINCT invoice_no) AS BIGINT) AS return_invoices,
       CAST(sum(-quantity) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(-quantity * unit_price), 0) AS DECIMAL(31,2)) AS returned_value
FROM r GROUP BY stock_code
"""

NET_SALES_BY_PRODUCT_SQL = with_clean(", " + _RETURNS_CTE + """
, g AS (SELECT stock_code, sum(quantity) AS gu, sum(revenue) AS gr FROM clean GROUP BY stock_code),
rr AS (SELECT stock_code, sum(-quantity) AS ru, coalesce(sum(-quantity * unit_price), 0) AS rv FROM r GROUP BY stock_code)
SELECT coalesce(g.stock_code, rr.stock_code) AS stock_code,
       CAST(coalesce(gu, 0) AS BIGINT) AS gross_units, CAST(coalesce(gr, 0) AS DECIMAL(31,2)) AS gross_revenue,
       CAST(coalesce(ru, 0) AS BIGINT) AS returned_units, CAST(coalesce(rv, 0) AS DECIMAL(31,2)) AS returned_value,
       CAST(coalesce(gu, 0) - coalesce(ru, 0) AS BIGINT) AS net_units,
       CAST(coalesce(gr, 0) - coalesce(rv, 0) AS DECIMAL(31,2)) AS net_revenue
FROM g FULL OUTER JOIN rr ON g.stock_code IS NOT DISTINCT FROM rr.stock_code
""")

RETURN_RATE_BY_COUNTRY_SQL = with_clean(", " + _RETURNS_CTE + """
, s AS (SELECT country, sum(revenue) AS sv FROM clean GROUP BY country),
rr AS (SELECT country, coalesce(sum(-quantity * unit_price), 0) AS rv FROM r GROUP BY country)
SELECT coalesce(s.country, rr.country) AS country,
       CAST(coalesce(sv, 0) AS DECIMAL(31,2)) AS sold_value, CAST(coalesce(rv, 0) AS DECIMAL(31,2)) AS returned_value,
       CASE WHEN coalesce(sv, 0) <> 0 THEN CAST(coalesce(rv, 0) AS DOUBLE) / CAST(sv AS DOUBLE) END AS return_rate
FROM s FULL OUTER JOIN rr ON s.country IS NOT DISTINCT FROM rr.country
""")

PRODUCT_ABC_CLASSES_SQL = with_clean("""
, p AS (SELECT stock_code, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue FROM clean
        WHERE stock_code IS NOT NULL GROUP BY stock_code),
c AS (SELECT *, sum(total_revenue) OVER (ORDER BY total_revenue DESC, stock_code ROWS UNBOUNDED PRECEDING) AS cum,
             sum(total_revenue) OVER () AS grand FROM p)
SELECT stock_code, total_revenue, CAST(cum AS DOUBLE) / CAST(grand AS DOUBLE) AS cumulative_share,
       CASE WHEN CAST(cum - total_revenue AS DOUBLE) / CAST(grand AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(cum - total_revenue AS DOUBLE) / CAST(grand AS DOUBLE) < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
""")


def _name_key(c: Column) -> Column:
    """Description compared without case, outer spaces or repeated inner spaces."""
    return F.upper(F.regexp_replace(F.trim(c), r"\s+", " "))


def _alike(a: Column, b: Column) -> Column:
    """Whether two words can be one word spelt differently: the longer they are, the more edits may part them.

    Of short ones, only an added ending or swapped letters count: a bag is no tag.
    """
    length, letters = F.greatest(F.length(a), F.length(b)), lambda word: F.array_sort(F.split(word, ""))
    ending = (a.startswith(b) | b.startswith(a)) & (F.levenshtein(a, b) == 1)
    return (a == b) | (F.levenshtein(a, b) * 5 <= length) | (length >= 4) & (ending | (letters(a) == letters(b)))


def _same_name(a: str, b: str) -> Column:
    """Whether two names are alike word by word, or equal but for their spaces."""
    words_a, words_b = F.split(a, " "), F.split(b, " ")
    by_word = F.forall(F.zip_with(words_a, words_b, _alike), lambda alike: alike)
    joined = lambda name: F.replace(F.col(name), F.lit(" "), F.lit(""))
    return F.when(F.size(words_a) == F.size(words_b), by_word).otherwise(joined(a) == joined(b))


def _near_names(keys: DataFrame, max_edits: int) -> DataFrame:
    """Links (a, b) between the nodes of a code's names with equal numbers and at most ``max_edits`` edits between them.

    A name cut into ``max_edits + 1`` pieces keeps one of them whole under so
    many edits, moved by no more places.  So only names that share a piece are
    compared, and no pair is missed.
    """
    parts = max_edits + 1
    size = F.length("_key")
    place = keys.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))

    def piece(length: Column, shift: Column) -> Column:
        start = F.floor(F.col("_part") * length / parts).cast("int")
        end = F.floor((F.col("_part") + 1) * length / parts).cast("int")
        return F.when(start + shift >= 0, F.substring("_key", start + shift + 1, end - start))

    shorter = place.select("stock_code", "_numbers", "_part", size.alias("_size"), piece(size, F.lit(0)).alias("_piece"), F.col("_node").alias("a"), F.col("_key").alias("_key_a"))
    probes = place.withColumn("_size", F.explode(F.sequence(F.greatest(size - max_edits, F.lit(0)), size)))
    probes = probes.withColumn("_shift", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))))
    longer = probes.select("stock_code", "_numbers", "_part", "_size", piece(F.col("_size"), F.col("_shift")).alias("_piece"), F.col("_node").alias("b"), F.col("_key").alias("_key_b"))
    met = shorter.join(longer, ["stock_code", "_numbers", "_part", "_size", "_piece"]).where("a <> b")
    near = (F.levenshtein("_key_a", "_key_b") <= max_edits) & _same_name("_key_a", "_key_b")
    return met.where(near).select("a", "b").distinct()


def description_near_duplicates(raw: DataFrame, max_edits: int = 2) -> DataFrame:
    """Group each stock code's descriptions that differ only by spelling, spacing or case.

    Descriptions are keyed without case or extra spaces.  Within a code, keys
    that hold the same numbers, are at most ``max_edits`` edits apart and alike in
    every word are linked, and linked keys form a group.  Each group's name is its
    description on the most lines (ties: smallest).  Windows here run over one
    code's distinct descriptions, not its lines.
    """
    lines = raw.filter(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
    variants = lines.groupBy("stock_code", "description").agg(F.count(F.lit(1)).alias("_lines"))
    keyed = variants.withColumn("_key", _name_key(F.col("description")))
    keys = keyed.groupBy("stock_code", "_key").agg(F.sum("_lines").alias("_key_lines"))
    # Another number is another product, however alike the rest.
    keys = keys.withColumn("_numbers", F.regexp_replace("_key", "[^0-9]+", " "))
    keys = keys.select("stock_code", "_key", F.trim("_numbers").alias("_numbers"), F.concat_ws("\n", "stock_code", "_key").alias("_node"))
    groups = connected_components(_near_names(keys, max_edits)).withColumnRenamed("node", "_node")
    by_group = Window.partitionBy("stock_code").orderBy(F.coalesce("component", "_node"))
    grouped_keys = keys.join(groups, "_node", "left").select("stock_code", "_key", F.dense_rank().over(by_group).alias("group_no"))
    members = keyed.join(grouped_keys, ["stock_code", "_key"])
    names = members.groupBy("stock_code", "group_no").agg(
        F.min_by("description", F.struct(-F.col("_lines"), F.col("description"))).alias("canonical_description"),
        F.count(F.lit(1)).alias("variant_count"),
    )
    return members.join(names, ["stock_code", "group_no"]).select(
        "stock_code", "description", "group_no", "canonical_description", "variant_count"
    )
