"""One identity for products that are sold under several stock codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.components import connected_components


def product_master(clean: DataFrame) -> DataFrame:
    """Each stock code's product: codes joined by shared descriptions, directly or through other codes.

    Lines are counted per code and description first; everything after works
    on the catalog.  Each description links its codes to the smallest of them,
    so a description shared by very many codes makes one link per code.
    """
    name = F.upper(F.trim(F.regexp_replace("description", " +", " "))).alias("name")
    names = clean.where("stock_code is not null").groupBy("stock_code", name).agg(F.count("*").alias("lines"))
    named = names.where("name <> ''")
    hubs = named.groupBy("name").agg(F.min("stock_code").alias("b"))
    groups = connected_components(named.join(hubs, "name").select(F.col("stock_code").alias("a"), "b"))
    groups = groups.select(F.col("node").alias("stock_code"), "component")
    codes = names.select("stock_code").distinct().join(groups, "stock_code", "left")
    codes = codes.select("stock_code", F.coalesce("component", "stock_code").alias("product_id"))
    sizes = codes.groupBy("product_id").agg(F.count("*").alias("code_count"))
    lines = named.join(codes, "stock_code").groupBy("product_id", "name").agg(F.sum("lines").alias("lines"))
    best = lines.groupBy("product_id").agg(F.min_by("name", F.struct(-F.col("lines"), "name")).alias("product_name"))
    return codes.join(sizes, "product_id").join(best, "product_id", "left").select("stock_code", "product_id", "code_count", "product_name")
