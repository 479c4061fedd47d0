"""Parquet tables and catalog tables.

Tables are read with their declared schema (never inferred), so a column
selection prunes the Parquet scan and filters push into it.  Writes replace
an external catalog table at a caller-given location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schema import FEED_SCHEMA, RAW_SCHEMA


def table_path(folder: str, name: str) -> str:
    """Location of the Parquet table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table, with its declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_invoice_lines(spark: SparkSession, path: str) -> DataFrame:
    """The typed raw invoice-line table."""
    return read_table(spark, path, RAW_SCHEMA)


def read_line_feed(spark: SparkSession, path: str) -> DataFrame:
    """Invoice lines with their line id and arrival time."""
    return read_table(spark, path, FEED_SCHEMA)


def ensure_namespace(spark: SparkSession, table: str) -> None:
    """Create the namespace of a qualified table name when it is absent."""
    if "." in table:
        namespace = table.rsplit(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")


def replace_table(df: DataFrame, table: str, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace catalog table ``table`` stored at ``path`` with ``df``; returns the table.

    The namespace is created when absent.  The table is external so that a
    rerun can replace it in place, and the read-back is a fresh scan.
    """
    spark = df.sparkSession
    ensure_namespace(spark, table)
    writer = df.write.mode("overwrite").format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return spark.table(table)
