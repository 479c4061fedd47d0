"""Tables that belong together, replaced together.

A release writes each table into a folder of its own.  Readers keep seeing the
old tables until all new ones are complete; then the catalog is pointed at the
new folders.  A run that fails before that changes nothing that anyone reads.

Old folders stay, so that queries which began before the switch can finish.
Their removal is left to whoever runs the storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import ensure_namespace


class Release:
    """New versions of catalog tables under ``root``, unseen until :meth:`switch`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.folder = spark, f"{root}/releases/{uuid.uuid4().hex}"
        self.tables: dict[str, str] = {}

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write an intermediate result once and read it back."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.schema(df.schema).parquet(f"{self.folder}/{name}")

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write the new version of ``table`` and read it back."""
        written = self.stage(df, table)
        self.tables[table] = f"{self.folder}/{table}"
        return written

    def switch(self) -> None:
        """Point the catalog at the new versions."""
        for table, path in self.tables.items():
            ensure_namespace(self.spark, table)
            new = self.spark.read.parquet(path).dtypes
            if self.spark.catalog.tableExists(table) and self.spark.table(table).dtypes == new:
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            else:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
                self.spark.catalog.createTable(table, path=path, source="parquet")
            self.spark.catalog.refreshTable(table)
