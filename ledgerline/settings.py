"""Where jobs keep the tables and folders they publish.

On a cluster every location must be shared storage.  The work root is the
``spark.ledgerline.workDir`` setting when present, else a folder inside the
session's ``spark.checkpoint.dir`` (the shared folder the cluster names for
lineage cuts), else the session's warehouse.  Nothing here picks a
machine-local temporary folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.ledgerline.workDir"
DATABASE = "ledgerline"
_FREE_SHUFFLES_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    active = spark.sparkContext.getCheckpointDir()
    return active or configured


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one under the work root only when unset."""
    current = _checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    folder = f"{work_root(spark)}/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


@contextmanager
def free_finished_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark drops a query's shuffle files as soon as the query ends.

    For jobs of many checkpointed steps, whose files would otherwise stay until
    the driver happens to collect its garbage.
    """
    before = spark.conf.get(_FREE_SHUFFLES_KEY, None)
    spark.conf.set(_FREE_SHUFFLES_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES_KEY)
        else:
            spark.conf.set(_FREE_SHUFFLES_KEY, before)


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs publish their tables and files."""
    explicit = spark.conf.get(WORK_DIR_KEY, None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint:
        return checkpoint.rstrip("/") + "/ledgerline-work"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/ledgerline-work"


def table_location(spark: SparkSession, table: str) -> str:
    """Storage folder of a published table, by unqualified name."""
    return f"{work_root(spark)}/tables/{table}"


def qualified(table: str) -> str:
    """Catalog name of a published table."""
    return f"{DATABASE}.{table}"
