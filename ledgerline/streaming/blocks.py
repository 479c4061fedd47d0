"""Line tables kept current by replacing whole line-id blocks.

Rows keyed by line id are stored in Parquet partitioned by
``line_block = floor(line_id / block_ids)``.  A micro-batch only reads and
rewrites the blocks it touches (dynamic partition overwrite), so an upsert
costs the size of the touched blocks, not of the table.  Line ids grow with
time, so a batch of recent lines touches few blocks.

Every merge keeps, per line id, the extreme copy in a fixed total order
(arrival time, then quantity, then price, then the other columns), so
applying batches in any split or order, or applying one twice, gives the
same table.  Rows remember the batch that wrote them.  Tables derived row by row
or per block from the merged rows are replaced for the same blocks; each
touched block also gets a marker row so that a block whose derived rows
vanish is still replaced.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_BLOCK = "line_block"
BATCH = "_batch"
PRESENT = "_present"

# Arrival order of copies of one line: time first, then quantity and price.
COPY_ORDER = ["received_at", "quantity", "unit_price"]


def line_block(block_ids: int) -> Column:
    return F.floor(F.col("line_id") / F.lit(block_ids)).cast("long")


def pick_copy(df: DataFrame, prefer: str) -> DataFrame:
    """One row per line id: the first (``min``) or latest (``max``) copy in copy order."""
    rest = [c for c in df.columns if c != "line_id" and c not in COPY_ORDER]
    packed = F.struct(*[F.col(c) for c in COPY_ORDER + rest])
    chosen = F.min(packed) if prefer == "min" else F.max(packed)
    return df.groupBy("line_id").agg(chosen.alias("_row")).select("line_id", *[f"_row.{c}" for c in COPY_ORDER + rest])


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class BlockTable:
    """A Parquet table partitioned on one column and replaced partition by partition.

    The default partition column is ``line_block``; small derived tables
    may use another (a month index, say).
    """

    def __init__(self, spark: SparkSession, path: str, column: str = LINE_BLOCK):
        self.spark = spark
        self.path = path
        self.column = column

    def _raw(self) -> DataFrame | None:
        return read_or_none(self.spark, self.path)

    def read(self) -> DataFrame | None:
        """Current rows (markers removed), or None when nothing was ever written."""
        df = self._raw()
        if df is None:
            return None
        return df.filter(F.col(PRESENT)).drop(PRESENT)

    def read_blocks(self, blocks: list[int]) -> DataFrame | None:
        """Current rows of the listed partitions, or None when none of them exists.

        Only the listed partition folders are listed and read (a brace glob
        with the table root as base path), so the cost of a merge does not
        grow with the number of untouched partitions.
        """
        pattern = f"{self.path}/{self.column}={{{','.join(str(b) for b in blocks)}}}"
        try:
            df = self.spark.read.option("basePath", self.path).parquet(pattern)
        except AnalysisException:
            return None
        return df.filter(F.col(PRESENT)).drop(PRESENT).filter(F.col(self.column).isin(blocks))

    def replace_blocks(self, rows: DataFrame, blocks: list[int]) -> None:
        """Replace the listed partitions with ``rows`` (which must hold the partition column).

        Rows are gathered by partition first, so a partition gets one file, or
        several if it is large, and not one from every task.
        """
        markers = self.spark.createDataFrame([(b, False) for b in blocks], f"{self.column} long, {PRESENT} boolean")
        out = rows.withColumn(PRESENT, F.lit(True)).unionByName(markers, allowMissingColumns=True)
        (
            out.hint("rebalance", self.column)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(self.column)
            .parquet(self.path)
        )


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a staging folder and read it back, cutting its lineage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def merge_copies(
    base: BlockTable,
    batch: DataFrame,
    batch_id: int,
    prefer: str,
    block_ids: int,
    staging: str,
    keep_previous: bool = False,
) -> tuple[DataFrame, list[int], DataFrame | None] | None:
    """Merge one batch of copies into ``base``.

    Returns the merged rows of the touched blocks, the touched blocks, and
    (with ``keep_previous``) the rows the batch's line ids had before.
    """
    incoming = pick_copy(batch, prefer).withColumn(LINE_BLOCK, line_block(block_ids)).withColumn(
        BATCH, F.lit(batch_id).cast("long")
    )
    # A micro-batch can always be recomputed from its source files, so the
    # incoming copies are cached rather than written out.  The list of blocks is
    # no longer than that of the folders that the write below replaces.
    incoming = incoming.persist()
    blocks = sorted(r[0] for r in incoming.select(LINE_BLOCK).distinct().collect())
    if not blocks:
        incoming.unpersist()
        return None
    existing = base.read_blocks(blocks)
    combined = incoming
    previous = None
    if existing is not None:
        existing = existing.select(*incoming.columns)
        combined = existing.unionByName(incoming)
        if keep_previous:
            # Added to what a failed attempt at this batch saved before it replaced the rows.
            replaced = existing.join(incoming.select("line_id"), "line_id", "left_semi")
            replaced.write.mode("append").parquet(f"{staging}/previous/{batch_id}")
            previous = base.spark.read.parquet(f"{staging}/previous/{batch_id}")
    merged = stage(pick_copy(combined, prefer), f"{staging}/merged")
    incoming.unpersist()
    base.replace_blocks(merged, blocks)
    return merged, blocks, previous
