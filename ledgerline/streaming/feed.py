"""Streaming jobs over the invoice-line feed.

The feed lands as Parquet files in a folder; each job reads it with the file
stream source and keeps its tables current in ``foreachBatch``:

* first copies (earliest arrival per line id) or latest copies (the
  correction that arrived last) are merged into a base table of line-id
  blocks (see ``blocks``);
* each derived output is a per-block table recomputed for the touched blocks
  only: row-level side outputs, or partial aggregates that the final view
  adds up (sums, maxima, and (group, invoice) pairs for exact order counts);
* arrival-lag percentiles use Spark's own streaming aggregation, whose
  state lives in the query checkpoint.

A stop and restart resumes from the checkpoint; a replayed batch rewrites
exactly what its first attempt wrote, so nothing is lost or counted twice.
Triggers use ``availableNow`` so a run processes everything that has landed
and stops; the same job runs continuously with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.cleaning import valid_line
from ledgerline.operators.ingest import coerce_cells
from ledgerline.operators.ordering import with_neighbour, with_running_sum
from ledgerline.schema import (
    FEED_COLUMNS,
    FEED_SCHEMA,
    MERGED_COLUMNS,
    RAW_COLUMNS,
    RAW_SCHEMA,
    REVENUE_TYPE,
    TOTAL_TYPE,
)
from ledgerline.sources.workbooks import workbook_rows
from ledgerline.streaming.blocks import BATCH, LINE_BLOCK, BlockTable, merge_copies, read_or_none

# Lines arriving this long after their clock hour ends no longer count for it.
LATENESS_ALLOWANCE_HOURS = 2
# Lines of one customer at most this far apart belong to one session.
SESSION_GAP_MINUTES = 30
# Line ids per storage block of the merged tables.
DEFAULT_BLOCK_IDS = 1 << 16
# New files of the feed that one batch takes at most: a batch costs several jobs, however small it is.
FILES_PER_BATCH = 256

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """The landing folder as a stream of feed lines, a bounded number of files per batch."""
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def _run(stream: DataFrame, handler: Callable, checkpoint: str, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def line_revenue() -> F.Column:
    return (F.col("quantity") * F.col("unit_price")).cast(REVENUE_TYPE)


def _hour_window() -> tuple[F.Column, F.Column]:
    start = F.date_trunc("hour", F.col("invoice_date")).cast("timestamp_ntz")
    return start, F.timestamp_add("HOUR", F.lit(1), start)


def _on_time() -> F.Column:
    _, end = _hour_window()
    return F.col("received_at") < F.timestamp_add("HOUR", F.lit(LATENESS_ALLOWANCE_HOURS), end)


# Per-block derived tables, each a function of the merged first copies of the touched blocks.

def country_partials(lines: DataFrame) -> DataFrame:
    return lines.filter(valid_line()).groupBy(LINE_BLOCK, "country").agg(
        F.sum(line_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.max("received_at").alias("last_received_at"),
    )


def hourly_partials(lines: DataFrame) -> DataFrame:
    start, _ = _hour_window()
    return (
        lines.filter(valid_line() & _on_time())
        .groupBy(LINE_BLOCK, start.alias("window_start"), "invoice_no")
        .agg(F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )


def late_lines(lines: DataFrame) -> DataFrame:
    """First copies with a description and positive amounts that are undated or late."""
    _, end = _hour_window()
    qualifies = F.col("description").isNotNull() & (F.col("quantity") > 0) & (F.col("unit_price") > 0)
    reason = F.when(F.col("invoice_date").isNull(), "no_time").when(~_on_time(), "late")
    lateness = F.when(F.col("invoice_date").isNotNull(), F.timestamp_diff("SECOND", end, F.col("received_at")))
    return lines.filter(F.coalesce(qualifies, F.lit(False))).select(
        LINE_BLOCK, "line_id", "invoice_date", "received_at", reason.alias("reason"),
        lateness.cast("bigint").alias("lateness_seconds"),
    ).filter(F.col("reason").isNotNull())


def daily_product_partials(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(valid_line() & F.col("stock_code").isNotNull())
        .groupBy(LINE_BLOCK, F.to_date("invoice_date").alias("sale_date"), "stock_code")
        .agg(F.sum(line_revenue()).alias("revenue"))
    )


def session_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(valid_line() & (F.col("customer_id") != "")).select(
        LINE_BLOCK, "line_id", "customer_id", "invoice_date", "invoice_no", line_revenue().alias("revenue")
    )


class FeedTables:
    """A merged line table and its derived block tables under one folder."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefer: str,
        derived: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
        block_ids: int = DEFAULT_BLOCK_IDS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefer = prefer
        self.block_ids = block_ids
        self.base = BlockTable(spark, f"{self.root}/lines")
        self.derived = {name: (BlockTable(spark, f"{self.root}/{name}"), fn) for name, fn in (derived or {}).items()}
        self.after_merge: list[Callable] = []

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch of feed lines and refresh the derived blocks it touches."""
        result = merge_copies(
            self.base, batch.select(*FEED_COLUMNS), batch_id, self.prefer, self.block_ids, f"{self.root}/_staging",
            keep_previous=bool(self.after_merge),
        )
        if result is None:
            return
        merged, blocks, previous = result
        for table, fn in self.derived.values():
            table.replace_blocks(fn(merged), blocks)
        for hook in self.after_merge:
            hook(batch_id, merged, previous)

    def run_stream(self, landing: str, checkpoint: str, max_files_per_trigger: int = FILES_PER_BATCH) -> None:
        """Process every file that has landed, resuming from ``checkpoint``."""
        _run(read_feed_stream(self.spark, landing, max_files_per_trigger), self.apply, checkpoint)

    def lines(self) -> DataFrame:
        df = self.base.read()
        if df is None:
            return self.spark.createDataFrame([], FEED_SCHEMA)
        return df.select(*FEED_COLUMNS)

    def table(self, name: str, schema: str) -> DataFrame:
        df = self.derived[name][0].read()
        return self.spark.createDataFrame([], schema) if df is None else df


# Derived block tables over first copies, by name.
FIRST_COPY_VIEWS = {
    "country_partials": country_partials,
    "hourly_partials": hourly_partials,
    "late_lines": late_lines,
    "daily_product_partials": daily_product_partials,
    "session_lines": session_lines,
}


def first_copy_tables(
    spark: SparkSession, root: str, views: list[str] | None = None, block_ids: int = DEFAULT_BLOCK_IDS
) -> FeedTables:
    """First copies of each line, with the named derived views (all by default)."""
    names = list(FIRST_COPY_VIEWS) if views is None else views
    return FeedTables(spark, root, "min", {n: FIRST_COPY_VIEWS[n] for n in names}, block_ids)


def latest_copy_tables(spark: SparkSession, root: str, block_ids: int = DEFAULT_BLOCK_IDS) -> FeedTables:
    """Latest copies of each line (corrections win)."""
    return FeedTables(spark, root, "max", {}, block_ids)


# Final views.

def deduplicated_feed(tables: FeedTables) -> DataFrame:
    """One row per line id: its first copy."""
    return tables.lines()


def current_clean_lines(tables: FeedTables) -> DataFrame:
    """Lines whose latest copy is valid, with revenue; invalid latest copies act as deletions."""
    return tables.lines().filter(valid_line()).select(
        *[F.col(c) for c in MERGED_COLUMNS if c != "revenue"], line_revenue().alias("revenue")
    ).select(*MERGED_COLUMNS)


def country_running_totals(tables: FeedTables) -> DataFrame:
    parts = tables.table(
        "country_partials", "line_block long, country string, revenue decimal(38,2), lines long, "
        "last_received_at timestamp_ntz"
    )
    return parts.groupBy("country").agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.max("last_received_at").alias("last_received_at"),
    )


def hourly_revenue(tables: FeedTables) -> DataFrame:
    parts = tables.table(
        "hourly_partials", "line_block long, window_start timestamp_ntz, invoice_no string, "
        "revenue decimal(38,2), lines long"
    )
    return parts.groupBy("window_start").agg(
        F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"),
        F.sum("lines").cast("bigint").alias("line_count"),
        F.count_distinct("invoice_no").alias("order_count"),
    ).select(
        "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
        "total_revenue", "line_count", "order_count",
    )


def late_lines_quarantine(tables: FeedTables) -> DataFrame:
    rows = tables.table(
        "late_lines", "line_block long, line_id long, invoice_date timestamp_ntz, received_at timestamp_ntz, "
        "reason string, lateness_seconds long"
    )
    return rows.select("line_id", "invoice_date", "received_at", "reason", "lateness_seconds")


def daily_top_products(tables: FeedTables, k: int = 3) -> DataFrame:
    parts = tables.table(
        "daily_product_partials", "line_block long, sale_date date, stock_code string, revenue decimal(38,2)"
    )
    totals = parts.groupBy("sale_date", "stock_code").agg(F.sum("revenue").cast(TOTAL_TYPE).alias("total_revenue"))
    w = Window.partitionBy("sale_date").orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("stock_code"))
    return (
        totals.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("sale_date", F.col("rank").cast("int"), "stock_code", "total_revenue")
    )


def customer_sessions(tables: FeedTables, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Sessions of known customers: runs of lines at most ``gap_minutes`` apart.

    Lines at the same time always share a session, so boundaries are found
    on the distinct (customer, time) points: each point is compared with the
    previous one by the range-partitioned neighbour lookup, and a running
    count of session starts in (customer, time) order numbers the sessions.
    A customer with many lines is spread over tasks.  Lines then join their
    point to take its session number.
    """
    lines = tables.table(
        "session_lines", "line_block long, line_id long, customer_id string, invoice_date timestamp_ntz, "
        "invoice_no string, revenue decimal(21,2)"
    )
    points = lines.select("customer_id", "invoice_date").distinct()
    order = [F.col("invoice_date").asc_nulls_first()]
    with_prev = with_neighbour(points, ["customer_id"], order, ["invoice_date"])
    starts = F.when(
        F.col("prev_invoice_date").isNull()
        | (F.col("invoice_date") > F.timestamp_add("MINUTE", F.lit(gap_minutes), F.col("prev_invoice_date"))),
        1,
    ).otherwise(0)
    numbered = with_running_sum(
        with_prev.withColumn("_start", starts),
        [F.col("customer_id").asc_nulls_first()] + order,
        "_start",
        "_session",
    ).select("customer_id", "invoice_date", "_session")
    return lines.join(numbered, ["customer_id", "invoice_date"]).groupBy("_session").agg(
        F.first("customer_id").alias("customer_id"),
        F.min("invoice_date").alias("session_start"),
        F.max("invoice_date").alias("session_end"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("invoice_no").alias("order_count"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
    ).drop("_session")


# Arrival lag: Spark's own streaming aggregation.

def arrival_lag_aggregate(stream: DataFrame, accuracy: int = 10000, watermark: str | None = None) -> DataFrame:
    """Per clock hour of arrival: lines and approximate median and 95th percentile lag.

    Files of a landing folder need not be read in order of arrival, so every
    hour stays open by default: its state is one sketch.  A ``watermark`` drops
    the state of old hours, and with it any line of theirs still to come.
    """
    lag = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("received_at")) / F.lit(1e6)
    arrivals = stream.filter(F.col("invoice_date").isNotNull()).withColumn(
        "_arrival", F.col("received_at").cast("timestamp")
    )
    if watermark:
        arrivals = arrivals.withWatermark("_arrival", watermark)
    return (
        arrivals.groupBy(F.window("_arrival", "1 hour"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.percentile_approx(lag, [0.5, 0.95], accuracy).alias("_q"))
        .select(
            F.col("window.start").cast("timestamp_ntz").alias("hour_start"),
            "line_count",
            F.col("_q")[0].cast("double").alias("p50_lag_seconds"),
            F.col("_q")[1].cast("double").alias("p95_lag_seconds"),
        )
    )


def run_arrival_lag(spark: SparkSession, landing: str, checkpoint: str, out: str, max_files_per_trigger: int = FILES_PER_BATCH):
    """Stream the lag statistics; each batch's updated hours are written under its batch id."""

    def write(updated: DataFrame, batch_id: int) -> None:
        (
            updated.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(out)
        )

    _run(arrival_lag_aggregate(read_feed_stream(spark, landing, max_files_per_trigger)), write, checkpoint, "update")


def arrival_lag_stats(spark: SparkSession, out: str) -> DataFrame:
    """The latest value of every hour written by :func:`run_arrival_lag`."""
    rows = read_or_none(spark, out)
    if rows is None:
        return spark.createDataFrame(
            [], "hour_start timestamp_ntz, line_count long, p50_lag_seconds double, p95_lag_seconds double"
        )
    latest = rows.groupBy("hour_start").agg(
        F.max_by(F.struct("line_count", "p50_lag_seconds", "p95_lag_seconds"), F.col(BATCH)).alias("_v")
    )
    return latest.select("hour_start", "_v.*")


# Workbook folder: each new file decoded once and appended to the raw table.

def run_workbook_folder(
    spark: SparkSession, folder: str, checkpoint: str, raw_table: str, max_files_per_trigger: int = 16
) -> None:
    """Decode each workbook that lands in ``folder`` once and append its rows to ``raw_table``."""
    stream = (
        spark.readStream.schema(BINARY_FILE_SCHEMA)
        .format("binaryFile")
        .option("pathGlobFilter", "*.xlsx")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        files = batch.select(F.col("path").alias("file_name"), "content")
        rows = coerce_cells(workbook_rows(files).select(*RAW_COLUMNS))
        (
            rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(raw_table)
        )

    _run(stream, append, checkpoint)


def streamed_raw_table(spark: SparkSession, raw_table: str) -> DataFrame:
    rows = read_or_none(spark, raw_table)
    if rows is None:
        return spark.createDataFrame([], RAW_SCHEMA)
    return rows.select(*RAW_COLUMNS)
