"""Alerts on lines that sell below purchase cost, judged as they arrive.

Each batch's new first copies are looked up in the cost table as it stood on
their day of sale, however late they come.  What was found is written under the
batch's number, so a batch that runs again after a stop replaces its own alerts
instead of repeating them; copies sent again are no first copies and raise none.

If files come out of order, a copy may turn up that is earlier than the one
judged.  The line is then judged again, and the newer record counts: it corrects
the alert or, without a loss, withdraws it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import valid_line
from ledgerline.operators.costs import with_unit_cost
from ledgerline.schema import REVENUE_TYPE
from ledgerline.streaming.blocks import BATCH, read_or_none
from ledgerline.streaming.feed import FeedTables

_COLUMNS = ["stock_code", "invoice_date", "quantity", "unit_price", "unit_cost", "loss"]


class BelowCostAlerts:
    """The alerts of a feed's first copies, under one folder; ``costs`` is read anew for each batch."""

    def __init__(self, tables: FeedTables, costs: DataFrame, path: str):
        self.spark, self.costs, self.path = tables.spark, costs, path
        tables.after_merge.append(self.judge)

    def judge(self, batch_id: int, merged: DataFrame, previous: DataFrame | None) -> None:
        """Record the alerts among the lines whose first copy came with this batch."""
        lines = with_unit_cost(merged.where(F.col(BATCH) == batch_id), self.costs)
        below = valid_line() & (F.col("unit_price") < F.col("unit_cost"))
        loss = F.when(below, F.col("quantity") * (F.col("unit_cost") - F.col("unit_price"))).cast(REVENUE_TYPE)
        judged = lines.withColumn("loss", loss).select("line_id", *_COLUMNS)
        records = judged.where("loss is not null")
        if previous is not None:
            withdrawn = judged.where("loss is null").join(previous.select("line_id"), "line_id", "left_semi")
            records = records.union(withdrawn)
        records.write.mode("overwrite").parquet(f"{self.path}/{BATCH}={batch_id}")

    def read(self) -> DataFrame:
        """One row per line sold below cost."""
        records = read_or_none(self.spark, self.path)
        if records is None:
            kinds = "line_id long, stock_code string, invoice_date timestamp_ntz, quantity int, unit_price decimal(10,2), unit_cost decimal(10,2), loss decimal(21,2)"
            return self.spark.createDataFrame([], kinds)
        last = records.groupBy("line_id").agg(F.max_by(F.struct(*_COLUMNS), F.col(BATCH)).alias("last"))
        return last.select("line_id", "last.*").where("loss is not null")
