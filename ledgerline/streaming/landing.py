"""Landing folders that streaming jobs watch.

``replay_feed`` writes a feed table into a landing folder as a sequence of
files in arrival order, one write per arrival range, the way tills deliver
files; it serves backfills and replays.  ``export_workbooks`` places stored
workbooks as files in a watched folder, each moved into place only when
complete so a file source never sees a partial file.
"""

from __future__ import annotations

import hashlib
import os
import sys
import uuid

import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This module's functions run in executor Python workers, which need not have
# this package installed: ship their code with each task instead of a
# reference to the module.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def arrival_cuts(feed: DataFrame, files: int) -> list:
    """``files - 1`` arrival times splitting the feed into ranges of similar size."""
    if files <= 1:
        return []
    micros = F.unix_micros(F.col("received_at").cast("timestamp"))
    qs = [i / files for i in range(1, files)]
    row = feed.agg(F.percentile_approx(micros, qs, 1000).alias("q")).first()
    cuts = sorted(set(row["q"] or []))
    return cuts


def arrival_ranges(feed: DataFrame, parts: int) -> list[DataFrame]:
    """The feed split into consecutive ranges of arrival of similar size.

    The limits are compared with the stored column itself, so each range's scan
    skips the row groups of the others when the feed is stored in order of arrival.
    """
    at = lambda micros: F.timestamp_micros(F.lit(micros)).cast("timestamp_ntz")
    cuts = arrival_cuts(feed, parts)
    ranges = []
    for lo, hi in zip([None, *cuts], [*cuts, None]):
        part = feed if lo is None else feed.filter(F.col("received_at") >= at(lo))
        ranges.append(part if hi is None else part.filter(F.col("received_at") < at(hi)))
    return ranges


def replay_feed(feed: DataFrame, folder: str, files: int = 8) -> int:
    """Append the feed to ``folder`` as ``files`` arrival-ordered writes; returns the write count.

    Every write holds the lines of one arrival range, so each later write
    only holds later arrivals.
    """
    ranges = arrival_ranges(feed, files)
    for part in ranges:
        part.write.mode("append").parquet(folder)
    return len(ranges)


def _write_files(folder: str):
    def write_partition(rows):
        fs, root = pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + os.path.abspath(folder))
        fs.create_dir(root, recursive=True)
        for row in rows:
            # A hash of the whole path keeps equal names apart; a leading letter keeps Spark from skipping the file.
            name = f"book-{hashlib.sha256(row['file_name'].encode()).hexdigest()[:20]}-{os.path.basename(row['file_name'])}"
            hidden = f"{root}/.{name}.{uuid.uuid4().hex}.tmp"
            with fs.open_output_stream(hidden) as out:
                out.write(row["content"])
            fs.move(hidden, f"{root}/{name}")

    return write_partition


def export_workbooks(files: DataFrame, folder: str) -> None:
    """Write each stored workbook as a file with a name of its own into ``folder``, in parallel."""
    files.select("file_name", "content").foreachPartition(_write_files(folder))
