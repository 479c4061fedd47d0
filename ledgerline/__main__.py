"""Run one job from the command line and print or save its result.

    python -m ledgerline sales_by_country /data/retail
    python -m ledgerline run_full_refresh /data/retail --work-dir s3a://bucket/ledgerline
    python -m ledgerline publish_marts /data/retail --output /data/out/publish_counts

The source folder holds one ``<table>.parquet`` per source table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from ledgerline.plans import feeds, loading, refresh, reports


def jobs() -> dict:
    """Every runnable job by name."""
    found = {}
    for module in (reports, loading, refresh, feeds):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "source_dir"):
                    found[name] = fn
    found["publish_marts"] = refresh.publish_marts_job
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("source_dir")
    parser.add_argument("--work-dir", help="shared folder for published tables (spark.ledgerline.workDir)")
    parser.add_argument("--output", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"ledgerline-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.work_dir:
        builder = builder.config("spark.ledgerline.workDir", args.work_dir)
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
