"""Spark jobs for invoice-line sales data.

The package loads invoice lines from workbooks, delimited text, relational
tables and Parquet into one typed schema, profiles their quality, cleans them
and computes exact revenue marts, customer and product analytics, chart
series and streaming views over a live line feed.  Every job is a
``DataFrame -> DataFrame`` function planned by Catalyst; I/O lives in
``ledgerline.sources`` and composite runs in ``ledgerline.plans``.
"""

__all__ = ["schema"]
