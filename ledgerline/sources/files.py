"""Delimited-text staging files and single-file report CSVs.

Staging text is tab-separated with one header line and NULL as an empty
field; loading reads it back with the declared raw schema.  Line breaks inside
a field are written as ``\\n`` and ``\\r``, and a backslash as ``\\s``, so that
each row is one line and large files stay splittable.  Report CSVs
quote every field and double inner quotes.  Both keep outer spaces (Spark's
CSV writer trims them unless told otherwise).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import RAW_SCHEMA

_KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_TEXT = {"header": "true", "quote": '"', "escape": '"', **_KEEP_SPACES}


_ESCAPES = [("\\", "\\s"), ("\n", "\\n"), ("\r", "\\r")]


def _each_text(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Replace the first of each pair by the second in every text column, in order."""

    def replaced(name: str):
        out = F.col(f"`{name}`")
        for old, new in pairs:
            out = F.replace(out, F.lit(old), F.lit(new))
        return out.alias(name)

    return df.select(*[replaced(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema])


def write_tsv(df: DataFrame, path: str) -> None:
    """Replace ``path`` with tab-separated text: header line, NULL and '' as empty fields."""
    _each_text(df, _ESCAPES).write.mode("overwrite").options(sep="\t", nullValue="", emptyValue="", **_TEXT).csv(path)


def load_tsv(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """Tab-separated text with a header, typed by ``schema``; empty fields load as NULL."""
    rows = spark.read.schema(schema).options(sep="\t", nullValue="", mode="FAILFAST", **_TEXT).csv(path)
    return _each_text(rows, [(new, old) for old, new in reversed(_ESCAPES)])


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Replace folder ``path`` with the rows of ``df`` as quoted CSV, in ``df``'s order.

    With ``single_file`` the sorted partitions are read in order by one
    writer task, so the folder holds exactly one part file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(quoteAll="true", **_TEXT).csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every part file of a report CSV folder with its declared schema.

    Raises ``FileNotFoundError`` when the folder holds no part file, since
    Spark would otherwise read an empty folder as zero rows.
    """
    df = spark.read.schema(schema).options(mode="FAILFAST", multiLine="true", lineSep="\n", **_TEXT).csv(path)
    if not df.inputFiles():
        raise FileNotFoundError(f"no part file in report folder {path}")
    return df
