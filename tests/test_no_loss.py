"""Nothing is lost on replays, unusual files and odd text."""

from __future__ import annotations

import datetime as dt
import io
import zipfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import marts
from ledgerline.schema import RAW_COLUMNS, RAW_SCHEMA
from ledgerline.sources import files as text_files
from ledgerline.sources.tables import read_line_feed
from ledgerline.sources.workbooks import decode_workbook, read_workbook_folder
from ledgerline.streaming import feed as feed_jobs
from ledgerline.streaming.landing import arrival_ranges, export_workbooks
from tests.conftest import data_dir, spark_rows


def test_applying_an_earlier_batch_again_changes_nothing(spark, tmp_path):
    feed = read_line_feed(spark, f"{data_dir('sf0.001')}/line_feed.parquet")
    tables = feed_jobs.latest_copy_tables(spark, str(tmp_path / "tables"))
    parts = arrival_ranges(feed, 3)
    for batch_id, part in enumerate(parts):
        tables.apply(part, batch_id)
    before = spark_rows(feed_jobs.current_clean_lines(tables))
    for batch_id in (0, 1):
        tables.apply(parts[batch_id], batch_id)
    assert spark_rows(feed_jobs.current_clean_lines(tables)) == before


def test_lag_counts_are_exact_when_files_are_read_out_of_order(spark, tmp_path):
    feed = read_line_feed(spark, f"{data_dir('sf0.001')}/line_feed.parquet")
    feed.repartition(6).write.parquet(str(tmp_path / "landing"))
    feed_jobs.run_arrival_lag(spark, str(tmp_path / "landing"), str(tmp_path / "checkpoint"), str(tmp_path / "out"), 1)
    counted = feed_jobs.arrival_lag_stats(spark, str(tmp_path / "out")).agg(F.sum("line_count")).first()[0]
    assert counted == feed.filter("invoice_date is not null").count()


def _plain_workbook() -> bytes:
    """A made-up workbook whose rows and cells carry no positions."""
    space = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    cells = lambda values: "<row>" + "".join(f'<c t="inlineStr"><is><t>{v}</t></is></c>' for v in values) + "</row>"
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {space} xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="r1" Target="worksheets/s.xml"/></Relationships>')
        book.writestr("xl/worksheets/s.xml", f"<worksheet {space}><sheetData>{cells(['invoice_no', 'country'])}{cells(['1', 'X'])}{cells(['2', 'Y'])}</sheetData></worksheet>")
    return out.getvalue()


def test_rows_without_numbers_are_read():
    rows = list(decode_workbook("b.xlsx", _plain_workbook()))
    assert [(r[2], r[3]) for r in rows] == [(2, "1"), (3, "2")]


def test_every_exported_workbook_is_seen(spark, tmp_path):
    names = ["/books/a.xlsx", "x/a.xlsx", "x_a.xlsx", "_hidden.xlsx"]
    files = spark.createDataFrame([(n, bytearray(b"made up")) for n in names], "file_name string, content binary")
    export_workbooks(files, str(tmp_path / "watched"))
    assert read_workbook_folder(spark, str(tmp_path / "watched")).count() == len(names)


def test_mean_is_rounded_once(spark):
    lines = [("c", "1", Decimal("0.00"))] * 1008 + [("c", "1", Decimal("3.98"))]
    clean = spark.createDataFrame(lines, "customer_id string, invoice_no string, revenue decimal(21,2)")
    assert marts.customer_summary(clean).first().avg_item_revenue == Decimal("0.003944")


def test_line_breaks_survive_text_files(spark, tmp_path):
    odd = 'a\nb\r\nc\td "e" \\n \\s \\'
    row = ("1", odd, odd, 1, dt.datetime(2024, 1, 1), Decimal("1.00"), "c", odd)
    rows = spark.createDataFrame([row], RAW_SCHEMA)
    text_files.write_tsv(rows, str(tmp_path / "tsv"))
    assert spark_rows(text_files.load_tsv(spark, str(tmp_path / "tsv"))) == spark_rows(rows.select(*RAW_COLUMNS))
    text_files.write_report_csv(rows, str(tmp_path / "csv"))
    assert spark_rows(text_files.read_report_csv(spark, str(tmp_path / "csv"), RAW_SCHEMA)) == spark_rows(rows)
