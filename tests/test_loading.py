"""Ingest, workbook decoding, staging text, JDBC and report CSV round trips."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from ledgerline.operators import cleaning, ingest, marts
from ledgerline.plans import refresh
from ledgerline.schema import RAW_COLUMNS, SALES_BY_COUNTRY_SCHEMA
from ledgerline.sources import files as text_files
from ledgerline.sources import workbooks
from ledgerline.streaming import feed as feed_jobs
from ledgerline.streaming.landing import export_workbooks
from tests.conftest import assert_same_rows, data_dir, duck

EPOCH = dt.datetime(1899, 12, 30)
SPACE = " \t\n\r\x0b\x0c"


def _number(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    try:
        d = Decimal(t)
    except InvalidOperation:
        return None
    return d if d.is_finite() else None


def expect_date(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    for fmt in ("%Y-%m-%d %H:%M:%S", "%m/%d/%Y %H:%M"):
        try:
            return dt.datetime.strptime(t, fmt)
        except ValueError:
            pass
    d = _number(t)
    if d is None or t.lower() in ("nan", "inf", "-inf", "infinity"):
        return None
    seconds = int((d * 86400).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return EPOCH + dt.timedelta(seconds=seconds)


def expect_int(text):
    d = _number(text)
    if d is None or d != d.to_integral_value() or not (-(2**31) <= d < 2**31):
        return None
    return int(d)


def expect_price(text):
    d = _number(text)
    if d is None:
        return None
    d = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return d if abs(d) < 10**8 else None


def expect_customer(text):
    if text is None:
        return None
    t = text.strip(SPACE)
    if t.lower() in ("nan", "<na>", ""):
        return None
    head, dot, tail = t.partition(".")
    if dot and head.lstrip("+-").isdigit() and set(tail) <= {"0"}:
        return str(int(head))
    return t


def expect_text(text):
    return None if text in (None, "") else text


def expect_description(text):
    if text is None:
        return None
    out = text.replace("\t", " ").replace("\r", " ").replace("\n", " ")
    return out or None


def expected_row(invoice, stock, desc, qty, date, price, cust, country):
    return (
        expect_text(invoice), expect_text(stock), expect_description(desc), expect_int(qty),
        expect_date(date), expect_price(price), expect_customer(cust), expect_text(country),
    )


def test_edge_cells(spark):
    # Made-up cells covering each lenient conversion rule.
    cols = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
            "Extra"]
    rows = [
        ("1", "A", "a\r\nb\tc", "6", "2010-12-01 08:26:00", "2.555", "13085", "Wales", "x"),
        ("2", "B", '7" FRAME, RED', "6.0", "12/1/2010 8:26", "0.001", "13085.0", "Wales", None),
        ("3", "", " outer ", "six", "junk", "1E-3", " 13085 ", "", None),
        ("4", "C", "", "2.5", "", "nan", "nan", "Peru", None),
        ("5", "D", None, "3000000000", "40513.35", "123456789", "<NA>", None, None),
        ("6", "E", "ok", " 7 ", None, "np.float64(1.23)", "AB12", "Peru", None),
    ]
    df = spark.createDataFrame(rows, cols)
    got = [tuple(r) for r in ingest.ingest_rows([df]).orderBy("invoice_no").collect()]
    ts = dt.datetime(2010, 12, 1, 8, 26)
    assert got == [
        ("1", "A", "a  b c", 6, ts, Decimal("2.56"), "13085", "Wales"),
        ("2", "B", '7" FRAME, RED', 6, ts, Decimal("0.00"), "13085", "Wales"),
        ("3", None, " outer ", None, None, Decimal("0.00"), "13085", None),
        ("4", "C", None, None, None, None, None, "Peru"),
        ("5", "D", None, None, dt.datetime(2010, 12, 1, 8, 24), None, None, None),
        ("6", "E", "ok", 7, None, None, "AB12", "Peru"),
    ]


def _cell(ref, value):
    if value is None:
        return ""
    if isinstance(value, (int, float)):
        return f'<c r="{ref}"><v>{value}</v></c>'
    if isinstance(value, tuple):
        return f'<c r="{ref}" t="s"><v>{value[0]}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{value}</t></is></c>'


def make_workbook(sheets: list[tuple[str, list[list]]], shared: list[str]) -> bytes:
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets>' + "".join(
            f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
        ) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                       f'<Relationship Id="rId{i + 1}" Type="{rel}/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}">' + "".join(
            f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        for i, (_, rows) in enumerate(sheets):
            body = ""
            for r, row in enumerate(rows, start=1):
                cells = "".join(_cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(row))
                body += f'<row r="{r}">{cells}</row>'
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml", f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>')
    return buf.getvalue()


def test_report_csv_keeps_text_and_fails_without_parts(spark):
    # Made-up mart rows with quotes, commas, accents and outer spaces.
    rows = [(' Côte "d" , x ', Decimal("1.50"), 1, 1), ("Peru", Decimal("2.00"), 2, 0)]
    df = spark.createDataFrame(rows, SALES_BY_COUNTRY_SCHEMA)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "mart")
    text_files.write_report_csv(df, folder)
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(folder, parts[0]), encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == '"country","total_revenue","total_orders","total_customers"'
    assert lines[1] == '" Côte ""d"" , x ","1.50","1","1"'
    back = text_files.read_report_csv(spark, folder, SALES_BY_COUNTRY_SCHEMA)
    assert Counter(map(tuple, back.collect())) == Counter(rows)
    empty = tempfile.mkdtemp(prefix="csv-empty-")
    with pytest.raises(FileNotFoundError):
        text_files.read_report_csv(spark, empty, SALES_BY_COUNTRY_SCHEMA)


@pytest.mark.parametrize("runner,sql", [
    (refresh.clean_invoice_lines, refresh.CLEAN_INVOICE_LINES_SQL),
    (refresh.partitioned_clean_write, refresh.PARTITIONED_CLEAN_WRITE_SQL),
    (refresh.publish_marts_job, refresh.PUBLISH_MARTS_SQL),
    (refresh.chart_series, refresh.CHART_SERIES_SQL),
    (refresh.quarantine_bad_lines, cleaning.QUARANTINE_BAD_LINES_SQL),
], ids=["clean_invoice_lines", "partitioned_clean_write", "publish_marts", "chart_series", "quarantine_bad_lines"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_publishing_jobs(spark, folder, runner, sql):
    source = data_dir(folder)
    assert_same_rows(runner(spark, source), duck(source), sql)


def test_cleaning_run_counts_are_recorded(spark):
    source = data_dir("odd")
    refresh.clean_invoice_lines(spark, source)
    row = spark.table("ledgerline.cleaning_runs").first()
    expected = duck(source).sql(cleaning.CLEANING_REPORT_SQL).fetchall()[0]
    assert (row.raw_count, row.clean_count, row.removed_count) == tuple(expected)


def _books(spark, count: int):
    header = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    files = []
    for b in range(count):
        rows = [header] + [[f"{b}{r:03d}", "A1", f"ITEM {r}", r + 1, 44927.5 + r, "1.25", 20000 + b, "Wales"]
                           for r in range(1, 6)]
        files.append((f"store/b{b}.xlsx", dt.datetime(2024, 1, 1), bytearray(make_workbook([("S", rows)], []))))
    return spark.createDataFrame(files, "file_name string, modified_at timestamp_ntz, content binary")


def test_many_workbooks_decode_in_parallel(spark):
    files = _books(spark, 7)
    decoded = workbooks.workbook_rows(files, partitions=3)
    rows = decoded.collect()
    assert len(rows) == 35
    assert {r.source_file for r in rows} == {f"store/b{b}.xlsx" for b in range(7)}


def test_workbook_folder_stream_restarts_without_repeats(spark):
    root = tempfile.mkdtemp(prefix="wb-stream-")
    inbox, checkpoint, table = (os.path.join(root, p) for p in ("inbox", "checkpoint", "raw"))
    files = _books(spark, 6)
    export_workbooks(files.filter("file_name < 'store/b3'"), inbox)
    feed_jobs.run_workbook_folder(spark, inbox, checkpoint, table, max_files_per_trigger=2)
    first = feed_jobs.streamed_raw_table(spark, table).count()
    # Stop, more workbooks land, restart from the same checkpoint.
    export_workbooks(files.filter("file_name >= 'store/b3'"), inbox)
    feed_jobs.run_workbook_folder(spark, inbox, checkpoint, table, max_files_per_trigger=2)
    streamed = feed_jobs.streamed_raw_table(spark, table)
    assert first == 15
    assert Counter(map(tuple, streamed.collect())) == Counter(
        map(tuple, ingest.coerce_cells(workbooks.workbook_rows(files).select(*RAW_COLUMNS)).collect()))
