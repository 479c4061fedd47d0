"""Large workbooks: memory while decoding, and one task per sheet.  All cells are made up."""

from __future__ import annotations

import io
import tracemalloc
import zipfile

import pytest

from ledgerline.sources import workbooks

SPACE = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _workbook(sheets: int, rows: int) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        names = "".join(f'<sheet name="S{i}" sheetId="{i}" r:id="r{i}"/>' for i in range(sheets))
        book.writestr("xl/workbook.xml", f'<workbook {SPACE} xmlns:r="{REL}"><sheets>{names}</sheets></workbook>')
        targets = "".join(f'<Relationship Id="r{i}" Target="worksheets/s{i}.xml"/>' for i in range(sheets))
        book.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{targets}</Relationships>')
        for i in range(sheets):
            with book.open(f"xl/worksheets/s{i}.xml", "w") as sheet:
                sheet.write(f'<worksheet {SPACE}><sheetData><row><c t="inlineStr"><is><t>invoice_no</t></is></c></row>'.encode())
                for n in range(rows):
                    sheet.write(f"<row><c><v>{n}</v></c></row>".encode())
                sheet.write(b"</sheetData></worksheet>")
    return out.getvalue()


def _peak(rows: int) -> int:
    content = _workbook(1, rows)
    tracemalloc.start()
    assert sum(1 for _ in workbooks.decode_workbook("b", content)) == rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_memory_does_not_grow_with_rows():
    assert _peak(60_000) < _peak(3_000) + 1_000_000


@pytest.mark.parametrize("sheets", [1, 3])
def test_each_sheet_is_decoded_on_its_own(spark, monkeypatch, sheets):
    monkeypatch.setattr(workbooks, "BATCH_ROWS", 7)
    content = _workbook(sheets, 20)
    parts = list(workbooks.split_workbook(content))
    assert len(parts) == sheets
    assert [r for part in parts for r in workbooks.decode_workbook("b", part)] == list(workbooks.decode_workbook("b", content))
    files = spark.createDataFrame([("b", bytearray(content))], "file_name string, content binary")
    found = workbooks.workbook_rows(files, 8).collect()
    assert sorted((r.sheet, int(r.invoice_no)) for r in found) == [(f"S{i}", n) for i in range(sheets) for n in range(20)]
