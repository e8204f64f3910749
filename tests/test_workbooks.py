"""Workbooks as a table and as a stream of arriving files.  All cells are made up for the test."""

from __future__ import annotations

import datetime as dt
import zipfile

from ordercast.sources.tables import ORDER_LINE_COLUMNS, read_table
from ordercast.sources.workbooks import ingest_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_workbook(path, rows, shared=()):
    """A workbook of inline texts; a number in ``rows`` is the place of a shared string."""
    def cell(value):
        if isinstance(value, int):
            return f'<c t="s"><v>{value}</v></c>'
        return "<c/>" if value is None else f'<c t="inlineStr"><is><t>{value}</t></is></c>'

    sheet = "".join(f"<row>{''.join(map(cell, row))}</row>" for row in rows)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("xl/workbook.xml", f'<workbook {MAIN} xmlns:r="{RELATIONS}"><sheets><sheet name="a" r:id="r1"/></sheets></workbook>')
        book.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/'
                      'relationships"><Relationship Id="r1" Target="worksheets/sheet1.xml"/></Relationships>')
        book.writestr("xl/worksheets/sheet1.xml", f"<worksheet {MAIN}><sheetData>{sheet}</sheetData></worksheet>")
        if shared:
            book.writestr("xl/sharedStrings.xml", f"<sst {MAIN}>{''.join(f'<si>{s}</si>' for s in shared)}</sst>")


def test_cells_come_without_phonetic_readings(spark, tmp_path):
    shared = ['<t>東京</t><rPh sb="0" eb="2"><t>トウキョウ</t></rPh>', "<r><t>rich </t></r><r><t>text</t></r>"]
    write_workbook(tmp_path / "a.xlsx", [ORDER_LINE_COLUMNS, ["1", "45292", 0, 1, None], ["2"]], shared)
    write_workbook(tmp_path / "empty.XLSX", [])
    got = ingest_workbooks(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == [("1", "45292", "東京", "rich text", None, "a.xlsx"), ("2", None, None, None, None, "a.xlsx")]


def test_quoted_cells_through_the_table_reader(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,b\n"x, ""y""\nz", 1\n')
    assert [tuple(r) for r in read_table(spark, str(tmp_path / "a.csv")).collect()] == [('x, "y"\nz', " 1")]
