"""The workbook reader on a small spreadsheet written here (made-up figures)."""

import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from zonal.sources.census import silver_census, workbook_scan
from zonal.sources.workbook import read_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _sheet(rows):
    xml = [f'<worksheet {NS}><sheetData>']
    for r, cells in rows:
        xml.append(f'<row r="{r}">' + "".join(cells) + "</row>")
    xml.append("</sheetData></worksheet>")
    return "".join(xml)


def write_workbook(path):
    shared = ["Districte", "Població 2024", " 1. Nucli Antic", "Nota: provisional"]
    sst = (f'<sst {NS}>' + "".join(f"<si><t xml:space=\"preserve\">{s}</t></si>" for s in shared[:3])
           + '<si><r><t>Nota: </t></r><r><t>provisional</t></r></si></sst>')
    six = _sheet([
        (1, ['<c r="A1" t="inlineStr"><is><t>Taula 6</t></is></c>']),
        (4, ['<c r="A4" t="s"><v>0</v></c>', '<c r="C4" t="s"><v>1</v></c>']),
        (5, ['<c r="A5" t="s"><v>2</v></c>', '<c r="B5"><v>1300.5</v></c>', '<c r="C5"><v>131867</v></c>',
             '<c r="F5" t="str"><v>4.12%</v></c>', '<c r="H5"><v>7</v></c>', '<c r="J5"><v>99</v></c>']),
        (6, ['<c r="A6" t="s"><v>3</v></c>']),
    ])
    other = _sheet([(1, ['<c r="A1" t="inlineStr"><is><t>other</t></is></c>'])])
    workbook = (f'<workbook {NS} {RNS}><sheets>'
                '<sheet name="1" sheetId="1" r:id="rId1"/><sheet name="6" sheetId="2" r:id="rId2"/>'
                '</sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
            '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/sharedStrings.xml", sst)
        z.writestr("xl/worksheets/sheet1.xml", other)
        z.writestr("xl/worksheets/sheet2.xml", six)


def test_read_workbooks_places_cells_and_keeps_empty_rows(spark):
    folder = tempfile.mkdtemp(prefix="xlsx-")
    write_workbook(os.path.join(folder, "padro_test.xlsx"))
    cells = read_workbooks(spark, folder)
    rows = {(r.sheet, r.row_num): r for r in cells.collect()}
    assert rows[("1", 0)].sheet_pos == 0 and rows[("6", 0)].sheet_pos == 1
    assert [rows[("6", i)].c1 for i in range(6)] == [
        "Taula 6", None, None, "Districte", " 1. Nucli Antic", "Nota: provisional"]
    r = rows[("6", 4)]
    assert (r.c2, r.c3, r.c6, r.c8) == ("1300.5", "131867", "4.12%", "7")
    scanned = workbook_scan(cells).collect()
    assert [(x.row_num, x.c1) for x in sorted(scanned, key=lambda x: x.row_num)] == [
        (4, " 1. Nucli Antic"), (5, "Nota: provisional")]
    census = silver_census(cells, "padro_test.xlsx").orderBy("row_num").collect()
    assert census[0].Poblacion_2024 == 131867.0 and census[0].Variacion_interanual == 4.12
    assert census[1].Distrito == "Nota: provisional" and census[1].Poblacion_2024 is None
    assert cells.filter(F.col("workbook") != "padro_test.xlsx").count() == 0
