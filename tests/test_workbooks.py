"""Reading a worksheet from a folder of workbooks, on workbooks built here by hand."""

from __future__ import annotations

import zipfile

from starloom.sources.workbooks import ingest_manufacturer_workbooks, scan_workbooks

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
PKG = 'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
WS_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet"
SST_TYPE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships/sharedStrings"


def _workbook(path, sheets: dict[str, str], shared: list[str]):
    """Write a minimal .xlsx: ``sheets`` maps a worksheet name to its <sheetData> body."""
    names = list(sheets)
    with zipfile.ZipFile(path, "w") as book:
        book.writestr("[Content_Types].xml", "<Types/>")
        book.writestr(
            "xl/workbook.xml",
            f"<workbook {NS} {RNS}><sheets>"
            + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(names, 1))
            + "</sheets></workbook>",
        )
        book.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships {PKG}>"
            + "".join(
                f'<Relationship Id="rId{i}" Type="{WS_TYPE}" Target="worksheets/s{i}.xml"/>'
                for i in range(1, len(names) + 1)
            )
            + f'<Relationship Id="rS" Type="{SST_TYPE}" Target="sharedStrings.xml"/></Relationships>',
        )
        book.writestr(
            "xl/sharedStrings.xml",
            f"<sst {NS}>" + "".join(shared) + "</sst>",
        )
        for i, n in enumerate(names, 1):
            book.writestr(f"xl/worksheets/s{i}.xml", f"<worksheet {NS}><sheetData>{sheets[n]}</sheetData></worksheet>")


HEADER = (
    '<row r="1"><c r="A1" t="inlineStr"><is><t>sku</t></is></c>'
    '<c r="B1" t="inlineStr"><is><t>manufacturer</t></is></c><c r="C1" t="inlineStr"><is><t>note</t></is></c></row>'
)


def test_reads_shared_inline_rich_and_skipped_cells(spark, tmp_path):
    shared = [
        '<si><t xml:space="preserve"> sku-001 </t></si>',
        "<si><r><t>Fábrica </t></r><r><t>Norte</t></r></si>",
    ]
    body = (
        HEADER
        + '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2" t="s"><v>1</v></c></row>'
        + '<row r="3"></row>'
        + '<row r="5"><c r="A5" t="inlineStr"><is><t>SKU-2</t></is></c><c r="C5" t="inlineStr"><is><t>Lote ✓</t></is></c></row>'
        + '<row r="6"><c r="B6"><v>42</v></c></row>'
    )
    _workbook(tmp_path / "a.xlsx", {"Fabricantes": body, "Hoja1": HEADER + '<row r="2"><c r="A2" t="inlineStr"><is><t>X</t></is></c></row>'}, shared)
    _workbook(tmp_path / "b.xlsx", {"Hoja1": HEADER}, [])
    rows = sorted(tuple(r) for r in ingest_manufacturer_workbooks(spark, str(tmp_path)).collect())
    assert rows == [
        ("a.xlsx", 2, " sku-001 ", "Fábrica Norte", None),
        ("a.xlsx", 5, "SKU-2", None, "Lote ✓"),
        ("a.xlsx", 6, None, "42", None),
    ]


def test_other_sheet_and_missing_sheet(spark, tmp_path):
    _workbook(tmp_path / "a.xlsx", {"Hoja1": HEADER + '<row r="2"><c r="A2" t="inlineStr"><is><t>X</t></is></c></row>'}, [])
    rows = scan_workbooks(spark, str(tmp_path), "Hoja1", ["sku"]).collect()
    assert [tuple(r) for r in rows] == [("a.xlsx", 2, "X")]
    assert scan_workbooks(spark, str(tmp_path), "Fabricantes", ["sku"]).count() == 0
