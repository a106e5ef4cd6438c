"""Streaming jobs against batch results, physical plans, and the workbook decoder."""

from __future__ import annotations

import io
import zipfile
from conftest import sf_dir

from pricepanel.plans import series
from pricepanel.plans.panel import Panel
from pricepanel.sources.xlsx import workbook_cells


def test_fact_plan_scans_each_era_once_and_broadcasts_the_lookup(spark):
    plan = Panel(spark, sf_dir("sf0.001")).fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Generate") == 2
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "LessThan(date,2005-01-01)" in Panel(spark, sf_dir("sf0.001")).legacy_harmonized._jdf.queryExecution().executedPlan().toString()


def _workbook() -> bytes:
    # A made-up workbook exercising shared, inline, boolean and date-styled cells.
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="Prices, QU" sheetId="1" r:id="rId1"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
        "xl/sharedStrings.xml": f'<sst xmlns="{main}"><si><t>Exchange_x000D_Rate</t></si><si><r><t>Euro-super </t></r><r><t>95</t></r></si></sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{main}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{main}"><sheetData>'
        '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="C1" t="s"><v>1</v></c></row>'
        '<row r="3"><c r="B3" s="1"><v>38355</v></c><c r="C3"><v>935.23</v></c><c r="D3" t="b"><v>1</v></c>'
        '<c r="E3" t="inlineStr"><is><t>N.A</t></is></c><c r="F3" t="inlineStr"><is><t></t></is></c></row>'
        "</sheetData></worksheet>",
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, body in parts.items():
            z.writestr(name, body)
    return buf.getvalue()


def test_workbook_decoder():
    got = list(workbook_cells(_workbook(), "history/x.xlsx"))
    assert got == [
        ("history/x.xlsx", "Prices, QU", 1, 1, "Exchange\rRate"),
        ("history/x.xlsx", "Prices, QU", 1, 3, "Euro-super 95"),
        ("history/x.xlsx", "Prices, QU", 3, 2, "2005-01-03 00:00:00"),
        ("history/x.xlsx", "Prices, QU", 3, 3, "935.23"),
        ("history/x.xlsx", "Prices, QU", 3, 4, "True"),
        ("history/x.xlsx", "Prices, QU", 3, 5, "N.A"),
    ]


def test_cells_are_whole_across_blocks_of_a_sheet():
    import io

    from pricepanel.sources.xlsx import _sheet_cells

    # A made-up sheet longer than the blocks it is read in: a long text, inline text in two runs, a cell without reference.
    long = "x&amp;" * 50_000
    body = f'<row r="3"><c r="B3" t="str"><f>A1</f><v>{long}</v></c><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r></is></c></row><row><c r="AA4" s="2"/></row>'
    sheet = f'<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>{body}</sheetData></worksheet>'
    got = list(_sheet_cells(io.BytesIO(sheet.encode())))
    assert got == [(3, 2, "str", 0, "x&" * 50_000, None), (3, 3, "inlineStr", 0, None, "ab"), (4, 27, "n", 2, None, None)]
