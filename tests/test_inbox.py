"""Raw workbooks, quarantined files, written reports and employment dates."""

import io
import zipfile
from reckon.sources.roster_workbook import read_workbooks

MAIN = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def workbook(rows, strings=(), **parts):
    """A made-up workbook whose first sheet, by name of the link, is the second file."""
    parts = {
        "xl/workbook.xml": f'<workbook {MAIN} xmlns:r="urn:r"><sheets><sheet name="A" r:id="b"/><sheet name="B" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
                                      '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {MAIN}><numFmts><numFmt numFmtId="164" formatCode="d\\.m\\.yyyy"/>'
                         '<numFmt numFmtId="165" formatCode="0 &quot;days&quot;"/></numFmts>'
                         '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f"<sst {MAIN}>{''.join(f'<si>{s}</si>' for s in strings)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {MAIN}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {MAIN}><sheetData>{rows}</sheetData></worksheet>",
    } | parts
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as book:
        for name, text in parts.items():
            book.writestr(name, text)
    return out.getvalue()


def test_workbooks_of_many_shapes(spark):
    head = '<row r="1"><c r="B1" t="s"><v>0</v></c><c r="A1" t="inlineStr"><is><t>NASTUP</t></is></c><c r="D1" t="str"><v>poc_cisel</v></c><c r="AA1" t="str"><v>other</v></c></row>'
    rows = head + (
        '<row r="3"><c r="A3" s="1"><v>43650</v></c><c r="B3" t="s"><v>1</v></c><c r="D3"><f>1+1</f><v>2</v></c></row>'
        '<row r="4"><c r="A4"/><c r="B4" t="str"><v></v></c></row>'
        '<row><c s="2"><v>1.5</v></c><c s="3"><v>7</v></c><c/><c t="e"><v>#N/A</v></c></row>'
        '<row r="9"><c r="D9" t="str"><v>1.5</v></c><c r="AA9"><v>1</v></c></row>')
    good = workbook(rows, ["<t>os_cislo</t>", "<r><t>12</t></r><r><rPr/><t>3.0</t></r><rPh><t>x</t></rPh>"])
    files = [(1, 1, i, body) for i, body in enumerate((good, good[:300], b"", None, b"\xd0\xcf\x11\xe0old", workbook("")))]
    got = read_workbooks(spark.createDataFrame(files, "batch_id long, employer_id long, file_id long, body binary"))
    assert [tuple(r) for r in got.select("file_id", "src_row", "nastup", "os_cislo", "poc_cisel", "jmeno").collect()] == [
        (0, 3, "2019-07-04", "123.0", 2.0, None), (0, 5, "1899-12-31", "7", None, None), (0, 9, None, None, 1.5, None)]
