"""Writing small XLSX workbooks and ZIP archives by hand for tests.

The XML is written directly, not with a spreadsheet library, so the test
fixtures and the decoder cannot share a mistake. All contents are invented.
"""

from __future__ import annotations

import io
import zipfile

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def xlsx(sheets: list[tuple[str, str]], shared: list[str] | None = None, styles: str | None = None,
         date1904: bool = False, reverse_files: bool = True) -> bytes:
    """A workbook from (sheet name, sheetData inner XML) pairs, in workbook order.

    Sheet parts are numbered in reverse so file order differs from sheet order.
    """
    n = len(sheets)
    part_of = {i: (n - i if reverse_files else i + 1) for i in range(n)}
    wb_sheets = "".join(
        f'<sheet name="{name}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, (name, _) in enumerate(sheets)
    )
    pr = '<workbookPr date1904="1"/>' if date1904 else ""
    workbook = f'<?xml version="1.0" encoding="UTF-8"?><workbook xmlns="{MAIN}" xmlns:r="{REL}">{pr}<sheets>{wb_sheets}</sheets></workbook>'
    rels = "".join(
        f'<Relationship Id="rId{i + 1}" Type="{REL}/worksheet" Target="worksheets/sheet{part_of[i]}.xml"/>'
        for i in range(n)
    )
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", f'<?xml version="1.0"?><Relationships xmlns="{PKG}">{rels}</Relationships>')
        if shared is not None:
            items = "".join(s if s.startswith("<si>") else f"<si><t>{s}</t></si>" for s in shared)
            z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">{items}</sst>')
        if styles is not None:
            z.writestr("xl/styles.xml", styles)
        for i in reversed(range(n)):
            data = sheets[i][1]
            z.writestr(f"xl/worksheets/sheet{part_of[i]}.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{data}</sheetData></worksheet>')
    return buf.getvalue()


def zip_of(members: dict[str, bytes | None]) -> bytes:
    """A ZIP with the given members; a name ending in '/' with None content is a folder entry."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data or b"")
    return buf.getvalue()


DATE_STYLES = (
    f'<styleSheet xmlns="{MAIN}"><numFmts><numFmt numFmtId="165" formatCode="dd\\-mmm\\-yyyy"/>'
    '<numFmt numFmtId="166" formatCode="0.00&quot;d&quot;"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="165"/><xf numFmtId="166"/></cellXfs></styleSheet>'
)


def sheet_xml(rows: dict[int, list]) -> str:
    """sheetData XML for {row_num: cells}, every value an inline string."""
    out = []
    for n in sorted(rows):
        cells = []
        for i, v in enumerate(rows[n]):
            if v is None:
                continue
            ref = f"{chr(ord('A') + i)}{n}"
            text = str(v).replace("&", "&amp;").replace("<", "&lt;")
            cells.append(f'<c r="{ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>')
        out.append(f'<row r="{n}">{"".join(cells)}</row>')
    return "".join(out)
