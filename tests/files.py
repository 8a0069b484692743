"""Builders for the ZIP archives and XLSX workbooks used as reader inputs in tests."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SALES_HEADER = "Semanas;Cadena;Sub Cadena;Local;EAN;Unidades;Costos B2B"
STOCK_HEADER = (
    "Fechas;Cadena;Sub Cadena;Local;Cód. Cadena;EAN;Stock Locales en Unidades;Stock CD en Unidades;"
    "Stock en Tránsito en Unidades;Stock Total en Unidades"
)

_MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_LINK = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_LINKS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_zip(
    members: dict[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_csv_export(*lines: str) -> bytes:
    return make_zip({"export.csv": "\r\n".join(lines).encode("latin-1")})


def make_sheet_xml(rows: dict[int, list]) -> str:
    """Render rows keyed by row number as XML, with text as inline strings, numbers as literals and ``None`` omitted."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_cells(row_no: int) -> str:
        return "".join(
            render_cell(f"{chr(ord('A') + i)}{row_no}", value)
            for i, value in enumerate(rows[row_no])
        )

    return "".join(f'<row r="{row_no}">{render_cells(row_no)}</row>' for row_no in rows)


def make_xlsx_package(tabs: dict[str, str], shared_strings: str = "") -> bytes:
    """Build a workbook from each tab's row XML. Worksheet parts are numbered in reverse tab order."""
    sheet_ids = dict(zip(tabs, range(len(tabs), 0, -1)))
    sheets = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    rels = [
        (f"rId{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids.values()
    ]
    parts = {
        f"xl/worksheets/sheet{n}.xml": f'<worksheet xmlns="{_MAIN}"><sheetData>{tabs[name]}</sheetData></worksheet>'
        for name, n in reversed(sheet_ids.items())
    }
    if shared_strings:
        rels.append(("rId0", "sharedStrings", "/xl/texts.xml"))
        parts["xl/texts.xml"] = f'<sst xmlns="{_MAIN}">{shared_strings}</sst>'
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINK}"><sheets>{sheets}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = _make_relationships_xml(rels)
    parts["_rels/.rels"] = _make_relationships_xml(
        [("rId1", "officeDocument", "xl/workbook.xml")]
    )
    return make_zip(parts)


def make_workbook(*rows: list, tab: str = "Sheet") -> bytes:
    return make_xlsx_package({tab: make_sheet_xml(dict(enumerate(rows, start=1)))})


def make_listing_workbook(*stores: list, id_header: str = "Suc. ID") -> bytes:
    """Build a store listing workbook with the standard banner. Each store is ``[name, ID, sub-chain, code]``."""
    banner = {
        1: ["Stores", *[None] * 6, "printed today"],
        10: [*[None] * 7, "Customer fields"],
    }
    header = {11: ["Local", id_header, "Sub Cadena", "Codigo Local"]}
    return make_xlsx_package(
        {"Stores": make_sheet_xml(banner | header | dict(enumerate(stores, start=12)))}
    )


def _make_relationships_xml(rels: list[tuple[str, str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rid}" Type="{_LINK}/{kind}" Target="{path}"/>'
        for rid, kind, path in rels
    )
    return f'<Relationships xmlns="{_LINKS}">{entries}</Relationships>'
