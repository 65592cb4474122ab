"""Minimal reader for the first sheet of an XLSX workbook (a zip of XML parts).

Only cell text is needed: shared strings, inline strings and raw values.
"""

from __future__ import annotations

import io
import re
import zipfile
import xml.etree.ElementTree as ET

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref or "")
    if not letters:
        return -1
    n = 0
    for ch in letters.group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{{{_NS['m']}}}t"))


def first_sheet_rows(data: bytes) -> list[list[str]]:
    """Rows of cell text of the first sheet; gaps inside a row become ''."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
    except zipfile.BadZipFile:
        return []
    names = set(zf.namelist())
    shared: list[str] = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
        shared = [_text(si) for si in root.findall("m:si", _NS)]
    sheet_path = "xl/worksheets/sheet1.xml"
    if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        first = wb.find("m:sheets/m:sheet", _NS)
        rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
        if first is not None:
            rid = first.get(f"{{{_NS['r']}}}id")
            for rel in rels.findall("p:Relationship", _NS):
                if rel.get("Id") == rid:
                    target = rel.get("Target", "")
                    sheet_path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    if sheet_path not in names:
        return []
    root = ET.fromstring(zf.read(sheet_path))
    rows: list[list[str]] = []
    for row in root.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str] = {}
        for pos, c in enumerate(row.findall("m:c", _NS)):
            idx = _col_index(c.get("r", "")) if c.get("r") else pos
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "s" and v is not None and v.text is not None:
                text = shared[int(v.text)] if int(v.text) < len(shared) else ""
            elif kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                text = _text(is_) if is_ is not None else ""
            else:
                text = v.text if v is not None and v.text is not None else ""
            cells[idx] = text
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i, "") for i in range(width)])
    return rows
