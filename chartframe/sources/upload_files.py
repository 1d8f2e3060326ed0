"""Decoding one uploaded file held as bytes: CSV, TSV, JSON records and XLSX workbooks.

These are per-file helpers run inside Spark tasks (see
:mod:`chartframe.sources.uploads`); each handles a single small file and
returns plain Python values.
"""

from __future__ import annotations

import io
import json
import re
import struct
import zipfile
import zlib
from dataclasses import dataclass
from xml.etree import ElementTree

READABLE = ("csv", "tsv", "json", "xlsx")


class Unreadable(Exception):
    """The file's bytes cannot be read as its format."""


@dataclass
class ParsedFile:
    format: str
    status: str
    header: list[str] | None = None
    rows: list[list[str | None]] | None = None
    records: list[list[tuple[str, str | None]]] | None = None


def file_format(name: str | None) -> str:
    """The lower-cased text after the last dot of the file name ('' without a dot)."""
    if not name or "." not in name:
        return ""
    return name.rsplit(".", 1)[1].lower()


def decode(content: bytes, encoding: str | None) -> str:
    enc = (encoding or "UTF-8").strip()
    try:
        return content.decode(enc)
    except (UnicodeDecodeError, LookupError) as exc:
        raise Unreadable(str(exc)) from exc


CONTROL = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\x7f-\x9f]")
#: One field and what ends it: an optional quoted part, then text up to the separator, LF or CRLF.
FIELDS = {
    sep: re.compile(
        rf'(?:"([^"]*+(?:""[^"]*+)*+)")?+([^{sep}\r\n]*+(?:\r(?!\n)[^{sep}\r\n]*+)*+)({sep}|\r?\n|\Z)'
    )
    for sep in ",\t"
}


def parse_delimited(text: str, sep: str) -> list[list[str]]:
    """Records of a delimited text with RFC 4180 quoting.

    A quoted field may hold separators, line breaks and doubled quotes (one
    quote each). Records end at LF or CRLF, and a lone CR is text; a final line
    break adds no record and empty lines are skipped. An unclosed quote or a
    control character other than tab, CR and LF raises :class:`Unreadable`.
    """
    if found := CONTROL.search(text):
        raise Unreadable(f"control character {ord(found[0]):#x}")
    records: list[list[str]] = []
    row: list[str] = []
    at, match = 0, FIELDS[sep].match
    while at < len(text) or row:
        field = match(text, at)
        quoted, plain, end = field.groups()
        if quoted is None and plain.startswith('"'):
            raise Unreadable("unclosed quote")
        row.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        at = field.end()
        if end != sep:
            if len(row) > 1 or row[0] or quoted is not None:
                records.append(row)
            row = []
    return records


class _Raw(str):
    """A number kept as written in the file."""


class _Object(list):
    """A JSON object as its (key, value) pairs in document order."""


def parse_json_document(text: str):
    """One JSON document; objects keep key order and numbers keep their written text."""
    try:
        return json.loads(text, object_pairs_hook=_Object, parse_float=_Raw, parse_int=_Raw, parse_constant=_Raw)
    except (ValueError, RecursionError) as exc:
        raise Unreadable(str(exc)) from exc


def json_records(doc) -> tuple[list[list[tuple[str, str | None]]], bool]:
    """The object records of a parsed document, and whether it is an object or an array of objects.

    A lone object is one record; an array contributes its object elements in order.
    """
    if isinstance(doc, _Object):
        return [[(k, _value_text(v)) for k, v in doc]], True
    if isinstance(doc, list):
        records = [[(k, _value_text(v)) for k, v in el] for el in doc if isinstance(el, _Object)]
        return records, len(records) == len(doc)
    return [], False


def _value_text(v) -> str | None:
    """A string's text, a number or boolean as written, null for null, nested values as JSON."""
    if v is None:
        return None
    if isinstance(v, _Raw):
        return str(str.__str__(v))
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return v
    return json.dumps(_plain(v), ensure_ascii=False, separators=(",", ":"))


def _plain(v):
    if isinstance(v, _Raw):
        return json.loads(str.__str__(v)) if str.__str__(v) not in ("NaN", "Infinity", "-Infinity") else str(v)
    if isinstance(v, _Object):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
#: What damaged archives, compressed streams, sheets and references into the shared strings raise.
DAMAGE = (
    zipfile.BadZipFile, zlib.error, struct.error, ElementTree.ParseError, LookupError, ValueError, OSError, EOFError,
    RuntimeError,
)
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    k = 0
    for ch in letters:
        k = k * 26 + (ord(ch) - 64)
    return k


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def parse_xlsx(content: bytes) -> list[tuple[int, dict[int, str | None]]]:
    """Rows of the first sheet as ``(row number, {column number: text})``, both 1-based.

    Damage anywhere in the workbook raises :class:`Unreadable`.
    """
    try:
        return _sheet_rows(zipfile.ZipFile(io.BytesIO(content)))
    except DAMAGE as exc:
        raise Unreadable(str(exc)) from exc


def _sheet_rows(zf: zipfile.ZipFile) -> list[tuple[int, dict[int, str | None]]]:
    shared = _shared_strings(zf)
    root = ElementTree.fromstring(zf.read(_first_sheet_path(zf)))
    rows: list[tuple[int, dict[int, str | None]]] = []
    next_row = 1
    for row in root.iter(f"{{{_NS['m']}}}row"):
        r = int(row.get("r") or next_row)
        next_row = r + 1
        cells: dict[int, str | None] = {}
        next_col = 1
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r") or "")
            col = _column_index(ref.group(1)) if ref else next_col
            next_col = col + 1
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_node = c.find("m:is", _NS)
                value = _text_of(is_node) if is_node is not None else None
            elif kind == "s":
                value = shared[int(v.text)] if v is not None and v.text is not None else None
            else:
                value = v.text if v is not None else None
            cells[col] = value
        rows.append((r, cells))
    return rows


def _first_sheet_path(zf: zipfile.ZipFile) -> str:
    names = set(zf.namelist())
    if "xl/workbook.xml" in names:
        wb = ElementTree.fromstring(zf.read("xl/workbook.xml"))
        sheet = wb.find("m:sheets/m:sheet", _NS)
        if sheet is not None and "xl/_rels/workbook.xml.rels" in names:
            rid = sheet.get(f"{{{_REL_NS}}}id")
            rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
            for rel in rels:
                if rel.get("Id") == rid:
                    target = rel.get("Target", "")
                    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
                    if path in names:
                        return path
    if "xl/worksheets/sheet1.xml" in names:
        return "xl/worksheets/sheet1.xml"
    raise KeyError("no worksheet")


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_text_of(si) for si in root.findall("m:si", _NS)]


def parse_upload(file_name: str | None, encoding: str | None, content: bytes | None) -> ParsedFile:
    """Read one upload: format from the extension, status, header and data rows or JSON records."""
    fmt = file_format(file_name)
    if fmt not in READABLE:
        return ParsedFile(fmt, "unsupported")
    data = bytes(content or b"")
    if not data:
        return ParsedFile(fmt, "empty")
    try:
        if fmt in ("csv", "tsv"):
            records = parse_delimited(decode(data, encoding), "," if fmt == "csv" else "\t")
            # A file of empty lines only is a table without columns.
            return ParsedFile(fmt, "loaded", header=records[0] if records else [], rows=records[1:])
        if fmt == "json":
            doc = parse_json_document(decode(data, encoding))
            records, all_objects = json_records(doc)
            header = [k for k, _ in records[0]] if records else []
            # A document that parses keeps its object records even when it cannot load as a table.
            return ParsedFile(fmt, "loaded" if all_objects else "unreadable", header=header, records=records)
        sheet = parse_xlsx(data)
        if not sheet:
            return ParsedFile(fmt, "loaded", header=[], rows=[])
        first_r, first_cells = sheet[0]
        width = max(first_cells) if first_cells else 0
        header = [first_cells.get(k) or "" for k in range(1, width + 1)]
        last_r = max((r for r, cells in sheet[1:] if cells), default=first_r)
        by_row = {r: cells for r, cells in sheet[1:]}
        rows = [
            [by_row.get(r, {}).get(k) for k in range(1, width + 1)] for r in range(first_r + 1, last_r + 1)
        ]
        return ParsedFile(fmt, "loaded", header=header, rows=rows)
    except Unreadable:
        return ParsedFile(fmt, "unreadable")
