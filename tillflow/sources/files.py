"""Decoding landed report files into rows of text cells.

Landed files are rows of ``(path, content)``. Archives expand into their
members, CSV and XLSX members become *grids*: ``(file_id, row_no, cells)``
with ``row_no`` counting from 0 in file order and ``cells`` an array of text
(NULL for empty cells). Decoding runs inside Spark tasks, file by file;
one file is handled by one task, and the files of a batch spread over all
tasks, so throughput scales with the number of executors.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import ship_package

CSV_EXT = ".csv"
XLSX_EXT = ".xlsx"
ZIP_EXT = ".zip"

# What the standard library raises for a damaged, encrypted or unsupported archive.
DAMAGED_ZIP = (zipfile.BadZipFile, zlib.error, ValueError, OSError, EOFError, NotImplementedError, RuntimeError)
DAMAGED_WORKBOOK = (*DAMAGED_ZIP, KeyError, IndexError, ET.ParseError)

# Longest CSV field; the standard library refuses fields over 128 KB by default.
MAX_FIELD_CHARS = 2**31 - 1

# Decompressed bytes that one output frame of an expanded archive may hold.
OUTPUT_CHUNK_BYTES = 64 * 1024 * 1024

MEMBER_SCHEMA = "path string, member string, name string, content binary, error string"


# ---------------------------------------------------------------------------
# Archives


def _zip_members(data: bytes, prefix: str):
    """(member path, content, error) for each file inside a ZIP, recursively."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(data))
        infos = [i for i in zf.infolist() if not i.is_dir()]
    except DAMAGED_ZIP:
        yield prefix or None, None, "bad_zip"
        return
    if not infos:
        yield prefix or None, None, "empty_zip"
        return
    for info in infos:
        member = f"{prefix}/{info.filename}" if prefix else info.filename
        try:
            content = zf.read(info)
        except DAMAGED_ZIP:
            yield member, None, "bad_zip"
            continue
        if info.filename.lower().endswith(ZIP_EXT):
            yield from _zip_members(content, member)
        else:
            yield member, content, None


def _expand_batches(batches):
    columns = ("path", "member", "name", "content", "error")
    for pdf in batches:
        rows, held = [], 0
        for path, content in zip(pdf["path"], pdf["content"]):
            if path.lower().endswith(ZIP_EXT):
                members = _zip_members(bytes(content or b""), "")
            else:
                members = [(None, content, None)]
            for member, data, error in members:
                rows.append((path, member, posixpath.basename(member or path), data, error))
                held += len(data or b"")
                if held > OUTPUT_CHUNK_BYTES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=columns)


def expand_archives(files: DataFrame) -> DataFrame:
    """Replace ZIP files by their members; other files pass through.

    Nested archives open recursively and only innermost members keep content;
    ``member`` joins nested member paths with '/'. An archive with no members,
    or that cannot be read, gives one row with error ``empty_zip`` or
    ``bad_zip`` and NULL content.
    """
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInPandas(_expand_batches, MEMBER_SCHEMA)


# ---------------------------------------------------------------------------
# CSV


def text_records(data: bytes):
    """Records of UTF-8 text as lists of fields of any length, without empty lines."""
    csv.field_size_limit(MAX_FIELD_CHARS)
    text = data.decode("utf-8-sig", errors="replace")
    return (record for record in csv.reader(io.StringIO(text, newline="")) if record)


def csv_records(data: bytes):
    """RFC 4180 records of UTF-8 text; empty lines are not records.

    A leading byte-order mark is dropped and empty fields become None.
    """
    for record in text_records(data):
        yield [field if field != "" else None for field in record]


# ---------------------------------------------------------------------------
# XLSX (first sheet, values only)

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "pr": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet_part(zf: zipfile.ZipFile) -> str:
    """Part name of the workbook's first sheet.

    Without the workbook relationships part the first sheet is assumed to be
    ``xl/worksheets/sheet1.xml``.
    """
    default = "xl/worksheets/sheet1.xml"
    names = set(zf.namelist())
    if "xl/workbook.xml" not in names or "xl/_rels/workbook.xml.rels" not in names:
        return default
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    if sheet is None:
        return default
    rid = sheet.get(f"{{{_NS['r']}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    for rel in rels.findall("pr:Relationship", _NS):
        if rel.get("Id") == rid:
            target = rel.get("Target", "")
            if target.startswith("/"):
                return target.lstrip("/")
            return posixpath.normpath(posixpath.join("xl", target))
    return default


def _own_text(item) -> str:
    """Text of a string item and its formatted runs, without phonetic hints."""
    return "".join(t.text or "" for t in (*item.findall("m:t", _NS), *item.findall("m:r/m:t", _NS)))


def _shared_strings(zf: zipfile.ZipFile) -> list[str]:
    if "xl/sharedStrings.xml" not in zf.namelist():
        return []
    root = ET.fromstring(zf.read("xl/sharedStrings.xml"))
    return [_own_text(si) for si in root.findall("m:si", _NS)]


def number_text(raw: str) -> str:
    """Shortest text of a stored number; integers without '.0'."""
    try:
        value = float(raw)
    except ValueError:
        return raw
    if value != value or value in (float("inf"), float("-inf")):
        return raw
    if value.is_integer():
        return str(int(value))
    return repr(value)


#: Number formats that every workbook has and that show a calendar date.
BUILT_IN_DATES = frozenset([*range(14, 18), 22, *range(27, 32), 36, *range(50, 55), 57, 58])

#: Parts of a format code that are shown as they are, or that only set a colour, a language or a condition.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[[^\]]*\]')

#: Day 0 of the two date systems. The first one counts a 29 February 1900, so its later days are one too high.
EPOCH_1900, EPOCH_1904 = dt.datetime(1899, 12, 31), dt.datetime(1904, 1, 1)


def shows_date(code: str) -> bool:
    """Whether a number format shows years, days or month names, not only a time or a number."""
    shown = _FORMAT_LITERALS.sub("", code.split(";")[0]).lower()
    return "general" not in shown and any(part in shown for part in ("y", "d", "mmm"))


def _date_styles(zf: zipfile.ZipFile) -> frozenset[int]:
    """Numbers of the cell styles that show a number as a calendar date."""
    if "xl/styles.xml" not in zf.namelist():
        return frozenset()
    root = ET.fromstring(zf.read("xl/styles.xml"))
    dates = {str(i) for i in BUILT_IN_DATES}
    for own in root.findall("m:numFmts/m:numFmt", _NS):
        (dates.add if shows_date(own.get("formatCode", "")) else dates.discard)(own.get("numFmtId"))
    return frozenset(i for i, style in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if style.get("numFmtId") in dates)


def _counts_from_1904(zf: zipfile.ZipFile) -> bool:
    if "xl/workbook.xml" not in zf.namelist():
        return False
    properties = ET.fromstring(zf.read("xl/workbook.xml")).find("m:workbookPr", _NS)
    return properties is not None and properties.get("date1904", "").lower() in ("1", "true")


def date_text(raw: str, from_1904: bool = False) -> str:
    """A serial day number as ``YYYY-MM-DD HH:MM:SS``; a number that is no date stays one."""
    try:
        days = float(raw)
        if from_1904:
            start = EPOCH_1904
        elif days >= 1:
            start = EPOCH_1900 - dt.timedelta(days=days >= 60)
        else:
            return number_text(raw)
        return (start + dt.timedelta(seconds=round(days * 86400))).strftime("%Y-%m-%d %H:%M:%S")
    except (ValueError, OverflowError):
        return number_text(raw)


def _cell_text(c, shared: list[str], date_styles: frozenset[int] = frozenset(), from_1904: bool = False) -> str | None:
    kind = c.get("t")
    if kind == "inlineStr":
        is_ = c.find("m:is", _NS)
        text = "" if is_ is None else _own_text(is_)
    else:
        v = c.find("m:v", _NS)
        if v is None or v.text is None:
            return None
        if kind == "s":
            idx = int(v.text)
            text = shared[idx] if 0 <= idx < len(shared) else None
        elif kind in ("str", "e"):
            text = v.text
        elif kind == "b":
            text = "TRUE" if v.text.strip() == "1" else "FALSE"
        elif kind == "d":
            text = v.text.strip().replace("T", " ").rstrip("Z")
        elif int(c.get("s") or 0) in date_styles:
            text = date_text(v.text.strip(), from_1904)
        else:
            text = number_text(v.text.strip())
    return text if text not in (None, "") else None


def workbook_rows(data: bytes) -> list[list[str | None]]:
    """Rows of the first sheet from row 1 to the last non-empty row.

    Rows absent from the sheet are empty; each row runs from column A to its
    last non-empty cell.
    """
    zf = zipfile.ZipFile(io.BytesIO(data))
    sheet = ET.fromstring(zf.read(_first_sheet_part(zf)))
    shared, date_styles, from_1904 = _shared_strings(zf), _date_styles(zf), _counts_from_1904(zf)
    rows: dict[int, dict[int, str]] = {}
    next_row = 0
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        r_attr = row.get("r")
        r_idx = int(r_attr) - 1 if r_attr and r_attr.isdigit() else next_row
        next_row = r_idx + 1
        values: dict[int, str] = {}
        next_col = 0
        for c in row.findall("m:c", _NS):
            ref = _CELL_REF.match(c.get("r", ""))
            col = _col_index(ref.group(1)) if ref else next_col
            next_col = col + 1
            text = _cell_text(c, shared, date_styles, from_1904)
            if text is not None:
                values[col] = text
        if values:
            rows[r_idx] = values
    if not rows:
        return []
    out = []
    for r in range(max(rows) + 1):
        values = rows.get(r, {})
        width = max(values) + 1 if values else 0
        out.append([values.get(i) for i in range(width)])
    return out


# ---------------------------------------------------------------------------
# One-pass decoding


DECODED_SCHEMA = ("path string, member string, name string, error string, file_id string, "
                  "row_no int, cells array<string>")


def _grid_records(name: str, content: bytes) -> list | None:
    """Records of a readable member, or None when its type has no reader.

    A file that cannot be parsed gives no records at all, never a part.
    """
    lower = name.lower()
    if lower.endswith(CSV_EXT):
        try:
            return list(csv_records(content))
        except csv.Error:
            return []
    if lower.endswith(XLSX_EXT):
        try:
            return workbook_rows(content)
        except DAMAGED_WORKBOOK:
            return []
    return None


# Text that one output batch of decoded rows may hold, and what a cell counts besides its characters.
OUTPUT_CHUNK_CHARS = 8 * 1024 * 1024
CELL_CHARS = 50


def _decoded_rows(path: str, content: bytes | None, parse: bool):
    """The members of one landed file, each followed by its grid rows, in the order of ``DECODED_SCHEMA``."""
    if path.lower().endswith(ZIP_EXT):
        members = ((m, d, e, posixpath.basename(m) if m else posixpath.basename(path))
                   for m, d, e in _zip_members(content or b"", ""))
    else:
        members = [(None, content, None, path.rsplit("/", 1)[-1])]
    for member, data, error, name in members:
        file_id = path if member is None else f"{path}!{member}"
        yield path, member, name, error, file_id, None, None
        if data is None or error is not None or not parse:
            continue
        for i, rec in enumerate(_grid_records(name, data) or ()):
            yield path, member, name, None, file_id, i, rec


def _decode_batches(batches):
    """Members and grid rows of each input batch, one file at a time, yielded in chunks of bounded text."""
    columns = ("path", "member", "name", "error", "file_id", "row_no", "cells")

    def chunk(rows):
        out = pd.DataFrame(rows, columns=columns)
        out["row_no"] = out["row_no"].astype("Int32")
        return out

    rows, held = [], 0
    for pdf in batches:
        for path, content, parse in zip(pdf["path"], pdf["content"], pdf["parse"]):
            for row in _decoded_rows(path, None if content is None else bytes(content), parse):
                rows.append(row)
                held += CELL_CHARS * (len(row) + len(row[-1] or ())) + sum(map(len, filter(None, row[-1] or ())))
                if held > OUTPUT_CHUNK_CHARS:
                    yield chunk(rows)
                    rows, held = [], 0
    if rows:
        yield chunk(rows)


def decode_files(files: DataFrame, parse: Column | None = None) -> DataFrame:
    """Expand archives and read grids in one pass over the file bytes.

    One row per member (``row_no`` NULL) plus one row per grid record of each
    CSV or XLSX member; files where ``parse`` is false are only expanded.
    ``members_of`` and ``grid_of`` split the result.
    """
    ship_package(files.sparkSession)
    flag = F.lit(True) if parse is None else F.coalesce(parse, F.lit(False))
    return files.select("path", "content", flag.alias("parse")).mapInPandas(_decode_batches, DECODED_SCHEMA)


def members_of(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("row_no").isNull()).select("path", "member", "name", "error", "file_id")


def grid_of(decoded: DataFrame) -> DataFrame:
    """Grid rows, plus one ``unsupported_type`` row per member without a reader."""
    name = F.lower(F.col("name"))
    record = F.col("row_no").isNotNull()
    unreadable = F.col("error").isNull() & ~name.endswith(CSV_EXT) & ~name.endswith(XLSX_EXT)
    return decoded.where(record | unreadable).select(
        "file_id", "row_no", "cells", F.when(~record, F.lit("unsupported_type")).alias("error"))


def _grid_rows(decoded: DataFrame, ext: str) -> DataFrame:
    name = F.lower(F.col("name"))
    return decoded.where(F.col("row_no").isNotNull() & name.endswith(ext)).select("file_id", "row_no", "cells")


def read_csv_grid(decoded: DataFrame) -> DataFrame:
    """Grid rows of every CSV file or archive member of ``decode_files`` output."""
    return _grid_rows(decoded, CSV_EXT)


def read_workbook_grid(decoded: DataFrame) -> DataFrame:
    """Grid rows of the first sheet of every XLSX file or archive member."""
    return _grid_rows(decoded, XLSX_EXT)


def report_grid(decoded: DataFrame) -> DataFrame:
    """CSV and XLSX grids plus one ``unsupported_type`` row per other file."""
    return grid_of(decoded)
