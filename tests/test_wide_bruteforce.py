"""Wide-layout canonical rows compared with a plain-Python pass over the weekly reports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from tillflow.plans import report_jobs

M = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"


def _xlsx_rows(data):
    zf = zipfile.ZipFile(io.BytesIO(data))
    names = zf.namelist()
    part = "xl/worksheets/sheet1.xml"
    if "xl/_rels/workbook.xml.rels" in names and "xl/workbook.xml" in names:
        wb = ET.fromstring(zf.read("xl/workbook.xml"))
        rid = wb.find(f"{M}sheets/{M}sheet").get("{http://schemas.openxmlformats.org/officeDocument/2006/"
                                                  "relationships}id")
        for rel in ET.fromstring(zf.read("xl/_rels/workbook.xml.rels")):
            if rel.get("Id") == rid:
                part = "xl/" + rel.get("Target").lstrip("/").removeprefix("xl/")
    shared = []
    if "xl/sharedStrings.xml" in names:
        shared = ["".join(t.text or "" for t in si.iter(f"{M}t"))
                  for si in ET.fromstring(zf.read("xl/sharedStrings.xml"))]
    rows = {}
    for row in ET.fromstring(zf.read(part)).iter(f"{M}row"):
        r = int(row.get("r")) - 1
        vals = {}
        for c in row.findall(f"{M}c"):
            col = 0
            for ch in re.match(r"[A-Z]+", c.get("r")).group(0):
                col = col * 26 + ord(ch) - 64
            t = c.get("t")
            if t == "inlineStr":
                v = "".join(x.text or "" for x in c.iter(f"{M}t"))
            else:
                ve = c.find(f"{M}v")
                if ve is None:
                    continue
                if t == "s":
                    v = shared[int(ve.text)]
                elif t == "str":
                    v = ve.text
                else:
                    f = float(ve.text)
                    v = str(int(f)) if f.is_integer() else repr(f)
            if v != "":
                vals[col - 1] = v
        if vals:
            rows[r] = vals
    if not rows:
        return []
    return [[rows.get(i, {}).get(j) for j in range(max(rows[i]) + 1)] if i in rows else []
            for i in range(max(rows) + 1)]


def _csv_rows(data):
    text = data.decode("utf-8-sig", errors="replace")
    return [[c if c != "" else None for c in r] for r in csv.reader(io.StringIO(text, newline="")) if r]


def _members(path, data):
    if path.lower().endswith(".zip"):
        try:
            zf = zipfile.ZipFile(io.BytesIO(data))
        except zipfile.BadZipFile:
            return
        for info in zf.infolist():
            if info.is_dir():
                continue
            inner = zf.read(info)
            if info.filename.lower().endswith(".zip"):
                for fid, d in _members(f"{path}!{info.filename}", inner):
                    yield fid.replace(f"{path}!{info.filename}!", f"{path}!{info.filename}/"), d
            else:
                yield f"{path}!{info.filename}", inner
    else:
        yield path, data


def _period(label):
    s = label.strip()
    if re.fullmatch(r"\d{4}(0\d|[1-4]\d|5[0-3])", s):
        jan1 = dt.date(int(s[:4]), 1, 1)
        first_monday = jan1 + dt.timedelta(days=(7 - jan1.weekday()) % 7)
        return first_monday + dt.timedelta(days=7 * (int(s[4:]) - 1) - 2)
    for fmt, pat in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                     ("%m/%d/%Y", r"\d{1,2}/\d{1,2}/\d{4}")):
        if re.fullmatch(pat, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def _saturday(d):
    return d + dt.timedelta(days=(5 - d.weekday() + 7) % 7) if d.weekday() in (2, 3, 4, 5) else \
        d - dt.timedelta(days=(d.weekday() + 2) % 7)


def _number(text):
    s = (text or "").strip()
    return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s) else 0.0


def _loaded_weeks(folder, banner):
    locs = {r["loc_id"] for r in pq.read_table(f"{folder}/dim_location.parquet").to_pylist()
            if r["loc_name"].upper() == banner.upper()}
    dates = {r["trans_date"] for r in pq.read_table(f"{folder}/fact_pos.parquet").to_pylist()
             if r["loc_id"] in locs and r["trans_date"] is not None}
    return set(sorted(dates, reverse=True)[:5])


def _expected(folder):
    rules = [r for r in pq.read_table(f"{folder}/vendor_rules.parquet").to_pylist() if r["layout"] == "wide"]
    out = set()
    for f in pq.read_table(f"{folder}/report_files.parquet").to_pylist():
        parts = f["path"].split("/")
        rule = next((r for r in rules if len(parts) >= 3 and r["vendor"] == parts[1]), None)
        if rule is None:
            continue
        loaded = _loaded_weeks(folder, rule["store_constant"])
        for file_id, data in _members(f["path"], f["content"]):
            name = file_id.rsplit("/", 1)[-1].lower()
            rows = _xlsx_rows(data) if name.endswith(".xlsx") else _csv_rows(data) if name.endswith(".csv") else None
            if not rows:
                continue
            seen, h = {}, None
            for i, row in enumerate(rows[:50]):
                lead = next((c for c in row if c is not None), None)
                if lead is None:
                    continue
                if lead in seen:
                    h = seen[lead] - 1 if seen[lead] >= 1 else None
                    break
                seen[lead] = i
            if h is None or len(rows) <= h + 1:
                continue
            header = [c.strip() if c is not None else None for c in rows[h]]
            weeks = [(i, lab) for i, lab in enumerate(header) if i >= 2 and lab != "UPC"]
            labels = [lab for _, lab in weeks if lab is not None]
            if any(_period(lab) is None for lab in labels):
                continue
            periods = [_period(lab) for lab in labels]
            if not periods:
                continue
            latest = max(periods)
            week = _saturday(latest)
            if week in loaded:
                continue
            upc_i = header.index("UPC") if "UPC" in header else None
            for row in rows[h + 1:]:
                label = row[0] if row else None
                code = label.split("-", 1)[0].strip() if label is not None else None
                city = label.split("-", 1)[1].strip() if label is not None and "-" in label else None
                item = row[1] if len(row) > 1 else None
                upc = row[upc_i] if upc_i is not None and upc_i < len(row) else None
                for i, lab in weeks:
                    if lab is None or _period(lab) != latest:
                        continue
                    sale = row[i] if i < len(row) else None
                    out.add((file_id, code, city, item, upc.strip() if upc is not None else None, _number(sale),
                             week.isoformat()))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_wide_rows_equal_plain_python(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {(r["file_id"], r["store_code"], r["city"], r["product"], r["product_upc"], r["eq_units"],
            r["week_ending"]) for r in report_jobs.wide_canonical_rows_job(spark, folder).collect()}
    assert got == _expected(folder) and len(got) > 0
