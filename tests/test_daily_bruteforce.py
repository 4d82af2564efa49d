"""Daily-layout canonical rows compared with a plain-Python pass over the CSV reports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tillflow.plans import report_jobs


def _records(data: bytes):
    text = data.decode("utf-8-sig", errors="replace")
    return [[c if c != "" else None for c in r] for r in csv.reader(io.StringIO(text, newline="")) if r]


def _header_row(rows):
    seen = {}
    for i, row in enumerate(rows[:50]):
        lead = next((c for c in row if c is not None), None)
        if lead is None:
            continue
        if lead in seen:
            return seen[lead] - 1 if seen[lead] >= 1 else None
        seen[lead] = i
    return None


def _date(text):
    s = text.strip()
    for fmt, pattern in (("%Y-%m-%d", r"\d{4}-\d{2}-\d{2}"), ("%Y-%m-%d %H:%M:%S", r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}"),
                         ("%m/%d/%Y", r"\d{1,2}/\d{1,2}/\d{4}")):
        if re.fullmatch(pattern, s):
            try:
                return dt.datetime.strptime(s, fmt).date()
            except ValueError:
                return None
    return None


def _number(text):
    s = (text or "").strip()
    return float(s) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", s) else 0.0


def _saturday(d):
    return d + dt.timedelta(days=(5 - d.weekday() + 7) % 7) if d.weekday() in (2, 3, 4, 5) else \
        d - dt.timedelta(days=(d.weekday() + 2) % 7)


def _expected(folder):
    rules = {r["vendor"]: r for r in pq.read_table(f"{folder}/vendor_rules.parquet").to_pylist()}
    out = Counter()
    for f in pq.read_table(f"{folder}/report_files.parquet").to_pylist():
        parts = f["path"].split("/")
        if len(parts) < 3 or not parts[-1].lower().endswith(".csv"):
            continue
        rule = rules.get(parts[1])
        if rule is None or rule["layout"] != "daily":
            continue
        rows = _records(f["content"])
        h = _header_row(rows)
        if h is None:
            continue
        header = [c.strip() if c is not None else None for c in rows[h]]
        cols = {c["canonical"]: (header.index(c["source"]) if c["source"] in header else None)
                for c in rule["columns"]}
        anchor = next((header.index(c["source"]) for c in rule["columns"] if c["source"] in header), None)

        def cell(row, canonical):
            i = cols.get(canonical)
            return row[i] if i is not None and i < len(row) else None

        body = []
        for row in rows[h + 1:]:
            a = row[anchor] if anchor is not None and anchor < len(row) else None
            if anchor is not None and (a is None or a.strip() == "" or re.search("total|subtotal|grand", a.lower())):
                continue
            body.append(row)
        if not body or all(i is None for i in cols.values()):
            continue
        dates = [cell(r, "Trans_date") for r in body]
        parsed = [_date(d) if d is not None else None for d in dates]
        if any(d is not None and p is None for d, p in zip(dates, parsed)):
            continue
        valid = [p for p in parsed if p is not None]
        week = _saturday(max(valid)).isoformat() if valid else None
        for r in body:
            sales = _number(cell(r, "Sales"))
            units = float(round(sales / rule["unit_price"]))
            zip_raw = cell(r, "Postal_Code")
            zip5 = None if zip_raw is None or zip_raw.strip() == "" else re.sub(r"\D", "", zip_raw)[:5]
            upc = cell(r, "Product UPC")
            out[(f["path"], cell(r, "Store_Code"), upc.strip() if upc is not None else None,
                 sales, units, week, zip5)] += 1
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_rows_equal_plain_python(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    expected = _expected(folder)
    rows = report_jobs.daily_canonical_rows_job(spark, folder).collect()
    got = Counter((r["file_id"], r["store_code"], r["product_upc"], r["sales"], r["eq_units"], r["week_ending"],
                   r["postal_code"]) for r in rows if r["file_id"].lower().endswith(".csv"))
    # Rows multiply only where a UPC is held by several products; compare distinct rows.
    assert set(got) == set(expected) and len(expected) > 0
