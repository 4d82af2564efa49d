"""Market-layout canonical rows compared with a plain-Python pass over the panel reports."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from test_daily_bruteforce import _header_row, _number, _records, _saturday
from test_products_bruteforce import _csv_members
from test_wide_bruteforce import _period
from tillflow.plans import report_jobs


def _expected(folder):
    rules = [r for r in pq.read_table(f"{folder}/vendor_rules.parquet").to_pylist() if r["layout"] == "market"]
    out = set()
    for f in pq.read_table(f"{folder}/report_files.parquet").to_pylist():
        parts = f["path"].split("/")
        rule = next((r for r in rules if len(parts) >= 3 and r["vendor"] == parts[1]), None)
        if rule is None:
            continue
        for file_id, data in _csv_members(f["path"], f["content"]):
            rows = _records(data)
            h = _header_row(rows)
            if h is None:
                continue
            header = [c.strip() if c is not None else None for c in rows[h]]
            cols = {c["canonical"]: (header.index(c["source"]) if c["source"] in header else None)
                    for c in rule["columns"]}
            if all(i is None for i in cols.values()):
                continue
            anchor = next((header.index(c["source"]) for c in rule["columns"] if c["source"] in header), None)

            def cell(row, canonical):
                i = cols.get(canonical)
                return row[i] if i is not None and i < len(row) else None

            body = []
            for row in rows[h + 1:]:
                a = row[anchor] if anchor is not None and anchor < len(row) else None
                if anchor is not None and (a is None or a.strip() == "" or any(
                        w in a.lower() for w in ("total", "subtotal", "grand"))):
                    continue
                body.append(row)
            if not body:
                continue
            dates = [cell(r, "Trans_date") for r in body]
            parsed = [_period(d) if d is not None else None for d in dates]
            if any(d is not None and p is None for d, p in zip(dates, parsed)):
                continue
            valid = [p for p in parsed if p is not None]
            week = _saturday(max(valid)).isoformat() if valid else None
            for r, p in zip(body, parsed):
                upc = cell(r, "Product UPC")
                out.add((file_id, cell(r, "Store_Name"), cell(r, "Product"), upc.strip() if upc else upc,
                         _number(cell(r, "Sales")), _number(cell(r, "EQ_Units")), week,
                         p.isoformat() if p else None))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_market_rows_equal_plain_python(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {(r["file_id"], r["store_name"], r["product"], r["product_upc"], r["sales"], r["eq_units"],
            r["week_ending"], r["trans_date"].date().isoformat() if r["trans_date"] else None)
           for r in report_jobs.market_canonical_rows_job(spark, folder).collect()}
    assert got == _expected(folder) and len(got) > 0
