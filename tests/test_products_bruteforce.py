"""Product discovery compared with a plain-Python pass over the market reports."""

from __future__ import annotations

import csv
import io
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from tillflow.config import HOUSE_BRAND
from tillflow.plans import report_jobs


def _csv_members(path, data):
    if path.lower().endswith(".zip"):
        try:
            zf = zipfile.ZipFile(io.BytesIO(data))
        except zipfile.BadZipFile:
            return
        for info in zf.infolist():
            if not info.is_dir() and info.filename.lower().endswith(".csv"):
                yield f"{path}!{info.filename}", zf.read(info)
    elif path.lower().endswith(".csv"):
        yield path, data


def _rows(data):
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


def _expected(folder):
    rules = [r for r in pq.read_table(f"{folder}/vendor_rules.parquet").to_pylist() if r["layout"] == "market"]
    known = {(p["upc"] or "").strip() for p in pq.read_table(f"{folder}/dim_product.parquet").to_pylist()}
    start = max(p["prod_id"] for p in pq.read_table(f"{folder}/dim_product.parquet").to_pylist())
    brands = {}
    for b in pq.read_table(f"{folder}/dim_brand.parquet").to_pylist():
        key = b["brand_name"].strip().upper()
        brands[key] = min(brands.get(key, b["brand_id"]), b["brand_id"])
    house = brands.get(HOUSE_BRAND.upper())
    first, arrival = {}, {}
    for f in pq.read_table(f"{folder}/report_files.parquet").to_pylist():
        parts = f["path"].split("/")
        rule = next((r for r in rules if len(parts) >= 3 and r["vendor"] == parts[1]), None)
        if rule is None:
            continue
        for file_id, data in _csv_members(f["path"], f["content"]):
            rows = _rows(data)
            h = _header_row(rows)
            if h is None:
                continue
            header = [c.strip() if c is not None else None for c in rows[h]]
            anchor = next((header.index(c["source"]) for c in rule["columns"] if c["source"] in header), None)
            src = {c["canonical"]: c["source"] for c in rule["columns"]}

            def cell(row, name):
                if name not in header:
                    return None
                i = header.index(name)
                return row[i] if i < len(row) else None

            for no, row in enumerate(rows[h + 1:], start=h + 1):
                a = row[anchor] if anchor is not None and anchor < len(row) else None
                if anchor is not None and (a is None or a.strip() == "" or re.search("total|subtotal|grand",
                                                                                     a.lower())):
                    continue
                upc = (cell(row, src["Product UPC"]) or "").strip()
                if not upc or upc in known:
                    continue
                attrs = (file_id, no, cell(row, src["Product"]), cell(row, "Brand"), cell(row, "Flavor"),
                         cell(row, "Strength"))
                if upc not in first or attrs[:2] < first[upc][:2]:
                    first[upc] = attrs
                key = (f["modification_time"], file_id, no)
                if upc not in arrival or key < arrival[upc]:
                    arrival[upc] = key
    kept = []
    for upc, (_, _, desc, brand, flavor, strength) in first.items():
        brand_id = brands.get(brand.strip().upper()) if brand is not None else None
        if house is not None and brand_id == house:
            continue
        kept.append((arrival[upc], upc, desc, brand_id, flavor, strength))
    out = set()
    for i, (_, upc, desc, brand_id, flavor, strength) in enumerate(sorted(kept), start=1):
        up = (desc or "").strip().upper()
        pouch = re.search(r"(\d+)\s*(CT|COUNT)\b", up)
        pack = re.search(r"(\d+)\s*(PK|PCK|PACK)\b", up)
        fl = flavor.strip() if flavor is not None else None
        st = strength.strip() if strength is not None else None
        mg = re.fullmatch(r"(\d+)\s*MG", st.upper()) if st is not None else None
        out.add((start + i, upc, desc.strip() if desc is not None else None, brand_id,
                 (fl[0].upper() + fl[1:].lower()) if fl else None,
                 f"{mg.group(1)} MILLIGRAM" if mg else st,
                 f"{pack.group(1)} Pack" if pack else "1 Pack",
                 f"{pouch.group(1)} COUNT" if pouch and desc is not None else None))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_product_discovery_equals_plain_python(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    got = {tuple(r) for r in report_jobs.product_discovery_job(spark, folder).collect()}
    assert got == _expected(folder) and len(got) > 0
