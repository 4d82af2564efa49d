"""Header detection compared with a plain row walk over every CSV report."""

from __future__ import annotations

import csv
import io
import zipfile

import pyarrow.parquet as pq
import pytest

from tillflow.plans import report_jobs


def _csv_members(path: str, data: bytes):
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


def _walk(rows):
    """Header row by walking rows: the row above the first lead that repeats."""
    seen = {}
    for i, row in enumerate(rows[:50]):
        lead = next((c for c in row if c not in ("", None)), None)
        if lead is None:
            continue
        if lead in seen:
            start = seen[lead]
            return (start - 1, None) if start >= 1 else (None, "header_before_start")
        seen[lead] = i
    return None, "header_not_found"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_detect_header_equals_row_walk(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    expected = {}
    for f in pq.read_table(f"{folder}/report_files.parquet").to_pylist():
        for file_id, data in _csv_members(f["path"], f["content"]):
            text = data.decode("utf-8-sig", errors="replace")
            rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
            if rows:
                expected[file_id] = _walk(rows)
    got = {r["file_id"]: (r["header_row"], r["error"])
           for r in report_jobs.detect_header_job(spark, folder).collect() if r["file_id"] in expected}
    assert got == expected and len(expected) > 0
