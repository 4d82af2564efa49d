"""Readers of landed bytes, on small inputs built here (all content is made up)."""

from __future__ import annotations

import io
import zipfile
from email.message import EmailMessage

import pandas as pd
import pyarrow as pa
from tillflow.sources import files as landed
from tillflow.sources.canonical import _parse_batches, canonical_records
from tillflow.sources.paths import path_metadata


def test_csv_records_rules():
    data = '﻿a,b\r\n\r\n"x\ny",""\n,,\n'.encode("utf-8")
    assert list(landed.csv_records(data)) == [["a", "b"], ["x\ny", None], [None, None, None]]


def _xlsx(rows_xml: str, with_rels: bool = True, shared: list[str] | None = None, styles: str = "", properties: str = "") -> bytes:
    buf = io.BytesIO()
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook {ns} xmlns:r="http://schemas.openxmlformats.org/'
                    'officeDocument/2006/relationships">' + properties + '<sheets><sheet name="S" sheetId="1" r:id="rId1"/>'
                    '</sheets></workbook>')
        if with_rels:
            zf.writestr("xl/_rels/workbook.xml.rels",
                        '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                        '<Relationship Id="rId1" Target="worksheets/data.xml"/></Relationships>')
            part = "xl/worksheets/data.xml"
        else:
            part = "xl/worksheets/sheet1.xml"
        if styles:
            zf.writestr("xl/styles.xml", f"<styleSheet {ns}>{styles}</styleSheet>")
        if shared:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f"<sst {ns}>{items}</sst>")
        zf.writestr(part, f"<worksheet {ns}><sheetData>{rows_xml}</sheetData></worksheet>")
    return buf.getvalue()


def test_workbook_rows_values_and_gaps():
    rows = ('<row r="1"><c r="A1" t="inlineStr"><is><t>Title</t></is></c></row>'
            '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="C3"><v>202412</v></c><c r="D3"><v>2.5</v></c></row>')
    for with_rels in (True, False):
        got = landed.workbook_rows(_xlsx(rows, with_rels, shared=["UPC"]))
        assert got == [["Title"], [], [None, "UPC", "202412", "2.5"]]


def test_workbook_dates_in_both_systems():
    codes = ["yyyy-mm-dd", "#,##0.00", "[$-409]d-mmm-yy;@", "[h]:mm:ss", '0 "days"', "mm:ss", "mmm"]
    styles = ("<numFmts>" + "".join(f'<numFmt numFmtId="{164 + i}" formatCode="{c.replace(chr(34), "&quot;")}"/>' for i, c in enumerate(codes)) + "</numFmts><cellXfs>"
              + "".join(f'<xf numFmtId="{n}"/>' for n in (0, 14, 20, *range(164, 164 + len(codes)))) + "</cellXfs>")
    row = "".join(f'<c s="{s}"><v>45297.5</v></c>' for s in range(3 + len(codes)))
    row += '<c s="1"><v>59</v></c><c s="1"><v>61</v></c><c s="1"><v>0.5</v></c><c s="1"><v>9e9</v></c><c s="1" t="str"><v>7</v></c><c t="d"><v>2024-01-06T00:00:00</v></c>'
    noon, number = "2024-01-06 12:00:00", "45297.5"
    shown = [number, noon, number, noon, number, noon, number, number, number, noon]
    rest = ["0.5", "9000000000", "7", "2024-01-06 00:00:00"]
    assert landed.workbook_rows(_xlsx(f"<row>{row}</row>", styles=styles)) == [shown + ["1900-02-28 00:00:00", "1900-03-01 00:00:00"] + rest]
    later = landed.workbook_rows(_xlsx(f"<row>{row}</row>", styles=styles, properties='<workbookPr date1904="1"/>'))[0]
    assert (later[1], later[10], later[12]) == ("2028-01-07 12:00:00", "1904-02-29 00:00:00", "1904-01-01 12:00:00")


def test_an_archive_without_content_is_bad(spark):
    files = spark.createDataFrame([("a.zip", None)], "path string, content binary")
    assert [r["error"] for r in landed.expand_archives(files).collect()] == [r["error"] for r in landed.members_of(landed.decode_files(files)).collect()] == ["bad_zip"]


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def test_decode_files_expands_nested_and_bad_archives(spark):
    inner = _zip({"deep/r.csv": b"h\n1\n"})
    files = spark.createDataFrame([
        ("landing/v/a.zip", _zip({"export/a.csv": b"h1,h2\n1,2\n", "inner/b.zip": inner, "readme.txt": b"x"})),
        ("landing/v/empty.ZIP", _zip({})),
        ("landing/v/bad.zip", b"not a zip"),
        ("landing/v/c.csv", b"k\nv\n"),
    ], "path string, content binary")
    decoded = landed.decode_files(files)
    members = {(r["file_id"], r["error"]) for r in landed.members_of(decoded).collect()}
    assert members == {("landing/v/a.zip!export/a.csv", None), ("landing/v/a.zip!inner/b.zip/deep/r.csv", None),
                       ("landing/v/a.zip!readme.txt", None), ("landing/v/empty.ZIP", "empty_zip"),
                       ("landing/v/bad.zip", "bad_zip"), ("landing/v/c.csv", None)}
    grid = {(r["file_id"], r["row_no"]): (r["cells"], r["error"]) for r in landed.grid_of(decoded).collect()}
    assert grid[("landing/v/a.zip!inner/b.zip/deep/r.csv", 1)] == (["1"], None)
    assert grid[("landing/v/a.zip!readme.txt", None)] == (None, "unsupported_type")
    separate = landed.expand_archives(files).count()
    assert separate == len(members)


def test_decoded_rows_leave_in_batches_of_bounded_text():
    wide = ("x" * 20 + ",") * 200
    content = "\n".join([wide] * 5000).encode()
    files = pd.DataFrame({"path": ["landing/v/a.csv", "landing/v/b.csv"], "content": [content] * 2, "parse": [True, False]})
    made = list(landed._decode_batches([files]))
    assert sum(map(len, made)) == 5002
    assert max(sum(len(cell or "") for cells in frame["cells"].dropna() for cell in cells) for frame in made) < landed.OUTPUT_CHUNK_CHARS


def test_canonical_records_leave_in_batches_of_bounded_rows():
    files = pa.record_batch({"path": ["a.csv"], "content": [b"store,sales\n" + b"ACME,1\n" * 50_000]})
    made = list(_parse_batches([files]))
    assert [batch.num_rows for batch in made] == [20_000, 20_000, 10_000]
    assert made[2].column("store")[9_999].as_py() == "ACME" and made[2].column("city").null_count == 10_000


def test_path_metadata(spark):
    files = spark.createDataFrame([("landing/rambler/2024-05-08T06-43-02/weekly%20pouch+report_1.XLSX",),
                                   ("landing/metrica/pos_5.csv",), ("landing/pos_9.csv",)], "path string")
    got = {r["path"]: r for r in path_metadata(files).collect()}
    first = got["landing/rambler/2024-05-08T06-43-02/weekly%20pouch+report_1.XLSX"]
    assert (first["vendor"], first["file_name"], first["ext"]) == ("rambler", "weekly pouch report_1.XLSX", "xlsx")
    assert str(first["batch_ts"]) == "2024-05-08 06:43:02"
    assert got["landing/metrica/pos_5.csv"]["batch_ts"] is None
    assert got["landing/pos_9.csv"]["vendor"] == "unknown"


def test_canonical_records_match_headers_by_name():
    data = b'"PRODUCT_UPC","Store"\r\n\r\n" 0123 ",\r\n'
    recs = canonical_records(data)
    assert len(recs) == 1 and recs[0]["product_upc"] == "0123" and recs[0]["store"] is None


def _message(sender, subject, body, attachments=()):
    # A made-up message for the test; the addresses do not exist.
    msg = EmailMessage()
    if sender:
        msg["From"] = sender
    msg["Subject"] = subject
    msg.set_content(body)
    for name, data in attachments:
        msg.add_attachment(data, maintype="application", subtype="octet-stream", filename=name)
    return msg.as_bytes()
