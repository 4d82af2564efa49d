"""Readers and rules on built rows: damaged files, long fields, the location rule. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

from tillflow.operators.audits import replayed_staged_files
from tillflow.operators.conform import detect_header
from tillflow.operators.locations import resolve_location, resolve_location_by_geography
from tillflow.sources.canonical import canonical_records
from tillflow.sources.files import _shared_strings, decode_files, expand_archives, grid_of, members_of


def damaged_zip(name: str = "a.csv") -> bytes:
    """A ZIP whose compressed data is overwritten."""
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(name, "store,sales\n" * 500)
    data = bytearray(held.getvalue())
    start = 30 + len(name)
    data[start:start + 12] = b"\xff" * 12
    return bytes(data)


def test_a_damaged_file_does_not_stop_the_others(spark):
    long_field = "x" * 200_000
    files = spark.createDataFrame([("landing/v/t/bad.zip", damaged_zip()), ("landing/v/t/bad.xlsx", damaged_zip("xl/worksheets/sheet1.xml")),
                                   ("landing/v/t/long.csv", f"store,note\n1,{long_field}\n2,b\n".encode())], "path string, content binary")
    errors = {r["path"]: r["error"] for r in expand_archives(files).collect()}
    assert errors == {"landing/v/t/bad.zip": "bad_zip", "landing/v/t/bad.xlsx": None, "landing/v/t/long.csv": None}
    decoded = decode_files(files)
    assert members_of(decoded).count() == 3
    rows = {r["row_no"]: r["cells"] for r in grid_of(decoded).where("file_id like '%long.csv'").collect()}
    assert rows == {0: ["store", "note"], 1: ["1", long_field], 2: ["2", "b"]}


def test_canonical_records_keep_long_fields_and_blank_lines():
    records = canonical_records(b"store,prod_id\n" + b"x" * 200_000 + b",7\n,\n\ny,8\n")
    assert [(len(r["store"] or ""), r["prod_id"]) for r in records] == [(200_000, "7"), (0, None), (1, "8")]


def test_phonetic_hints_are_not_text():
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w") as zf:
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{main}"><si><t>shop</t><rPh sb="0" eb="1"><t>hint</t></rPh></si>'
                                            "<si><r><t>a</t></r><r><t>b</t></r></si></sst>")
    assert _shared_strings(zipfile.ZipFile(held)) == ["shop", "ab"]


def test_loads_are_told_apart_below_a_second(spark):
    first = dt.datetime(2026, 1, 1, 12)
    stamps = [("near", first), ("near", first + dt.timedelta(minutes=10)), ("far", first), ("far", first + dt.timedelta(minutes=10, milliseconds=500))]
    staged = spark.createDataFrame(stamps, "file_key string, loaded_at timestamp")
    assert [r["file_key"] for r in replayed_staged_files(staged).collect()] == ["far"]


def test_header_detection_decodes_each_file_once(spark):
    files = spark.createDataFrame([("landing/v/t/a.csv", b"title\nstore,x\n1,a\n2,b\n1,c\n")], "path string, content binary")
    headers = detect_header(grid_of(decode_files(files)))
    assert [(r["header_row"], r["error"]) for r in headers.collect()] == [(1, None)]
    assert headers._jdf.queryExecution().optimizedPlan().toString().count("MapInPandas") == 1


def test_location_rule_on_built_rows(spark):
    places = spark.createDataFrame([
        (1, 1, "Kite", "5", "1 Elm St", 10, 20, 30), (2, 1, "KITE ", "5", "2 Oak St", 11, 20, 30),
        (3, 1, "Other", "5", "1 Elm St", 10, 20, 30), (4, 2, "North", None, None, None, None, None), (5, 2, "Kite", "5", None, None, None, None)],
        "loc_id bigint, loc_type int, loc_name string, store_code string, address string, city_id bigint, state_id bigint, county_id bigint")
    rows = spark.createDataFrame([
        ("any address", "5", "kite", None, None, None, None, None), ("one address", "5", "kite", None, "1 ELM ST", 10, None, None),
        ("market", None, None, " north", None, None, None, None), ("unknown", "6", "kite", None, None, None, None, None)],
        "row string, store_code string, store string, store_name string, address string, city_id bigint, state_id bigint, county_id bigint")
    found = {(r["row"], r["loc_id"]) for r in resolve_location(rows, places).collect()}
    assert found == {("any address", 1), ("any address", 2), ("market", 4), ("one address", 1), ("unknown", None)}
    by_place = {(r["row"], r["loc_id"]) for r in resolve_location_by_geography(rows, places).collect()}
    assert {("one address", 1), ("one address", 3), ("market", 4), ("unknown", None)} <= by_place
    assert ("one address", 2) not in by_place
