"""End-to-end report transform on small files built here (all content is made up)."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pytest

from tillflow.config import VendorRule, VendorRules
from tillflow.plans.reports import ReportBatch

DAILY_COLUMNS = (("Trans_date", "Trans Date"), ("Store_Code", "Store No"), ("Postal_Code", "Postal Code"),
                 ("Product UPC", "Vendor Item #"), ("Sales", "Total Sales Dollars"))
WIDE_COLUMNS = (("Trans_date", "Week Label"), ("Store_Code", "Store_Code"), ("City", "Store_Name"),
                ("Product", "Item"), ("EQ_Units", "Sale"), ("Product UPC", "UPC"))
MARKET_COLUMNS = (("Trans_date", "Date"), ("Product UPC", "UPC"), ("Product", "Product Description"),
                  ("Sales", "Total $ Sales"), ("EQ_Units", "Total EQ Unit Sales"), ("Store_Name", "Markets"))

RULES = VendorRules([
    VendorRule("dailyco", 0, "daily", store_constant="DAILYCO", unit_price=3.67, columns=DAILY_COLUMNS),
    VendorRule("wideco", 1, "wide", store_constant="WIDECO", columns=WIDE_COLUMNS),
    VendorRule("panelco", 2, "market", columns=MARKET_COLUMNS),
])

DAILY_CSV = (b"Weekly report,,\n"
             b"Trans Date,Store No,Total Sales Dollars,Postal Code,Vendor Item #\n"
             b"2026-03-02,11,7.34,74101-1234,0123456789012\n"
             b"2026-03-02,12,3.67,,55555\n"
             b"2026-03-05,11,11.01,2134,ABC\n"
             b"Grand Total,,22.02,,\n")
BAD_DATE_CSV = (b"Trans Date,Store No,Total Sales Dollars\n2026-03-02,11,1\n2026-03-02,12,2\n"
                b"2026-13-45,11,3\n")
WIDE_CSV = (b"Report\n\nStore,Item,UPC,202609,202610\n"
            b"7 - Springfield,MINT,0123456789012,4,5\n"
            b"7 - Springfield,BERRY,0000055555,1,2\n"
            b"8 - Shelbyville,MINT,0123456789012,,N/A\n")
MARKET_CSV = (b"Title\nMarkets,Date,UPC,Product Description,Total $ Sales,Total EQ Unit Sales,Brand,Flavor,Strength\n"
              b"EAST,2026-03-07,777000111,NEW MINT 6MG 20CT 5 PK,10,2.5,Acme Brand,COOL MINT,6mg\n"
              b"WEST,2026-03-07,777000111,NEW MINT 6MG 20CT 5 PK,$5,1,Acme Brand,COOL MINT,6mg\n"
              b"EAST,2026-03-07,888000222,HOUSE MINT,3,1,House Goods,MINT,2.5 MG\n")


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


@pytest.fixture(scope="module")
def batch(spark):
    t = dt.datetime(2026, 3, 9, 8, 0, 0)
    files = spark.createDataFrame([
        ("landing/dailyco/2026-03-09T08-00-00/pos_1.csv", t, DAILY_CSV),
        ("landing/dailyco/pos_2.csv", t + dt.timedelta(minutes=1), BAD_DATE_CSV),
        ("landing/dailyco/pos_3.xls", t + dt.timedelta(minutes=2), b"\xd0\xcf\x11\xe0"),
        ("landing/wideco/2026-03-09T08-05-00/weekly.zip", t + dt.timedelta(minutes=3),
         _zip({"inner/weekly.csv": WIDE_CSV})),
        ("landing/panelco/2026-03-09T08-06-00/panel.csv", t + dt.timedelta(minutes=4), MARKET_CSV),
        ("landing/otherco/pos_4.csv", t + dt.timedelta(minutes=5), DAILY_CSV),
    ], "path string, modification_time timestamp, content binary")
    products = spark.createDataFrame([(1, "0123456789012"), (3, "0000055555")], "prod_id bigint, upc string")
    brands = spark.createDataFrame([(1, "HOUSE GOODS"), (2, "Acme Brand")], "brand_id bigint, brand_name string")
    locations = spark.createDataFrame([(1, 1, "WIDECO", "7")], "loc_id bigint, loc_type int, loc_name string, "
                                      "store_code string")
    facts = spark.createDataFrame([(1, 1, dt.date(2026, 3, 7))], "loc_id bigint, prod_id bigint, trans_date date")
    return ReportBatch(files, RULES, products, brands, locations, facts, house_brand="House Goods")


def test_verdicts(batch):
    got = {r["file_id"]: r["verdict"] for r in batch.verdicts.collect()}
    assert got == {
        "landing/dailyco/2026-03-09T08-00-00/pos_1.csv": "accepted",
        "landing/dailyco/pos_2.csv": "bad_date",
        "landing/dailyco/pos_3.xls": "unsupported_type",
        "landing/wideco/2026-03-09T08-05-00/weekly.zip!inner/weekly.csv": "accepted",
        "landing/panelco/2026-03-09T08-06-00/panel.csv": "accepted",
        "landing/otherco/pos_4.csv": "no_vendor_config",
    }


def test_daily_rows(batch):
    rows = sorted(batch.daily_rows.collect(), key=lambda r: (r["trans_date"], r["store_code"]))
    assert [r["eq_units"] for r in rows] == [2.0, 1.0, 3.0]
    assert {r["week_ending"] for r in rows} == {"2026-03-07"}
    assert [r["postal_code"] for r in rows] == ["74101", None, "2134"]
    assert [(r["product_upc"], r["prod_id"]) for r in rows] == [("0123456789012", 1), ("55555", 3), ("ABC", 0)]
    assert {r["store"] for r in rows} == {"DAILYCO"}


def test_wide_rows_skip_loaded_week(batch):
    weeks = {(r["week_ending"], r["loaded"], r["rows_kept"]) for r in batch.skip_weeks.collect()}
    # 202610 gives 2026-03-07, already loaded for the banner.
    assert weeks == {(dt.date(2026, 3, 7), True, 0)}
    assert batch.wide_rows.count() == 0
    latest = {(r["store_code"], r["sale"]) for r in batch.latest_weeks.collect()}
    assert latest == {("7", "5"), ("7", "2"), ("8", "N/A")}


def test_market_rows_match_new_products_not_house_brand(batch):
    found = {r["upc"]: r for r in batch.discovered_products.collect()}
    assert set(found) == {"777000111"}
    new = found["777000111"]
    assert (new["prod_id"], new["brand_id"], new["flavour"], new["strength"], new["pack_cnt"], new["pouch_cnt"]) == (
        4, 2, "Cool mint", "6 MILLIGRAM", "5 Pack", "20 COUNT")
    rows = {(r["store_name"], r["product_upc"]): (r["prod_id"], r["sales"], r["eq_units"])
            for r in batch.market_rows.collect()}
    assert rows == {("EAST", "777000111"): (4, 10.0, 2.5), ("WEST", "777000111"): (4, 0.0, 1.0),
                    ("EAST", "888000222"): (0, 3.0, 1.0)}


@pytest.mark.parametrize("stage", ["long_rows", "latest_weeks"])
def test_what_is_known_per_file_is_broadcast_to_its_rows(batch, capsys, stage):
    getattr(batch, stage).explain("extended")
    assert "rightHint=(strategy=broadcast)" in capsys.readouterr().out
