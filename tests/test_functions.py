"""Hand-derived cases for the scalar Column helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillflow.functions import (nearest_saturday, normalize_flavour, normalize_strength, normalize_zip,
                                pack_count, parse_period, plain_number, pouch_count, split_store_label,
                                upc_int, week_ending_date)


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_period_year_weeks_and_dates(spark):
    got = _one_col(spark, ["202601", "202610", "202401", "202552", " 2026-03-02 ", "2026-03-02 10:11:12",
                           "3/7/2026", "03/07/2026", "2025-02-30", "202654", "garbage", None], parse_period)
    assert got == [dt.date(2026, 1, 3), dt.date(2026, 3, 7), dt.date(2023, 12, 30), dt.date(2025, 12, 27),
                   dt.date(2026, 3, 2), dt.date(2026, 3, 2), dt.date(2026, 3, 7), dt.date(2026, 3, 7),
                   None, None, None, None]


def test_year_week_zero_is_partial_first_week(spark):
    # 2026-01-01 is a Thursday: week 00 starts Monday 2025-12-29, so the Saturday before is 12-27.
    assert _one_col(spark, ["202600"], parse_period) == [dt.date(2025, 12, 27)]


def test_nearest_saturday(spark):
    days = [dt.date(2026, 3, d) for d in range(1, 8)]
    got = _one_col(spark, days, nearest_saturday, "date")
    assert got == [dt.date(2026, 2, 28)] * 3 + [dt.date(2026, 3, 7)] * 4
    for day, sat in zip(days, got):
        assert sat.weekday() == 5 and abs((sat - day).days) <= 3


def test_normalize_zip(spark):
    got = _one_col(spark, ["74101-1234", "2134", "  ", "none", None, "741019999"], normalize_zip)
    assert got == ["74101", "2134", None, "", None, "74101"]


def test_split_store_label(spark):
    df = spark.createDataFrame([("12 - Winston-Salem",), ("12",)], "v string")
    code, name = split_store_label(F.col("v"))
    got = [tuple(r) for r in df.select(code, name).collect()]
    assert got == [("12", "Winston-Salem"), ("12", None)]


def test_strength_and_flavour(spark):
    assert _one_col(spark, ["6mg", "6 MG", "2.5 MG", " EXTRA STRONG "], normalize_strength) == [
        "6 MILLIGRAM", "6 MILLIGRAM", "2.5 MG", "EXTRA STRONG"]
    assert _one_col(spark, ["COOL MINT", "Black Cherry", "  ", None], normalize_flavour) == [
        "Cool mint", "Black cherry", None, None]


def test_pouch_and_pack_counts(spark):
    assert _one_col(spark, ["MINT 20CT 5 PK", "MINT", "X 15 COUNT 10PACK"], pouch_count) == [
        "20 COUNT", None, "15 COUNT"]
    assert _one_col(spark, ["MINT 20CT 5 PK", "MINT", "X 15 COUNT 10PACK", "3PCKS"], pack_count) == [
        "5 Pack", "1 Pack", "10 Pack", "1 Pack"]


def test_plain_number(spark):
    got = _one_col(spark, ["12.5", " 7 ", "1,234.5", "$5", "N/A", "", None, "-3e2", "NaN"], plain_number)
    assert got == [12.5, 7.0, 0.0, 0.0, 0.0, 0.0, 0.0, -300.0, 0.0]


def test_upc_int_keeps_every_digit(spark):
    got = _one_col(spark, ["0000055555", "98765432109.0", "000", "ABC", "12345678901234567890", ".5"], upc_int)
    assert got == ["55555", "98765432109", "0", "ABC", "12345678901234567890", "0"]


def test_week_ending_date(spark):
    got = _one_col(spark, ["2026-03-07", "2026-03-07 00:00:00", "NaT", "2026-03-07 10:00:00", None],
                   week_ending_date)
    assert got == [dt.date(2026, 3, 7), dt.date(2026, 3, 7), None, None, None]
