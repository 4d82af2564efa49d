"""Barcode (UPC) lookup keys.

Retailers send UPCs in many forms: with or without the check digit, padded
to 13 digits or stripped of leading zeros, or as ``nnn.0`` from a spreadsheet.
The fallback tiers of product matching compare derived keys of both sides.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.text import strip_ws


def clean_upc(c: Column) -> Column:
    """Trimmed UPC text; NULL when NULL or empty, so it never matches."""
    s = strip_ws(c)
    return F.when(s != "", s)


def upc_int(c: Column) -> Column:
    """Integer form of a decimal number text, else the text unchanged.

    A decimal number is digits with at most one dot. Its integer part loses
    leading zeros ('0' for zero); the fraction is dropped. Works on the text,
    so long barcodes keep every digit.
    """
    is_number = c.rlike(r"^[0-9]*\.?[0-9]*$") & c.rlike(r"[0-9]")
    int_part = F.regexp_replace(F.regexp_extract(c, r"^([0-9]*)", 1), r"^0+", "")
    return F.when(is_number, F.when(int_part == "", F.lit("0")).otherwise(int_part)).otherwise(c)


def drop_last(c: Column) -> Column:
    """The text without its final character (the check digit)."""
    return F.left(c, F.length(c) - 1)


def last12(c: Column) -> Column:
    """The last twelve characters (all of a shorter text)."""
    return F.right(c, F.lit(12))
