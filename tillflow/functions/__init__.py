"""Scalar Column helpers: dates, text normalisation and barcode keys."""

from tillflow.functions.dates import (date_text, nearest_saturday, parse_period,
                                      week_ending_date, year_week_saturday)
from tillflow.functions.text import (key_or_empty, norm_key,
                                     normalize_flavour, normalize_strength,
                                     normalize_zip, pack_count, plain_number,
                                     pouch_count, split_store_label, strip_ws)
from tillflow.functions.upc import clean_upc, drop_last, last12, upc_int

__all__ = [
    "clean_upc", "date_text", "drop_last", "key_or_empty",
    "last12", "nearest_saturday", "norm_key", "normalize_flavour",
    "normalize_strength", "normalize_zip", "pack_count", "parse_period",
    "plain_number", "pouch_count", "split_store_label", "strip_ws", "upc_int",
    "week_ending_date", "year_week_saturday",
]
