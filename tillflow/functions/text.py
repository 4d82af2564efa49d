"""Text normalisation helpers, as native Column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing whitespace of any kind (spaces, tabs, line breaks).
_EDGE_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding whitespace, not only spaces."""
    return F.regexp_replace(c, _EDGE_WS, "")


def norm_key(c: Column) -> Column:
    """Comparison form of a name: trimmed and upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(c))


def key_or_empty(c: Column) -> Column:
    """Comparison form of a key column with NULL as the empty string."""
    return F.coalesce(F.upper(strip_ws(c)), F.lit(""))


def normalize_zip(c: Column) -> Column:
    """Five-digit ZIP text: NULL for blank, else the first five digits.

    Leading zeros are not restored, and text without digits gives ''.
    """
    digits = F.regexp_replace(c, r"[^0-9]", "")
    return F.when(strip_ws(c) != "", F.substring(digits, 1, 5))


def split_store_label(c: Column) -> tuple[Column, Column]:
    """Store code and name from a label such as ``12 - Springfield``.

    Splits at the first '-'; without one the whole label is the code and the
    name is NULL.
    """
    parts = F.split(c, "-", 2)
    code = strip_ws(F.get(parts, 0))
    name = strip_ws(F.get(parts, 1))
    return code, name


def normalize_strength(c: Column) -> Column:
    """``6mg`` or ``6 MG`` becomes ``6 MILLIGRAM``; other text is only trimmed."""
    s = strip_ws(c)
    up = F.upper(s)
    mg = r"^([0-9]+)\s*MG$"
    return F.when(up.rlike(mg), F.concat(F.regexp_extract(up, mg, 1), F.lit(" MILLIGRAM"))).otherwise(s)


def normalize_flavour(c: Column) -> Column:
    """First character upper case, all others lower case; blank gives NULL."""
    s = strip_ws(c)
    rest = F.substring(s, 2, 1 << 30)
    return F.when(s != "", F.concat(F.upper(F.substring(s, 1, 1)), F.lower(rest)))


# Count patterns found in product descriptions.
_POUCH = r"([0-9]+)\s*(CT|COUNT)\b"
_PACK = r"([0-9]+)\s*(PK|PCK|PACK)\b"


def pouch_count(desc: Column) -> Column:
    """``20CT`` or ``20 COUNT`` in a description gives ``20 COUNT``; else NULL."""
    up = F.upper(strip_ws(desc))
    return F.when(up.rlike(_POUCH), F.concat(F.regexp_extract(up, _POUCH, 1), F.lit(" COUNT")))


def pack_count(desc: Column) -> Column:
    """``5 PK``, ``5PCK`` or ``5 PACK`` gives ``5 Pack``; else ``1 Pack``."""
    up = F.upper(strip_ws(desc))
    return (F.when(up.rlike(_PACK), F.concat(F.regexp_extract(up, _PACK, 1), F.lit(" Pack")))
            .otherwise(F.lit("1 Pack")))


def plain_number(c: Column) -> Column:
    """Trimmed text as double when it is a plain decimal number, else 0.

    Plain means an optional sign, digits, an optional fraction and an optional
    exponent; currency signs, thousands separators and ``N/A`` are not.
    """
    s = strip_ws(c)
    ok = s.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, s.try_cast("double")).otherwise(F.lit(0.0))
