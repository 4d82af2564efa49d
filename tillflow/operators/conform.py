"""Turning report grids into canonical rows.

All steps are joins, aggregates and array expressions over
``(file_id, row_no, cells)`` grids; per-file facts (header row, latest date,
column positions) are tiny aggregates joined back to the rows, so the grid
itself is never sorted or collected into a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.config import CANONICAL_TO_STAGING, VendorRules
from tillflow.functions.dates import nearest_saturday, parse_period
from tillflow.functions.text import split_store_label, strip_ws
from tillflow.session import bounded_broadcast

HEADER_SEARCH_ROWS = 50

# Columns an unpivoted wide report offers to the vendor column map.
WIDE_FIELDS = {
    "Store": "store_label", "Item": "item", "UPC": "upc", "Week Label": "week_label",
    "Sale": "sale", "Store_Code": "store_code", "Store_Name": "store_name",
}


def detect_header(grid: DataFrame, max_rows: int = HEADER_SEARCH_ROWS) -> DataFrame:
    """Header row of each grid file: the row above the first repeated lead.

    A row's lead is its first non-NULL cell. Among the first ``max_rows``
    rows, the first row whose lead appeared before marks the data start at
    that lead's first appearance; the header is the row just above it. No
    repeat gives ``header_not_found``; a repeat of row 0 gives
    ``header_before_start``.
    """
    lead = F.when(F.col("row_no") < max_rows, F.get(F.filter("cells", lambda c: c.isNotNull()), 0))
    places = F.array_sort(F.collect_set(F.when(F.col("lead").isNotNull(), F.col("row_no"))))
    leads = (grid.where(F.col("row_no").isNotNull()).select("file_id", "row_no", lead.alias("lead"))
             .groupBy("file_id", "lead").agg(places.alias("rows")))
    repeat = F.struct(F.get("rows", 1).alias("again"), "lead", F.get("rows", 0).alias("start"))
    found = (leads.groupBy("file_id").agg(F.min(F.when(F.size("rows") > 1, repeat)).alias("first_repeat"))
             .select("file_id", F.col("first_repeat.start").alias("start")))
    return found.select(
        "file_id",
        F.when(F.col("start") >= 1, (F.col("start") - 1).cast("int")).alias("header_row"),
        F.when(F.col("start").isNull(), F.lit("header_not_found"))
        .when(F.col("start") < 1, F.lit("header_before_start")).alias("error"),
    )


def promote_header(grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Rows below each file's header row, with the trimmed header cells.

    The header table has one row per file; it is broadcast after a size
    check, so the grid rows stay where they were decoded.
    """
    found = headers.where(F.col("header_row").isNotNull()).select("file_id", "header_row")
    header_cells = (grid.join(found, "file_id").where(F.col("row_no") == F.col("header_row"))
                    .select("file_id", "header_row",
                            F.transform("cells", lambda c: strip_ws(c)).alias("header")))
    return (grid.join(bounded_broadcast(header_cells), "file_id").where(F.col("row_no") > F.col("header_row"))
            .select("file_id", "row_no", "header", "cells"))


def header_index(header: Column, name: str | None) -> Column:
    """1-based position of ``name`` in the header, 0 when absent."""
    if name is None:
        return F.lit(0)
    return F.array_position(header, F.lit(name)).cast("int")


def cell_at(cells: Column, index: Column) -> Column:
    """Cell at a 1-based position; NULL when the position is 0 or past the row."""
    return F.when(index > 0, F.get(cells, index - 1))


def anchor_index(rules: VendorRules) -> Column:
    """Position of the first configured source column present in the header."""
    def first_present(rule):
        positions = [F.when(header_index(F.col("header"), s) > 0, header_index(F.col("header"), s))
                     for _, s in rule.columns]
        return F.coalesce(*positions) if positions else F.lit(None).cast("int")
    return rules.by_vendor(F.col("vendor"), first_present)


def file_positions(files: DataFrame, rules: VendorRules) -> DataFrame:
    """Per file, where each configured column sits in its header.

    ``files`` has one row per file with ``file_id, vendor, header``. Adds
    ``anchor_pos`` (first configured column present, NULL if none),
    ``columns_matched`` and one ``pos_<column>`` per canonical column (0 when
    absent). Computed once per file, then joined to the file's rows, so the
    row-level work is a plain array lookup.
    """
    positions = {"anchor_pos": anchor_index(rules), "columns_matched": columns_matched_long(rules)}
    for canonical, target in CANONICAL_TO_STAGING.items():
        positions[f"pos_{target}"] = rules.by_vendor(
            F.col("vendor"), lambda r, c=canonical: header_index(F.col("header"), r.source_of(c)), default=0)
    return files.select("file_id", "vendor", "header").withColumns(positions).drop("vendor", "header")


def drop_summary_rows(body: DataFrame, positions: DataFrame) -> DataFrame:
    """Drop empty and total lines of long-layout rows by their anchor cell.

    The anchor is the first configured source column present in the file's
    header (``positions.anchor_pos``); files without one keep every row.
    """
    rows = body.join(positions.select("file_id", "anchor_pos"), "file_id")
    cell = cell_at(F.col("cells"), F.col("anchor_pos"))
    drop = (cell.isNull() | (strip_ws(cell) == "")
            | F.lower(cell).rlike("total|subtotal|grand"))
    return rows.where(F.col("anchor_pos").isNull() | ~F.coalesce(drop, F.lit(False))).drop("anchor_pos")


def wide_lines(body: DataFrame) -> DataFrame:
    """Data rows of wide reports with the fields that stand before the weeks.

    The first two columns are the store label and item; the column headed ``UPC``
    is the barcode.
    """
    upc_pos = F.array_position(F.col("header"), F.lit("UPC"))
    label = F.get(F.col("cells"), 0)
    code, name = split_store_label(label)
    return body.select(
        "file_id", "row_no", "vendor", label.alias("store_label"), code.alias("store_code"),
        F.when(label.contains("-"), name).alias("store_name"), F.get(F.col("cells"), 1).alias("item"),
        F.when(upc_pos > 0, F.get(F.col("cells"), (upc_pos - 1).cast("int"))).alias("upc"), "header", "cells")


def unpivot_weeks(body: DataFrame) -> DataFrame:
    """One row per wide-report data row and week column.

    Every column but the store label, the item and the barcode is a week; NULL
    cells stay.
    """
    fields = ["file_id", "row_no", "vendor", "store_label", "store_code", "store_name", "item", "upc"]
    weeks = wide_lines(body).select(*fields, "cells", F.posexplode("header").alias("pos", "week_label"))
    return (weeks.where((F.col("pos") >= 2) & ~F.coalesce(F.col("week_label") == "UPC", F.lit(False)))
            .select(*fields, "week_label", F.get(F.col("cells"), F.col("pos")).alias("sale")))


def conform_long(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Canonical text columns of long-layout rows, by the vendor column map.

    Adds one ``c_<column>`` per canonical name; columns the vendor does not
    configure, or that the file lacks, are NULL.
    """
    pos_cols = [f"pos_{t}" for t in CANONICAL_TO_STAGING.values()]
    out = rows.join(positions.select("file_id", *pos_cols), "file_id")
    cells = {f"c_{t}": cell_at(F.col("cells"), F.col(f"pos_{t}")) for t in CANONICAL_TO_STAGING.values()}
    return out.withColumns(cells).drop(*pos_cols)


def conform_wide(weeks: DataFrame, rules: VendorRules) -> DataFrame:
    """Canonical text columns of unpivoted wide rows, by the vendor column map."""
    def field(rule, canonical):
        source = rule.source_of(canonical)
        return F.col(WIDE_FIELDS[source]) if source in WIDE_FIELDS else F.lit(None).cast("string")

    cells = {f"c_{target}": rules.by_vendor(F.col("vendor"), lambda r, c=canonical: field(r, c))
             for canonical, target in CANONICAL_TO_STAGING.items()}
    return weeks.withColumns(cells)


def columns_matched_long(rules: VendorRules) -> Column:
    """True when any configured source column is in the file header."""
    def any_present(rule):
        hits = [header_index(F.col("header"), s) > 0 for _, s in rule.columns]
        return F.greatest(*hits, F.lit(False)) if hits else F.lit(False)
    return rules.by_vendor(F.col("vendor"), any_present, default=False)


def columns_matched_wide(rules: VendorRules) -> Column:
    """True when the vendor column map names any field of an unpivoted row."""
    return rules.by_vendor(F.col("vendor"),
                           lambda rule: any(source in WIDE_FIELDS for _, source in rule.columns),
                           default=False)


def stamp_file_week(conformed: DataFrame) -> DataFrame:
    """Per long-layout file: latest parsed date, its week ending and row count.

    Files with any non-NULL date text that does not parse are left out.
    """
    parsed = parse_period(F.col("c_trans_date"))
    bad = F.col("c_trans_date").isNotNull() & parsed.isNull()
    per_file = conformed.groupBy("file_id").agg(
        F.max(parsed).alias("max_date"), F.count_if(bad).alias("_bad"), F.count(F.lit(1)).alias("rows"))
    return (per_file.where(F.col("_bad") == 0)
            .select("file_id", "max_date", nearest_saturday(F.col("max_date")).alias("week_ending"), "rows"))


def keep_latest_period(weeks: DataFrame) -> DataFrame:
    """Wide rows of each file's latest week column, with its week ending."""
    dated = weeks.withColumn("period_date", parse_period(F.col("week_label")))
    latest = bounded_broadcast(dated.groupBy("file_id").agg(F.max("period_date").alias("_latest")))
    return (dated.join(latest, "file_id").where(F.col("period_date") == F.col("_latest"))
            .drop("_latest").withColumn("week_ending", nearest_saturday(F.col("period_date"))))
