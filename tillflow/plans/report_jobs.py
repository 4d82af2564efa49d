"""Jobs over landed report files: decoding, cleaning, verdicts and canonical rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import DAILY, WIDE, VendorRules
from tillflow.functions.dates import parse_period
from tillflow.functions.text import (normalize_flavour, normalize_strength, normalize_zip,
                                     plain_number, split_store_label, strip_ws)
from tillflow.operators import audits, conform
from tillflow.operators.dimensions import house_brand_id, resolve_brand
from tillflow.plans.loads import load_complete_files
from tillflow.plans.reports import ReportBatch
from tillflow.sources import files as landed
from tillflow.session import scratch_path, spread
from tillflow.sources.paths import path_metadata
from tillflow.tables import Tables


def report_batch(spark: SparkSession, folder: str) -> ReportBatch:
    """The transform of every landed report file of a data set folder."""
    t = Tables(spark, folder)
    return ReportBatch(t.report_files, VendorRules.from_df(t.vendor_rules), t.dim_product, t.dim_brand,
                       t.dim_location, t.fact_pos)


# --- decoding ---------------------------------------------------------------------

def path_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """Vendor, batch timestamp, file name and extension of every landed path."""
    files = Tables(spark, folder).report_files.select("path")
    return path_metadata(files).select("path", "vendor", "batch_ts", "file_name", "ext")


def duplicate_report_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files whose content was already received under another path."""
    files = Tables(spark, folder).report_files.select("path", "modification_time", "content")
    return audits.duplicate_files(path_metadata(files))


def expand_archives_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files with ZIP archives replaced by their members."""
    return landed.expand_archives(Tables(spark, folder).report_files)


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    files = Tables(spark, folder).report_files.select("path", "content")
    return landed.decode_files(spread(files, "path"))


def read_csv_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered rows of text cells of every CSV report."""
    return landed.read_csv_grid(_decoded(spark, folder))


def read_workbook_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered rows of text cells of the first sheet of every XLSX report."""
    return landed.read_workbook_grid(_decoded(spark, folder))


def report_grid_job(spark: SparkSession, folder: str) -> DataFrame:
    """All report files as one grid; other file types flagged unsupported."""
    return landed.report_grid(_decoded(spark, folder))


def detect_header_job(spark: SparkSession, folder: str) -> DataFrame:
    """Header row (or the reason none was found) of every report grid."""
    return conform.detect_header(landed.report_grid(_decoded(spark, folder)))


def promote_header_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rows below each report's header row, with the header cells."""
    grid = landed.report_grid(_decoded(spark, folder))
    return conform.promote_header(grid, conform.detect_header(grid))


# --- cleaning and conforming ---------------------------------------------------------

def drop_summary_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Long-layout data rows without empty and total lines."""
    return report_batch(spark, folder).long_rows.select("file_id", "row_no", "header", "cells")


def unpivot_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide-report rows turned into one row per store line and week."""
    return report_batch(spark, folder).weeks.select(
        "file_id", "row_no", "store_label", "store_code", "store_name", "item", "upc", "week_label", "sale")


def split_store_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store code and name of every distinct wide-report store label."""
    b = report_batch(spark, folder)
    labels = (b.body.where(F.col("layout") == WIDE).select(F.get(F.col("cells"), 0).alias("label"))
              .where(F.col("label").isNotNull()).distinct())
    code, name = split_store_label(F.col("label"))
    return labels.select("label", code.alias("store_code"),
                         F.when(F.col("label").contains("-"), name).alias("store_name"))


def normalize_zip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Five-digit ZIP of every distinct postal code in daily reports."""
    b = report_batch(spark, folder)
    raw = b.long_conformed.where(F.col("layout") == DAILY).select(F.col("c_postal_code").alias("raw")).distinct()
    return raw.select("raw", normalize_zip(F.col("raw")).alias("zip"))


def _market_cells(b: ReportBatch, column: str) -> DataFrame:
    return (b.market_attribute_rows.select(F.col(column).alias("raw")).where(F.col("raw").isNotNull())
            .distinct())


def normalize_strength_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical strength text of every distinct market-report Strength cell."""
    raw = _market_cells(report_batch(spark, folder), "strength")
    return raw.select("raw", normalize_strength(F.col("raw")).alias("strength"))


def normalize_flavour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical flavour text of every distinct market-report Flavor cell."""
    raw = _market_cells(report_batch(spark, folder), "flavor")
    return raw.select("raw", normalize_flavour(F.col("raw")).alias("flavour"))


def resolve_brand_job(spark: SparkSession, folder: str) -> DataFrame:
    """Brand id and house-brand flag of every distinct market-report brand."""
    b = report_batch(spark, folder)
    t = Tables(spark, folder)
    names = b.market_attribute_rows.select("brand")
    return resolve_brand(names, t.dim_brand, house_brand_id(t.dim_brand))


def parse_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Date of every distinct report date text and week label."""
    b = report_batch(spark, folder)
    labels = (b.weeks.select(strip_ws(F.col("week_label")).alias("label"))
              .unionByName(b.long_conformed.select(strip_ws(F.col("c_trans_date")).alias("label")))
              .where(F.col("label").isNotNull()).distinct())
    return labels.select("label", parse_period(F.col("label")).alias("period_date"))


def coerce_measures_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and unit numbers of every conformed row, bad text as zero."""
    b = report_batch(spark, folder)
    rules = b.rules

    def measure(canonical, column):
        has = rules.by_vendor(F.col("vendor"), lambda r: r.has(canonical), False)
        return F.when(has, plain_number(F.col(column)))

    price = rules.by_vendor(F.col("vendor"), lambda r: r.unit_price)
    long_rows = b.long_conformed.select(
        "file_id", "row_no",
        measure("Sales", "c_sales").alias("sales"),
        F.when(price.isNotNull(), F.bround(plain_number(F.col("c_sales")) / price, 0))
        .otherwise(measure("EQ_Units", "c_eq_units")).alias("eq_units"))
    wide_rows = b.wide_conformed.select(
        "file_id", "row_no",
        measure("Sales", "c_sales").alias("sales"),
        measure("EQ_Units", "c_eq_units").alias("eq_units"))
    return long_rows.unionByName(wide_rows).select(
        "file_id", "row_no", F.col("sales").cast("double"), F.col("eq_units").cast("double"))


def derive_units_job(spark: SparkSession, folder: str) -> DataFrame:
    """Units from sales at the vendor's fixed unit price (daily layout)."""
    b = report_batch(spark, folder)
    price = b.rules.by_vendor(F.col("vendor"), lambda r: r.unit_price)
    store = b.rules.by_vendor(F.col("vendor"), lambda r: r.store_constant)
    sales = plain_number(F.col("c_sales"))
    return (b.long_conformed.where(price.isNotNull())
            .select("file_id", "row_no", sales.alias("sales"),
                    F.bround(sales / price, 0).try_cast("bigint").alias("eq_units"), store.alias("store")))


def stamp_file_week_job(spark: SparkSession, folder: str) -> DataFrame:
    """Week ending of every long-layout file, from its latest date."""
    return report_batch(spark, folder).file_weeks


def keep_latest_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Wide-report rows of each file's latest week column."""
    return report_batch(spark, folder).latest_weeks.select(
        "file_id", "row_no", "week_label", "store_code", "upc", "sale", "period_date", "week_ending")


def skip_loaded_weeks_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each wide report's latest week: already loaded, and rows kept."""
    return report_batch(spark, folder).skip_weeks


# --- verdicts, discovery and canonical rows ----------------------------------------

def file_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted, or the first rejection reason, for every landed file."""
    return report_batch(spark, folder).verdicts


def product_discovery_job(spark: SparkSession, folder: str) -> DataFrame:
    """Products first seen in market reports, ready to add to the dimension."""
    return report_batch(spark, folder).discovered_products


def daily_canonical_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of accepted daily-layout store reports."""
    return report_batch(spark, folder).daily_rows


def wide_canonical_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of accepted wide weekly reports (latest, not yet loaded, week)."""
    return report_batch(spark, folder).wide_rows


def market_canonical_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of accepted market reports, matching newly added products."""
    return report_batch(spark, folder).market_rows


def file_transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of every accepted landed report."""
    return report_batch(spark, folder).canonical_rows



def unmatched_file_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which accepted report files are held back because a product of theirs is unknown.

    Held files and the canonical rows of all others are written to a new scratch folder.
    """
    batch = report_batch(spark, folder)
    try:
        return load_complete_files(batch, scratch_path(spark, "complete-files"))
    finally:
        batch.unpersist()
