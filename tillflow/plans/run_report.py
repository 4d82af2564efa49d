"""The run report: what one transform run accepted, rejected, added and could not place.

Each line is a small aggregate (a count per category and item); the per-file
and per-row details stay in the verdict, product, store and match tables
they are counted from, so the report never gathers a list that grows with
the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import VendorRules
from tillflow.operators import locations, routing
from tillflow.plans.reports import ReportBatch
from tillflow.sources.mail import parse_mail
from tillflow.tables import Tables

REPORT_SCHEMA = "category string, item string, count bigint"


def _lines(df: DataFrame, category: str, item) -> DataFrame:
    return df.groupBy(F.lit(category).alias("category"), item.alias("item")).agg(
        F.count(F.lit(1)).alias("count"))


def run_report(batch: ReportBatch, new_stores: DataFrame, parsed_mail: DataFrame,
               rules: VendorRules) -> DataFrame:
    """Counts per category: files by verdict, products added, new stores per
    vendor, canonical rows by match outcome, mail by routing outcome."""
    files = _lines(batch.verdicts, "files", F.col("verdict"))
    products = batch.discovered_products.agg(
        F.lit("products_added").alias("category"), F.lit("market").alias("item"),
        F.count(F.lit(1)).alias("count"))
    stores = _lines(new_stores, "new_stores", F.col("vendor"))
    rows = _lines(batch.canonical_rows, "canonical_rows",
                  F.when(F.col("prod_id") == 0, F.lit("unmatched")).otherwise(F.lit("matched")))
    routed = routing.with_route(routing.with_scores(routing.scorable(parsed_mail, rules), rules))
    mail = _lines(routed, "mail", F.col("status"))
    skipped = _lines(parsed_mail.where(routing.skip_reason().isNotNull()), "mail", routing.skip_reason())
    notes = _lines(routing.portal_notifications(parsed_mail, rules), "portal_notifications",
                   F.when(F.col("report_name").isNull(), F.lit("no_report_name")).otherwise(F.lit("requested")))
    out = files
    for part in (products, stores, rows, mail, skipped, notes):
        out = out.unionByName(part)
    return out


def load_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of one transform run over a data set folder, for the load alert."""
    t = Tables(spark, folder)
    rules = VendorRules.from_df(t.vendor_rules)
    batch = ReportBatch(t.report_files, rules, t.dim_product, t.dim_brand, t.dim_location, t.fact_pos)
    known = locations.known_locations(t.dim_location, t.dim_city, t.dim_state, t.dim_county)
    stores = locations.new_stores(t.staged_sales, known, rules)
    return run_report(batch, stores, parse_mail(t.mail_objects), rules)
