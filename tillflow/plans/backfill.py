"""Recovery of store weeks that were never loaded.

Wide reports carry earlier weeks beside the latest one. Where the facts have nothing
for a store and week, the newest report that still shows them fills the gap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import VendorRules
from tillflow.functions.dates import nearest_saturday, parse_period
from tillflow.functions.text import norm_key, plain_number, strip_ws
from tillflow.functions.upc import clean_upc
from tillflow.operators import matching
from tillflow.operators.dimensions import new_location_rows, upsert_cities
from tillflow.operators.ids import max_id
from tillflow.operators.warehouse import FACT_COLUMNS
from tillflow.plans.ledger import LoadLedger
from tillflow.plans.loads import LOCATION_TABLES
from tillflow.plans.reports import ReportBatch
from tillflow.session import bounded_broadcast, materialize, scratch_path
from tillflow.tables import Tables

RECOVERED_SCHEMA = ("file_id string, row_no int, week_label string, banner string, city string, store_code string, week date, "
                    "product_upc string, prod_id long, units decimal(18,2)")
STORE = ["banner", "store_code"]


def store_ids(places: DataFrame) -> DataFrame:
    """``banner``, ``store_code`` and the lowest ``loc_id`` of every store with a code, compared upper-trimmed."""
    return (places.where(F.col("loc_type") == 1).groupBy(norm_key(F.col("loc_name")).alias("banner"), norm_key(F.col("store_code")).alias("store_code"))
            .agg(F.min("loc_id").alias("loc_id")).where(F.col("store_code").isNotNull()))


def loaded_store_weeks(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Each store and week that has a fact."""
    stores = places.where(F.col("loc_type") == 1).select("loc_id", norm_key(F.col("loc_name")).alias("banner"), norm_key(F.col("store_code")).alias("store_code"))
    return (facts.select("loc_id", F.col("trans_date").alias("week")).distinct().join(stores, "loc_id")
            .select(*STORE, "week").distinct())


def missed_lines(batch: ReportBatch) -> DataFrame:
    """Report lines of every store week that the batch's facts lack, each week whole from the newest file that has it."""
    arrived = bounded_broadcast(batch.members.join(batch.accepted, "file_id", "left_semi").select("file_id", "modification_time"))
    banner = batch.rules.by_vendor(F.col("vendor"), lambda r: r.store_constant)
    lines = (batch.weeks.where(strip_ws(F.col("sale")) != "").join(arrived, "file_id")
             .select("file_id", "row_no", "week_label", "modification_time", norm_key(banner).alias("banner"), F.upper(strip_ws(F.col("store_name"))).alias("city"),
                     F.upper(strip_ws(F.col("store_code"))).alias("store_code"), nearest_saturday(parse_period(F.col("week_label"))).alias("week"),
                     clean_upc(F.col("upc")).alias("product_upc"), plain_number(F.col("sale")).try_cast("decimal(18,2)").alias("units"))
             .where("banner != '' and store_code != '' and week is not null"))
    missed = materialize(lines.join(loaded_store_weeks(batch.facts, batch.locations), [*STORE, "week"], "left_anti"))
    newest = missed.groupBy(*STORE, "week").agg(F.max(F.struct("modification_time", "file_id"))["file_id"].alias("file_id"))
    return matching.match_lowest_product(missed.join(newest, [*STORE, "week", "file_id"]), batch.products).select(
        "file_id", "row_no", "week_label", "banner", "city", "store_code", "week", "product_upc", "prod_id", "units")


def add_stores(ledger: LoadLedger, lines: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Write the stores of ``lines`` that the location dimension lacks, with their cities; returns the dimension with them."""
    named = (lines.groupBy(*STORE).agg(F.coalesce(F.min("city"), F.lit("")).alias("city"))
             .join(store_ids(dims["dim_location"]), STORE, "left_anti"))
    blank = {c: F.lit("") for c in ("address", "state", "county", "postal_code")}
    stores = named.withColumns(blank).withColumnRenamed("banner", "store").withColumn("spelling", F.col("store_code"))
    cities = dims["dim_city"].unionByName(ledger.write("dim_city", upsert_cities(stores, dims["dim_city"]).select(dims["dim_city"].columns)))
    start = max(max_id(dims["dim_location"], "loc_id"), ledger.last_location_id)
    added = new_location_rows(stores, cities, dims["dim_state"], dims["dim_county"], start)
    return dims["dim_location"].unionByName(ledger.write("dim_location", added.select(dims["dim_location"].columns)))


def recover_missed_weeks(spark: SparkSession, folder: str, store: str) -> int | None:
    """Load every store week that the facts lack and a report of ``folder`` has; the load's number, or None if there is none.

    Tables below the warehouse folder ``store``: ``recovered`` (the report lines taken),
    ``facts``, and the rows added to ``dim_location`` and ``dim_city``. A second run
    finds these weeks loaded.
    """
    t, ledger = Tables(spark, folder), LoadLedger(spark, store)
    dims = {name: ledger.grown(name, getattr(t, name)) for name in LOCATION_TABLES}
    facts = ledger.grown("facts", t.fact_pos.select(*FACT_COLUMNS))
    batch = ReportBatch(t.report_files, VendorRules.from_df(t.vendor_rules), t.dim_product, t.dim_brand, dims["dim_location"], facts)
    try:
        lines = ledger.write("recovered", missed_lines(batch))
    finally:
        batch.unpersist()
    if lines.isEmpty():
        return None
    places = add_stores(ledger, lines, dims)
    loaded = lines.join(store_ids(places), STORE).select("loc_id", "prod_id", F.col("week").alias("trans_date"), F.col("units").alias("trans_qty"),
                                                         F.lit(None).cast("decimal(18,4)").alias("total_sales"))
    written = ledger.write("facts", loaded, ["trans_date"])
    number = ledger.number
    ledger.commit(0, max_id(places, "loc_id"), {"facts": written.count()})
    return number


def missed_week_backfill_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recover the missed store weeks of a folder into a new warehouse folder: the report lines taken."""
    store = scratch_path(spark, "missed-weeks")
    recover_missed_weeks(spark, folder, store)
    return LoadLedger(spark, store).loaded("recovered", RECOVERED_SCHEMA).drop("banner", "city")
