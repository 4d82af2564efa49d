"""One run from raw mail to facts.

``load_mail`` takes the messages that no earlier load has taken, lands their vendor
reports, transforms them, writes one canonical CSV per accepted file, loads staging
from those, grows the dimensions and appends audit transactions, then facts. All of
it goes to one warehouse folder under a ledger, so running it again over the same
mail changes nothing, and a run that failed is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.config import VendorRules
from tillflow.operators import locations, routing, warehouse
from tillflow.operators.ids import max_id
from tillflow.plans.ledger import LoadLedger
from tillflow.plans.loads import LOCATION_TABLES, canonical_names, new_store_rows, write_canonical_csv
from tillflow.plans.reports import ReportBatch
from tillflow.session import release_lookups, scratch_path, spread
from tillflow.sources.canonical import load_canonical_csv
from tillflow.sources.mail import parse_mail
from tillflow.tables import Tables, read_dimension

def landed_reports(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    """Vendor reports in mail as landed files: a path of its own for each attachment, below its vendor.

    The path encodes the file name, so any name survives; the message key and the
    attachment's number tell reports apart that share a name.
    """
    kept = routing.routed_attachments(parsed, rules).where("keep")
    arrived = parsed.select("object_key", F.col("last_modified").alias("modification_time"))
    path = F.concat_ws("/", F.lit("landing"), F.url_encode("vendor"), F.date_format("modification_time", "yyyy-MM-dd'T'HH-mm-ss"),
                       F.sha2(F.concat_ws("/", "object_key", "att_no"), 256), F.url_encode("filename"))
    return kept.join(arrived, "object_key").select(path.alias("path"), "vendor", "object_key", "filename", "modification_time", "content", "size")


def grow_stores(ledger: LoadLedger, staged: DataFrame, dims: dict[str, DataFrame], rules: VendorRules) -> dict[str, DataFrame]:
    """Write the stores of this load that the dimensions lack, and return the dimensions with them."""
    rows = new_store_rows(staged, dims, rules, ledger.last_location_id)
    return {name: dims[name].unionByName(ledger.write(name, rows[name])) for name in LOCATION_TABLES}


def load_mail(spark: SparkSession, folder: str, store: str) -> int | None:
    """Load the mail of ``folder`` that the warehouse folder ``store`` has not seen; the load's number, or None without new mail.

    Tables below ``store``: ``mails`` (every message taken, with the reason if it was
    skipped), ``alerts``, ``landed``, ``verdicts``, ``quarantine``, ``canonical`` (CSV files),
    ``files`` (which attachment each CSV file comes from), ``staged``, ``transactions``,
    ``facts``, and the rows added to ``dim_product`` and the location dimensions.
    """
    t, ledger = Tables(spark, folder), LoadLedger(spark, store)
    rules = VendorRules.from_df(t.vendor_rules)
    taken = ledger.loaded("mails", "object_key string, reason string")
    mail = t.mail_objects.join(taken.select("object_key"), "object_key", "left_anti")
    if mail.isEmpty():
        return None
    parsed = parse_mail(spread(mail, "object_key")).join(mail.select("object_key", "last_modified"), "object_key").persist()
    products = ledger.grown("dim_product", read_dimension(spark, folder, "dim_product", require_rows=True))
    dims = {name: ledger.grown(name, getattr(t, name)) for name in LOCATION_TABLES}
    facts = ledger.grown("facts", t.fact_pos.select(*warehouse.FACT_COLUMNS))
    try:
        ledger.write("mails", parsed.select("object_key", routing.skip_reason().alias("reason")))
        ledger.write("alerts", routing.unknown_vendor_alerts(parsed, rules))
        landed = ledger.write("landed", landed_reports(parsed, rules), ["vendor"])
    finally:
        parsed.unpersist()
    batch = ReportBatch(landed, rules, products, t.dim_brand, dims["dim_location"], facts,
                        next_product_id=max(max_id(products, "prod_id"), ledger.last_product_id))
    try:
        new_products = ledger.write("dim_product", batch.discovered_products.select(products.columns))
        verdicts = ledger.write("verdicts", batch.verdicts)
        ledger.write("quarantine", verdicts.where("verdict != 'accepted'"))
        rows = ledger.write("canonical_rows", batch.canonical_rows)
        write_canonical_csv(rows, batch.members, f"{ledger.folder('csv')}/canonical")
        names = canonical_names(batch.members)
        ledger.write("files", names.join(batch.members.select("file_id", "path"), "file_id").join(landed.select("path", "object_key", "filename"), "path")
                     .select(F.concat_ws("/", F.lit("canonical"), "vendor", "batch", "file").alias("file_key"), "object_key", "filename"))
    finally:
        batch.unpersist()
    staged = ledger.write("staged", load_canonical_csv(spark, ledger.folder("csv")))
    dims = grow_stores(ledger, staged, dims, rules)
    transactions = ledger.write("transactions", warehouse.transactions_load(staged, *[dims[name] for name in LOCATION_TABLES]))
    loaded = ledger.write("facts", warehouse.facts_from_transactions(transactions), ["trans_date"])
    release_lookups()
    number = ledger.number
    ledger.commit(max_id(new_products, "prod_id"), max_id(dims["dim_location"], "loc_id"),
                  {"landed": landed.count(), "staged": staged.count(), "transactions": transactions.count(), "facts": loaded.count()})
    return number


def loaded_lines(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Every report line that gave a fact, with the attachment it came in and its location's name."""
    ledger, t = LoadLedger(spark, store), Tables(spark, folder)
    staged = ledger.loads_of("staged", "file_key string, store_code string, store string, store_name string, address string, product_upc string, "
                                     "prod_id long, week_ending string, sales double, eq_units double")
    placed = locations.resolve_lowest_location(staged, ledger.grown("dim_location", t.dim_location))
    lines = warehouse.with_fact_values(placed).where("trans_date is not null and (loc_id is not null or prod_id is not null)")
    return lines.join(ledger.loads_of("files", "file_key string, object_key string, filename string"), ["load", "file_key"]).select(
        "object_key", "filename", "loc_name", "store_code", "product_upc", (F.coalesce("prod_id", F.lit(0)) != 0).alias("product_known"),
        "trans_date", "trans_qty", "total_sales")


def mail_to_facts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load all mail of a folder into a new warehouse folder: every report line that became a fact."""
    store = scratch_path(spark, "mail-to-facts")
    load_mail(spark, folder, store)
    return loaded_lines(spark, folder, store)
