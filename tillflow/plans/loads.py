"""Jobs that write: canonical CSV per accepted report, verdicts and quarantine,
dimension appends and fact appends.

Writers are set-based appends; new dimension rows are computed (and
checkpointed by the id assignment) before they are appended to the table they
were read from, dimensions are written before facts, and every writer can be
run again without adding rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.config import VendorRules
from tillflow.operators import dimensions, locations, warehouse
from tillflow.plans.reports import ReportBatch
from tillflow.sources.canonical import load_canonical_csv
from tillflow.streaming.batches import read_batches
from tillflow.tables import Tables, read_dimension


def canonical_names(members: DataFrame) -> DataFrame:
    """``file_id`` with the vendor, batch and name of its canonical CSV file.

    Files of one batch that share a name get a number, so none is merged.
    Characters that folder names cannot hold as they are become ``_``.
    """
    base = F.regexp_replace(F.coalesce(F.col("name"), F.col("file_name")), r"\.[^.]*$", "")
    names = members.select("file_id", "vendor",
                           F.coalesce(F.date_format("batch_ts", "yyyy-MM-dd'T'HH-mm-ss"), F.lit("now")).alias("batch"),
                           F.regexp_replace(base, r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""", "_").alias("base"))
    number = F.row_number().over(Window.partitionBy("vendor", "batch", "base").orderBy("file_id"))
    numbered = F.when(number > 1, F.concat_ws("-", "base", number)).otherwise(F.col("base"))
    return names.select("file_id", "vendor", "batch", F.concat(numbered, F.lit(".csv")).alias("file"))


def write_canonical_csv(rows: DataFrame, members: DataFrame, root: str) -> None:
    """One CSV with header per accepted file, under vendor, batch and file name.

    Rows are grouped by file so each file's rows are written by one task; the
    layout is ``<root>/vendor=<v>/batch=<ts>/file=<name>.csv/part-*.csv``.
    """
    (rows.join(canonical_names(members), "file_id").repartition("vendor", "batch", "file")
     .write.mode("overwrite").option("header", True).option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .partitionBy("vendor", "batch", "file").csv(root))


def grown_dimension(base: DataFrame, grown: str, name: str) -> DataFrame:
    """A dimension with the rows that earlier runs appended under ``grown``."""
    added = read_batches(base.sparkSession, f"{grown}/{name}", base.select(*base.columns).schema)
    return base if added is None else base.unionByName(added.select(*base.columns))


def run_file_transform(spark: SparkSession, folder: str, out: str, grown: str) -> ReportBatch:
    """Transform every landed report of ``folder`` and write the results.

    Writes, in order: new products (``products``), file verdicts
    (``verdicts``), rejected files with their reason (``quarantine``),
    canonical rows as Parquet (``canonical_rows``) and as one CSV per file
    (``canonical``), and new stores with their city, state and county.

    Dimension rows are also appended under ``grown``, which later runs read
    together with the dimensions of ``folder``: a second run adds nothing again
    and gives out no id twice.
    """
    t = Tables(spark, folder)
    products = grown_dimension(read_dimension(spark, folder, "dim_product", require_rows=True), grown, "dim_product")
    dims = {name: grown_dimension(getattr(t, name), grown, name) for name in ("dim_location", "dim_city", "dim_state", "dim_county")}
    rules = VendorRules.from_df(t.vendor_rules)
    batch = ReportBatch(t.report_files, rules, products, t.dim_brand, dims["dim_location"], t.fact_pos)
    batch.discovered_products.write.mode("overwrite").parquet(f"{out}/products")
    batch.verdicts.write.mode("overwrite").parquet(f"{out}/verdicts")
    batch.verdicts.where(F.col("verdict") != "accepted").write.mode("overwrite").parquet(f"{out}/quarantine")
    batch.canonical_rows.write.mode("overwrite").parquet(f"{out}/canonical_rows")
    write_canonical_csv(spark.read.parquet(f"{out}/canonical_rows"), batch.members, f"{out}/canonical")
    spark.read.parquet(f"{out}/products").select(*products.columns).write.mode("append").parquet(f"{grown}/dim_product")
    grow_location_dimensions(load_canonical_csv(spark, out), dims, rules, grown)
    return batch


def load_complete_files(batch: ReportBatch, out: str) -> DataFrame:
    """Write canonical rows of files whose every line has a product; hold the others back.

    Held files go to ``<out>/quarantine`` with the UPCs that nothing matched, the
    rows of the others to ``<out>/canonical_rows``. Returns the decision per file.
    """
    batch.completeness.write.mode("overwrite").parquet(f"{out}/completeness")
    decided = batch.files.sparkSession.read.parquet(f"{out}/completeness")
    decided.where("held").write.mode("overwrite").parquet(f"{out}/quarantine")
    batch.canonical_rows.join(decided.where("not held").select("file_id"), "file_id", "left_semi").write.mode("overwrite").parquet(f"{out}/canonical_rows")
    return decided


#: The location dimension and those it refers to.
LOCATION_TABLES = ("dim_location", "dim_city", "dim_state", "dim_county")


def new_store_rows(staged: DataFrame, dims: dict[str, DataFrame], rules: VendorRules, last_location_id: int = 0) -> dict[str, DataFrame]:
    """The rows that each of ``LOCATION_TABLES`` lacks for the stores in canonical rows."""
    known = locations.known_locations(*[dims[name] for name in LOCATION_TABLES])
    added = dimensions.store_discovery(locations.new_stores(staged, known, rules), locations.unplaced_stores(staged, known, rules),
                                       *[dims[name] for name in LOCATION_TABLES], last_location_id=last_location_id)
    named = lambda kind: added["names"].where(F.col("kind") == kind).select(F.col("id").alias(f"{kind}_id"), F.col("name").alias(f"{kind}_name"))
    rows = {"dim_location": added["locations"], "dim_city": added["cities"], "dim_state": named("state"), "dim_county": named("county")}
    return {name: rows[name].select(dims[name].columns) for name in LOCATION_TABLES}


def grow_location_dimensions(staged: DataFrame, dims: dict[str, DataFrame], rules: VendorRules,
                             out: str) -> dict[str, DataFrame]:
    """Add new states, counties and cities, then new locations, as appends.

    ``dims`` holds the current ``dim_location, dim_city, dim_state,
    dim_county``. Each append goes to ``<out>/<dimension>``; the new rows are
    returned. Running it again with the grown dimensions adds nothing.
    """
    known = locations.known_locations(dims["dim_location"], dims["dim_city"], dims["dim_state"],
                                      dims["dim_county"])
    stores = locations.new_stores(staged, known, rules).cache()
    added = dimensions.store_discovery(stores, locations.unplaced_stores(staged, known, rules), dims["dim_location"], dims["dim_city"],
                                       dims["dim_state"], dims["dim_county"])
    names = added["names"]
    names.where(F.col("kind") == "state").select(F.col("id").alias("state_id"), F.col("name").alias("state_name")) \
        .write.mode("append").parquet(f"{out}/dim_state")
    names.where(F.col("kind") == "county").select(F.col("id").alias("county_id"),
                                                  F.col("name").alias("county_name")) \
        .write.mode("append").parquet(f"{out}/dim_county")
    added["cities"].write.mode("append").parquet(f"{out}/dim_city")
    added["locations"].write.mode("append").parquet(f"{out}/dim_location")
    stores.unpersist()
    return added


def append_facts_once(transactions: DataFrame, facts_path: str, batch: str) -> None:
    """Append the facts of one load, replacing that load's earlier attempt.

    Facts are partitioned by load and week; re-running a load replaces its
    whole folder, also the weeks that the new attempt no longer has.
    """
    facts = warehouse.facts_from_transactions(transactions)
    facts.write.mode("overwrite").partitionBy("trans_date").parquet(f"{facts_path}/load={batch}")


def land_files(landed: DataFrame, root: str, batch: str) -> None:
    """Store the accepted attachments of one batch of mail by vendor.

    They go to ``<root>/batch=<batch>/vendor=<v>/`` as Parquet with
    ``object_key, filename, landed_path, content, size``. Landing a batch again
    replaces it; other batches stay.
    """
    (landed.select("vendor", "object_key", "filename", "landed_path", "content", "size")
     .write.mode("overwrite").partitionBy("vendor").parquet(f"{root}/batch={batch}"))
