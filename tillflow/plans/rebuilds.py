"""Jobs that replace whole tables: facts from all staged history, and merged dimensions.

A rebuilt table is written beside the current one and becomes current by one small
entry, so readers see the old rows or the new ones, never a mixture, and a rebuild
that failed changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.functions.text import norm_key
from tillflow.functions.upc import clean_upc
from tillflow.operators import audits, locations, matching, warehouse
from tillflow.plans.warehouse_jobs import CASCADE_UPC_MATCHES_SQL
from tillflow.session import bounded_broadcast, scratch_path
from tillflow.streaming.batches import read_batches, write_batch
from tillflow.tables import Tables

ID_MAP_SCHEMA = "kind string, dropped_id long, kept_id long"


class ReplacedTable:
    """A table that is only ever replaced as a whole.

    Two folders take turns; ``current`` says which one readers use.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def version(self) -> int:
        """How often the table was replaced."""
        entries = read_batches(self.spark, f"{self.root}/current", "version long")
        return 0 if entries is None else entries.agg(F.max("version")).first()[0] or 0

    def read(self, schema) -> DataFrame:
        """The current rows; none before the first version."""
        version = self.version()
        if not version:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._folder(version))

    def replace(self, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Make ``rows`` the whole table and return them as written. They may come from its current version."""
        version = self.version() + 1
        rows.write.mode("overwrite").partitionBy(*partition_by or []).parquet(self._folder(version))
        write_batch(self.spark.range(1).select(F.lit(version).cast("long").alias("version")).coalesce(1), f"{self.root}/current", version)
        return self.read(rows.schema)

    def _folder(self, version: int) -> str:
        return f"{self.root}/{'odd' if version % 2 else 'even'}"


def rebuilt_facts(staged: DataFrame, products: DataFrame, places: DataFrame) -> DataFrame:
    """Facts of the last load of every canonical file, with products and locations matched anew.

    Each dated row gives one fact: with the lowest id where several products or
    locations match, product 0 without one.
    """
    rows = audits.latest_loads(staged).select("product_upc", *locations.LOCATION_KEY, "week_ending", "sales", "eq_units")
    dated = warehouse.with_fact_values(rows).where(F.col("trans_date").isNotNull())
    placed = locations.resolve_lowest_location(matching.match_lowest_product(dated, products), places)
    return placed.select(*warehouse.FACT_COLUMNS)


def fact_rebuild_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the facts from all staged rows of a folder, as a whole, in a new warehouse folder."""
    t = Tables(spark, folder)
    facts = rebuilt_facts(t.staged_sales, t.dim_product, t.dim_location)
    return ReplacedTable(spark, scratch_path(spark, "facts")).replace(facts, ["trans_date"]).select(facts.columns)


# --- merged dimensions --------------------------------------------------------------

def same_ids(rows: DataFrame, ident: str, key: list, kind: str) -> DataFrame:
    """Which ids to drop for the lowest one with an equal key: ``kind``, ``dropped_id``, ``kept_id``."""
    keyed = rows.select(ident, F.struct(*key).alias("key"))
    kept = keyed.groupBy("key").agg(F.min(ident).alias("kept_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    return (keyed.join(kept, "key").where(F.col(ident) != F.col("kept_id"))
            .select(F.lit(kind).alias("kind"), F.col(ident).cast("long").alias("dropped_id"), F.col("kept_id").cast("long")))


def repeated_products(products: DataFrame) -> DataFrame:
    """Products are the same when their trimmed UPC text is; those without one never are."""
    return same_ids(products.where(clean_upc(F.col("upc")).isNotNull()), "prod_id", [clean_upc(F.col("upc"))], "product")


def repeated_locations(places: DataFrame) -> DataFrame:
    """Locations are the same when type, name and store code are; a store without a code never is."""
    code = F.when(F.trim("store_code") != "", F.trim("store_code"))
    named = places.where((F.col("loc_type") != 1) | code.isNotNull())
    return same_ids(named, "loc_id", ["loc_type", norm_key(F.col("loc_name")), code], "location")


def point_to_kept(facts: DataFrame, merged: DataFrame) -> DataFrame:
    """Facts with dropped ids replaced by the kept ones; all other ids stay as they are."""
    out = facts
    for ident, kind in (("prod_id", "product"), ("loc_id", "location")):
        kept = merged.where(F.col("kind") == kind).select(F.col("dropped_id").alias(ident), "kept_id")
        out = out.join(bounded_broadcast(kept), ident, "left").withColumn(ident, F.coalesce("kept_id", ident)).drop("kept_id")
    return out.select(facts.columns)


def merge_dimensions(spark: SparkSession, products: DataFrame, places: DataFrame, facts: DataFrame, store: str) -> dict[str, DataFrame]:
    """Write both dimensions without repeated rows, the facts that point to the kept ids, and the map of dropped ids.

    The tables below ``store`` are replaced as a whole: ``dim_product``,
    ``dim_location``, ``fact_pos`` and ``merged_ids``. The map holds the ids dropped in
    earlier runs too; where a kept id is dropped later, they follow it.
    """
    earlier = ReplacedTable(spark, f"{store}/merged_ids")
    fresh = repeated_products(products).unionByName(repeated_locations(places))
    onward = fresh.select("kind", F.col("dropped_id").alias("kept_id"), F.col("kept_id").alias("now_kept"))
    followed = (earlier.read(ID_MAP_SCHEMA).join(onward, ["kind", "kept_id"], "left")
                .select("kind", "dropped_id", F.coalesce("now_kept", "kept_id").alias("kept_id")))
    known = followed.join(fresh, ["kind", "dropped_id"], "left_anti").unionByName(fresh)
    merged = earlier.replace(known)
    dropped = lambda kind, ident: merged.where(F.col("kind") == kind).select(F.col("dropped_id").alias(ident))
    rows = {"dim_product": products.join(dropped("product", "prod_id"), "prod_id", "left_anti").select(products.columns),
            "dim_location": places.join(dropped("location", "loc_id"), "loc_id", "left_anti").select(places.columns),
            "fact_pos": point_to_kept(facts, merged)}
    return {"merged_ids": merged} | {name: ReplacedTable(spark, f"{store}/{name}").replace(df) for name, df in rows.items()}


def dimension_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge repeated products and locations of a folder into a new warehouse folder: its facts."""
    t = Tables(spark, folder)
    facts = t.fact_pos.select(*warehouse.FACT_COLUMNS)
    return merge_dimensions(spark, t.dim_product, t.dim_location, facts, scratch_path(spark, "merged"))["fact_pos"]


# --- the same results as SQL ----------------------------------------------------------

MERGED_FACTS_SQL = r"""
WITH products AS (
    SELECT prod_id, min(prod_id) OVER (PARTITION BY trim(upc)) AS kept FROM dim_product WHERE trim(upc) <> ''),
places AS (
    SELECT loc_id, min(loc_id) OVER (PARTITION BY loc_type, upper(trim(loc_name)), nullif(trim(store_code), '')) AS kept
    FROM dim_location WHERE loc_type <> 1 OR nullif(trim(store_code), '') IS NOT NULL)
SELECT coalesce(l.kept, f.loc_id) AS loc_id, coalesce(p.kept, f.prod_id) AS prod_id, trans_date, trans_qty, total_sales
FROM fact_pos f LEFT JOIN products p ON f.prod_id = p.prod_id LEFT JOIN places l ON f.loc_id = l.loc_id
"""

REBUILT_FACTS_SQL = """
WITH stamps AS (
    SELECT file_key, loaded_at, coalesce(loaded_at > lag(loaded_at) OVER (PARTITION BY file_key ORDER BY loaded_at) + INTERVAL 10 MINUTE, true) AS begins
    FROM staged_sales),
begun AS (SELECT file_key, max(loaded_at) AS begun FROM stamps WHERE begins GROUP BY file_key),
kept AS (SELECT s.* FROM staged_sales s JOIN begun USING (file_key) WHERE loaded_at >= begun),
products AS (SELECT trim(product_upc) AS upc, min(prod_id) AS prod_id FROM (""" + CASCADE_UPC_MATCHES_SQL + """) GROUP BY 1),
stores AS (SELECT loc_id, store_code, upper(trim(loc_name)) AS name, upper(trim(address)) AS address FROM dim_location WHERE loc_type = 1),
keys AS (SELECT DISTINCT store_code, store, store_name, address FROM kept),
found AS (
    SELECT k.store_code, k.store, k.store_name, k.address, loc_id
    FROM keys k JOIN stores l ON l.store_code = k.store_code AND l.name = upper(trim(k.store)) AND (k.address IS NULL OR l.address = upper(trim(k.address)))
    UNION ALL
    SELECT k.store_code, k.store, k.store_name, k.address, loc_id FROM keys k JOIN dim_location l ON upper(trim(l.loc_name)) = upper(trim(k.store_name))),
places AS (SELECT store_code, store, store_name, address, min(loc_id) AS loc_id FROM found GROUP BY ALL),
dated AS (
    SELECT *, CASE WHEN regexp_matches(trim(week_ending), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
                   THEN try_cast(left(trim(week_ending), 10) AS DATE) END AS week FROM kept)
SELECT l.loc_id, coalesce(p.prod_id, 0) AS prod_id, week AS trans_date, round(eq_units::VARCHAR::DECIMAL(38,12), 2) AS trans_qty,
       round(sales::VARCHAR::DECIMAL(38,12), 4) AS total_sales
FROM dated d LEFT JOIN products p ON p.upc = trim(d.product_upc)
LEFT JOIN places l ON l.store_code IS NOT DISTINCT FROM d.store_code AND l.store IS NOT DISTINCT FROM d.store
    AND l.store_name IS NOT DISTINCT FROM d.store_name AND l.address IS NOT DISTINCT FROM d.address
WHERE week IS NOT NULL
"""
