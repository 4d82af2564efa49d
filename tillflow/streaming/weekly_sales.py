"""Weekly sales of every store, kept current while canonical rows are staged.

Each batch writes what it changes: it adds the sums of new rows and takes back those
of a load that a later one of the same file replaces. The weekly table is the sum of
all changes, folded into one from time to time, so a batch costs what it changes and
not what was loaded before.

Rows must arrive in the order of ``loaded_at``; batches may split a load anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.text import norm_key
from tillflow.operators.ids import assign_ids, max_id
from tillflow.operators.warehouse import with_fact_values
from tillflow.streaming.batches import batch_path, read_batches, run, write_batch
from tillflow.streaming.jobs import STAGED_SCHEMA, file_stream

#: Rows of a file staged further apart than this belong to different loads.
GAP_MINUTES = 10

#: Batches after which all changes so far are folded into one.
FOLD_EVERY = 50

STORE_WEEK = ("banner", "store_code", "week")

#: Sums of a store week; the counts of known values tell a sum of 0 from none.
AMOUNTS = {"units": "decimal(28,2)", "sales": "decimal(28,4)", "lines": "bigint", "known_units": "bigint", "known_sales": "bigint"}
SUMS_SCHEMA = "banner string, store_code string, week date, " + ", ".join(f"{name} {kind}" for name, kind in AMOUNTS.items())
LOADS_SCHEMA = "file_key string, begun timestamp_ntz, last timestamp_ntz, replaced timestamp_ntz"


def summed(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind in AMOUNTS.items()])


def current_loads(batch: DataFrame, earlier: DataFrame | None, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Per file of a batch: when its current load began, its last rows, and the beginning of the load that it replaces."""
    stamps = batch.select("file_key", "loaded_at").distinct()
    if earlier is None:
        known = stamps.withColumns({"begun": F.lit(None).cast("timestamp_ntz"), "last": F.lit(None).cast("timestamp_ntz")})
    else:
        latest = earlier.groupBy("file_key").agg(F.max(F.struct("last", "begun")).alias("l")).select("file_key", "l.begun", "l.last")
        known = stamps.join(latest, "file_key", "left")
    before = F.coalesce(F.lag("loaded_at").over(Window.partitionBy("file_key").orderBy("loaded_at")), "last")
    begins = before.isNull() | (F.col("loaded_at") > before + F.make_dt_interval(mins=F.lit(gap_minutes)))
    per_file = (known.withColumn("begins", begins).groupBy("file_key", "begun", "last")
                .agg(F.max(F.when(F.col("begins"), F.col("loaded_at"))).alias("fresh"), F.max("loaded_at").alias("newest")))
    return per_file.select("file_key", F.coalesce("fresh", "begun").alias("begun"), F.greatest("last", "newest").alias("last"),
                           F.when(F.col("fresh").isNotNull(), F.col("begun")).alias("replaced"))


def load_sums(batch: DataFrame, loads: DataFrame) -> DataFrame:
    """Sums per file, store and week of the batch's rows that belong to current loads; ``day`` is when the load began."""
    rows = with_fact_values(batch.join(loads.select("file_key", "begun"), "file_key").where("loaded_at >= begun"))
    valid = (rows.withColumns({"banner": norm_key(F.col("store")), "store_code": norm_key(F.col("store_code"))})
             .where("banner != '' and store_code != '' and trans_date is not null"))
    one = lambda c: F.col(c).isNotNull().cast("int")
    return summed(valid.select("file_key", "begun", F.to_date("begun").alias("day"), "banner", "store_code", F.col("trans_date").alias("week"),
                               F.col("trans_qty").alias("units"), F.col("total_sales").alias("sales"), F.lit(1).alias("lines"),
                               one("trans_qty").alias("known_units"), one("total_sales").alias("known_sales")),
                  "file_key", "begun", "day", *STORE_WEEK)


def taken_back(earlier: DataFrame, loads: DataFrame) -> DataFrame:
    """The sums of replaced loads, negated. Only the days on which these began are read."""
    replaced = loads.where("replaced is not null").select("file_key", F.col("replaced").alias("begun"), F.to_date("replaced").alias("day"))
    return earlier.join(replaced, ["day", "file_key", "begun"]).select(*STORE_WEEK, *[(-F.col(name)).cast(kind).alias(name) for name, kind in AMOUNTS.items()])


def known_stores(places: DataFrame) -> DataFrame:
    """The lowest location id of each store, by upper-trimmed name and code."""
    return (places.where(F.col("loc_type") == 1).groupBy(norm_key(F.col("loc_name")).alias("banner"), norm_key(F.col("store_code")).alias("store_code"))
            .agg(F.min("loc_id").alias("loc_id")))


def new_places(sums: DataFrame, places: DataFrame) -> DataFrame:
    """Location rows for stores that ``places`` lacks."""
    fresh = sums.select("banner", "store_code").distinct().join(known_stores(places), ["banner", "store_code"], "left_anti")
    named = assign_ids(fresh, "loc_id", ["banner", "store_code"], max_id(places, "loc_id")).withColumns({"loc_type": F.lit(1), "loc_name": F.col("banner")})
    return named.select([(F.col(f.name) if f.name in named.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in places.schema])


def all_changes(spark: SparkSession, out: str, upto: int | None = None) -> DataFrame:
    """The sums of every store week over the last fold and the changes since, up to a batch."""
    end = None if upto is None else upto + 1
    changes = read_batches(spark, f"{out}/changes", SUMS_SCHEMA, before=end)
    if changes is None:
        return spark.createDataFrame([], SUMS_SCHEMA)
    folded = read_batches(spark, f"{out}/folded", SUMS_SCHEMA, before=upto)
    last = None if folded is None else folded.agg(F.max("batch_id")).first()[0]
    if last is not None:
        changes = changes.where(F.col("batch_id") > last).unionByName(folded.where(F.col("batch_id") == last))
    return summed(changes, *STORE_WEEK).where("lines != 0")


def weekly_sales_stream(spark: SparkSession, staged: str, out: str, checkpoint: str, places: DataFrame, max_files: int | None = None,
                        available_now: bool = True, processing_time: str | None = None, fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Keep the weekly sales below ``out`` current with the staged rows that arrive in ``staged``.

    ``places`` is the location dimension as given. Stores that it lacks are added to
    ``<out>/dim_location``, each once. Read the result with ``weekly_sales``.
    """
    source = file_stream(spark, staged, STAGED_SCHEMA, max_files)

    def update(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_loads(batch, read_batches(spark, f"{out}/loads", LOADS_SCHEMA, before=batch_id)), f"{out}/loads", batch_id)
        loads = spark.read.parquet(batch_path(f"{out}/loads", batch_id))
        write_batch(load_sums(batch, loads), f"{out}/load_sums", batch_id, ["day"])
        sums_schema = f"file_key string, begun timestamp_ntz, {SUMS_SCHEMA}, day date"
        sums = spark.read.schema(sums_schema).parquet(batch_path(f"{out}/load_sums", batch_id))
        write_batch(new_places(sums, with_added(spark, out, places, before=batch_id)), f"{out}/dim_location", batch_id)
        changes = sums.select(*STORE_WEEK, *AMOUNTS)
        earlier = read_batches(spark, f"{out}/load_sums", sums_schema, before=batch_id)
        if earlier is not None:
            changes = changes.unionByName(taken_back(earlier, loads))
        write_batch(summed(changes, *STORE_WEEK), f"{out}/changes", batch_id)
        if (batch_id + 1) % fold_every == 0:
            write_batch(all_changes(spark, out, upto=batch_id), f"{out}/folded", batch_id)

    return run(source.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint), available_now, processing_time)


def with_added(spark: SparkSession, out: str, places: DataFrame, before: int | None = None) -> DataFrame:
    """The location dimension with the stores that batches added."""
    added = read_batches(spark, f"{out}/dim_location", places.schema, before=before)
    return places if added is None else places.unionByName(added.select(places.columns))


def weekly_sales(spark: SparkSession, out: str, places: DataFrame) -> DataFrame:
    """Units, sales and lines of every store and week so far, with its location and whether that is new."""
    stores = known_stores(with_added(spark, out, places)).withColumn("new_store", F.col("loc_id") > max_id(places, "loc_id"))
    return all_changes(spark, out).join(stores, ["banner", "store_code"]).select(
        *STORE_WEEK, "loc_id", "new_store", F.when(F.col("known_units") > 0, F.col("units")).alias("units"),
        F.when(F.col("known_sales") > 0, F.col("sales")).alias("sales"), "lines")


#: The same weekly sales stated over all staged rows; new stores have no ``loc_id``.
WEEKLY_SALES_SQL = """
WITH stamps AS (SELECT DISTINCT file_key, loaded_at FROM staged_sales),
begins AS (
  SELECT *, coalesce(loaded_at - lag(loaded_at) OVER (PARTITION BY file_key ORDER BY loaded_at) > INTERVAL 10 MINUTE, true) AS begins FROM stamps),
latest AS (SELECT file_key, max(loaded_at) AS begun FROM begins WHERE begins GROUP BY file_key),
lines AS (
  SELECT upper(trim(store)) AS banner, upper(trim(store_code)) AS store_code,
         CASE WHEN regexp_matches(trim(week_ending), '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$') THEN try_cast(left(trim(week_ending), 10) AS DATE) END AS week,
         eq_units::DECIMAL(18,2) AS units, sales::DECIMAL(18,4) AS sales
  FROM staged_sales JOIN latest USING (file_key) WHERE loaded_at >= begun),
stores AS (SELECT upper(trim(loc_name)) AS banner, upper(trim(store_code)) AS store_code, min(loc_id) AS loc_id FROM dim_location WHERE loc_type = 1 GROUP BY ALL)
SELECT banner, store_code, week, any_value(loc_id) AS loc_id, any_value(loc_id) IS NULL AS new_store, sum(units) AS units, sum(sales) AS sales, count(*) AS lines
FROM lines LEFT JOIN stores USING (banner, store_code)
WHERE banner <> '' AND store_code <> '' AND week IS NOT NULL GROUP BY banner, store_code, week
"""
