"""Streaming jobs: results equal the batch jobs across a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from tillflow.operators.warehouse import facts_from_transactions, transactions_load
from tillflow.streaming import jobs


def test_fact_stream_equals_batch_across_restart(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    staged = spark.read.parquet(f"{folder}/staged_sales.parquet")
    dims = {n: spark.read.parquet(f"{folder}/{n}.parquet")
            for n in ("dim_location", "dim_city", "dim_state", "dim_county")}
    cut = staged.select(F.percentile_approx(F.col("loaded_at").cast("timestamp").cast("double"), 0.5)).first()[0]
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    t = F.col("loaded_at").cast("timestamp").cast("double")
    for part in (staged.where(t <= cut), staged.where(t > cut)):
        part.coalesce(1).write.mode("append").parquet(arrivals)
        q = jobs.fact_stream(spark, arrivals, out, ckpt, dims, max_files=1)
        q.awaitTermination()
        assert q.exception() is None
    streamed = spark.read.parquet(f"{out}/facts").select(
        "loc_id", "prod_id", F.col("trans_date").cast("date"), "trans_qty", "total_sales")
    batch = facts_from_transactions(transactions_load(staged, dims["dim_location"], dims["dim_city"],
                                                      dims["dim_state"], dims["dim_county"]))
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    batches = spark.read.parquet(f"{out}/transactions").select("batch_id").distinct().count()
    assert batches == 2


def test_staging_stream_loads_each_csv_once(spark, tmp_path):
    landing = tmp_path / "landing" / "canonical" / "acme" / "2026-03-09T08-00-00"
    landing.mkdir(parents=True)
    out, ckpt = str(tmp_path / "staging"), str(tmp_path / "ckpt")
    # Made-up canonical files: different column order and header case.
    (landing / "a.csv").write_text("PRODUCT_UPC,store,sales\n0123,ACME,1.5\n , ACME ,2\n")
    (landing / "notes.txt").write_text("not a report\n")
    q = jobs.staging_stream(spark, str(tmp_path / "landing"), out, ckpt)
    q.awaitTermination()
    (landing / "b.csv").write_text("Sales,Product_Upc\n3,999\n")
    q = jobs.staging_stream(spark, str(tmp_path / "landing"), out, ckpt)
    q.awaitTermination()
    rows = [(r["file_key"], r["product_upc"], r["store"], r["sales"]) for r in spark.read.parquet(out).collect()]
    key = "canonical/acme/2026-03-09T08-00-00/"
    assert len(rows) == 3
    assert set(rows) == {(key + "a.csv", None, "ACME", 2.0), (key + "a.csv", "0123", "ACME", 1.5),
                         (key + "b.csv", "999", None, 3.0)}


def test_fact_stream_writes_the_rows_of_a_week_together(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    dims = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in ("dim_location", "dim_city", "dim_state", "dim_county")}
    arrivals, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.read.parquet(f"{folder}/staged_sales.parquet").repartition(8).write.parquet(arrivals)
    jobs.fact_stream(spark, arrivals, out, str(tmp_path / "ckpt"), dims).awaitTermination()
    weeks = list((tmp_path / "out" / "facts" / "batch_id=0").glob("trans_date=*"))
    assert len(weeks) > 1
    assert all(len(list(week.glob("*.parquet"))) == 1 for week in weeks)


def test_staging_stream_takes_batches_by_size(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i in range(12):
        (landing / f"{i:02}.csv").write_text(f"product_upc\n{i:04}\n")
    for name, max_bytes, batches in (("few", 10_000, 1), ("many", 68, 3)):
        out = str(tmp_path / name)
        jobs.staging_stream(spark, str(landing), out, str(tmp_path / f"{name}-ckpt"), max_bytes=max_bytes).awaitTermination()
        rows = spark.read.parquet(out)
        assert rows.count() == rows.select("product_upc").distinct().count() == 12
        assert rows.select("batch_id").distinct().count() == batches


def test_report_stream_adds_each_new_store_once(spark, data_root, tmp_path):
    from tillflow.config import VendorRules
    from tillflow.functions.text import norm_key
    from tillflow.plans.loads import LOCATION_TABLES
    folder = f"{data_root}/sf0.001"
    tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in (*LOCATION_TABLES, "dim_product", "dim_brand", "fact_pos")}
    rules = VendorRules.from_df(spark.read.parquet(f"{folder}/vendor_rules.parquet"))
    files = spark.read.parquet(f"{folder}/report_files.parquet").where("path like '%tallgrass%'").drop("index")
    arrivals, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The second round brings the same reports again, under other names.
    for part in (files, files.withColumn("path", F.regexp_replace("path", r"/([^/]*)$", "/again-$1"))):
        part.coalesce(1).write.mode("append").parquet(arrivals)
        q = jobs.report_stream(spark, arrivals, out, ckpt, rules, tables)
        q.awaitTermination()
        assert q.exception() is None
    added = spark.read.parquet(f"{out}/dim_location")
    stores = added.select(norm_key(F.col("loc_name")), norm_key(F.col("store_code")), "address", "city_id", "state_id", "county_id")
    assert added.count() == stores.distinct().count() == added.select("loc_id").distinct().count() > 0
    assert {r[0] for r in added.select("batch_id").distinct().collect()} == {0}
    assert spark.read.parquet(f"{out}/canonical").where("batch_id = 1").count() > 0
