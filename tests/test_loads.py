"""Writers: canonical CSV per file, dimension growth run twice, fact loads run twice."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comparing import rows_of
from tillflow.config import VendorRules
from tillflow.operators.matching import vendor_of_key
from tillflow.operators.warehouse import transactions_load
from tillflow.plans.loads import append_facts_once, grow_location_dimensions, run_file_transform
from tillflow.sources.canonical import load_canonical_csv


def test_file_transform_writes_one_csv_per_accepted_file(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    batch = run_file_transform(spark, f"{data_root}/sf0.001", out, str(tmp_path / "grown"))
    accepted = batch.verdicts.where("verdict = 'accepted'").count()
    rows = spark.read.parquet(f"{out}/canonical_rows")
    files_with_rows = rows.select("file_id").distinct().count()
    csv_dirs = [d for d, _, names in os.walk(f"{out}/canonical") if any(n.endswith(".csv") for n in names)]
    assert len(csv_dirs) == files_with_rows <= accepted
    loaded = spark.read.option("header", True).csv(f"{out}/canonical")
    assert loaded.count() == rows.count()
    staged = load_canonical_csv(spark, out)
    wanted = rows.select(F.col("trans_date").cast("date"), "product_upc", "prod_id")
    assert rows_of(staged.select(F.col("trans_date").cast("date"), "product_upc", "prod_id")) == rows_of(wanted)
    vendors = {r[0] for r in staged.select(vendor_of_key(F.col("file_key"))).distinct().collect()}
    assert vendors <= {r[0] for r in spark.read.parquet(f"{data_root}/sf0.001/vendor_rules.parquet").select("vendor").collect()}
    added = {n: spark.read.parquet(str(tmp_path / "grown" / n)).count() for n in ("dim_product", "dim_location")}
    run_file_transform(spark, f"{data_root}/sf0.001", str(tmp_path / "again"), str(tmp_path / "grown"))
    assert {n: spark.read.parquet(str(tmp_path / "grown" / n)).count() for n in added} == added
    rejected = spark.read.parquet(f"{out}/quarantine")
    assert rejected.where("verdict = 'accepted'").count() == 0


def test_location_growth_is_idempotent(spark, sf001, tmp_path):
    names = ("dim_location", "dim_city", "dim_state", "dim_county")
    dims = {n: spark.read.parquet(f"{sf001}/{n}.parquet") for n in names}
    staged = spark.read.parquet(f"{sf001}/staged_sales.parquet")
    rules = VendorRules.from_df(spark.read.parquet(f"{sf001}/vendor_rules.parquet"))
    out = str(tmp_path / "dims")
    added = grow_location_dimensions(staged, dims, rules, out)
    new_locs = spark.read.parquet(f"{out}/dim_location")
    assert new_locs.count() == added["locations"].count() > 0
    assert new_locs.agg(F.min("loc_id")).first()[0] > dims["dim_location"].agg(F.max("loc_id")).first()[0]
    assert new_locs.select("loc_id").distinct().count() == new_locs.count()
    grown = {}
    for n in names:
        path = f"{out}/{n}"
        extra = spark.read.parquet(path) if os.path.exists(path) else None
        grown[n] = dims[n] if extra is None else dims[n].unionByName(extra, allowMissingColumns=True)
    again = grow_location_dimensions(staged, grown, rules, str(tmp_path / "dims2"))
    assert again["locations"].count() == 0
    assert again["cities"].count() == 0 and again["names"].count() == 0


def test_fact_load_replaced_on_rerun(spark, sf001, tmp_path):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet")
         for n in ("staged_sales", "dim_location", "dim_city", "dim_state", "dim_county")}
    tx = transactions_load(t["staged_sales"], t["dim_location"], t["dim_city"], t["dim_state"], t["dim_county"])
    path = str(tmp_path / "facts")
    append_facts_once(tx, path, "load-1")
    first = spark.read.parquet(path).count()
    append_facts_once(tx, path, "load-1")
    assert spark.read.parquet(path).count() == first
    weeks = [r[0] for r in spark.read.parquet(path).select("trans_date").distinct().orderBy("trans_date").collect()]
    append_facts_once(tx.where(F.col("trans_date") != weeks[0]), path, "load-1")
    assert spark.read.parquet(path).where(F.col("trans_date") == weeks[0]).count() == 0


def test_land_files_and_read_objects(spark, tmp_path):
    from tillflow.plans.loads import land_files
    from tillflow.sources.objects import read_objects
    landed = spark.createDataFrame([("m1", "acme", "a.csv", "pos-files/acme/a.csv", b"x,y\n", 4)],
                                   "object_key string, vendor string, filename string, landed_path string, "
                                   "content binary, size bigint")
    out = str(tmp_path / "landed")
    land_files(landed, out, "b1")
    land_files(landed, out, "b1")
    land_files(landed.withColumn("object_key", F.lit("m2")), out, "b2")
    assert {r[0] for r in spark.read.parquet(out).select("object_key").collect()} == {"m1", "m2"}
    assert spark.read.parquet(out).count() == 2
    files_root = tmp_path / "objects" / "landing" / "acme"
    files_root.mkdir(parents=True)
    (files_root / "r.csv").write_bytes(b"a\n")
    objs = read_objects(spark, str(tmp_path / "objects")).collect()
    assert [(o["path"], o["length"], bytes(o["content"])) for o in objs] == [("landing/acme/r.csv", 2, b"a\n")]


def test_empty_product_dimension_is_refused(spark, tmp_path):
    import pytest
    from tillflow.tables import read_dimension
    spark.createDataFrame([], "prod_id bigint, upc string").write.parquet(str(tmp_path / "dim_product.parquet"))
    with pytest.raises(ValueError):
        read_dimension(spark, str(tmp_path), "dim_product", require_rows=True)


def test_load_report_counts_files_by_verdict(spark, data_root):
    from tillflow.plans import report_jobs
    from tillflow.plans.run_report import load_report_job
    folder = f"{data_root}/sf0.001"
    report = {(r["category"], r["item"]): r["count"] for r in load_report_job(spark, folder).collect()}
    verdicts = report_jobs.file_verdicts_job(spark, folder)
    for r in verdicts.groupBy("verdict").count().collect():
        assert report[("files", r["verdict"])] == r["count"]
