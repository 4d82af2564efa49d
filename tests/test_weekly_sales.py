"""The live weekly sales equal one pass over all staged rows, however these are split into batches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from comparing import duck_rows, rows_of
from tillflow.streaming.jobs import STAGED_SCHEMA
from tillflow.streaming.weekly_sales import WEEKLY_SALES_SQL, weekly_sales, weekly_sales_stream

PLACES = "loc_id long, loc_type int, loc_name string, store_code string"


def arrive(spark, parts, places, tmp_path, **settings):
    """Run the stream once after each part arrived, so that every part but the first is a restart."""
    source, out, ckpt = (str(tmp_path / name) for name in ("in", "out", "ckpt"))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(source)
        query = weekly_sales_stream(spark, source, out, ckpt, places, **settings)
        query.awaitTermination()
        assert query.exception() is None
    return out


@pytest.mark.parametrize("dataset,shares", [("sf0.01", (0.3, 0.31, 0.8)), ("odd", (0.5,))])
def test_any_split_gives_the_sums_of_the_last_loads(spark, data_root, tmp_path, dataset, shares):
    folder = f"{data_root}/{dataset}"
    staged, places = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("staged_sales", "dim_location"))
    t = F.col("loaded_at").cast("timestamp").cast("double")
    cuts = [float("-inf"), *staged.select(t.alias("t")).approxQuantile("t", list(shares), 0.0), float("inf")]
    parts = [staged.where((t > low) & (t <= high)) for low, high in zip(cuts, cuts[1:])]
    out = arrive(spark, parts, places, tmp_path, fold_every=2)
    result = weekly_sales(spark, out, places)
    given_ids = result.withColumn("loc_id", F.when(~F.col("new_store"), F.col("loc_id")))
    assert rows_of(given_ids) == duck_rows(WEEKLY_SALES_SQL, folder, result.columns)
    stores = result.where("new_store").select("banner", "store_code", "loc_id").distinct()
    assert stores.count() == stores.select("loc_id").distinct().count() == stores.select("banner", "store_code").distinct().count()


def test_a_replaced_load_is_taken_back(spark, tmp_path):
    places = spark.createDataFrame([(4, 1, "Acme", "7")], PLACES)
    start = dt.datetime(2025, 3, 1, 12)

    def rows(*lines):
        # Made-up staged lines: file, minutes after the start, store code, units.
        made = spark.createDataFrame([(f, start + dt.timedelta(minutes=m), "acme ", c, u, "2025-03-01") for f, m, c, u in lines],
                                     "file_key string, loaded_at timestamp_ntz, store string, store_code string, eq_units double, week_ending string")
        return spark.createDataFrame([], STAGED_SCHEMA).unionByName(made, allowMissingColumns=True)

    # File f is loaded over two batches, then again an hour later with another store; file g stays.
    parts = [rows(("f", 0, "7", 5.0), ("g", 0, "7", 1.0)), rows(("f", 9, "7", 2.0), ("f", 18, "8", 3.0)), rows(("f", 80, "9", 4.0))]
    out = arrive(spark, parts[:2], places, tmp_path)
    read = lambda: {(r["store_code"], r["loc_id"], r["new_store"], float(r["units"]), r["sales"], r["lines"]) for r in weekly_sales(spark, out, places).collect()}
    assert read() == {("7", 4, False, 8.0, None, 3), ("8", 5, True, 3.0, None, 1)}
    arrive(spark, parts[2:], places, tmp_path)
    assert read() == {("7", 4, False, 1.0, None, 1), ("9", 6, True, 4.0, None, 1)}
