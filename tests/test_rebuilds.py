"""Tables replaced as a whole: rebuilt facts, merged dimensions and files held back."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from comparing import rows_of
from tillflow.operators.audits import latest_loads
from tillflow.plans import rebuilds, report_jobs
from tillflow.plans.loads import load_complete_files


def test_a_replaced_table_keeps_no_earlier_row(spark, tmp_path):
    table = rebuilds.ReplacedTable(spark, str(tmp_path))
    schema = "id long, day int"
    assert table.read(schema).count() == 0
    for size in (5, 3, 0, 4):
        written = table.replace(spark.range(size).selectExpr("id", "int(id) % 2 as day"), ["day"])
        assert written.count() == rebuilds.ReplacedTable(spark, str(tmp_path)).read(schema).count() == size
    assert table.replace(table.read(schema).where("id > 1")).count() == 2


def test_staging_a_file_again_changes_nothing(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_sales.parquet")
    one = staged.groupBy("file_key").count().orderBy("count", "file_key").first()["file_key"]
    again = latest_loads(staged.where(F.col("file_key") == one)).withColumn("loaded_at", F.col("loaded_at") + F.expr("INTERVAL 400 DAYS"))
    columns = [c for c in staged.columns if c != "loaded_at"]
    assert rows_of(latest_loads(staged.union(again)), columns) == rows_of(latest_loads(staged), columns)


def test_merging_again_changes_nothing_and_keeps_old_ids(spark, tmp_path):
    # Made-up products and stores; 3 and 5 repeat 2, and store 12 repeats 11.
    products = spark.createDataFrame([(2, "0123"), (3, " 0123"), (5, "0123 "), (6, "123"), (7, None), (8, None), (9, " ")], "prod_id long, upc string")
    places = spark.createDataFrame([(11, 1, "Acme ", "7"), (12, 1, "ACME", " 7"), (13, 1, "ACME", None), (14, 1, "ACME", " "), (15, 2, "EAST", None), (16, 2, "East", "")],
                                   "loc_id long, loc_type int, loc_name string, store_code string")
    facts = spark.createDataFrame([(12, 5, 1), (12, 5, 1), (14, 0, 2), (None, None, 3), (16, 99, 4)], "loc_id long, prod_id long, n int")
    store = str(tmp_path)
    first = rebuilds.merge_dimensions(spark, products, places, facts, store)
    expected = Counter({(11, 2, 1): 2, (14, 0, 2): 1, (None, None, 3): 1, (15, 99, 4): 1})
    assert rows_of(first["fact_pos"]) == expected
    assert sorted(r[0] for r in first["dim_product"].select("prod_id").collect()) == [2, 6, 7, 8, 9]
    assert sorted(r[0] for r in first["dim_location"].select("loc_id").collect()) == [11, 13, 14, 15]
    known = rows_of(first["merged_ids"])
    second = rebuilds.merge_dimensions(spark, first["dim_product"], first["dim_location"], first["fact_pos"], store)
    assert rows_of(second["fact_pos"]) == expected and rows_of(second["merged_ids"]) == known
    # A lower id arrives for a product that was kept before: the ids dropped then follow it.
    grown = second["dim_product"].union(spark.createDataFrame([(1, "0123")], "prod_id long, upc string"))
    third = rebuilds.merge_dimensions(spark, grown, second["dim_location"], facts, store)
    assert {r["dropped_id"]: r["kept_id"] for r in third["merged_ids"].where("kind = 'product'").collect()} == {2: 1, 3: 1, 5: 1}
    assert rows_of(third["fact_pos"].where("n = 1")) == Counter({(11, 1, 1): 2})


def test_files_with_an_unknown_product_are_held_back(spark, sf001, tmp_path):
    batch = report_jobs.report_batch(spark, sf001)
    decided = {r["file_id"]: r for r in load_complete_files(batch, str(tmp_path)).collect()}
    assert set(decided) == {r["file_id"] for r in batch.accepted.collect()}
    long_files = batch.members.where("layout != 'wide'").select("file_id")
    unmatched = batch.canonical_rows.join(long_files, "file_id").where("prod_id = 0").select("file_id", F.trim("product_upc").alias("upc")).collect()
    for r in batch.members.where("layout != 'wide'").select("file_id").collect():
        if r["file_id"] in decided:
            rows = [u["upc"] for u in unmatched if u["file_id"] == r["file_id"]]
            d = decided[r["file_id"]]
            assert (d["unmatched_lines"], d["unmatched_upcs"], d["held"]) == (len(rows), sorted({u for u in rows if u}), bool(rows))
    lines = {r[0]: r[1] for r in batch.body.where("layout = 'wide'").groupBy("file_id").count().collect()}
    assert all(d["lines"] == lines[i] for i, d in decided.items() if i in lines)
    written = {r[0] for r in spark.read.parquet(f"{tmp_path}/canonical_rows").select("file_id").distinct().collect()}
    assert written <= {i for i, d in decided.items() if not d["held"]}
    batch.unpersist()
