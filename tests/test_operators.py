"""Hand-derived cases and properties of the DataFrame operators."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tillflow.operators import conform, locations, matching
from tillflow.operators.ids import assign_ids
from tillflow.operators.warehouse import facts_from_transactions, transactions_load

PRODUCTS = [(1, "0123456789012"), (2, "987654321098"), (3, "0000055555"), (4, None)]


def _products(spark):
    return spark.createDataFrame(PRODUCTS, "prod_id bigint, upc string")


def test_upc_cascade_tiers(spark):
    inputs = ["0123456789012", "012345678901", "123456789012", "98765432109.0", "55555", "ABC", None, " "]
    rows = spark.createDataFrame([("f", u) for u in inputs], "file_key string, product_upc string")
    got = {r["product_upc"]: (r["prod_id"], r["tier"])
           for r in matching.match_upc_cascade(rows, _products(spark)).collect()}
    assert got == {"0123456789012": (1, 1), "012345678901": (1, 2), "123456789012": (1, 3),
                   "98765432109.0": (2, 4), "55555": (3, 5), "ABC": (0, None), None: (0, None), " ": (0, None)}


def test_tier_one_multiplies_and_other_tiers_take_lowest_id(spark):
    products = spark.createDataFrame([(5, "111"), (6, "111"), (7, "2229"), (8, "2228")],
                                     "prod_id bigint, upc string")
    rows = spark.createDataFrame([("f", "111"), ("f", "222")], "file_key string, product_upc string")
    got = sorted((r["product_upc"], r["prod_id"], r["tier"])
                 for r in matching.match_upc_cascade(rows, products).collect())
    assert got == [("111", 5, 1), ("111", 6, 1), ("222", 7, 2)]


def test_cascade_keeps_row_count_when_upcs_unique(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_sales.parquet").select("file_key", "product_upc")
    products = spark.read.parquet(f"{sf001}/dim_product.parquet")
    unique = products.groupBy(F.trim("upc").alias("u")).count().where("count = 1").select("u")
    dim = products.join(unique, F.trim(products.upc) == unique.u, "left_semi")
    assert matching.match_upc_cascade(staged, dim).count() == staged.count()


def test_match_summary_counts(spark):
    rows = spark.createDataFrame([("f", "0123456789012"), ("f", "ABC"), ("f", "ABC"), ("g", "55555")],
                                 "file_key string, product_upc string")
    summary = {r["file_key"]: r for r in matching.match_summary(
        matching.match_upc_cascade(rows, _products(spark))).collect()}
    assert summary["f"]["total"] == 3 and summary["f"]["tier1"] == 1 and summary["f"]["unmatched"] == 2
    assert summary["f"]["unmatched_upcs"] == ["ABC"] and summary["g"]["tier5"] == 1
    assert summary["g"]["unmatched_upcs"] == []


def _grid(spark, rows):
    return spark.createDataFrame([("f", i, cells) for i, cells in enumerate(rows)],
                                 "file_id string, row_no int, cells array<string>")


def test_detect_header_and_promote(spark):
    rows = [["Weekly report", None, None], ["Trans Date", "Store No", "Total Sales Dollars"],
            ["2026-03-02", "11", "7.34"], ["2026-03-02", "12", "3.67"], ["2026-03-05", "11", "11.01"],
            ["Grand Total", None, "22.02"]]
    grid = _grid(spark, rows)
    header = conform.detect_header(grid).collect()[0]
    assert header["header_row"] == 1 and header["error"] is None
    body = conform.promote_header(grid, conform.detect_header(grid))
    assert sorted(r["row_no"] for r in body.collect()) == [2, 3, 4, 5]
    no_repeat = _grid(spark, [rows[0], rows[1], rows[2], rows[4], rows[5]])
    assert conform.detect_header(no_repeat).collect()[0]["error"] == "header_not_found"
    first_repeats = _grid(spark, [["a"], ["a"], ["b"]])
    assert conform.detect_header(first_repeats).collect()[0]["error"] == "header_before_start"


def test_header_search_compares_no_pairs_of_rows(spark):
    """A long search takes time in proportion to its rows, so a late repeat is found within seconds."""
    rows = [[f"line {i}"] for i in range(3000)] + [["line 2000"], ["line 7"]]
    began = time.monotonic()
    header = conform.detect_header(_grid(spark, rows), max_rows=5000).collect()[0]
    assert (header["header_row"], header["error"]) == (1999, None)
    assert time.monotonic() - began < 60


def test_assign_ids_are_dense_and_above_start(spark):
    df = spark.range(0, 1000).select(F.format_string("k%04d", "id").alias("k"))
    out = assign_ids(df, "id", ["k"], 41, partitions=7).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(42, 1042))
    by_key = {r["k"]: r["id"] for r in out}
    assert by_key["k0000"] == 42 and by_key["k0999"] == 1041


def test_split_location_join_equals_or_join(spark, sf001):
    staged = spark.read.parquet(f"{sf001}/staged_sales.parquet").select(
        "file_key", "store_code", "store", "store_name", "address")
    locs = spark.read.parquet(f"{sf001}/dim_location.parquet")
    split = locations.resolve_location(staged, locs)
    def nk(c):
        return F.upper(F.trim(c))

    s, lo = staged.alias("s"), locs.alias("l")
    cond = (((F.col("l.store_code") == F.col("s.store_code")) & (nk(F.col("l.loc_name")) == nk(F.col("s.store")))
             & (F.col("s.address").isNull() | (nk(F.col("l.address")) == nk(F.col("s.address"))))
             & (F.col("l.loc_type") == 1))
            | (F.col("s.store_name").isNotNull() & (nk(F.col("l.loc_name")) == nk(F.col("s.store_name")))))
    ored = s.join(lo, cond, "left").select("s.*", "l.loc_id")
    cols = ["file_key", "store_code", "store", "store_name", "address", "loc_id"]
    assert split.select(cols).exceptAll(ored.select(cols)).count() == 0
    assert ored.select(cols).exceptAll(split.select(cols)).count() == 0


def test_transactions_do_not_depend_on_partitioning(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/{n}.parquet")
         for n in ("staged_sales", "dim_location", "dim_city", "dim_state", "dim_county")}
    a = transactions_load(t["staged_sales"], t["dim_location"], t["dim_city"], t["dim_state"], t["dim_county"])
    b = transactions_load(t["staged_sales"].repartition(13, "product_upc"), t["dim_location"], t["dim_city"],
                          t["dim_state"], t["dim_county"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    facts = facts_from_transactions(a)
    assert facts.where("trans_date IS NULL OR (loc_id IS NULL AND prod_id IS NULL)").count() == 0


def test_duplicate_lines_count_only_within_a_load(spark):
    import datetime as dt
    from tillflow.operators.audits import duplicate_staged_lines
    t0 = dt.datetime(2026, 3, 9, 8, 0, 0)
    rows = [("k", "A", t0), ("k", "A", t0 + dt.timedelta(seconds=5)), ("k", "B", t0),
            ("k", "A", t0 + dt.timedelta(hours=2)), ("k", "B", t0 + dt.timedelta(hours=2))]
    staged = spark.createDataFrame(rows, "file_key string, product string, loaded_at timestamp")
    got = [(r["load_no"], r["product"], r["copies"]) for r in duplicate_staged_lines(staged, ["product"]).collect()]
    assert got == [(1, "A", 2)]


def test_missing_store_weeks(spark):
    import datetime as dt
    from tillflow.operators.audits import missing_store_weeks
    d = dt.date(2026, 3, 7)
    facts = spark.createDataFrame([(1, d), (2, d - dt.timedelta(days=7)), (3, d - dt.timedelta(days=70)),
                                   (4, d - dt.timedelta(days=7))], "loc_id bigint, trans_date date")
    locs = spark.createDataFrame([(1, "Banner", "1"), (2, "BANNER", "2"), (3, "banner", "3"), (4, "Other", "4")],
                                 "loc_id bigint, loc_name string, store_code string")
    got = [(r["banner"], r["loc_id"], r["last_seen"]) for r in missing_store_weeks(facts, locs).collect()]
    assert got == [("BANNER", 2, d - dt.timedelta(days=7))]
