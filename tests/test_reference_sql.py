"""Jobs compared with plain SQL statements of what they return, run in DuckDB."""

from __future__ import annotations

import pytest

from comparing import duck_rows, rows_of
from tillflow.plans import rebuilds, sales_jobs
from tillflow.plans import warehouse_jobs as W

CASES = [
    (W.match_upc_exact_job, W.EXACT_UPC_MATCHES_SQL),
    (W.match_upc_cascade_job, W.CASCADE_UPC_MATCHES_SQL),
    (W.known_locations_job, W.KNOWN_LOCATIONS_SQL),
    (W.resolve_geography_job, W.GEOGRAPHY_IDS_SQL),
    (W.replayed_staged_files_job, W.REPLAYED_FILES_SQL),
    (W.late_staged_rows_job, W.LATE_ROWS_SQL),
    (W.nearest_saturday_job, W.WEEK_ENDINGS_SQL),
    (W.pouch_count_job, W.POUCH_COUNTS_SQL),
    (W.pack_count_job, W.PACK_COUNTS_SQL),
    (W.match_summary_job, W.MATCH_SUMMARY_SQL),
    (W.unmatched_upc_report_job, W.UNMATCHED_UPCS_SQL),
    (W.match_rate_by_vendor_week_job, W.MATCH_RATES_SQL),
    (W.new_products_job, W.NEW_PRODUCTS_SQL),
    (W.upc_keys_job, W.UPC_KEYS_SQL),
    (W.match_provenance_job, W.PROVENANCE_SQL),
    (W.new_stores_job, W.NEW_STORES_SQL),
    (W.store_summary_job, W.STORE_SUMMARY_SQL),
    (W.recent_loaded_weeks_job, W.RECENT_WEEKS_SQL),
    (W.duplicate_staged_rows_job, W.DUPLICATE_LINES_SQL),
    (W.missing_store_weeks_job, W.MISSING_STORE_WEEKS_SQL),
    (rebuilds.fact_rebuild_job, rebuilds.REBUILT_FACTS_SQL),
    (rebuilds.dimension_merge_job, rebuilds.MERGED_FACTS_SQL),
    (sales_jobs.same_store_growth_job, sales_jobs.SAME_STORE_GROWTH_SQL),
    (sales_jobs.product_distribution_job, sales_jobs.PRODUCT_DISTRIBUTION_SQL),
    (sales_jobs.brand_market_share_job, sales_jobs.BRAND_MARKET_SHARE_SQL),
    (sales_jobs.distribution_voids_job, sales_jobs.DISTRIBUTION_VOIDS_SQL),
    (W.product_match_suggestions_job, W.PRODUCT_SUGGESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, dataset, job, sql):
    folder = f"{data_root}/{dataset}"
    df = job(spark, folder)
    expected = duck_rows(sql, folder, df.columns)
    got = rows_of(df)
    assert sum(got.values()) == sum(expected.values())
    assert got == expected


def test_multiplicity_on_built_rows(spark):
    from pyspark.sql import functions as F
    from tillflow.operators.locations import location_match_multiplicity
    # Made-up locations: store 7 of banner A exists twice (two addresses) and a market shares a name.
    locs = spark.createDataFrame([(1, 1, "A", "7", "1 MAIN ST"), (2, 1, "A", "7", "2 ELM ST"),
                                  (3, 2, "EAST", None, None), (4, 2, "east ", None, None)],
                                 "loc_id bigint, loc_type int, loc_name string, store_code string, address string")
    staged = spark.createDataFrame([("f", "7", "a", None, None), ("f", "7", "a", None, None),
                                    ("f", "7", "a", None, "1 main st"), ("g", None, None, "East", None)],
                                   "file_key string, store_code string, store string, store_name string, "
                                   "address string")
    got = sorted((r["file_key"], r["rows"], r["locations"], r["loc_ids"])
                 for r in location_match_multiplicity(staged, locs).collect())
    assert got == [("f", 2, 2, [1, 2]), ("g", 1, 2, [3, 4])]
