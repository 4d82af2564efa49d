"""The demand forecast: its grid of weeks, and its error against repeating the last known week."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from tillflow.operators.sales import demand_forecast
from tillflow.plans.sales_jobs import demand_forecast_job


def test_forecast_is_better_than_the_last_known_week(spark, sf001):
    rows = demand_forecast_job(spark, sf001).collect()
    places = {r["loc_id"]: r["loc_name"].strip().upper() for r in spark.read.parquet(f"{sf001}/dim_location.parquet").where("loc_type = 1").collect()}
    facts = [r for r in spark.read.parquet(f"{sf001}/fact_pos.parquet").collect()]
    last = max(r["trans_date"] for r in facts)
    units, first = defaultdict(float), {}
    for r in facts:
        if r["loc_id"] in places and r["prod_id"]:
            series = places[r["loc_id"]], r["prod_id"]
            units[series, r["trans_date"]] += float(r["trans_qty"] or 0)
            first[series] = min(first.get(series, last), r["trans_date"])
    cut = last - dt.timedelta(28)
    grid = {(*s, last + dt.timedelta(7 * w)) for s, f in first.items() if f <= cut for w in range(-3, 5)}
    assert {(r["banner"], r["prod_id"], r["week"]) for r in rows} == grid and len(rows) == len(grid)
    ours = repeated = 0.0
    for r in rows:
        assert r["forecast"] >= 0 and (r["units"] is None) == (r["week"] > last)
        if r["units"] is not None:
            series = r["banner"], r["prod_id"]
            assert abs(float(r["units"]) - units[series, r["week"]]) < 0.005
            ours += (float(r["units"]) - r["forecast"]) ** 2
            repeated += (float(r["units"]) - units[series, cut]) ** 2
    assert ours < repeated


def test_back_test_knows_nothing_of_the_last_weeks(spark):
    places = spark.createDataFrame([(1, 1, "acme")], "loc_id long, loc_type int, loc_name string")
    day = dt.date(2025, 3, 1)
    # Made-up sales: ten a week, then a leap in the last four weeks.
    facts = spark.createDataFrame([(1, 5, day + dt.timedelta(7 * w), 10 if w < 8 else 500) for w in range(12) if w != 3],
                                  "loc_id long, prod_id long, trans_date date, trans_qty int").selectExpr("loc_id", "prod_id", "trans_date", "cast(trans_qty as decimal(18,2)) trans_qty")
    rows = demand_forecast(facts, places).collect()
    assert all(r["forecast"] <= 10 for r in rows if r["units"] is not None) and all(r["forecast"] > 10 for r in rows if r["units"] is None)
