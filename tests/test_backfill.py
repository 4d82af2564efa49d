"""Recovery of missed store weeks, compared with a plain pass over the same report lines."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from tillflow.functions.dates import nearest_saturday, parse_period
from tillflow.plans.backfill import RECOVERED_SCHEMA, recover_missed_weeks
from tillflow.plans.ledger import LoadLedger
from tillflow.plans.report_jobs import report_batch


def expected_lines(spark, folder):
    """The lines to recover, chosen store week by store week in Python."""
    batch = report_batch(spark, folder)
    weeks = {r[0]: r[1] for r in batch.weeks.select("week_label").distinct().select("week_label", nearest_saturday(parse_period(F.col("week_label")))).collect()}
    accepted = {r["file_id"] for r in batch.accepted.collect()}
    arrived = {r["file_id"]: r["modification_time"] for r in batch.members.collect()}
    banner = {r["vendor"]: (r["store_constant"] or "").strip().upper() for r in spark.read.parquet(f"{folder}/vendor_rules.parquet").collect()}
    stores = {r["loc_id"]: (r["loc_name"].strip().upper(), (r["store_code"] or "").strip().upper())
              for r in spark.read.parquet(f"{folder}/dim_location.parquet").where("loc_type = 1").collect()}
    loaded = {(*stores[r[0]], r[1]) for r in spark.read.parquet(f"{folder}/fact_pos.parquet").select("loc_id", "trans_date").distinct().collect() if r[0] in stores}
    lines = defaultdict(lambda: defaultdict(list))
    for r in batch.weeks.collect():
        key = banner[r["vendor"]], (r["store_code"] or "").strip().upper(), weeks[r["week_label"]]
        if r["file_id"] in accepted and all(key) and (r["sale"] or "").strip() and key not in loaded:
            lines[key][arrived[r["file_id"]], r["file_id"]].append(r)
    batch.unpersist()
    return {(r["file_id"], r["row_no"], r["week_label"]): (key[1], key[2], units(r["sale"])) for key, files in lines.items() for r in files[max(files)]}


def units(text):
    try:
        return Decimal(text.strip()).quantize(Decimal("0.01"), ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal("0.00")


def test_missed_weeks_are_recovered_once(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    assert recover_missed_weeks(spark, sf001, store) == 1
    ledger = LoadLedger(spark, store)
    rows = ledger.loaded("recovered", RECOVERED_SCHEMA).collect()
    expected = expected_lines(spark, sf001)
    assert expected and len(rows) == len(expected)
    assert {(r["file_id"], r["row_no"], r["week_label"]): (r["store_code"], r["week"], r["units"]) for r in rows} == expected
    facts = spark.read.parquet(f"{store}/facts/batch_id=1")
    assert facts.count() == len(rows) and facts.where("loc_id is null").isEmpty()
    assert recover_missed_weeks(spark, sf001, store) is None
    assert LoadLedger(spark, store).number == 2
