"""The run from mail to facts: new mail is loaded once, over several runs and after a failed one."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from comparing import rows_of
from tillflow.operators.warehouse import facts_from_transactions
from tillflow.plans.ledger import LoadLedger
from tillflow.plans.mail_load import load_mail, loaded_lines


def folder_with_mail(spark, source, target, condition):
    """The tables of a folder, with only some of its mail."""
    os.makedirs(target)
    for name in os.listdir(source):
        if name != "mail_objects.parquet":
            os.symlink(os.path.join(source, name), os.path.join(target, name))
    spark.read.parquet(f"{source}/mail_objects.parquet").where(condition).write.parquet(f"{target}/mail_objects.parquet")
    return str(target)


def test_mail_is_loaded_once(spark, sf001, tmp_path):
    store, early = str(tmp_path / "store"), F.crc32("object_key") % 2 == 0
    first = folder_with_mail(spark, sf001, tmp_path / "first", early)
    assert load_mail(spark, first, store) == 1
    before = rows_of(loaded_lines(spark, first, store))
    assert before and load_mail(spark, first, store) is None

    # Made-up leftovers of a second load that never finished.
    unfinished = LoadLedger(spark, store)
    for table in ("facts", "transactions", "staged"):
        unfinished.write(table, spark.read.parquet(f"{store}/{table}/batch_id=1"), ["trans_date"] if table == "facts" else None)
    assert rows_of(loaded_lines(spark, first, store)) == before

    assert load_mail(spark, sf001, store) == 2
    lines = rows_of(loaded_lines(spark, sf001, store))
    assert before <= lines and lines != before
    assert load_mail(spark, sf001, store) is None and rows_of(loaded_lines(spark, sf001, store)) == lines

    ledger = LoadLedger(spark, store)
    known = lambda table: ledger.loaded(table, spark.read.parquet(f"{store}/{table}/batch_id=1").schema)
    assert known("mails").count() == spark.read.parquet(f"{sf001}/mail_objects.parquet").count()
    assert rows_of(facts_from_transactions(known("transactions"))) == rows_of(known("facts").select("loc_id", "prod_id", "trans_date", "trans_qty", "total_sales"))
    for table, ident in (("dim_product", "prod_id"), ("dim_location", "loc_id")):
        ids = [r[0] for r in known(table).union(spark.read.parquet(f"{sf001}/{table}.parquet").select(known(table).columns)).select(ident).collect()]
        assert len(ids) == len(set(ids))
    assert sum(lines.values()) == known("staged").where("week_ending is not null").count()


def test_ids_given_out_are_not_used_again(spark, tmp_path):
    ledger = LoadLedger(spark, str(tmp_path))
    ledger.write("dim_location", spark.range(3))
    ledger.commit(7, 12, {"facts": 0})
    ledger.commit(3, 5, {"facts": 0})
    later = LoadLedger(spark, str(tmp_path))
    assert (later.number, later.last_product_id, later.last_location_id) == (3, 7, 12)
