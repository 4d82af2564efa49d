"""Structured Streaming jobs.

* ``staging_stream``: canonical CSV files arriving in a folder -> staging.
* ``fact_stream``: newly staged rows -> audit transactions, then facts.
* ``mail_stream``: stored raw mail -> landed vendor attachments.
* ``report_stream``: landed report files -> canonical rows, products first.

Each takes the folder the input arrives in, an output folder and a
checkpoint folder (on storage every executor shares), and returns the
started query. ``available_now=True`` processes what has arrived and stops;
``processing_time`` keeps the query running at a fixed interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillflow.config import VendorRules
from tillflow.operators import routing
from tillflow.operators.ids import max_id
from tillflow.operators.warehouse import facts_from_transactions, transactions_load
from tillflow.plans.loads import LOCATION_TABLES, new_store_rows, write_canonical_csv
from tillflow.plans.reports import ReportBatch
from tillflow.session import release_lookups
from tillflow.sources.canonical import listed_root, parse_canonical_files
from tillflow.sources.mail import parse_mail
from tillflow.streaming.batches import batch_path, read_batches, run, write_batch

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
MAIL_OBJECT_SCHEMA = "object_key string, last_modified timestamp_ntz, length bigint, content binary"
REPORT_FILE_SCHEMA = "path string, modification_time timestamp_ntz, length bigint, content binary"
STAGED_SCHEMA = (
    "file_key string, trans_date timestamp_ntz, store_code string, store string, store_name string, "
    "address string, city string, county string, state string, postal_code string, product string, "
    "product_upc string, prod_id bigint, sales double, eq_units double, week_ending string, "
    "loaded_at timestamp_ntz"
)


def file_stream(spark: SparkSession, folder: str, schema: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def staging_stream(spark: SparkSession, landing: str, staging: str, checkpoint: str,
                   max_files: int | None = None, available_now: bool = True,
                   processing_time: str | None = None, max_bytes: int | None = None) -> StreamingQuery:
    """Load canonical CSV files into staging as they arrive, each file once.

    Only names ending ``.csv`` count. ``file_key`` is the path below ``landing``.
    A batch takes at most ``max_files`` files or ``max_bytes`` bytes of them. Bytes
    suit many small files: a few large batches load them sooner than thousands of small ones.
    """
    root = listed_root(landing)
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.csv").option("recursiveFileLookup", "true"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    source = reader.load(landing).select("path", "content")

    def load(batch: DataFrame, batch_id: int) -> None:
        write_batch(parse_canonical_files(batch, root), staging, batch_id)

    return run(source.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint),
               available_now, processing_time)


def fact_stream(spark: SparkSession, staged: str, out: str, checkpoint: str, dims: dict[str, DataFrame],
                max_files: int | None = None, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Resolve newly staged rows and append transactions, then facts.

    ``dims`` holds ``dim_location, dim_city, dim_state, dim_county``. The
    transactions of a batch are written first and the facts are read back
    from them, so facts never run ahead of the audit table.
    """
    source = file_stream(spark, staged, STAGED_SCHEMA, max_files)

    def load(batch: DataFrame, batch_id: int) -> None:
        tx = transactions_load(batch, dims["dim_location"], dims["dim_city"], dims["dim_state"],
                               dims["dim_county"])
        try:
            write_batch(tx, f"{out}/transactions", batch_id)
        finally:
            release_lookups()
        written = spark.read.parquet(batch_path(f"{out}/transactions", batch_id))
        # The rows of a week come together first, or else every task would write a file for every week.
        facts = facts_from_transactions(written).hint("rebalance", "trans_date")
        write_batch(facts, f"{out}/facts", batch_id, ["trans_date"])

    return run(source.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint),
               available_now, processing_time)


def mail_stream(spark: SparkSession, objects: str, out: str, checkpoint: str, rules: VendorRules,
                max_files: int | None = None, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Land vendor attachments of arriving mail; record skips and alerts."""
    source = file_stream(spark, objects, MAIL_OBJECT_SCHEMA, max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_mail(batch).persist()
        try:
            write_batch(routing.landed_files(parsed, rules), f"{out}/landed", batch_id, ["vendor"])
            write_batch(parsed.select("object_key", routing.skip_reason().alias("reason"))
                        .where(F.col("reason").isNotNull()), f"{out}/skipped", batch_id)
            write_batch(routing.unknown_vendor_alerts(parsed, rules), f"{out}/alerts", batch_id)
            write_batch(routing.portal_notifications(parsed, rules), f"{out}/notifications", batch_id)
        finally:
            parsed.unpersist()

    return run(source.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint),
               available_now, processing_time)


PRODUCT_SCHEMA = ("prod_id bigint, upc string, prod_name string, brand_id bigint, flavour string, "
                  "strength string, pack_cnt string, pouch_cnt string")


def report_stream(spark: SparkSession, files: str, out: str, checkpoint: str, rules: VendorRules,
                  tables: dict[str, DataFrame], max_files: int | None = None, available_now: bool = True,
                  processing_time: str | None = None) -> StreamingQuery:
    """Transform landed report files as they arrive.

    Per batch: new products from market files are written first (so market
    rows of this and later batches match them), then verdicts, quarantined
    files, canonical rows and one canonical CSV per accepted file. Daily and
    wide rows match the product dimension as given. Where ``tables`` holds all
    location dimensions, the stores they lack are added to ``<out>/dim_location``
    and its like, each once: a batch knows the stores of all batches before it.
    """
    source = file_stream(spark, files, REPORT_FILE_SCHEMA, max_files)
    if tables["dim_product"].isEmpty():
        raise ValueError("the product dimension has no rows; every product would stay unmatched")
    base_max = max_id(tables["dim_product"], "prod_id")

    def add_stores(rows: DataFrame, batch_id: int) -> None:
        staged = rows.withColumn("file_key", F.concat_ws("/", F.lit("canonical"), "vendor", "file_id"))
        dims = {}
        for name in LOCATION_TABLES:
            added = read_batches(spark, f"{out}/{name}", tables[name].schema, before=batch_id)
            dims[name] = tables[name] if added is None else tables[name].unionByName(added.drop("batch_id"))
        for name, new in new_store_rows(staged, dims, rules).items():
            write_batch(new, f"{out}/{name}", batch_id)

    def transform(batch: DataFrame, batch_id: int) -> None:
        earlier = read_batches(spark, f"{out}/products", PRODUCT_SCHEMA, before=batch_id)
        added = earlier.where(F.col("prod_id").isNotNull()) if earlier is not None else None
        start = base_max if added is None else max(base_max, max_id(added, "prod_id"))
        work = ReportBatch(batch, rules, tables["dim_product"], tables["dim_brand"], tables["dim_location"],
                           tables["fact_pos"], extra_products=added, next_product_id=start,
                           seen_upcs=earlier)
        try:
            write_batch(work.product_candidates, f"{out}/products", batch_id)
            write_batch(work.verdicts, f"{out}/verdicts", batch_id)
            write_batch(work.verdicts.where(F.col("verdict") != "accepted"), f"{out}/quarantine", batch_id)
            write_batch(work.canonical_rows, f"{out}/canonical", batch_id)
            written = spark.read.parquet(batch_path(f"{out}/canonical", batch_id))
            write_canonical_csv(written, work.members, batch_path(f"{out}/canonical_csv", batch_id))
            if all(name in tables for name in LOCATION_TABLES):
                add_stores(written.join(work.members.select("file_id", "vendor"), "file_id"), batch_id)
        finally:
            work.unpersist()

    return run(source.writeStream.foreachBatch(transform).option("checkpointLocation", checkpoint),
               available_now, processing_time)
