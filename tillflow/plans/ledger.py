"""A warehouse folder that is loaded in numbered steps, each of them exactly once.

Every load writes its rows of each table to a folder of its own and enters itself
in the ledger last. Readers see only loads that are in the ledger, so what a failed
load left behind is never read, and the next load, which gets the same number,
replaces it. The ledger also remembers the highest ids given out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.streaming.batches import batch_path, read_batches, write_batch

LEDGER_SCHEMA = "load long, finished_at timestamp, last_product_id long, last_location_id long, counts map<string,long>"


class LoadLedger:
    """The tables of one warehouse folder, as they were after its last complete load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        entries = read_batches(spark, f"{self.root}/ledger", LEDGER_SCHEMA)
        last = None if entries is None else entries.orderBy(F.desc("load")).first()
        self.number = 1 if last is None else last["load"] + 1
        self.last_product_id = 0 if last is None else last["last_product_id"]
        self.last_location_id = 0 if last is None else last["last_location_id"]

    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def loaded(self, table: str, schema) -> DataFrame:
        """What complete loads wrote to a table; empty before the first one."""
        return self.loads_of(table, schema).drop("load")

    def loads_of(self, table: str, schema) -> DataFrame:
        """The same, with the number of the load in ``load``."""
        rows = read_batches(self.spark, self._path(table), schema, before=self.number)
        if rows is None:
            return self.spark.createDataFrame([], schema).withColumn("load", F.lit(0).cast("long"))
        return rows.withColumn("load", F.col("batch_id").cast("long")).drop("batch_id")

    def grown(self, table: str, base: DataFrame) -> DataFrame:
        """A table as given, with the rows that complete loads added to it."""
        return base.unionByName(self.loaded(table, base.schema))

    def write(self, table: str, rows: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write this load's rows of a table and return them as written."""
        write_batch(rows, self._path(table), self.number, partition_by)
        return self.written(table, rows.schema)

    def written(self, table: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder(table))

    def folder(self, table: str) -> str:
        """The folder that holds this load's part of a table."""
        return batch_path(self._path(table), self.number)

    def commit(self, last_product_id: int, last_location_id: int, counts: dict[str, int]) -> None:
        """Enter this load: from now on its rows are read, and the next load has the next number."""
        self.last_product_id = max(self.last_product_id, last_product_id)
        self.last_location_id = max(self.last_location_id, last_location_id)
        entry = self.spark.range(1).select(
            F.lit(self.number).cast("long").alias("load"), F.current_timestamp().alias("finished_at"),
            F.lit(self.last_product_id).cast("long").alias("last_product_id"), F.lit(self.last_location_id).cast("long").alias("last_location_id"),
            F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]).cast("map<string,bigint>").alias("counts"))
        write_batch(entry.coalesce(1), self._path("ledger"), self.number)
        self.number += 1
