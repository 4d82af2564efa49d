"""Reading the input tables of a data set folder.

A data set folder holds one Parquet table per name (``<folder>/<name>.parquet``).
All readers are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "vendor_rules", "dim_product", "dim_brand", "dim_location", "dim_city",
    "dim_state", "dim_county", "mail_objects", "report_files", "staged_sales",
    "fact_pos",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the tables of one data set folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def read_dimension(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None,
                   require_rows: bool = False) -> DataFrame:
    """A dimension with only the needed columns; optionally fail when it is empty.

    Matching products against an empty product table would mark every row
    unmatched, so callers ask for ``require_rows`` there.
    """
    df = read_table(spark, folder, name)
    if columns:
        df = df.select(*columns)
    if require_rows and df.isEmpty():
        raise ValueError(f"dimension {name} in {folder} has no rows")
    return df
