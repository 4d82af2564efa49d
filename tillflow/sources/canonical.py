"""Loading canonical CSV files into the staging table by header name.

Canonical files differ in column order, header case, quoting, line endings
and which all-NULL columns they omit. Spark's CSV reader binds columns by
position across files, so each file is parsed on its own inside a task: its
first record is the header, matched to staging columns ignoring case and
surrounding spaces. Parsing yields text; typing happens in Spark.
"""

from __future__ import annotations

from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.session import ship_package
from tillflow.sources.files import text_records

STAGING_TYPES = (
    ("trans_date", "timestamp_ntz"), ("store_code", "string"), ("store", "string"),
    ("store_name", "string"), ("address", "string"), ("city", "string"), ("county", "string"),
    ("state", "string"), ("postal_code", "string"), ("product", "string"), ("product_upc", "string"),
    ("prod_id", "bigint"), ("sales", "double"), ("eq_units", "double"), ("week_ending", "string"),
)
STAGING_COLUMNS = tuple(c for c, _ in STAGING_TYPES)
_TEXT_SCHEMA = "file_key string, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)


# Records of one file that are parsed and handed on at once.
OUTPUT_CHUNK_ROWS = 20000


def _canonical_columns(data: bytes):
    """Data records of one canonical CSV in chunks: per staging column the list of its texts."""
    records = text_records(data)
    positions = {}
    for i, name in enumerate(next(records, ())):
        positions.setdefault(name.strip().lower(), i)
    while chunk := list(islice(records, OUTPUT_CHUNK_ROWS)):
        yield [[None] * len(chunk) if (i := positions.get(c)) is None
               else [record[i].strip() or None if i < len(record) else None for record in chunk]
               for c in STAGING_COLUMNS]


def canonical_records(data: bytes) -> list[dict]:
    """Data records of one canonical CSV as staging-column text."""
    return [dict(zip(STAGING_COLUMNS, record)) for columns in _canonical_columns(data) for record in zip(*columns)]


def _parse_batches(batches):
    names = ["file_key", *STAGING_COLUMNS]
    for batch in batches:
        for key, content in zip(*batch.columns):
            for columns in _canonical_columns(content.as_py()):
                keys = pa.repeat(pa.scalar(key.as_py(), pa.string()), len(columns[0]))
                yield pa.RecordBatch.from_arrays([keys, *(pa.array(texts, type=pa.string()) for texts in columns)], names=names)


def typed_staging(text_rows: DataFrame) -> DataFrame:
    """Cast parsed text to staging types; unreadable values become NULL."""
    cols = []
    for name, kind in STAGING_TYPES:
        c = F.col(name)
        if kind == "timestamp_ntz":
            cols.append(F.to_timestamp_ntz(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))).alias(name))
        elif kind == "string":
            cols.append(c)
        elif kind == "bigint":
            # Ids of a column with gaps are often written as decimals, such as 37.0.
            whole = F.regexp_replace(F.trim(c), r"\.0+$", "")
            cols.append(whole.try_cast(kind).alias(name))
        else:
            cols.append(c.try_cast(kind).alias(name))
    return text_rows.select("file_key", *cols)


def parse_canonical_files(files: DataFrame, root: str) -> DataFrame:
    """Staging rows of canonical CSV files (``path, content`` rows).

    ``file_key`` is the file path relative to ``root``. Files written by
    ``write_canonical_csv`` get the plain ``<vendor>/<batch>/<name>.csv`` key.
    """
    ship_package(files.sparkSession)
    prefix = root.rstrip("/") + "/"
    key = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30)) \
        .otherwise(F.col("path"))
    plain = F.regexp_replace(F.regexp_replace(key, r"(file=[^/]*)/part-[^/]*$", "$1"), r"(^|/)(vendor|batch|file)=", "$1")
    return typed_staging(files.select(plain.alias("file_key"), "content").mapInArrow(_parse_batches, _TEXT_SCHEMA))


def list_canonical_files(spark: SparkSession, root: str) -> DataFrame:
    """Every ``.csv`` file under ``root``, as ``path, content`` rows."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true").load(root).select("path", "content"))


def listed_root(root: str) -> str:
    """``root`` as Spark's file listing spells it: local paths get ``file:``."""
    if root.startswith("/"):
        return "file:" + root
    if root.startswith("file:///"):
        return "file:/" + root[len("file:///"):]
    return root


def load_canonical_csv(spark: SparkSession, root: str) -> DataFrame:
    """Load every canonical CSV under ``root`` as staging rows."""
    return parse_canonical_files(list_canonical_files(spark, root), listed_root(root))


def append_staging(rows: DataFrame, staging_path: str) -> None:
    """Append loaded rows to the staging table."""
    rows.withColumn("loaded_at", F.localtimestamp()).write.mode("append").parquet(staging_path)
