"""Stored objects (raw mail, landed files) read from a folder as bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.sources.canonical import listed_root


def read_objects(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Every file under ``root`` as ``path, modification_time, length, content``.

    ``path`` is relative to ``root``, so it reads like an object key
    (``landing/<vendor>/<stamp>/<name>``). ``glob`` filters file names.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(root)
    prefix = listed_root(root).rstrip("/") + "/"
    key = F.when(F.col("path").startswith(prefix), F.substring(F.col("path"), len(prefix) + 1, 1 << 30)) \
        .otherwise(F.col("path"))
    return files.select(key.alias("path"), F.col("modificationTime").alias("modification_time"),
                        "length", "content")
