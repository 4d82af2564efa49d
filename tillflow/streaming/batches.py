"""Shared pieces of the streaming jobs.

Every job uses ``foreachBatch`` and writes each micro-batch into its own
``batch_id=<n>`` folder with overwrite. Structured Streaming may replay the
last batch after a failure; the replay then replaces that batch's output
instead of adding it twice, and the checkpoint makes sure no input is read
twice or skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Replace one micro-batch's output folder."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | StructType | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All micro-batch outputs under ``root`` (optionally only those before a batch).

    Returns None when nothing was written yet.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema if isinstance(schema, StructType) else schema + ", batch_id bigint")
    try:
        df = reader.parquet(root)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before is not None:
        df = df.where(df["batch_id"] < before)
    return df


def run(query_builder, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a stream writer: until caught up, or at a fixed interval."""
    if processing_time:
        writer = query_builder.trigger(processingTime=processing_time)
    elif available_now:
        writer = query_builder.trigger(availableNow=True)
    else:
        writer = query_builder
    return writer.start()
