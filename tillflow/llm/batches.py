"""Helpers shared by the text operators: per-text Python work and bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.session import checkpoint_root, ship_package

#: Text handled at once by one task; a longer text is handled alone.
SLICE_BYTES = 4 << 20

_TYPES = {
    "long": (T.LongType(), pa.int64()),
    "int": (T.IntegerType(), pa.int32()),
    "double": (T.DoubleType(), pa.float64()),
    "boolean": (T.BooleanType(), pa.bool_()),
    "string": (T.StringType(), pa.string()),
    "array<int>": (T.ArrayType(T.IntegerType()), pa.list_(pa.int32())),
    "array<float>": (T.ArrayType(T.FloatType()), pa.list_(pa.float32())),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quoted(name: str):
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


#: The column that ``with_row_key`` adds.
ROW_KEY = "_row_key"


def with_row_key(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with a key of id and text hash, which tells rows apart whose id is missing or repeats.

    Keys sort like the ids, those without an id last.
    """
    return docs.withColumn(ROW_KEY, F.struct(quoted(id_col).isNull().alias("no_id"), quoted(id_col).alias("id"), F.xxhash64(quoted(text_col)).alias("text_hash")))


def text_slices(batch: pa.RecordBatch, text_at: int, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut an Arrow batch so that each part holds about ``slice_bytes`` of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
    start = held = 0
    for row, size in enumerate(sizes):
        if held and held + size > slice_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(size)
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(docs: DataFrame, prepare: Callable[[], Callable[[list], Sequence]], fields: Sequence[tuple[str, str]],
              id_col: str = "doc_id", text_col: str = "text", more: Sequence[tuple[str, object]] = (), slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """One row per document: its id, the columns ``more`` and what a function makes of its text.

    ``prepare`` runs once in each task and returns the function, which takes a
    list of texts (None for NULL) and returns one list or array per field.
    Only the columns named here are read.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(quoted(text_col).alias("text"), quoted(id_col).alias(id_col), *[c.alias(n) for n, c in more])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in slim.schema.fields[1:]]
                          + [T.StructField(name, _TYPES[kind][0]) for name, kind in fields])
    kinds = [_TYPES[kind][1] for _, kind in fields]
    names = schema.names

    def run(batches):
        work = prepare()
        for batch in batches:
            for part in text_slices(batch, 0, slice_bytes):
                made = work(part.column(0).to_pylist())
                arrays = [pa.array(values, type=kind) for values, kind in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(part.columns[1:] + arrays, names=names)

    return slim.mapInArrow(run, schema)


def fold(column, folds: int):
    """A stable fold number: the CRC-32 of the id written as text, modulo ``folds``."""
    return F.coalesce(F.crc32(column.cast("string")) % F.lit(folds), F.lit(0))


def bounded_sample(rows: DataFrame, stratum: str, key: str, per_stratum: int) -> DataFrame:
    """At most ``per_stratum`` rows of each stratum, the same ones on every run.

    A stratum of no more rows is kept whole. The keys of a larger one are hashed
    into ``per_stratum`` cells and each cell keeps its smallest hash, so the choice is a sum-like aggregate over ids that never gathers a
    stratum in one place. Repeated keys and strata that are NULL are left out.
    """
    marked = rows.withColumn("_hash", F.xxhash64(quoted(key)))
    sizes = rows.groupBy(quoted(stratum).alias("_stratum")).agg(F.count("*").alias("_size"))
    cell = F.when(F.col("_size") <= per_stratum, F.col("_hash")).otherwise(F.pmod(F.shiftright("_hash", 20), F.lit(per_stratum)))
    chosen = (marked.select(quoted(stratum).alias("_stratum"), "_hash").join(F.broadcast(sizes), "_stratum").withColumn("_cell", cell)
              .groupBy("_stratum", "_cell").agg(F.min("_hash").alias("_hash")).select("_stratum", "_hash"))
    return (marked.join(chosen, (marked["_hash"] == chosen["_hash"]) & (quoted(stratum) == F.col("_stratum")), "left_semi")
            .drop("_hash").dropDuplicates([key]))


def keep_stage(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
