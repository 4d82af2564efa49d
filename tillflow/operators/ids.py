"""Surrogate key assignment for new dimension rows.

New rows get consecutive ids above the current maximum, in the order of the
given columns. The numbering is distributed: rows are range-partitioned and
sorted on the order columns, the partitioned result is checkpointed to the
shared checkpoint folder (so a re-run of a task can never renumber), and each
row's id is the row count of the partitions before it plus its position.
Only one number per partition travels to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def max_id(df: DataFrame, col: str) -> int:
    """Largest id of a dimension (0 when empty); a single aggregated scalar."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, id_col: str, order_cols: list[str], start: int,
               partitions: int | None = None) -> DataFrame:
    """Add ``id_col`` numbered ``start + 1, start + 2, ...`` in ``order_cols`` order.

    ``order_cols`` must identify rows uniquely so that the order is total.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(max(1, n), *order_cols)
                          .sortWithinPartitions(*order_cols)
                          .withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _POSITION_BITS)
    counts = {int(r["p"]): int(r["n"]) for r in ordered.groupBy(part.alias("p")).count()
              .withColumnRenamed("count", "n").collect()}
    offsets, running = {}, 0
    for p in sorted(counts):
        offsets[p] = running
        running += counts[p]
    if not offsets:
        return ordered.drop("_mid").withColumn(id_col, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))])
    position = F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    ident = F.lit(start) + offset_map[part] + position + F.lit(1)
    return ordered.withColumn(id_col, ident.cast("bigint")).drop("_mid")
