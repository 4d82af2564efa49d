"""Vendor, batch time and file name from landed object paths.

Landed paths look like ``landing/<vendor>/<YYYY-MM-DDTHH-MM-SS>/<name>``; the
timestamp or the vendor may be missing. Segments are URL-decoded ('+' is a
space) after splitting, so an encoded '/' can never add a segment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segments(path: Column) -> Column:
    """Decoded path segments after a leading ``landing`` folder."""
    parts = F.split(path, "/")
    rest = F.when(F.get(parts, 0) == "landing", F.slice(parts, 2, 1 << 20)).otherwise(parts)
    return F.transform(rest, lambda s: F.coalesce(F.try_url_decode(s), s))


def path_metadata(files: DataFrame, path_col: str = "path") -> DataFrame:
    """Add ``vendor``, ``batch_ts``, ``file_name`` and ``ext`` for each path.

    With three or more segments the first is the vendor and the second the
    batch timestamp; with two the batch time is NULL (meaning now); a lone
    file name belongs to vendor ``unknown``.
    """
    seg = _segments(F.col(path_col))
    n = F.size(seg)
    name = F.element_at(seg, -1)
    vendor = F.when(n >= 2, F.get(seg, 0)).otherwise(F.lit("unknown"))
    stamp = F.when(n >= 3, F.get(seg, 1))
    batch_ts = F.try_to_timestamp(stamp, F.lit("yyyy-MM-dd'T'HH-mm-ss"))
    ext = F.when(name.contains("."), F.lower(F.substring_index(name, ".", -1)))
    return (files.withColumn("vendor", vendor)
            .withColumn("batch_ts", batch_ts)
            .withColumn("file_name", name)
            .withColumn("ext", ext))
