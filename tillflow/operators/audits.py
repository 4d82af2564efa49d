"""Arrival audits: re-sent files, replayed staging loads and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.dates import week_ending_date
from tillflow.operators.matching import vendor_of_key


def duplicate_files(files: DataFrame) -> DataFrame:
    """Landed files whose bytes were already received under another path.

    ``files`` has ``path, vendor, modification_time, content``. Files group by
    vendor and a SHA-256 digest plus length of the content, so the grouping
    shuffle moves 40 bytes per file instead of the file itself.
    """
    keyed = files.select("path", "vendor", "modification_time",
                         F.sha2(F.col("content"), 256).alias("digest"), F.length("content").alias("size"))
    group = ["vendor", "digest", "size"]
    firsts = keyed.groupBy(*group).agg(
        F.min(F.struct("modification_time", "path")).alias("first"),
        F.count(F.lit(1)).alias("copies"))
    return (keyed.join(firsts.where(F.col("copies") > 1), group, "inner")
            .where(F.col("path") != F.col("first.path"))
            .select("path", "vendor", F.col("first.path").alias("first_path"),
                    F.col("first.modification_time").alias("first_time"),
                    "modification_time", F.col("copies").cast("bigint")))


def _load_stamps(staged: DataFrame, gap_minutes: int) -> DataFrame:
    """Distinct load times per file with their rows ``n``, and whether a load begins there.

    A load is a run of a file's rows whose ``loaded_at`` values lie within
    ``gap_minutes`` of the previous one. The window sorts timestamps, not rows.
    """
    stamps = staged.groupBy("file_key", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    last = F.lag("loaded_at").over(Window.partitionBy("file_key").orderBy("loaded_at"))
    begins = last.isNull() | (F.col("loaded_at") > last + F.make_dt_interval(mins=F.lit(gap_minutes)))
    return stamps.withColumn("begins", begins)


def replayed_staged_files(staged: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """Canonical files staged more than once, with their loads."""
    return (_load_stamps(staged, gap_minutes).groupBy("file_key").agg(
        F.count_if("begins").alias("loads"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min("loaded_at").alias("first_load"),
        F.max("loaded_at").alias("last_load"))
        .where(F.col("loads") > 1))


def latest_loads(staged: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """The rows of each file's last load; lines repeated within it all stay."""
    begun = (_load_stamps(staged, gap_minutes).where("begins").groupBy("file_key").agg(F.max("loaded_at").alias("_begun")))
    return staged.join(begun, "file_key").where(F.col("loaded_at") >= F.col("_begun")).drop("_begun")


def late_staged_rows(staged: DataFrame, grace_days: int = 14) -> DataFrame:
    """Per vendor and week, rows loaded more than ``grace_days`` after the week ended."""
    rows = staged.select(vendor_of_key(F.col("file_key")).alias("vendor"),
                         week_ending_date(F.col("week_ending")).alias("week"), "loaded_at") \
        .where(F.col("week").isNotNull())
    # A week ends at midnight after its last day.
    deadline = F.date_add(F.col("week"), grace_days + 1).cast("timestamp_ntz")
    late = F.col("loaded_at").cast("timestamp_ntz") > deadline
    delay = F.timestamp_diff("DAY", F.col("week").cast("timestamp_ntz"), F.col("loaded_at").cast("timestamp_ntz"))
    return (rows.groupBy("vendor", "week").agg(
        F.count_if(late).alias("late_rows"),
        F.count(F.lit(1)).alias("rows"),
        F.max(delay).cast("int").alias("max_delay_days"))
        .where(F.col("late_rows") > 0))


def load_numbers(staged: DataFrame, gap_minutes: int = 10) -> DataFrame:
    """``(file_key, loaded_at, load_no)``: which load of its file each stamp belongs to.

    Loads are runs of ``loaded_at`` values at most ``gap_minutes`` apart,
    numbered from 1 in time order; the window sorts distinct stamps only.
    """
    stamps = staged.select("file_key", "loaded_at").distinct()
    w = Window.partitionBy("file_key").orderBy("loaded_at")
    last = F.lag("loaded_at").over(w)
    starts = F.when(last.isNull() | (F.col("loaded_at") > last + F.make_dt_interval(mins=F.lit(gap_minutes))), 1).otherwise(0)
    running = Window.partitionBy("file_key").orderBy("loaded_at").rowsBetween(Window.unboundedPreceding, 0)
    return stamps.withColumn("_start", starts).withColumn("load_no", F.sum("_start").over(running)).drop("_start")


def duplicate_staged_lines(staged: DataFrame, columns: list[str], gap_minutes: int = 10) -> DataFrame:
    """Lines repeated exactly within one load of one canonical file.

    A re-sent file loads all its lines again in a later load; that is
    reported by ``replayed_staged_files``. Here only copies inside the same
    load count: ``copies`` is how often the line appears in that load.
    """
    numbered = staged.join(load_numbers(staged, gap_minutes), ["file_key", "loaded_at"])
    return (numbered.groupBy("file_key", "load_no", *columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def missing_store_weeks(facts: DataFrame, locations: DataFrame, lookback_weeks: int = 4) -> DataFrame:
    """Stores that reported recently but have no facts in their banner's latest week.

    Per banner (upper-cased location name), the latest week is the greatest
    fact date of its locations. A location is missing when it has facts in
    the ``lookback_weeks`` weeks before that week but none in it. Facts first
    collapse to distinct ``(loc_id, trans_date)`` pairs.
    """
    weeks = facts.where(F.col("loc_id").isNotNull() & F.col("trans_date").isNotNull()) \
        .select("loc_id", "trans_date").distinct()
    locs = locations.select("loc_id", F.upper(F.col("loc_name")).alias("banner"), "store_code")
    dated = weeks.join(locs, "loc_id")
    latest = dated.groupBy("banner").agg(F.max("trans_date").alias("latest_week"))
    recent = (dated.join(latest, "banner")
              .where(F.col("trans_date") >= F.date_sub(F.col("latest_week"), 7 * lookback_weeks)))
    per_store = recent.groupBy("banner", "loc_id", "store_code", "latest_week").agg(
        F.max("trans_date").alias("last_seen"), F.count(F.lit(1)).alias("weeks_reported"))
    return per_store.where(F.col("last_seen") < F.col("latest_week"))
