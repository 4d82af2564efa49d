"""Session helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for these jobs at any scale: adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing), UTC
# session time so week arithmetic never shifts, and Arrow for the few
# pandas-backed readers.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Rows handed to the Python readers carry whole files; bound each Arrow
    # batch by bytes, not only by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
}

# Driver heap for local-mode sessions, where the driver is also the executor.
LOCAL_DRIVER_MEMORY = "8g"


def build_session(master: str | None = None, app_name: str = "tillflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.driver.memory", LOCAL_DRIVER_MEMORY)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the folder already set on the
    SparkContext). Only a local-mode session without one gets a fresh private
    folder; on a cluster the setting is required, because executors must be
    able to read what another executor wrote.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tillflow-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open the same folder."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path



_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``tillflow`` importable by Python workers, once per application.

    The pandas-backed readers run library functions on executors. When the
    package is not installed there, a zip of it is added with ``addPyFile``,
    which Spark distributes to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    import tillflow
    pkg_dir = os.path.dirname(os.path.abspath(tillflow.__file__))
    root = os.path.dirname(pkg_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="tillflow-pkg-"), "tillflow.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, names in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in names:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    The data is persisted while the checkpoint is written, so the plan runs
    once instead of once for the count and again for the checkpoint files.
    """
    from pyspark import StorageLevel

    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()


def spread(df, key: str):
    """Spread rows over the cluster's cores when the input has fewer partitions.

    Used before per-row Python decoding: a small table stored as one file
    would otherwise be decoded by a single task. A large input already has
    enough partitions and is left as it is, so its bytes are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, key)


# Largest derived lookup that is sent whole to every executor, in rows and in
# bytes. Key maps of distinct barcodes or store keys stay far below; beyond it the
# join falls back to a shuffle join, where adaptive execution splits skew.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 256 << 20


_LOOKUPS: list = []


def row_bytes(df):
    """About how many bytes a row takes: 16 for each column, and the length of its text, bytes or nested values."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    size = F.lit(16 * len(df.columns))
    for field in df.schema.fields:
        column = F.col("`" + field.name.replace("`", "``") + "`")
        if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
            column = F.to_json(F.struct(column))
        elif not isinstance(field.dataType, (T.StringType, T.BinaryType)):
            continue
        size = size + F.coalesce(F.octet_length(column), F.lit(0))
    return size.cast("long")


def bounded_broadcast(df, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT):
    """Cache a derived lookup and broadcast it only if its size is bounded.

    The lookup is cached (so it is computed once), measured, and marked for
    broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes;
    otherwise it is returned unmarked and Spark plans a shuffle join. A lost
    cached block is simply recomputed. ``release_lookups`` frees the cached lookups.
    """
    from pyspark import StorageLevel
    from pyspark.sql import functions as F

    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    _LOOKUPS.append(cached)
    rows, size = cached.agg(F.count("*"), F.coalesce(F.sum(row_bytes(cached)), F.lit(0))).first()
    return F.broadcast(cached) if rows <= max_rows and size <= max_bytes else cached


def release_lookups() -> None:
    """Unpersist the lookups cached by ``bounded_broadcast`` so far."""
    while _LOOKUPS:
        _LOOKUPS.pop().unpersist()
