"""Whitening of vectors: centred, turned onto principal components and scaled to deviation one.

The components come from Golub-Kahan-Lanczos bidiagonalisation of the centred
rows X. Starting from one direction v, the products Xv and Xᵀu alternate; each
new direction is made orthogonal to all earlier ones on its side. The rows stay
in Spark: for any direction c, one pass over them gives Xᵀ(Xc), and since every
left vector u is X times a known direction, that one result also holds its
length and its products with all earlier left vectors. So a step costs one pass,
and only vectors as long as one row reach the driver. The singular values of the
small bidiagonal matrix are the deviations, its right vectors the components.

Odd input: vectors that are NULL, hold NULL or non-finite numbers, or differ in
length from most are left out. Repeated rows and missing ids count like any other.
Directions without spread have no component, so equal vectors, a single one and
an empty table give no components.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillflow.llm.batches import keep_stage, quoted, read_table
from tillflow.session import ship_package

COMPONENTS = 8

#: Numbers in one task's share of the vectors, and in the part of them that it multiplies at once.
TASK_NUMBERS = 4 << 20
PART_NUMBERS = 1 << 19

#: A direction is spent when it keeps less than this share of the greatest length; so is a component's variance.
SPENT = 1e-10

#: The steps end when the wanted components move less than this, as a share of the greatest deviation.
SETTLED = 1e-13

#: Fixed-point form of embeddings: whole steps of 1/1024, moved above zero.
STEPS, SHIFT = 1024, 100_000


@dataclass(frozen=True)
class Whitening:
    """What is learned from the vectors: ``components`` holds one column for each, by falling ``variances``."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.rows, 1)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) @ self.components / np.sqrt(self.variances)


def complete_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """The rows whose vector is complete, finite and as long as most are (the longer ones on a tie)."""
    vector = quoted(vector_col)
    good = vectors.where(vector.isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    common = good.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return good if common is None else good.where(F.size(vector) == common["length"])


def matrices(batches, at: int = 0):
    """Each Arrow batch in parts of bounded size: the part, and its equally long vectors as rows of a matrix."""
    for batch in batches:
        if batch.num_rows:
            step = max(1, PART_NUMBERS // len(batch.column(at)[0]))
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                yield part, pc.list_flatten(part.column(at)).to_numpy(zero_copy_only=False).reshape(part.num_rows, -1)


def column_sums(rows: DataFrame, make, kind: str = "double") -> np.ndarray:
    """The sum, over all vectors, of the numbers that ``make`` returns for each matrix of them."""
    ship_package(rows.sparkSession)

    def run(batches):
        total = sum(make(matrix) for _, matrix in matrices(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total)), pa.int32()), pa.array(total)], names=["at", "value"])

    sums = rows.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value")).collect()
    return np.array([value for _, value in sorted(sums)])


def fit_whitening(vectors: DataFrame, *, vector_col: str = "embedding", components: int = COMPONENTS) -> Whitening:
    """Learn the first components of all vectors; each must be complete and of the same length."""
    rows = vectors.select(quoted(vector_col).alias("vector"))
    whole = isinstance(rows.schema["vector"].dataType.elementType, T.IntegralType)
    sums = column_sums(rows, lambda m: np.append(m.sum(axis=0), len(m)), "long" if whole else "double")
    if not len(sums):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    count, sums = int(sums[-1]), sums[:-1]
    mean = sums / count
    rows = keep_stage(rows.coalesce(max(1, min(rows.rdd.getNumPartitions(), count * len(mean) // TASK_NUMBERS))))
    total = column_sums(rows, lambda m: np.square(m - mean).sum(axis=0)).sum()

    def product(direction):
        """Xᵀ(X · direction)."""
        return column_sums(rows, lambda m: ((m - mean) @ direction) @ (m - mean))

    deviations, found = bidiagonalise(product, len(mean), components, total)
    return Whitening(count, sums, found, np.square(deviations) / count, total / count)


def bidiagonalise(product, size: int, wanted: int, total: float) -> tuple[np.ndarray, np.ndarray]:
    """The greatest singular values of X and their right vectors, from products Xᵀ(X · direction).

    ``total`` is the sum of all squared singular values. Where a direction leads
    nowhere new, a random one starts afresh, so equal values are found as well.
    """
    random = np.random.default_rng(1)
    rights, lefts, pulled = np.zeros((0, size)), np.zeros((0, size)), np.zeros((0, size))  # a left vector is X · lefts[i]; pulled[i] is Xᵀ times it
    band, beta, right = np.zeros((size, size)), 0.0, random.standard_normal(size)
    for step in range(size if total > 0 else 0):
        if beta <= SPENT * np.sqrt(total):
            beta, right = 0.0, random.standard_normal(size)
            right -= rights.T @ (rights @ right)
        right -= rights.T @ (rights @ right)
        right /= np.linalg.norm(right)
        rights = np.vstack([rights, right])
        left, back = right, product(right)
        for _ in range(2):  # orthogonal to all earlier left vectors
            shares = lefts @ back
            left, back = left - shares @ lefts, back - shares @ pulled
        alpha = np.sqrt(max(left @ back, 0.0))
        spent = alpha <= SPENT * np.sqrt(total)
        band[step, step] = 0 if spent else alpha
        lefts = np.vstack([lefts, np.zeros(size) if spent else left / alpha])
        pulled = np.vstack([pulled, np.zeros(size) if spent else back / alpha])
        right = pulled[-1] - rights.T @ (rights @ pulled[-1])
        beta = np.linalg.norm(right)
        ends, values, _ = np.linalg.svd(band[:step + 1, :step + 1])
        settled = step + 1 >= wanted and beta * np.abs(ends[-1, :wanted]).max() <= SETTLED * values[0]
        if settled or np.square(band).sum() >= total * (1 - SPENT):
            break
        if step + 1 < size and beta > SPENT * np.sqrt(total):
            band[step, step + 1] = beta
    _, values, turned = np.linalg.svd(band[:len(rights), :len(rights)])
    kept = min(wanted, int((np.square(values) > SPENT * total).sum()))
    return values[:kept], rights.T @ turned[:kept].T


def whiten(vectors: DataFrame, model: Whitening, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector its id, ``whitened`` (one number for each component) and ``deviation``.

    The deviation is the squared distance from the mean times the squared number of
    rows; for vectors of whole numbers it is exact while it fits into 64 bits.
    """
    slim = vectors.select(quoted(vector_col).alias("vector"), quoted(id_col).alias("id"))
    if not model.rows:
        return slim.limit(0).select(F.col("id").alias(id_col), F.lit(0.0).alias("deviation"), F.array(F.lit(0.0)).alias("whitened"))
    kind = "long" if model.sums.dtype == np.int64 else "double"
    schema = T.StructType([T.StructField("id", slim.schema["id"].dataType), T.StructField("deviation", T.LongType() if kind == "long" else T.DoubleType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches):
        for part, matrix in matrices(batches):
            made = model.apply(matrix)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(made) + 1) * made.shape[1], pa.int32()), pa.array(made.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(1), pa.array(np.square(model.rows * matrix - model.sums).sum(axis=1)), lists], names=schema.names)

    return slim.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def identity_error(vectors: DataFrame, model: Whitening, *, vector_col: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst place."""
    size = len(model.variances)
    if not size:
        return 0.0
    products = column_sums(vectors.select(quoted(vector_col).alias("vector")), lambda m: (model.apply(m).T @ model.apply(m)).ravel())
    return float(np.abs(products.reshape(size, size) / model.rows - np.eye(size)).max())


def whitened_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete embedding on the first eight components: one row for each of them.

    Entries are taken in fixed-point form, so that sums and deviations are exact.
    """
    points = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS) + SHIFT)
    vectors = complete_vectors(read_table(spark, folder, "embeddings"), "embedding").select("vec_id", points.alias("embedding"))
    model = fit_whitening(vectors)
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]) if len(model.variances) else F.array(F.lit(0.0))
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.col("deviation").cast("long"), "whitened",
                    F.get(shares, F.col("at")).alias("explained"), F.lit(identity_error(vectors, model)).alias("identity_error")))
