"""Whitening embeddings: leading principal components scaled to unit variance.

The mean and the covariance come from two passes in Spark, the second over centred entries.  Each partition
sends one sum, so what reaches the driver is one matrix of the vectors' dimension.  There the matrix
is reduced to tridiagonal form by Householder reflections; counting sign changes (Sturm) bisects the
leading eigenvalues, and inverse iteration gives their vectors, kept orthogonal to those of close
eigenvalues.  The components are then sent to all tasks, which project the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from trendstream.session import stored
from trendstream.sources.tables import read_table

# Fixed-point form of entries: whole steps above a shift, so that sums are exact in any order.
STEPS = 1024
SHIFT = 100_000
# Entries whose fixed-point form is larger are no usable numbers.
LARGEST = float(1 << 40)
# Sums of partitions that are added up together.
SUMS_AT_ONCE = 256
# Eigenvalues closer than this share of the largest have their vectors made orthogonal.
CLOSE = 1e-3
EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the reflections that bring a symmetric matrix to that form."""
    a, reflections = matrix.copy(), []
    for j in range(len(a) - 2):
        v = a[j + 1:, j].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflections.append(v)
        a[j + 1:, j:] -= 2 * np.outer(v, v @ a[j + 1:, j:])
        a[j:, j + 1:] -= 2 * np.outer(a[j:, j + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflections


def values_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each limit, by its Sturm sequence."""
    least = EPS * EPS * (np.abs(diagonal).max() + np.abs(off).max(initial=0)) or EPS
    count = np.zeros(len(limits), int)
    pivot = np.ones(len(limits))
    for d, e in zip(diagonal, np.concatenate(([0], off)), strict=True):
        pivot = d - limits - e * e / pivot
        pivot[np.abs(pivot) < least] = -least
        count += pivot < 0
    return count


def largest_values(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    radius = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0)
    low, high = np.full(k, -radius), np.full(k, radius * (1 + 4 * EPS))
    wanted = len(diagonal) - np.arange(k)
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low < EPS * EPS * radius)):
            return middle
        above = values_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix and their unit vectors, as rows.

    Eigenvalues that rounding cannot tell from zero are left out.  Each vector's entry of the largest size
    is positive.
    """
    n = len(matrix)
    scale = np.trace(matrix)
    if n == 0 or not scale > 0:
        return np.zeros(0), np.zeros((0, n))
    diagonal, off, reflections = tridiagonal(matrix / scale)
    values = largest_values(diagonal, off, min(k, n))
    values = values[values > n * EPS]
    whole = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1)
    vectors = np.zeros((len(values), n))
    for i, value in enumerate(values):
        close = vectors[:i][np.abs(values[:i] - value) < CLOSE * values[0]]
        # A shift just beside the eigenvalue keeps the system solvable.
        shifted = whole - (value + (i + 1) * EPS * values[0]) * np.eye(n)
        v = np.random.default_rng(i).standard_normal(n)
        for _ in range(5):
            v = np.linalg.solve(shifted, v)
            v /= np.linalg.norm(v)
            for _ in range(2):
                v -= close.T @ (close @ v)
            v /= np.linalg.norm(v)
        vectors[i] = v
    for j in reversed(range(len(reflections))):
        v = reflections[j]
        vectors[:, j + 1:] -= 2 * np.outer(vectors[:, j + 1:] @ v, v)
    vectors *= np.sign(vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)])[:, None]
    return np.einsum("ki,ij,kj->k", vectors, matrix, vectors), vectors


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of a batch (all of one length) as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all batches of ``part``, a matrix of numbers of type ``kind``."""
    numbers = pa.int64() if kind == "long" else pa.float64()
    schema = pa.schema([("share", pa.int32()), ("row", pa.int32()), ("sums", pa.list_(numbers))])

    def rows(share, row, matrix):
        ends = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
        return [pa.array(np.broadcast_to(share, len(matrix)), pa.int32()), pa.array(row, pa.int32()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(matrix.ravel(), numbers))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                own = part(_matrix(batch.column(0)))
                total = own if total is None else total + own
        if total is not None:
            share = TaskContext.get().partitionId() % SUMS_AT_ONCE
            yield pa.RecordBatch.from_arrays(rows(share, np.arange(len(total)), total), schema=schema)

    def add(group: pa.Table) -> pa.Table:
        total = _matrix(group["sums"].combine_chunks()).sum(axis=0)[None]
        return pa.Table.from_arrays(
            rows(group["share"][0].as_py(), [group["row"][0].as_py()], total), schema=schema)

    ddl = f"share int, row int, sums array<{kind}>"
    sums = vectors.select("x").mapInArrow(run, ddl)
    for keys in (["share", "row"], ["row"]):
        sums = sums.groupBy(*keys).applyInArrow(add, ddl)
    return np.array([r["sums"] for r in sorted(sums.collect(), key=lambda r: r["row"])])


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id, x``: the vectors of the most frequent length without null or infinite entries,
    in fixed-point form."""
    scaled = F.transform(column, lambda c: c.cast("double") * STEPS)
    usable = vectors.select("vec_id", scaled.alias("scaled")).filter(
        F.forall("scaled", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False))))
    found = stored(usable.select("vec_id", F.transform(
        "scaled", lambda c: F.floor(c).cast("long") + SHIFT).alias("x")), "vectors")
    sizes = found.groupBy(F.size("x").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return found.filter(F.size("x") == (most["size"] if most else 0))


def whiten(vectors: DataFrame, components: int = 8, column: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: each vector's value
    on each of the leading principal components, numbered from 1, at unit variance.

    ``n`` vectors are fitted.  ``deviation`` is the exact squared distance of a vector from their mean,
    times the square of n, in squared fixed-point steps (null beyond 64 bits).  ``explained`` is the component's share of the variance.
    ``identity_error`` is the largest difference between the covariance of the results and the identity.

    Vectors that are null or hold null, NaN, infinite or huge entries (from 2^30) are left out, as are
    those whose length is not the most frequent one (the longer of two).  Repeated rows count each time.  Components
    without variance are left out, so equal vectors and an empty table give no rows.  Other
    columns of ``vectors`` are ignored.
    """
    fit = _usable(vectors, column)
    kind = vectors.schema["vec_id"].dataType
    sums = _summed(fit, lambda x: np.append(x.sum(axis=0), len(x))[None], "long")
    n = int(sums[0, -1]) if len(sums) else 0
    whole, rest = np.divmod(sums[0, :-1], n) if n else (np.zeros(0, np.int64),) * 2

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return y.T @ y

    matrix = _summed(fit, products, "double") / n if len(whole) else np.zeros((0, 0))
    values, vectors_found = leading_components(matrix, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame(
            [], f"vec_id {kind.simpleString()}, component int, n long, deviation long, "
                "whitened double, explained double, identity_error double")
    scaled = (vectors_found / np.sqrt(values)[:, None]).T

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column("x"))
            y = centred(x)
            # Whole numbers wrap around, so a sum that fits 64 bits is exact whatever its parts.
            exact = (((x - whole) * n - rest) ** 2).sum(axis=1)
            fits = ((y * n) ** 2).sum(axis=1) < 2.0 ** 63 * (1 - 1e-9)
            result = y @ scaled
            ends = np.arange(0, result.size + 1, result.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").cast(id_type), pa.array(exact, mask=~fits),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(result.ravel()))],
                ["vec_id", "deviation", "values"])

    id_type = to_arrow_type(kind)
    projected = stored(fit.mapInArrow(
        project, f"vec_id {kind.simpleString()}, deviation long, values array<double>"), "projected")
    k = len(values)
    errors = [F.abs(F.covar_pop(F.col("values")[i], F.col("values")[j]) - float(i == j))
              for i in range(k) for j in range(i + 1)]
    error = max(projected.agg(*errors).first())
    shares = F.array(*[F.lit(float(v)) for v in values / np.trace(matrix)])
    return (projected.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"),
                    "deviation", "whitened", shares[F.col("at")].alias("explained"),
                    F.lit(float(error)).alias("identity_error")))


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings on their eight leading components, at unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
