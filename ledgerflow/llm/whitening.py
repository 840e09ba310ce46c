"""Whiten embeddings: uncorrelated components of equal variance, the strongest first.

Spark sums the covariance matrix of the vectors, whose size depends on their length alone.
Its leading eigenvectors come from contour integration: the inverse of the matrix, shifted by
complex numbers on a circle around an interval of eigenvalues, is applied to random vectors
and summed up, which leaves only their part in that interval.  Rayleigh-Ritz picks the
eigenvectors from that part.  Counting the eigenvalues beyond the interval's ends, by the
signs in a factorisation of the shifted matrix, tells how many there must be.

Vectors are read in fixed point, as ``floor(SCALE * c) + OFFSET``, so that their sums do not
depend on the order of addition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.common import column, read_table, stored, without

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**40  # entries beyond it do not fit the sums
NODES = 8  # points on the upper half of the contour
ROUNDS = 60
GROUP = 8  # eigenvalues sought on one contour
BATCH_ROWS = 4096
VECTOR = "__vector"


@dataclass
class Whitening:
    """What maps a vector to its components: the sums of the fitted vectors and the basis."""

    count: int
    sums: np.ndarray  # per dimension, of the vectors in fixed point
    covariance: np.ndarray
    values: np.ndarray  # eigenvalues, falling
    vectors: np.ndarray  # unit eigenvectors as columns

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance."""
        return self.values / max(np.trace(self.covariance), np.finfo(float).tiny)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if norm := np.linalg.norm(v):
            v /= norm
            a[k + 1 :, k:] -= 2 * np.outer(v, v @ a[k + 1 :, k:])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of the shifted matrix."""
    count, pivot = 0, np.inf
    least = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(beside).max(initial=0)) + np.finfo(float).tiny
    for d, b in zip(diagonal - shift, np.concatenate([[0.0], beside]), strict=True):
        pivot = d - b * b / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def _edge(diagonal: np.ndarray, beside: np.ndarray, wanted: int, low: float, high: float) -> tuple[float, int]:
    """A shift with at least ``wanted`` eigenvalues above it, more only if they are equal, and
    how many there are; it lies midway to the next eigenvalue."""
    tight = 1e-13 * max(abs(low), abs(high))

    def bisect(count: int) -> tuple[float, float]:
        a, b = low, high
        while b - a > tight:
            middle = (a + b) / 2
            a, b = (middle, b) if count_above(diagonal, beside, middle) >= count else (a, middle)
        return a, b

    last, _ = bisect(wanted)
    found = count_above(diagonal, beside, last)
    if found >= len(diagonal):
        return low, found
    _, following = bisect(found + 1)
    shift = (last + following) / 2
    return shift, count_above(diagonal, beside, shift)


def interval_eigenvectors(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit vectors."""
    size, rng = len(matrix), np.random.default_rng(seed)
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (1 + points) / 2)
    shifted = [np.linalg.inv((centre + radius * t) * np.eye(size) - matrix) for t in turns]
    basis = rng.standard_normal((size, min(size, 2 * count + 4)))
    before = np.inf
    for _ in range(ROUNDS):
        part = sum(w * radius * (t * (s @ basis)).real for w, t, s in zip(weights / 2, turns, shifted, strict=True))
        basis, _ = np.linalg.qr(part)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.flatnonzero((values > low) & (values < high))[::-1]
        error = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0).max(initial=0)
        if len(inside) == count and error >= before / 2:
            return values[inside], basis[:, inside]
        before = error if len(inside) == count else np.inf
    raise ArithmeticError(f"{len(inside)} eigenvectors between {low} and {high}, not {count}")


def leading_eigenvectors(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues above rounding error, falling, and their unit vectors."""
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    matrix = matrix / scale
    diagonal, beside = tridiagonal(matrix)
    least = len(matrix) * 1e-14
    wanted = min(wanted, count_above(diagonal, beside, least))
    high, done, values, vectors = 1.0 + 1e-6, 0, [], []
    while done < wanted:
        low, above = _edge(diagonal, beside, min(done + GROUP, wanted), least, high)
        found = interval_eigenvectors(matrix, low, high, above - done)
        values.append(found[0])
        vectors.append(found[1])
        high, done = low, above
    if not values:
        return np.zeros(0), np.zeros((len(matrix), 0))
    return np.concatenate(values)[:wanted] * scale, np.concatenate(vectors, axis=1)[:, :wanted]


def _usable(vector: Column) -> Column:
    """Whether the vector and all of its entries are there, finite and not too large."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)), F.lit(False))


def _fixed(vectors: pa.Array, size: int) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(SCALE * values).astype(np.int64).reshape(-1, size) + OFFSET


def _matrix_sum(vectors: DataFrame, size: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of an array that ``of`` makes from a few thousand of them.

    Each task adds up its own; Spark adds the tasks' arrays cell by cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = _fixed(batch.column(0), size)
            for at in range(0, len(rows), BATCH_ROWS):
                part = of(rows[at : at + BATCH_ROWS])
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel().astype(float))], ["cell", "value"])

    summed = vectors.mapInArrow(run, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    return summed.orderBy("cell").toPandas()["value"].to_numpy()


def usable_vectors(df: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector is whole, with its entries as doubles, and the vectors' length.

    Of vectors of several lengths, those of the most frequent length stay; of equally
    frequent lengths, the largest.
    """
    rows = df.withColumn(VECTOR, column(vector).cast("array<double>")).filter(_usable(F.col(VECTOR)))
    sizes = rows.groupBy(F.size(VECTOR).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).head()
    size = sizes["size"] if sizes else 0
    return rows.filter(F.size(VECTOR) == size), size


def fit_whitening(df: DataFrame, components: int = 8, vector: str = "embedding") -> Whitening:
    """Fit the whitening on all usable vectors of ``df``."""
    rows, size = usable_vectors(df, vector)
    vectors = rows.select(VECTOR)
    if not size:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), np.zeros((0, 0)))
    with_count = lambda x: np.append(x.sum(axis=0) - OFFSET * len(x), len(x))
    *sums, count = _matrix_sum(vectors, size, with_count).astype(np.int64).tolist()
    sums = np.array(sums, np.int64) + OFFSET * count
    mean = sums / count

    def centred(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return x.T @ x

    covariance = _matrix_sum(vectors, size, centred).reshape(size, size) / count
    values, basis = leading_eigenvectors((covariance + covariance.T) / 2, components)
    return Whitening(count, sums, covariance, values, basis)


def squared_deviation(x: np.ndarray, sums: np.ndarray, count: int) -> list[int]:
    """Exact sums of (count * x - sums) squared over each row of ``x``."""
    near = (sums + count // 2) // count
    x, rest = x - near, sums - near * count
    if np.abs(x).max(initial=0) >= 1 << 24:
        x = x.astype(object)
    squares, products, own = (x * x).sum(axis=1), x @ rest, int((rest.astype(object) ** 2).sum())
    return [count * count * int(a) - 2 * count * int(b) + own for a, b in zip(squares, products, strict=True)]


def whiten(df: DataFrame, fitted: Whitening, vector: str = "embedding") -> DataFrame:
    """The rows of ``df`` with a usable vector, with ``whitened`` (one double per component)
    and ``deviation`` (decimal): the squared distance from the mean times the count squared.

    Columns named like these are replaced.
    """
    rows = without(df, ["whitened", "deviation"]).withColumn(VECTOR, column(vector).cast("array<double>"))
    size, names = len(fitted.sums), [c for c in rows.columns if c != VECTOR]
    rows = rows.filter(_usable(F.col(VECTOR)) & (F.size(VECTOR) == size) & F.lit(size > 0))
    added = StructType.fromDDL("whitened array<double>, deviation decimal(38,0)")
    schema = StructType([*rows.drop(VECTOR).schema.fields, *added.fields])
    basis = fitted.vectors / np.sqrt(fitted.values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _fixed(batch.column(batch.num_columns - 1), size)
            components = (x - fitted.sums / fitted.count) @ basis
            offsets = np.arange(len(x) + 1, dtype=np.int32) * basis.shape[1]
            whitened = pa.ListArray.from_arrays(pa.array(offsets), pa.array(components.ravel()))
            deviation = pa.array(squared_deviation(x, fitted.sums, fitted.count), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], whitened, deviation], [*names, "whitened", "deviation"])

    return rows.select(*map(column, names), VECTOR).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """Largest entry of the whitened vectors' covariance less the identity matrix."""
    at = lambda k: F.get("whitened", F.lit(k))
    means = [F.avg(at(k)).alias(f"m{k}") for k in range(components)]
    pairs = [(j, k) for j in range(components) for k in range(j, components)]
    products = [F.avg(at(j) * at(k)).alias(f"p{j}_{k}") for j, k in pairs]
    row = whitened.agg(F.count("*").alias("n"), *means, *products).head()
    if not row["n"]:
        return 0.0
    return max((abs(row[f"p{j}_{k}"] - row[f"m{j}"] * row[f"m{k}"] - (j == k)) for j, k in pairs), default=0.0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Up to eight whitened components of every embedding, with the error of the whole."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    found = stored(whiten(vectors, fitted).drop("embedding"), "whitened")
    shares = F.array(*map(F.lit, fitted.explained.tolist())).cast("array<double>")
    return found.select("vec_id", F.posexplode("whitened").alias("at", "whitened"), "deviation").select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.count).cast("bigint").alias("n"),
        F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        "whitened",
        F.get(shares, F.col("at")).alias("explained"),
        F.lit(identity_error(found, len(fitted.values))).alias("identity_error"),
    )
