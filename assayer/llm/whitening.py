"""Whitening of embeddings by spectral divide and conquer.

Entries become whole numbers first, so sums don't depend on the order in which
tasks add them. Spark computes means and covariance over the distinct vectors;
only the covariance itself, as large as the square of a vector's length, reaches
the Spark driver. There it is split again and again: the polar factor of the
shifted matrix tells the directions with more variance than the shift from those
with less, and each side is a smaller matrix of its own. The components found go
to every task, which projects its vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayer.llm.frames import map_batches, read, small, written

STEPS = 64
OFFSET = 1_000_000
#: Entries of a greater size, in steps, count as this large, so that sums fit.
LARGEST = 1e9
#: Variance below this share of the greatest is rounding.
NOISE = 1e-11


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps through QR.

    ``low`` bounds the scaled matrix's singular values from below. The weights
    that it gives make each step as large as possible, so that six are enough.
    """
    n, low = len(a), 1e-16
    x, eye = a / np.linalg.norm(a), np.eye(n)
    while abs(low - 1) > 1e-15:
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        root = np.sqrt(1 + d)
        u = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, eye]))
        x = v / w * x + (u - v / w) / np.sqrt(w) * q[:n] @ q[n:].T
        x = (x + x.T) / 2
        before, low = low, min(low * (u + v * square) / (1 + w * square), 1.0)
        if low == before:
            break
    return x


def halves(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, the first with the greater eigenvalues; None if all are equal."""
    n, size = len(a), np.linalg.norm(a)
    diagonal = np.diag(a)
    middle, mean = np.median(diagonal), diagonal.mean()
    spread = np.linalg.norm(a - mean * np.eye(n)) / np.sqrt(n)
    if spread <= 4 * np.finfo(float).eps * size:
        return None
    rng, best = np.random.default_rng(n), (np.inf, None)
    # A shift that meets an eigenvalue splits badly, so others follow; some eigenvalues lie on either side of the mean.
    for shift in (middle, mean, *(mean + spread * s for s in (0.1, -0.1, 0.37, -0.37, 0.71, -0.71, 0.05, -0.05, 0.01, -0.01))):
        upper = (polar_factor(a - shift * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(upper))
        if not 0 < rank < n:
            continue
        basis, _ = np.linalg.qr(upper @ rng.standard_normal((n, rank)))
        basis, _ = np.linalg.qr(upper @ basis, mode="complete")
        first, second = basis[:, :rank], basis[:, rank:]
        mixed = np.linalg.norm(second.T @ a @ first)
        best = min(best, (mixed, (first, second)), key=lambda x: x[0])
        if mixed <= 4 * n * np.finfo(float).eps * size:
            break
    return best[1]


def leading_components(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Subspaces that hold none of them aren't split any further.
    """
    n, k = len(a), min(k, len(a))
    parts = halves(a) if n > 1 and k else None
    if parts is None:
        return np.diag(a)[:k].copy(), np.eye(n)[:, :k]
    values, vectors = [], []
    for basis in parts:
        value, vector = leading_components(basis.T @ a @ basis, k - sum(map(len, values)))
        values.append(value)
        vectors.append(basis @ vector)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def entries(column: str, steps: int = STEPS, offset: int = OFFSET) -> Column:
    """A vector's entries c as whole numbers, floor(steps * c) + offset; null if any is null or not finite."""

    def whole(c: Column) -> Column:
        inside = F.greatest(F.least(c.cast("double") * steps, F.lit(LARGEST)), F.lit(-LARGEST))
        return F.floor(inside).cast("long") + F.lit(offset).cast("long")

    finite = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(column, whole))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def summed(vectors: DataFrame, terms: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``terms`` over the batches of column x; each row of the sum is added up in a task of its own."""

    def rows(numbers: list[int], sums: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"i": pa.array(numbers, pa.int32()), "sums": pa.array(list(sums))})

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in small(batches):
            if batch.num_rows:
                some = terms(matrix(batch.column("x")))
                total = some if total is None else total + some
        if total is not None:
            yield rows(range(len(total)), total)

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, sums in zip(batch.column("i").to_pylist(), matrix(batch.column("sums")) if batch.num_rows else ()):
                totals[i] = totals[i] + sums if i in totals else sums
        if totals:
            yield rows(list(totals), list(totals.values()))

    schema = f"i int, sums array<{kind}>"
    found = vectors.select("x").mapInArrow(within, schema).repartition("i").mapInArrow(across, schema).toArrow().sort_by("i")
    return matrix(found.column("sums").combine_chunks())


class Whitening(NamedTuple):
    """What whitens a vector x of whole numbers: (x - sums / n) @ axes, each component with a variance of 1."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def from_mean(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact."""
        centre = self.sums // self.n
        return (x - centre) * self.n - (self.sums - centre * self.n)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.from_mean(x) / self.n @ self.axes


def fit(vectors: DataFrame, components: int) -> Whitening:
    """The whitening of distinct vectors of one length, from their column x; there must be one at least."""
    first = summed(vectors, lambda x: np.concatenate([[len(x)], x.sum(0)])[None], "long")[0]
    n, sums = int(first[0]), first[1:]
    plain = Whitening(n, sums, np.eye(len(sums)), np.zeros(0))

    def products(x: np.ndarray) -> np.ndarray:
        centred = plain.from_mean(x) / n
        return centred.T @ centred

    covariance = summed(vectors, products, "double") / n
    variances, axes = leading_components((covariance + covariance.T) / 2, components)
    some = variances > NOISE * max(variances[0], 0)
    return Whitening(n, sums, axes[:, some] / np.sqrt(variances[some]), variances[some] / np.trace(covariance) if some.any() else variances[some])


def identity_error(vectors: DataFrame, whitening: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    if not len(whitening.explained):
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        w = whitening(x)
        return np.vstack([w.sum(0), w.T @ w])

    mean, *covariance = summed(vectors, products, "double") / whitening.n
    return float(np.abs(covariance - np.outer(mean, mean) - np.eye(len(mean))).max())


def exact_squares(x: np.ndarray) -> list:
    """The sum of squares of each row of whole numbers; None where it doesn't fit a long."""
    if x.size and float(np.abs(x).max()) ** 2 * x.shape[1] >= 2**63:
        return [s if s < 2**63 else None for s in (x.astype(object) ** 2).sum(axis=1)]
    return (x * x).sum(axis=1).tolist()


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """One row per vector with the ``components`` directions of greatest variance, whitened.

    Columns: vec_id; n, the distinct vectors fitted on; deviation, the exact sum
    of (n * x - S)^2 over the entries x (see :func:`entries`) with their sums S;
    whitened, a value for each component, the one with most variance first;
    explained, the components' shares of all variance; identity_error, see there.

    Vectors that are null or hold null or non-finite entries are left out.
    Repeated vectors are fitted once and returned each. There are fewer components
    where the vectors vary in fewer directions, none if all are equal. Vectors
    of another length than most (if tied, than the longest) lie in another space:
    they aren't fitted, and their deviation and whitened are null. A deviation
    too large for a long is null as well.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), entries("embedding").alias("x")).where("x is not null")
    distinct = written(vectors.select("x").distinct(), "whitening")
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    length = usual.size if usual else 0
    distinct = distinct.where(F.size("x") == length)
    whitening = fit(distinct, components) if length else Whitening(usual["count"] if usual else 0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    error = identity_error(distinct, whitening)
    shared = vectors.sparkSession.sparkContext.broadcast(whitening)

    def rows(batch: pa.RecordBatch) -> dict:
        x = matrix(batch.column("x")) if batch.num_rows and length else np.zeros((batch.num_rows, 0), np.int64)
        return {"vec_id": batch.column("vec_id"), "deviation": exact_squares(shared.value.from_mean(x)), "whitened": list(shared.value(x))}

    found = map_batches(vectors.where(F.size("x") == length), rows, "vec_id long, deviation long, whitened array<double>")
    others = vectors.where(F.size("x") != length).select("vec_id", F.lit(None).cast("long"), F.lit(None).cast("array<double>"))
    shares = F.array(*map(F.lit, whitening.explained.tolist())).cast("array<double>")
    return found.union(others).select(
        "vec_id", F.lit(whitening.n).cast("long").alias("n"), "deviation", "whitened", shares.alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table whitened, one row per vector and component, components numbered from 1."""
    found = whiten(read(spark, tables_dir, "embeddings"))
    rows = found.select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        F.col("value").alias("whitened"),
        F.get("explained", F.col("place")).alias("explained"),
        "identity_error",
    )
